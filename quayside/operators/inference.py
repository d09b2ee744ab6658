"""Column type inference over the full dataset, with the statistics behind each inferred type."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    posexplode,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from quayside.frames import column
from quayside.functions.numbers import INTEGER, PLAIN_DECIMAL
from quayside.functions.text import matches

# Strings that represent a missing value.
MISSING_TOKENS = ("", "NA")

_WIDEST_INTEGERS = {"bigint": 18, "decimal(38,0)": 38}


@dataclass(frozen=True)
class ColumnTypeStats:
    """Counts of the missing, integer, decimal and other text values in a string column."""

    column_name: str
    null_count: int = 0
    integer_count: int = 0
    decimal_count: int = 0
    text_count: int = 0
    longest: int = 0

    @property
    def kind(self) -> str:
        if self.text_count or not (self.integer_count or self.decimal_count):
            return "text"
        return "decimal" if self.decimal_count else "integer"

    @property
    def sql_type(self) -> str:
        """The SQL type for :attr:`kind`. Integers too long for any exact type remain strings."""
        if self.kind == "integer":
            candidate_types = (
                name
                for name, max_digits in _WIDEST_INTEGERS.items()
                if self.longest <= max_digits
            )
            return next(candidate_types, "string")
        return "double" if self.kind == "decimal" else "string"


def classify_value(text: Column) -> Column:
    """Classify a string as null, integer, decimal or text. Spaces around a number are allowed."""
    return (
        when(text.isNull() | text.isin(*MISSING_TOKENS), "null")
        .when(~matches(trim(text), PLAIN_DECIMAL), "text")
        .when(matches(trim(text), INTEGER), "integer")
        .otherwise("decimal")
    )


def collect_type_stats(df: DataFrame) -> list[ColumnTypeStats]:
    """Collect type statistics for each column of an all-string DataFrame in one pass."""
    cells = df.select(
        posexplode(array(*map(column, df.columns))).alias("place", "text")
    )
    counts = [
        count_if(col("kind") == kind) for kind in ("null", "integer", "decimal", "text")
    ]
    max_length = coalesce(F.max(octet_length(trim("text"))), lit(0))
    grouped = cells.withColumn("kind", classify_value(col("text"))).groupBy("place")
    stats_by_index = {
        i: stats for i, *stats in grouped.agg(*counts, max_length).collect()
    }
    return [
        ColumnTypeStats(name, *stats_by_index.get(i, ()))
        for i, name in enumerate(df.columns)
    ]


def apply_types(df: DataFrame, type_stats: list[ColumnTypeStats]) -> DataFrame:
    """Cast columns to their inferred types, converting missing value tokens to null."""

    def cast_column(stats: ColumnTypeStats) -> Column:
        text = column(stats.column_name)
        cleaned = when(~text.isin(*MISSING_TOKENS), text)
        return cleaned.cast(stats.sql_type).alias(stats.column_name)

    return df.select(*map(cast_column, type_stats))


def merge_with_expected_type(inferred: DataType | None, expected: DataType) -> DataType:
    """Add the fields of ``expected`` that are missing from ``inferred``, in the expected order.

    All-null fields are inferred as strings, so an expected nested type overrides a string.
    """
    if isinstance(inferred, StructType) and isinstance(expected, StructType):
        inferred_types = {field.name: field.dataType for field in inferred}
        merged = StructType()
        for field in expected:
            merged.add(
                field.name,
                merge_with_expected_type(
                    inferred_types.pop(field.name, None), field.dataType
                ),
            )
        for name, data_type in inferred_types.items():
            merged.add(name, data_type)
        return merged
    if isinstance(inferred, ArrayType) and isinstance(expected, ArrayType):
        return ArrayType(
            merge_with_expected_type(inferred.elementType, expected.elementType)
        )
    is_string_fallback = isinstance(inferred, StringType) and isinstance(
        expected, StructType | ArrayType
    )
    return expected if inferred is None or is_string_fallback else inferred
