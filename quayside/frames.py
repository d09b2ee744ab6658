"""Small helpers for building DataFrames."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

Schema = StructType | str


def to_nullable_schema(schema: Schema) -> StructType:
    """Return ``schema`` with every field nullable, matching data read from storage."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quoted(name))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan to avoid starting Python workers."""
    struct_type = to_nullable_schema(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    records_json = json.dumps(records, default=datetime.isoformat)
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        inline(from_json(lit(records_json), ArrayType(struct_type)))
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    return create_literal_df(spark, [], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Predicate pushdown through ``withColumn`` inlines the expression at every reference in the
    filter. Spark doesn't push such a filter below a generator, so explode a single-element array.
    """
    return df.withColumn(name, explode(array(expr)))


def unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return ``name``, adding a numeric suffix on collision. Case-insensitive, like Spark."""
    used_names = {existing.lower() for existing in existing_names}
    candidate, suffix = name, 1
    while candidate.lower() in used_names:
        suffix += 1
        candidate = f"{name}_{suffix}"
    return candidate
