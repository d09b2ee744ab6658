"""Read CSV and JSON files with schema inference."""

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import Schema, to_nullable_schema
from quayside.operators.inference import (
    ColumnTypeStats,
    apply_types,
    merge_with_expected_type,
    collect_type_stats,
)

# Options that make Spark read and write RFC 4180 CSV without altering values.
STANDARD_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_inferred(
    spark: SparkSession, path: str
) -> tuple[DataFrame, list[ColumnTypeStats]]:
    """Read CSV with headers, inferring types from all values. Return the data and type stats."""
    raw_df = spark.read.options(**STANDARD_CSV_OPTIONS).csv(
        path, header=True, multiLine=True
    )
    type_stats = collect_type_stats(raw_df)
    return apply_types(raw_df, type_stats), type_stats


def read_json_inferred(
    spark: SparkSession, path: str, expected: Schema | None = None
) -> DataFrame:
    """Read JSON Lines, inferring the nested schema from all records.

    Columns and fields in ``expected`` that are missing from the data are added as null, so that
    downstream code doesn't depend on which optional fields appear in a given batch.
    """
    inferred_df = spark.read.json(path)
    if expected is None:
        return inferred_df
    return spark.read.schema(
        merge_with_expected_type(inferred_df.schema, to_nullable_schema(expected))
    ).json(path)
