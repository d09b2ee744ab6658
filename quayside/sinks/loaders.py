"""Idempotent loading of staged JSON and CSV files into landing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    posexplode_outer,
    when,
)

from quayside.functions.csv import CsvFormat
from quayside.operators.documents import (
    NOT_AN_ARRAY,
    NOT_AN_OBJECT,
    parse_lossless_array,
    with_array,
    with_object,
)
from quayside.operators.validation import ColumnRule, validate_lines
from quayside.sinks.landing import LandingTable, OnError
from quayside.sources.stage import LINES_SCHEMA, Stage

# Raw tables store the original text alongside the parsed document, which is faster to query.
RAW_DOCUMENTS_SCHEMA = f"{LINES_SCHEMA}, doc variant"
# Array elements have no raw text. "exact" preserves numbers that would otherwise lose precision.
RAW_ELEMENTS_SCHEMA = """
    file_name string, line_no bigint, arrived_at timestamp_ntz, doc variant, exact variant
"""


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as a JSON object, returning records for a ``RAW_DOCUMENTS_SCHEMA`` table."""
    parsed_df = with_object(lines, "line")
    return parsed_df.withColumn("error", when(col("doc").isNull(), NOT_AN_OBJECT))


def parse_json_arrays(files: DataFrame) -> DataFrame:
    """Explode each file's JSON array into records for a ``RAW_ELEMENTS_SCHEMA`` table.

    ``line_no`` is the element's 1-based position. A malformed file yields a single invalid record.
    """
    is_malformed = col("elements").isNull()
    lossless_elements = coalesce(parse_lossless_array(col("body")), array()).alias(
        "exact"
    )
    parsed_df = with_array(files, "body").select(
        "file_name",
        "arrived_at",
        arrays_zip(col("elements").alias("doc"), lossless_elements).alias("elements"),
        when(is_malformed, NOT_AN_ARRAY).alias("error"),
        when(is_malformed, col("body")).alias("line"),
    )
    exploded_df = parsed_df.select(
        "*", posexplode_outer("elements").alias("position", "element")
    )
    line_no = when(col("error").isNotNull(), 1).otherwise(col("position") + 1)
    lineage_cols = "file_name", line_no.cast("bigint").alias("line_no"), "arrived_at"
    return exploded_df.select(*lineage_cols, "error", "line", "element.*")


def read_staged_elements(stage: Stage) -> DataFrame:
    """Return the rows :func:`load_arrays` would load, for querying staged files directly."""
    return parse_json_arrays(stage.files()).where(
        "error IS NULL AND line_no IS NOT NULL"
    )


def mark_header_lines(records: DataFrame, header_lines: int) -> DataFrame:
    """Mark the first ``header_lines`` lines of each file as headers, regardless of content."""
    is_header = col("line_no").between(1, header_lines)
    masked_cols = {name: when(~is_header, col(name)) for name in ("line_no", "error")}
    return records.withColumns(
        {**masked_cols, "header_no": when(is_header, col("line_no"))}
    )


def load_documents(table: LandingTable, stage: Stage) -> DataFrame:
    """Append JSON lines from new files, rejecting invalid lines. Returns per-file results."""
    return table.load_new(
        stage, lambda new_entries: parse_json_lines(stage.lines(new_entries))
    )


def load_arrays(
    table: LandingTable, stage: Stage, entries: DataFrame | None = None
) -> DataFrame:
    """Append array elements from new files, rejecting malformed files. Returns per-file results."""
    entries = stage.with_empty_files(stage.entries()) if entries is None else entries
    return table.load_new(
        stage, lambda new_entries: parse_json_arrays(stage.files(new_entries)), entries
    )


def load_csv(
    table: LandingTable,
    stage: Stage,
    csv_format: CsvFormat,
    rules: Sequence[ColumnRule],
    truncate: bool = False,
    on_error: OnError = OnError.ABORT,
) -> DataFrame:
    """Validate and load new CSV files, or all files with ``truncate``. Returns per-file results."""

    def read_records(entries: DataFrame) -> DataFrame:
        records = validate_lines(stage.lines(entries), csv_format, rules)
        return mark_header_lines(records, csv_format.header_lines)

    if truncate:
        return table.load(read_records(stage.entries()), on_error, truncate=True)
    return table.load_new(stage, read_records, on_error=on_error)
