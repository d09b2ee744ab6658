"""Parse and join a toll folder's three files, where corresponding lines describe one vehicle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, ltrim, substring_index, upper, when

from quayside.functions.text import (
    drop_carriage_return,
    get_field,
    parent_folder,
    split_fields,
    split_padded,
    uncompressed_name,
)
from quayside.operators.joins import align_by_position

FILE_NAMES = {
    "vehicle": "vehicle-data.csv",
    "plaza": "tollplaza-data.tsv",
    "payment": "payment-data.txt",
}

# Consecutive fields to extract from each file, and their 1-based start position.
FIELDS = {
    "vehicle": ("row_id", "passed_at", "vehicle_id", "vehicle_type"),
    "plaza": ("axles", "plaza_id", "plaza_code"),
    "payment": ("payment_type", "vehicle_code"),
}
FIRST_FIELD = {"vehicle": 1, "plaza": 5, "payment": 11}


def consolidate(lines: DataFrame) -> DataFrame:
    """Return nine fields per folder and line number, with nulls for a missing file, line or field."""
    text = col("text")
    tokens = {
        "vehicle": split_fields(text, ","),
        "plaza": split_fields(text, "\t"),
        "payment": split_padded(text),
    }
    slices = {
        source: F.slice(tokens[source], FIRST_FIELD[source], len(FIELDS[source]))
        for source in tokens
    }
    output_cols = [
        get_field(col(source), position).alias(name)
        for source, names in FIELDS.items()
        for position, name in enumerate(names, start=1)
    ]
    aligned = _align_files(lines, slices).select("folder", "line_no", *output_cols)
    return aligned.withColumn("vehicle_type", upper("vehicle_type"))


def check_alignment(lines: DataFrame) -> DataFrame:
    """Report each file's line count and the row ID mismatches across files, per folder."""
    row_ids = {
        "vehicle": substring_index("text", ",", 1),
        "plaza": substring_index("text", "\t", 1),
        "payment": substring_index(ltrim("text"), " ", 1),
    }
    ids_match = expr("vehicle <> '' AND vehicle = plaza AND vehicle = payment")
    misaligned_line = when(~ids_match.eqNullSafe(True), col("line_no"))
    return (
        _align_files(lines, row_ids)
        .groupBy("folder")
        .agg(
            *[count(source).alias(f"{source}_lines") for source in FILE_NAMES],
            count(misaligned_line).alias("misaligned_lines"),
            F.min(misaligned_line).alias("first_misaligned_line"),
        )
    )


def _align_files(lines: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Evaluate each file's expression over ``text`` and align results by folder and line number."""
    path = col("file_name")
    normalized = lines.withColumns(
        {
            "folder": parent_folder(path),
            "name": uncompressed_name(path),
            "text": drop_carriage_return(col("line")),
        }
    )
    source_cols = {
        source: when(col("name") == FILE_NAMES[source], exprs[source])
        for source in exprs
    }
    toll_lines = normalized.where(col("name").isin(*FILE_NAMES.values()))
    return align_by_position(toll_lines, ["folder", "line_no"], source_cols)
