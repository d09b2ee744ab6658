"""Dry runs of the incident loader and aggregations over the loaded table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from quayside.operators.validation import validate_lines, split_lines
from quayside.plans.incidents.layout import (
    COLUMN_NAMES,
    INCIDENT_COLUMNS,
    INCIDENT_FORMAT,
)


def fields(lines: DataFrame) -> DataFrame:
    """Split each well-formed data line into its 13 fields, returned as unvalidated strings."""
    parsed_lines = split_lines(_skip_header_lines(lines), INCIDENT_FORMAT, COLUMN_NAMES)
    return parsed_lines.where(col("error").isNull()).select(
        "file_name", "line_no", *COLUMN_NAMES
    )


def row_errors(lines: DataFrame) -> DataFrame:
    """Return the first validation error for each line that the loader would reject."""
    validated_lines = validate_lines(
        _skip_header_lines(lines), INCIDENT_FORMAT, INCIDENT_COLUMNS
    )
    invalid_lines = validated_lines.where(col("error").isNotNull())
    return invalid_lines.select("file_name", "line_no", "error", "field_no")


def district_counts(incidents: DataFrame) -> DataFrame:
    """Count offenses, distinct incidents and shootings per district and offense group."""
    return incidents.groupBy("district", "offense_code_group").agg(
        count("*").alias("offenses"),
        count_distinct("incident_number").alias("incidents"),
        count_if(col("shooting") == "Y").alias("shootings"),
        F.min("occurred_on_date").alias("first_occurred"),
        F.max("occurred_on_date").alias("last_occurred"),
    )


def _skip_header_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~col("line_no").between(1, INCIDENT_FORMAT.header_lines))
