"""Extract and cast positional fields from access logs and account files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower

from quayside.functions.numbers import parse_decimal, parse_number
from quayside.functions.text import (
    drop_carriage_return,
    get_field,
    parent_folder,
    split_fields,
)
from quayside.functions.times import SQL_TIMESTAMP, parse_iso
from quayside.operators.validation import ColumnRule, extract_fields

ACCESS_LOG_FILE = "access-log.txt"
ACCOUNTS_FILE = "accounts.txt"
ACCESS_LOG_HEADER_LINES = 1
USER_ID_PATTERN = r"\d{1,18}"

# Fields to extract from each file type, keyed by 1-based position.
ACCESS_LOG_FIELDS = {
    1: ColumnRule(
        "timestamp", "timestamp_ntz", parse=lambda text: parse_iso(text, SQL_TIMESTAMP)
    ),
    2: ColumnRule("latitude", "double", parse=parse_decimal),
    3: ColumnRule("longitude", "double", parse=parse_decimal),
    4: ColumnRule("visitorid", "string"),
}
ACCOUNT_FIELDS = {
    1: ColumnRule("user_name", "string"),
    3: ColumnRule(
        "user_id",
        "bigint",
        parse=lambda text: parse_number(text, USER_ID_PATTERN, "bigint"),
    ),
    6: ColumnRule("home_directory", "string"),
}


def parse_access_records(lines: DataFrame) -> DataFrame:
    """Parse each access-log line into four typed fields and an ``error`` (null if valid)."""
    return extract_fields(lines, "#", ACCESS_LOG_FIELDS)


def parse_account_records(lines: DataFrame) -> DataFrame:
    """Parse account lines into three fields, the host ``folder`` and ``error`` (null if valid)."""
    records = extract_fields(lines, ":", ACCOUNT_FIELDS)
    return records.withColumn("folder", parent_folder(col("file_name")))


def extract_visitor_lines(lines: DataFrame) -> DataFrame:
    """Extract the timestamp and lowercased visitor ID from non-header lines, without validation."""

    def get_field_or_empty(position: int) -> Column:
        return coalesce(get_field(col("fields"), position), lit(""))

    visits = lines.where(~col("line_no").between(1, ACCESS_LOG_HEADER_LINES))
    tokenized = visits.withColumn(
        "fields", split_fields(drop_carriage_return(col("line")), "#")
    )
    return tokenized.select(
        parent_folder(col("file_name")).alias("folder"),
        "line_no",
        concat_ws(" ", get_field_or_empty(1), lower(get_field_or_empty(4))).alias(
            "line"
        ),
    )
