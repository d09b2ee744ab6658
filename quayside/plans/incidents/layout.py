"""CSV format and table schema for incident data."""

from dataclasses import replace

from quayside.functions.csv import CsvFormat
from quayside.functions.times import parse_day_first, parse_iso
from quayside.operators.validation import timestamp, varchar, integer

INCIDENT_FORMAT = CsvFormat(
    escape="\\", trim=True, null_tokens=("", "NULL"), header_lines=1
)

# Table columns, in CSV field order.
INCIDENT_COLUMNS = (
    varchar("incident_number", 15, required=True),
    varchar("offense_code", 10, required=True),
    varchar("offense_code_group", 255, required=True),
    varchar("offense_description", 255),
    varchar("district", 10),
    varchar("shooting", 2),
    timestamp("occurred_on_date", parse_day_first, required=True),
    integer("year", required=True),
    integer("month", required=True),
    varchar("day_of_week", 20, required=True),
    integer("hour", required=True),
    varchar("ucr_part", 10),
    varchar("street", 255),
)
COLUMN_NAMES = tuple(rule.name for rule in INCIDENT_COLUMNS)

# Exports have the same columns, but use ISO timestamps instead of the day-first format.
EXPORTED_COLUMNS = tuple(
    replace(rule, parse=parse_iso) if rule.parse is parse_day_first else rule
    for rule in INCIDENT_COLUMNS
)
