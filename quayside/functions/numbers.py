"""Strict number parsing and range bucketing.

Spark's casts also accept ``NaN``, ``1e3`` and ``2d``, so strings are validated against a regex
before casting.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

from quayside.functions.text import null_unless_matches

DIGITS = r"\d+"
INTEGER = r"[+-]?\d+"
PLAIN_DECIMAL = r"[+-]?\d+(?:\.\d+)?"


def parse_number(text: Column, pattern: str, sql_type: str) -> Column:
    """Cast ``text`` to ``sql_type``, or return null if it doesn't match ``pattern`` or overflows."""
    return null_unless_matches(text, pattern).try_cast(sql_type)


def parse_decimal(text: Column) -> Column:
    """Trim spaces and parse a plain decimal such as ``-12.5`` as a double, or null if invalid."""
    return parse_number(trim(text), PLAIN_DECIMAL, "double")


def bucket_label(
    value: Column, labels_by_bound: Mapping[float, str], default: str
) -> Column:
    """Return the label of the lowest bound above ``value``, else ``default``. Null stays null."""
    label = when(value.isNull(), None)
    for upper_bound in sorted(labels_by_bound):
        label = label.when(value < upper_bound, labels_by_bound[upper_bound])
    return label.otherwise(default)
