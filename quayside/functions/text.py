"""String helpers for full regex matches, positional fields and file paths."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    left,
    length,
    lit,
    regexp_substr,
    split,
    substring,
    substring_index,
    when,
)


def anchor_pattern(pattern: str) -> str:
    """Anchor a Java regex to match the entire value. ``$`` would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches(text: Column, pattern: str) -> Column:
    return text.rlike(anchor_pattern(pattern))


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return ``text`` if it is non-empty and fully matches ``pattern``, otherwise null."""
    return regexp_substr(text, lit(anchor_pattern(pattern)))


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def drop_suffix(text: Column, suffix: str) -> Column:
    without_suffix = substring(text, 1, length(text) - len(suffix))
    return when(text.endswith(suffix), without_suffix).otherwise(text)


def drop_carriage_return(line: Column) -> Column:
    """Strip a single trailing carriage return left by a CRLF line ending."""
    return drop_suffix(line, "\r")


def split_fields(line: Column, delimiter: str) -> Column:
    """Split on a literal ``delimiter``, ignoring quoting and preserving empty fields."""
    return split(line, re.escape(delimiter))


def split_padded(line: Column) -> Column:
    """Split on one or more spaces. Leading spaces produce an empty first field."""
    return split(line, " +")


def get_field(fields: Column, position: int) -> Column:
    """Return the field at the 1-based ``position``, or null if it is out of range."""
    return get(fields, position - 1)


def base_name(path: Column) -> Column:
    """Return the part of ``path`` after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def uncompressed_name(path: Column) -> Column:
    """Return the base name without its ``.gz`` extension."""
    return drop_suffix(base_name(path), ".gz")


def parent_folder(path: Column) -> Column:
    """Return the part of ``path`` before the last slash, or an empty string if it has no slash."""
    return left(path, length(path) - length(base_name(path)) - 1)
