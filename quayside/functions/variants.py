"""Typed accessors for JSON values stored in variant columns.

Paths look like ``$.events[1].f`` and are case-sensitive. A missing path, a JSON null or a type
mismatch returns null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    concat,
    create_map,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    rtrim,
    schema_of_variant,
    substr,
    substring_index,
    try_element_at,
    try_variant_get,
    when,
)

from quayside.functions.numbers import INTEGER, PLAIN_DECIMAL

ROOT = "$"

# Variants store numbers with an exponent or more than 38 digits as doubles. To avoid precision
# loss, a number can be encoded as a string instead: this marker followed by the original literal.
NUMBER_MARKER = "\0number:"

# Maps the first three letters of a SQL type name to its JSON type.
_JSON_TYPES_BY_PREFIX = {
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "OBJ": "object",
    "ARR": "array",
    "BOO": "boolean",
    "VOI": "null",
}
# Cap exponents at four digits: longer ones make decimal casts very slow and give 0 or null anyway.
_MARKED_NUMBER = rf"(?<=\A{NUMBER_MARKER})[\d.-]++(?:[eE][+-]?0*\d{{1,4}})?"
_NUMBER_PARTS = r":-?(\d++)\.?(\d*+)[eE]?(.*)"


def value_at(doc: Column, path: str) -> Column:
    """Return the variant at ``path``. A JSON null is preserved; a missing path returns SQL null."""
    return doc if path == ROOT else try_variant_get(doc, path, "variant")


def type_at(doc: Column, path: str = ROOT) -> Column:
    """Return the value's SQL type name, such as ``STRING``, ``BIGINT`` or ``TIMESTAMP_NTZ``."""
    return schema_of_variant(value_at(doc, path))


def kind_at(doc: Column, path: str = ROOT) -> Column:
    """Return the JSON type: object, array, string, number, boolean, null, or missing if absent."""
    type_map = create_map(
        *[lit(item) for entry in _JSON_TYPES_BY_PREFIX.items() for item in entry]
    )
    json_type = coalesce(
        try_element_at(type_map, type_at(doc, path).substr(1, 3)), lit("missing")
    )
    return when(text_at(doc, path).startswith(NUMBER_MARKER), "number").otherwise(
        json_type
    )


def strip_number_marker(text: Column) -> Column:
    """Strip the ``NUMBER_MARKER`` prefix, leaving other strings unchanged."""
    number_literal = substr(text, lit(len(NUMBER_MARKER) + 1))
    return when(text.startswith(NUMBER_MARKER), number_literal).otherwise(text)


def text_at(doc: Column, path: str = ROOT) -> Column:
    """Return a string value unchanged, or any other value as compact JSON with sorted keys."""
    return try_variant_get(doc, path, "string")


def plain_text_at(doc: Column, path: str = ROOT) -> Column:
    """Like :func:`text_at`, but format numbers as the shortest decimal without an exponent."""
    text = text_at(doc, path)
    return when(type_at(doc, path) == "DOUBLE", _format_plain_decimal(text)).otherwise(
        text
    )


def marked_decimal_at(doc: Column, path: str = ROOT) -> Column:
    """Format a marker-prefixed number as the shortest decimal without an exponent.

    Other values return null. The decimal point is shifted within the string, so no precision is
    lost regardless of the number of digits.
    """
    text = text_at(doc, path)
    int_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PARTS, n) for n in (1, 2, 3)
    )
    shift = coalesce(exponent.try_cast("int"), lit(0))
    padded = concat(
        repeat(lit("0"), -shift), int_part, fraction, repeat(lit("0"), shift)
    )
    point_position = length(int_part) + greatest(shift, lit(0)) + 1
    decimal_text = overlay(padded, lit("."), point_position, 0)
    trimmed = rtrim(
        regexp_replace(btrim(decimal_text, lit("0")), r"\A\.", "0."), lit(".")
    )
    sign = when(text.rlike(r":-[0.]*+[1-9]"), "-").otherwise("")
    is_number = text.startswith(NUMBER_MARKER) & text.rlike(rf"{_MARKED_NUMBER}\z")
    return when(is_number, concat(sign, trimmed))


def string_at(doc: Column, path: str = ROOT) -> Column:
    return when(type_at(doc, path) == "STRING", text_at(doc, path))


def boolean_at(doc: Column, path: str = ROOT) -> Column:
    return when(type_at(doc, path) == "BOOLEAN", try_variant_get(doc, path, "boolean"))


def identifier_at(doc: Column, path: str = ROOT) -> Column:
    """Extract an integer or string identifier as text, avoiding a lossy conversion to double."""
    text = text_at(doc, path)
    digits = regexp_substr(text, lit(rf"(?:\A|(?<=\A{NUMBER_MARKER})){INTEGER}\z"))
    return coalesce(digits, when(~text.startswith(NUMBER_MARKER), string_at(doc, path)))


def number_at(doc: Column, path: str, sql_type: str) -> Column:
    """Cast a JSON number, or a string containing a plain decimal, to ``sql_type``.

    Decimal types round half away from zero, and overflow returns null.
    """
    text = text_at(doc, path)
    exact_text = regexp_substr(text, lit(rf"(?:\A{PLAIN_DECIMAL}|{_MARKED_NUMBER})\z"))
    is_number = text.startswith(NUMBER_MARKER) | (type_at(doc, path) == "DOUBLE")
    fallback_double = when(is_number, substring_index(text, ":", -1).try_cast("double"))
    return coalesce(exact_text.try_cast(sql_type), fallback_double.try_cast(sql_type))


def elements_at(doc: Column, path: str = ROOT) -> Column:
    """Extract a JSON array as ``array<variant>``."""
    return try_variant_get(doc, path, "array<variant>")


def members_at(doc: Column, path: str = ROOT) -> Column:
    """Extract a JSON object as ``map<string,variant>``."""
    return try_variant_get(doc, path, "map<string,variant>")


def _format_plain_decimal(double_text: Column) -> Column:
    decimal_format = "0." + "#" * 340
    return call_function(
        "format_number", double_text.cast("double"), lit(decimal_format)
    )
