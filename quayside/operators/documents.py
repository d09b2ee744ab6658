"""Parsing JSON text into variants, and flattening their arrays into rows.

Spark's parsers stop after the first value, so they would accept ``{"a":1} junk`` and drop the
second of two documents on one line. To detect this, the text is wrapped in an array with its own
hash appended as a sentinel: it was exactly one value if and only if the sentinel comes second.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    least,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    shiftright,
    struct,
    substring_index,
    to_json,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

from quayside.frames import quoted, with_column_evaluated_once
from quayside.functions.variants import NUMBER_MARKER, value_at
from quayside.session import apply_job_conf

NOT_AN_OBJECT = "not a JSON object"
NOT_AN_ARRAY = "not a JSON array"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_TOKEN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*:)"
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING_TOKEN})*+)({_NUMBER_TOKEN})'
_ESCAPED_MARKER = NUMBER_MARKER.replace("\0", r"\\u0000")

# Heuristics for numbers that a variant would round, and for numbers that Spark would reformat.
_INEXACT_NUMBER = r"[:,\[]\s*+-?(?:[\d.]{39}|[\d.]++[eE])"
_NON_CANONICAL_NUMBER = r'(?:"\s*+:|[,\[])\s*+(?:-0|-?\d++[.eE])'

# A record of printable ASCII strings without escapes, so every quote is a string delimiter.
_PLAIN_STRING = r'"[ !#-\[\]-~]*+"'
_PLAIN_MEMBER = f"{_PLAIN_STRING}: ?+{_PLAIN_STRING}"
_PLAIN_RECORD = rf"\A\{{{_PLAIN_MEMBER}(?:, ?+{_PLAIN_MEMBER})*+\}}\z"

# Spark's parser rejects documents nested deeper than this.
_MAX_DEPTH = 1000
_TYPICAL_DEPTH = 4


def with_object(rows: DataFrame, text: str, name: str = "doc") -> DataFrame:
    """Add column ``text`` parsed as a variant; null unless it is exactly one JSON object."""
    apply_job_conf(rows.sparkSession)
    source, parsed = col(text), col("_parsed")
    rows = rows.withColumn(
        "_parsed", when(_starts_with_object(source), _parse_with_sentinel(source))
    )
    document = when(_is_single_json_value(parsed, source), value_at(parsed, "$[0]"))
    return with_column_evaluated_once(rows, name, document).drop("_parsed")


def with_texts(
    rows: DataFrame, text: str, keys: Sequence[str], name: str = "doc"
) -> DataFrame:
    """Extract the given top-level ``keys`` of JSON column ``text`` into a struct of strings.

    The struct is null unless the text is exactly one JSON object. Non-string values are returned
    as JSON text with their original number formatting, and duplicate keys take the last value.
    Records with only plain strings, like most log lines, use a fast path that skips the parser.
    """
    apply_job_conf(rows.sparkSession)
    source = col(text)
    is_plain = col("_is_plain")
    parsed = col("_parsed")
    # On the fast path, a key made of punctuation could match the separator between two strings.
    keys_are_identifiers = all(key.isidentifier() for key in keys)
    rows = rows.withColumn(
        "_is_plain", source.rlike(_PLAIN_RECORD) & keys_are_identifiers
    )
    rows = rows.withColumn("_parsed", when(~is_plain, _parse_members(source, keys)))

    plain_members = struct(
        *[_extract_plain_member(source, key).alias(key) for key in keys]
    )
    parsed_members = struct(
        *[unmark_json_numbers(parsed[key]).alias(key) for key in keys]
    )
    is_valid = parsed.isNotNull() & parsed["_unreadable"].isNull()
    members = when(is_plain, plain_members).when(is_valid, parsed_members)
    return with_column_evaluated_once(rows, name, members).drop("_is_plain", "_parsed")


def parse_json_objects(
    rows: DataFrame, text: str = "line", name: str = "doc"
) -> DataFrame:
    """Parse column ``text`` into ``name``, keeping only rows that hold exactly one JSON object."""
    return with_object(rows, text, name).where(col(name).isNotNull())


def with_array(rows: DataFrame, text: str, name: str = "elements") -> DataFrame:
    """Add column ``text`` parsed as ``array<variant>``; null unless it is exactly one JSON array.

    Each element is a separate variant, so the variant size limit doesn't apply to the whole array.
    """
    apply_job_conf(rows.sparkSession)
    source, parsed = col(text), col("_parsed")
    wrapped = concat(
        lit("["), source, lit(",["), F.hash(source).cast("string"), lit("]]")
    )
    is_single_value = get(get(parsed, 1), 0).try_cast("bigint") == F.hash(source)
    parsed_arrays = from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS)
    rows = rows.withColumn("_parsed", parsed_arrays)
    return with_column_evaluated_once(
        rows, name, when(is_single_value, get(parsed, 0))
    ).drop("_parsed")


def flatten(
    rows: DataFrame,
    elements: Column,
    index: str,
    value: str,
    *parent_columns: Column | str,
) -> DataFrame:
    """Explode an array into one row per element, with its 0-based index and ``parent_columns``.

    The parent columns are computed once per input row. Null and empty arrays produce no rows.
    """
    parents = rows.select(*parent_columns, elements.alias("_elements"))
    # For an inner explode Spark adds a filter on the array, which would compute it twice more.
    exploded = parents.select("*", posexplode_outer("_elements").alias(index, value))
    return exploded.where(col(index).isNotNull()).drop("_elements")


def to_lossless_document(text: Column, doc: Column) -> Column:
    """Return ``doc`` with full numeric precision for typed reads and :func:`exact_json`.

    In the rare case that a variant would round a number, the document is reparsed from ``text``
    with its numbers encoded as marked strings.
    """
    lossless = try_parse_json(_mark_json_numbers(text))
    return when(doc.isNotNull() & text.rlike(_INEXACT_NUMBER), lossless).otherwise(doc)


def parse_lossless_array(text: Column) -> Column:
    """Parse JSON array elements as in :func:`to_lossless_document`; null if none needs it."""
    lossless = from_json(
        _mark_json_numbers(text), "array<variant>", _STRICT_JSON_OPTIONS
    )
    return when(text.rlike(_INEXACT_NUMBER), lossless)


def exact_json(value: Column) -> Column:
    """Serialize a value from a :func:`to_lossless_document` result as JSON."""
    return unmark_json_numbers(coalesce(to_json(value), lit("null")))


def unmark_json_numbers(text: Column) -> Column:
    """Restore the original number literals in the text of a :func:`to_lossless_document` value."""
    unmarked = regexp_replace(
        text, rf'\A{NUMBER_MARKER}|"{_ESCAPED_MARKER}([^"]+)"', "$1"
    )
    return when(text.contains(NUMBER_MARKER[1:]), unmarked).otherwise(text)


def depth_upper_bound(text: Column) -> Column:
    """Return an upper bound on the nesting depth of valid JSON, usually close to the true depth."""
    brackets = regexp_replace(text, rf'(?:{_STRING_TOKEN}|[^"\[\]{{}}]++)++', "")
    brackets = translate(brackets, "{}", "[]")
    for _ in range(_TYPICAL_DEPTH):
        brackets = replace(brackets, lit("[]"))
    return least(shiftright(length(brackets), 1) + _TYPICAL_DEPTH, lit(_MAX_DEPTH))


def _extract_plain_member(record: Column, key: str) -> Column:
    key_token = f'"{key}":'
    value_fragment = substring_index(substring_index(record, key_token, -1), '"', 2)
    return when(record.contains(key_token), substring_index(value_fragment, '"', -1))


def _parse_members(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` from one JSON object. Any other input returns null or sets ``_unreadable``."""
    schema = ", ".join(f"{quoted(key)} string" for key in (*keys, "_unreadable"))
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unreadable"}
    # If the first closing brace ends the text, there can be no trailing content.
    is_flat = text.rlike(r"\A\s*\{[^}]*\}[ \t\r\n]*\z")
    is_single_object = _starts_with_object(text) & _is_single_json_value(
        _parse_with_sentinel(text), text
    )
    lossless_text = when(
        text.rlike(_NON_CANONICAL_NUMBER), _mark_json_numbers(text)
    ).otherwise(text)
    return when(is_flat | is_single_object, from_json(lossless_text, schema, options))


def _mark_json_numbers(text: Column) -> Column:
    """Encode every JSON number as a marked string. Invalid JSON stays invalid."""
    return regexp_replace(text, _UP_TO_NEXT_NUMBER, f'$1"{_ESCAPED_MARKER}$2"')


def _starts_with_object(text: Column) -> Column:
    return text.startswith("{") | text.rlike(r"\A\s*\{")


def _parse_with_sentinel(text: Column) -> Column:
    sentinel = F.hash(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))


def _is_single_json_value(wrapped: Column, text: Column) -> Column:
    return try_variant_get(wrapped, "$[1]", "bigint") == F.hash(text)
