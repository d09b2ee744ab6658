"""Strict parsing and serialization of CSV records.

Spark's CSV reader silently repairs malformed quotes, misses field count mismatches after column
pruning, supports only one null token and has no escape character for unquoted fields. Loaders that
must report exactly which lines are malformed use these expressions instead.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    element_at,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType, TimestampNTZType

from quayside.frames import column
from quayside.functions.text import drop_carriage_return, matches
from quayside.functions.times import format_millis

# Null representation in escaped records: two backslashes followed by N.
NULL_MARKER = r"\\N"


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect for splitting lines into fields. Multiline records are not supported.

    A field that starts with ``quote`` ends at its closing quote, and a doubled quote inside it is
    a literal quote. In unquoted fields, ``escape`` makes the next character literal. ``trim``
    strips the spaces around a field. Unquoted fields whose raw text is in ``null_tokens`` are
    null. With ``crlf``, a trailing carriage return is excluded from the last field.
    """

    delimiter: str = ","
    quote: str | None = '"'
    escape: str | None = None
    trim: bool = False
    null_tokens: tuple[str, ...] = ("",)
    header_lines: int = 0
    crlf: bool = True

    def __post_init__(self) -> None:
        chars = [
            char
            for char in (self.delimiter, self.quote, self.escape)
            if char is not None
        ]
        chars += [" "] if self.trim else []
        if any(len(char) != 1 for char in chars) or len(set(chars)) != len(chars):
            raise ValueError(
                "Delimiter, quote, escape and padding must be different characters"
            )

    def tokens(self, line: Column) -> Column:
        """Split a line into raw tokens, preserving quotes and escapes.

        If a field has malformed quoting, the rest of the line becomes the last token.
        """
        delimiter = re.escape(self.delimiter)
        padding = " *+" if self.trim else ""
        field_patterns = [self._unquoted_pattern()]
        if self.quote:
            quoted_pattern = rf"{self._quoted_pattern()}(?={padding}(?:{delimiter}|\z))"
            field_patterns = [
                quoted_pattern,
                f"{re.escape(self.quote)}.*+",
                *field_patterns,
            ]
        pattern = rf"(?s){delimiter}{padding}({'|'.join(field_patterns)})"
        record = drop_carriage_return(line) if self.crlf else line
        prefixed_record = concat(lit(self.delimiter), record)
        return regexp_extract_all(prefixed_record, lit(pattern), 1)

    def is_malformed(self, tokens: Column) -> Column:
        """Check for an unclosed quote, or anything other than padding after a closing quote."""
        if not self.quote:
            return lit(False)
        last_token = element_at(tokens, -1)
        return last_token.startswith(self.quote) & ~matches(
            last_token, self._quoted_pattern()
        )

    def values(self, tokens: Column) -> Column:
        """Decode the raw tokens of a well-formed line into field values."""
        return transform(tokens, self._value)

    def _value(self, token: Column) -> Column:
        value = when(token.isin(*self.null_tokens), None)
        if self.quote:
            content = token.substr(lit(2), length(token) - 2)
            unquoted = replace(content, lit(self.quote * 2), lit(self.quote))
            value = value.when(token.startswith(self.quote), unquoted)
        if self.escape:
            unescaped = regexp_replace(token, f"(?s){re.escape(self.escape)}(.)", "$1")
            value = value.when(token.contains(self.escape), unescaped)
        return value.otherwise(token)

    def _quoted_pattern(self) -> str:
        quote = re.escape(self.quote)
        return f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"

    def _unquoted_pattern(self) -> str:
        special_chars = (
            self.delimiter + (self.escape or "") + (" " if self.trim else "")
        )
        segment_pattern = f"[^{re.escape(special_chars)}]++"
        if self.escape:
            segment_pattern += f"|{re.escape(self.escape)}.?"
        return (
            f"(?: *+(?:{segment_pattern}))*+"
            if self.trim
            else f"(?:{segment_pattern})*+"
        )


# Dialect for reading the output of format_escaped_record().
ESCAPED_FORMAT = CsvFormat(
    quote=None, escape="\\", null_tokens=(NULL_MARKER,), crlf=False
)


def format_quoted_record(schema: StructType) -> Column:
    """Format a row as CSV, quoting all non-numeric fields. Nulls become empty quoted strings."""

    def format_field(field: StructField) -> Column:
        text = column(field.name).cast("string")
        if not isinstance(field.dataType, NumericType):
            text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return coalesce(text, lit('""'))

    return concat_ws(",", *map(format_field, schema))


def format_quoted_header(schema: StructType) -> str:
    return ",".join('"' + name.replace('"', '""') + '"' for name in schema.names)


def format_escaped_record(schema: StructType, lossless: bool = False) -> Column:
    r"""Format a row as unquoted CSV, escaping backslashes and commas with a backslash.

    Once escaped, the string ``\N`` is indistinguishable from null, and readers strip a byte order
    mark (BOM) at the start of a file. ``lossless`` also escapes that N and a leading BOM, so that
    every value round-trips.
    """

    def format_field(field: StructField) -> Column:
        value = column(field.name)
        is_timestamp = isinstance(field.dataType, TimestampNTZType)
        text = format_millis(value) if is_timestamp else value.cast("string")
        for special_char in ("\\", ","):
            text = replace(text, lit(special_char), lit("\\" + special_char))
        if lossless:
            text = regexp_replace(text, r"\A\x{FEFF}|(?<=\A\\\\)N\z", r"\\$0")
        return coalesce(text, lit(NULL_MARKER))

    return concat_ws(",", *map(format_field, schema))
