"""Test the CSV column expressions against a character-by-character reference parser."""

import csv
import itertools
from datetime import datetime

import pytest
from pyspark.sql.functions import col, when

from quayside.functions.csv import (
    ESCAPED_FORMAT,
    CsvFormat,
    format_escaped_record,
    format_quoted_record,
)
from quayside.operators.validation import validate_lines, varchar
from quayside.plans.incidents.layout import INCIDENT_FORMAT
from tests.comparison import make_df


def split_with_reference_parser(
    line: str, csv_format: CsvFormat
) -> list[str | None] | None:
    """Split a line into fields, or return None if it is malformed."""
    remaining = list(line.removesuffix("\r") if csv_format.crlf else line)
    fields = []

    def skip_padding():
        while csv_format.trim and remaining[:1] == [" "]:
            remaining.pop(0)

    while True:
        skip_padding()
        if remaining[:1] == [csv_format.quote]:
            remaining.pop(0)
            value = ""
            while (
                remaining[:1] != [csv_format.quote]
                or remaining[:2] == [csv_format.quote] * 2
            ):
                if not remaining:
                    return None
                value += remaining[0]
                del remaining[: 2 if remaining[0] == csv_format.quote else 1]
            remaining.pop(0)
            skip_padding()
            fields.append(value)
        else:
            tokens = []
            while remaining and remaining[0] != csv_format.delimiter:
                width = 2 if remaining[0] == csv_format.escape else 1
                tokens.append("".join(remaining[:width]))
                del remaining[:width]
            while csv_format.trim and tokens[-1:] == [" "]:
                tokens.pop()
            is_null = "".join(tokens) in csv_format.null_tokens
            fields.append(None if is_null else "".join(token[-1] for token in tokens))
        if not remaining:
            return fields
        if remaining.pop(0) != csv_format.delimiter:
            return None


def split_with_spark(lines: list[str], csv_format: CsvFormat) -> list:
    tokens = csv_format.tokens(col("line"))
    fields = when(~csv_format.is_malformed(tokens), csv_format.values(tokens))
    return (
        make_df([(line,) for line in lines], "line string")
        .select(fields)
        .toArrow()[0]
        .to_pylist()
    )


@pytest.mark.parametrize(
    "form",
    [
        INCIDENT_FORMAT,
        ESCAPED_FORMAT,
        CsvFormat(),
        CsvFormat("|", "^", "]", True, ("a",)),
    ],
)
def test_split_matches_reference_parser_for_all_short_lines(form):
    alphabet = [form.delimiter, form.quote or '"', form.escape or "\\", " ", "a"]
    lines = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    lines += ["NULL, NULL ,\\NULL,NULLS", "a\r,b\r\r", "é\\😀,\\\r", "\\\\N,\\\\NN"]
    for line, fields in zip(lines, split_with_spark(lines, form), strict=True):
        assert fields == split_with_reference_parser(line, form), repr(line)


def test_very_long_fields_do_not_overflow_the_stack():
    lines = ['"' + 'a""' * 100_000 + '",b', "a\\, " * 100_000 + "b"]
    expected = [['a"' * 100_000, "b"], ["a, " * 100_000 + "b"]]
    assert split_with_spark(lines, INCIDENT_FORMAT) == expected


def test_csv_format_requires_distinct_single_characters():
    for options in (
        {"delimiter": "::"},
        {"escape": '"'},
        {"delimiter": " ", "trim": True},
    ):
        with pytest.raises(ValueError):
            CsvFormat(**options)


def test_rejects_column_names_reserved_for_error_reports():
    with pytest.raises(ValueError, match="error"):
        validate_lines(make_df([], "line string"), CsvFormat(), [varchar("Error", 5)])


def test_quoted_records_quote_all_non_numeric_values():
    df = make_df(
        [(1, "007", 'a "b", c\\'), (None, None, "")], "n int, code string, note string"
    )
    records = [
        record for (record,) in df.select(format_quoted_record(df.schema)).collect()
    ]
    assert records == ['1,"007","a ""b"", c\\"', '"","",""']
    assert next(csv.reader(records, quoting=csv.QUOTE_NONNUMERIC)) == [
        1.0,
        "007",
        'a "b", c\\',
    ]


def test_escaped_records_use_null_marker_and_no_quoting():
    row = 'a, "b"\\', "", None, datetime(2024, 3, 4, 7, 5)
    df = make_df([row], "note string, empty string, missing int, time timestamp_ntz")
    record = df.select(format_escaped_record(df.schema)).first()[0]
    assert record == r'a\, "b"\\,,\\N,2024-03-04 07:05:00.000'
