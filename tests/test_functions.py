"""Tests for column expressions against hand-computed expected values.

All test data is synthetic, including the malformed JSON.
"""

import json
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import array_size, col, expr, parse_json, transform

from quayside.functions import text, times, variants
from quayside.functions.addresses import register_address_functions
from quayside.functions.numbers import bucket_label, parse_decimal
from quayside.operators.documents import (
    to_lossless_document,
    exact_json,
    with_array,
    with_object,
    with_texts,
)
from tests.comparison import make_df


def assert_function_outputs(function, expected: dict, sql_type: str = "string") -> None:
    input_df = make_df([(value,) for value in expected], f"value {sql_type}")
    results = input_df.select(function(col("value"))).toArrow().column(0).to_pylist()
    assert dict(zip(expected, results)) == expected


def test_paths_split_at_last_slash():
    assert_function_outputs(text.base_name, {"a/b/c.txt": "c.txt", "c": "c", "a/": ""})
    assert_function_outputs(text.parent_folder, {"a/é/c.txt": "a/é", "c": "", "/c": ""})
    assert_function_outputs(
        text.uncompressed_name, {"a/c.txt.gz": "c.txt", "a.gz/c": "c"}
    )


def test_only_one_trailing_carriage_return_is_dropped():
    assert_function_outputs(
        text.drop_carriage_return, {"a\r\r": "a\r", "\ra": "\ra", "\r": "", None: None}
    )


def test_leading_spaces_produce_empty_field():
    assert_function_outputs(
        text.split_padded, {"  a  b": ["", "a", "b"], "a\tb ": ["a\tb", ""], "": [""]}
    )


def test_parse_decimal_accepts_only_plain_decimal_notation():
    invalid = dict.fromkeys(["NaN", "1e3", "2d", "1.", ".5", "", "1\n", "１", None])
    assert_function_outputs(parse_decimal, {" -12.50 ": -12.5, "+007": 7.0, **invalid})


def test_bucket_upper_bounds_are_exclusive():
    labels = {9: "low", 10: "middle", 20: "high", None: None}
    assert_function_outputs(
        lambda n: bucket_label(n, {20: "middle", 10: "low"}, "high"), labels, "int"
    )


def test_timestamps_in_session_dst_gap_are_not_shifted():
    gap_time = datetime(2024, 3, 10, 2, 30)
    assert_function_outputs(
        times.parse_iso,
        {"2024-03-10T02:30:00Z": gap_time, "2024-03-10T02:30:00+01:00": None},
    )
    assert_function_outputs(
        times.parse_day_first, {"10/3/2024 2:30": gap_time, "3/13/2024 2:30": None}
    )
    ctime_cases = {"Mon Mar 10 02:30:00 2024": gap_time, "Sun Mar 10 02:30 2024": None}
    assert_function_outputs(times.parse_ctime, ctime_cases)
    assert_function_outputs(
        times.format_ctime,
        {gap_time: "Sun Mar 10 02:30:00 2024", None: None},
        "timestamp_ntz",
    )
    truncation_cases = {
        ts: ts.replace(minute=0) for ts in (gap_time, datetime(1969, 12, 31, 23, 59))
    }
    assert_function_outputs(
        lambda ts: times.truncate(ts, times.HOUR), truncation_cases, "timestamp_ntz"
    )


def test_milliseconds_always_have_three_digits():
    fractions = {0: "000", 100_000: "100", 123_999: "123"}
    expected = {
        datetime(900, 1, 2, 3, 4, 5, micros): f"0900-01-02 03:04:05.{millis}"
        for micros, millis in fractions.items()
    }
    assert_function_outputs(times.format_millis, expected, "timestamp_ntz")


def test_minute_difference_counts_boundaries_not_elapsed_time():
    start = times.timestamp_ntz_literal(datetime(2024, 1, 1, 10, 0, 59))
    expected = {
        datetime(2024, 1, 1, 10, 1): 1,
        datetime(2024, 1, 1, 10, 1, 59, 999999): 1,
    }
    assert_function_outputs(
        lambda end: times.count_minute_boundaries(start, end), expected, "timestamp_ntz"
    )


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError):
        times.timestamp_ntz_literal(datetime(2024, 1, 1, tzinfo=UTC))


def test_known_zones_are_exact_iana_names(spark):
    known = dict.fromkeys(["Asia/Kolkata", "UTC", "EST", "Etc/GMT+5"], True)
    unknown = dict.fromkeys(
        ["PST", "+01:00", "UTC+1", "asia/kolkata", "SystemV/EST5", ""], False
    )
    assert_function_outputs(
        lambda _: times.is_known_zone(spark, "value"), known | unknown
    )


def test_address_functions_are_callable_from_sql(spark):
    register_address_functions(spark)
    register_address_functions(spark)
    invalid = dict.fromkeys(
        ["1.2.3.256", "1.2.3", "1.2.3.4.5", "1.2.3.0004", "x", None]
    )
    valid = {"255.255.255.255": 2**32 - 1, "001.2.03.4": 0x01020304}
    assert_function_outputs(lambda _: expr("ip_to_int(value)"), valid | invalid)
    assert_function_outputs(
        lambda _: expr("ip_join_key(value)"), {"1.2.3.4": 0x0102} | invalid
    )


@pytest.mark.parametrize("parse", [with_object, partial(with_texts, keys=["a"])])
def test_line_must_be_exactly_one_json_object(parse):
    valid = ["{}", ' {"a":[1]} \r', '{"a":1,"a":2}']
    invalid = ['{"a":1} x', "{},{}", "{}{}", "{}]", "{},1]", "[{}]", "1", ""]
    invalid += [
        '{"a":NaN}',
        '{"a":1,}',
        '{"b":01}',
        '{"b":"\\x"}',
        '{"b":"\t"}',
        '{"a":"}',
        "{a}",
    ]
    parsed_df = parse(
        make_df([(line,) for line in valid + invalid], "line string"), "line"
    )
    assert [
        row.line for row in parsed_df.where("doc IS NOT NULL").select("line").collect()
    ] == valid


def test_body_must_be_exactly_one_json_array():
    expected_sizes = {"[]": 0, '\n[null,{"a":1,"a":2}]\n': 2}
    expected_sizes |= dict.fromkeys(
        ["[1],[2]", "[1]]", "[1", "[1,]", "[NaN]", "['a']", "{}", "null", ""]
    )
    parsed_df = with_array(
        make_df([(body,) for body in expected_sizes], "body string"), "body"
    )
    assert (
        dict(parsed_df.select("body", array_size("elements")).collect())
        == expected_sizes
    )


def from_json(extractor, *args):
    return lambda value: extractor(parse_json(value), "$[0]", *args)


def test_number_at_rounds_half_away_from_zero():
    rounding_cases = {
        "[2.5]": 3,
        "[-2.5]": -3,
        '["0.4999999999999999999"]': 0,
        "[25e-1]": 3,
    }
    rounding_cases["[9007199254740993.5]"] = 9007199254740994
    overflow_inputs = ["[1e39]", f'["{"9" * 38}.5"]']
    null_cases = dict.fromkeys(
        ["[true]", '["1e2"]', '[" 1"]', "[[1]]", "[]", *overflow_inputs]
    )
    assert_function_outputs(
        from_json(variants.number_at, "decimal(38,0)"), rounding_cases | null_cases
    )


def test_plain_text_at_formats_numbers_without_exponent():
    numeric_cases = {
        "[2.60]": "2.6",
        "[1e2]": "100",
        "[-1.5e-7]": "-0.00000015",
        "[1e40]": str(10**40),
    }
    non_numeric_cases = {
        '["1e2"]': "1e2",
        '[{"b": 1, "a": [null]}]': '{"a":[null],"b":1}',
        "[null]": None,
    }
    assert_function_outputs(
        from_json(variants.plain_text_at), numeric_cases | non_numeric_cases
    )


def test_kind_at_distinguishes_null_from_missing():
    expected = {"[1.5]": "number", '["1"]': "string", "[null]": "null"}
    expected |= dict.fromkeys(["[]", "{}"], "missing")
    assert_function_outputs(
        from_json(variants.kind_at), expected | {"[[]]": "array", "[{}]": "object"}
    )


def test_type_at_returns_type_of_value_cast_to_variant():
    expected = {datetime(2024, 1, 1): "TIMESTAMP_NTZ"}
    assert_function_outputs(
        lambda ts: variants.type_at(ts.cast("variant")), expected, "timestamp_ntz"
    )


def test_lossless_array_elements_preserve_numeric_precision():
    elements = ["1" * 50, "0." + "3" * 45, "-1.25E+400", "null"]
    elements.append('{"2e3":"a \\"7e1\\\\","b":[1e2,null]}')
    docs_df = with_object(
        make_df([(f'{{"e":[{",".join(elements)}]}}',)], "line string"), "line"
    )
    lossless_elements = variants.elements_at(
        to_lossless_document(col("line"), col("doc")), "$.e"
    )
    serialized_df = docs_df.select(transform(lossless_elements, exact_json))

    def parse_lossless(json_strings):
        return [json.loads(item, parse_float=Decimal) for item in json_strings]

    assert parse_lossless(serialized_df.first()[0]) == parse_lossless(elements)
