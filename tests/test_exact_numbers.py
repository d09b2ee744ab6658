"""Tests that queries preserve JSON numbers that a double cannot represent exactly.

All test data is synthetic, including the card numbers.
"""

from datetime import datetime
from pathlib import Path

from quayside.plans.cards import queries as cards
from quayside.plans.devices import queries as devices
from quayside.plans.games import queries as games
from tests.comparison import assert_same_rows
from tests.odd_inputs import write_parquet

ARRIVAL_TIME = datetime(2024, 3, 4)
ROUNDING_CASES = {
    "9007199254740993e0": "9007199254740993",
    "0.4" + "9" * 40: "0",
    "12345678901234567890123456789012345678.4": "12345678901234567890123456789012345678",
    "-25E-1": "-3",
    "9" * 38 + ".5": None,
    "1e999": None,
    "0e50": "0",
    "1e-999999999": "0",
    '"1e2"': None,
}


def write_lines(folder, dataset, lines) -> str:
    rows = [
        ("a.json", line_no, ARRIVAL_TIME, line) for line_no, line in enumerate(lines)
    ]
    write_parquet(Path(dataset.path(folder)), rows, dataset.schema)
    return str(folder)


def test_gauges_are_rounded_exactly(spark, tmp_path):
    docs = [f'{{"events":[{{"rv":7}},{{"f":{number}}}]}}' for number in ROUNDING_CASES]
    folder = write_lines(tmp_path, devices.DEVICE_DOCS, docs)
    actual_df = devices.device_path_lookup(spark, folder).selectExpr(
        "doc_no", "string(second_f)"
    )
    assert_same_rows(actual_df, list(enumerate(ROUNDING_CASES.values())))
    events_df = devices.device_events_shred(spark, folder).selectExpr("string(f)", "rv")
    second_events = [(rounded, None) for rounded in ROUNDING_CASES.values()]
    assert_same_rows(events_df, [(None, "7")] * len(docs) + second_events)


def test_versions_and_raw_values_use_full_precision_decimal_notation(spark, tmp_path):
    cases = {
        "9007199254740993e0": "9007199254740993",
        "-1.2345678901234567890E-3": "-0.001234567890123456789",
        "0.0250e+4": "250",
        "1200e-2": "12",
        "-0e5": "0",
    }
    long_decimal = "1234567890" * 5 + ".5"
    docs = [
        f'{{"device_type":{long_decimal}0,"version":{n},"events":[{{"rv":{n}}}]}}'
        for n in cases
    ]
    events_df = devices.device_events_shred(
        spark, write_lines(tmp_path, devices.DEVICE_DOCS, docs)
    )
    expected = [(long_decimal, text, text) for text in cases.values()]
    assert_same_rows(events_df.select("device_type", "version", "rv"), expected)


def test_numeric_logins_are_preserved_verbatim(spark, tmp_path):
    logins = [
        "12345678.5",
        "12345678901234567890.5",
        "1e999",
        "1.50",
        "-0",
        '[1e7,{"a":"2.0"}]',
    ]
    folder = write_lines(
        tmp_path, games.GAME_LOGS, [f'{{"user_login": {login}}}' for login in logins]
    )
    actual_df = games.game_logs_raw_load(spark, folder).select("row_no", "user_login")
    assert_same_rows(actual_df, list(enumerate(logins)))


def test_forty_digit_card_number_is_preserved(spark, tmp_path):
    card_number = "1234567890" * 4
    details = (
        '"transaction":{"id":1e2,"amount":1e2,"currency":840},"merchant":{"id":"m"}'
    )
    body = f'[{{"card":{{"number":{card_number}}},{details}}},null,{{"card":{{"number":7}}}}]'
    path = Path(cards.CARD_FILES.path(tmp_path))
    write_parquet(path, [("CARD_1", ARRIVAL_TIME, body)], cards.CARD_FILES.schema)
    first_row = (card_number, "m", None, 100.0, *[None] * 4)
    refined_df = cards.card_transactions_refine(spark, str(tmp_path))
    assert_same_rows(refined_df, [first_row, (None,) * 8, ("7", *[None] * 7)])
    assert_same_rows(cards.card_small_amounts(spark, str(tmp_path)), [first_row])
