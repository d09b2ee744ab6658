"""Tests that string-only records parse identically with and without the JSON parser."""

import json
import random

import pytest

from quayside.operators.documents import with_texts
from tests.comparison import make_df

# Synthetic strings that resemble JSON keys or delimiters.
STRINGS = (
    "a",
    "b",
    "ab",
    "A",
    "a:",
    "",
    " ",
    ":",
    ",",
    ", ",
    "{",
    "}",
    "1e5",
    '"a":',
    "é",
    "\\",
)


def record(rng: random.Random) -> str:
    """Generate a JSON object with random spacing, possibly duplicate keys or a corrupt character."""

    def random_json_string() -> str:
        return json.dumps(rng.choice(STRINGS), ensure_ascii=False)

    colon, comma = rng.choice([(":", ","), (": ", ", "), (": ", ","), (" : ", " , ")])
    members = [
        random_json_string() + colon + random_json_string()
        for _ in range(rng.randrange(5))
    ]
    text = "{" + comma.join(members) + "}"
    index = rng.randrange(len(text) + 1)
    corrupted = text[:index] + rng.choice(["", '"', "\t", ",", "}"]) + text[index + 1 :]
    return corrupted if rng.random() < 0.3 else text


def extract_json_values(text: str, keys: tuple[str, ...]) -> tuple | None:
    try:
        return tuple(map(json.loads(text).get, keys))
    except (ValueError, AttributeError):
        return None


@pytest.mark.parametrize("keys", [("a", "b", "ab"), ("a", ",", ":")])
def test_extracted_values_match_json_parser(keys):
    rng = random.Random(4)
    lines = {record(rng) for _ in range(5_000)}
    parsed_df = with_texts(
        make_df([(line,) for line in lines], "line string"), "line", keys
    )
    assert parsed_df.columns == ["line", "doc"]
    actual = {line: doc and tuple(doc) for line, doc in parsed_df.collect()}
    assert actual == {line: extract_json_values(line, keys) for line in lines}
