"""Test that the JSON readers accept exactly the inputs that Python's strict parser accepts.

The inputs are synthetic, generated by randomly mutating valid JSON.
"""

import json
import random
from functools import partial

import pytest

from quayside.operators.documents import with_array, with_object, with_texts
from tests.comparison import make_df

VALID_JSON_TEXTS = [
    '{"a":"x","b":1}',
    '{"b":"} \\" \\u00e9","a":-1.5e3}',
    ' {"b":{"c":[true,null,{}]},"a":[0]} ',
    '[{"a":1},"]",[2,false]]',
    "[]",
]
MUTATION_TOKENS = [
    *"{}[]\",:\\'/ \t\r\n\f\0+-.0e",
    "NaN",
    "null",
    "//",
    "\N{NO-BREAK SPACE}",
    "",
]


def generate_mutated_texts() -> list[str]:
    rng, texts = random.Random(8), set()
    for _ in range(20_000):
        text = rng.choice(VALID_JSON_TEXTS)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(MUTATION_TOKENS)
                + text[position + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def parses_as(text: str, kind: type) -> bool:
    try:
        # int() rejects NaN and Infinity, which are not valid JSON.
        return isinstance(json.loads(text, parse_constant=int), kind)
    except ValueError:
        return False


@pytest.mark.parametrize(
    ("parse", "kind"),
    [(with_object, dict), (partial(with_texts, keys=["a"]), dict), (with_array, list)],
    ids=["object", "texts", "array"],
)
def test_json_validation_matches_strict_parser(parse, kind):
    texts = generate_mutated_texts()
    parsed_df = parse(make_df(zip(texts), "text string"), "text", name="parsed")
    accepted = {
        text
        for (text,) in parsed_df.where("parsed IS NOT NULL").select("text").collect()
    }
    assert accepted == {text for text in texts if parses_as(text, kind)}
