"""Small test corpora covering common edge cases."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.comparison import make_df

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "row shard key whole words chunks recipe label node kept score overlap n_words draw pool a.b"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = [
            f"e{rng.randrange(50)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, very long texts, duplicate rows, and duplicate and extreme IDs."""
    duplicate_text = generate_text(900, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, "Ünï ÉCOLE 東京\u00a0no-break \x00 nul 🙂"),
        (9005, generate_text(901, 120_000)),
        (9006, "x" * 300_000),
        (9007, "again " * 500),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9008, generate_text(902, 70)),
        (None, duplicate_text),
        (None, generate_text(903, 70)),
        (None, None),
        (-(2**63), "the smallest id"),
        (2**63 - 2, duplicate_text.upper()),
    ]


def documents(rows: list[tuple]) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with extra columns to expose column name collisions."""
    extra_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return make_df(rows, "doc_id bigint, text string").select("*", *extra_cols)


def split_into_words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def rank(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs with nulls last."""
    return doc_id is None, doc_id or 0
