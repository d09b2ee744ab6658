import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.byte_pairs import BpeMerger
from quayside.llm.queries import TOKENIZER_FILE, token_counts
from quayside.llm.token_counts import MergeRules, token_count
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows

FRAGMENTS = [
    *"ab Z19.,'\t\n\r\x00\x1c\x85\xa0\u2003\u2028\u3000éèà東🙂²",
    *["  ", "'s", "'ll", "'S", " the", "<|endoftext|>", "<|endof", "text|>"],
]


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def rules(folder):
    return MergeRules.from_file(folder / TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_count(folder):
    tokenizer = Tokenizer.from_file(str(folder / TOKENIZER_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_match_reference_tokenizer_on_edge_cases(rules, library_count):
    texts = []

    @given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text())
    @settings(max_examples=1500, database=None, deadline=None)
    def collect_examples(text):
        texts.append(text)

    collect_examples()
    rows = [*enumerate([*texts, "a<|endof", "text|>b"]), *make_edge_case_rows()]
    result_df = documents(rows).coalesce(2).select("doc_id", token_count("text", rules))
    assert_same_rows(
        result_df, [(doc_id, library_count(text)) for doc_id, text in rows]
    )


def test_query_counts_tokens_in_full_documents(spark, data_dir, library_count):
    rows = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist()
    texts = [(row["doc_id"], row["text"]) for row in rows]
    expected_counts = [
        (doc_id, len(text.encode()), library_count(text)) for doc_id, text in texts
    ]
    result_df = token_counts(spark, str(data_dir / "sf0.001"))
    assert_same_rows(result_df, [(*row, row[2] > 512) for row in expected_counts])


def test_merges_lowest_rank_first_and_breaks_ties_left_to_right():
    assert BpeMerger([("b", "c"), ("a", "b"), ("ab", "c")]).count(b"abc") == 2
    assert BpeMerger([("a", "a"), ("a", "b")]).count(b"aaab") == 2
    assert BpeMerger([]).count(b"") == 0


def test_batched_counts_match_individual_counts(rules):
    rng = random.Random(7)
    alphabets = [b"a", b"th e", b"etaoinshr", bytes(range(256))]
    pieces = [bytes(rng.choices(rng.choice(alphabets), k=n % 70)) for n in range(7000)]
    counts = rules.merger.count_all(
        b"".join(pieces), lengths_to_offsets([len(piece) for piece in pieces])
    )
    assert counts.tolist() == [rules.merger.count(piece) for piece in pieces]


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="byte-level"):
        MergeRules.from_file(folder / "word_bpe_49k.json")


def test_empty_input_returns_no_rows(rules):
    assert documents([]).select(token_count("text", rules)).collect() == []
