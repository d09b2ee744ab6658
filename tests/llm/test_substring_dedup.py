import random

import pytest

from quayside.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    rank,
    split_into_words,
)


def brute_force_dedup(rows, width):
    min_rank_by_hash = {}
    tokenized_docs = [(doc_id, split_into_words(text)) for doc_id, text in rows]
    doc_hashes = [
        [hash(ngram) for ngram in zip(*[w[n:] for n in range(width)])]
        for _, w in tokenized_docs
    ]
    for (doc_id, _), hashes in zip(tokenized_docs, doc_hashes):
        for ngram_hash in hashes:
            min_rank_by_hash[ngram_hash] = min(
                min_rank_by_hash.get(ngram_hash, rank(doc_id)), rank(doc_id)
            )
    for (doc_id, words), hashes in zip(tokenized_docs, doc_hashes):
        starts = [
            start
            for start, ngram_hash in enumerate(hashes)
            if min_rank_by_hash[ngram_hash] < rank(doc_id)
        ]
        removed_indices = {
            idx for start in starts for idx in range(start, start + width)
        }
        remaining_words = [
            word for idx, word in enumerate(words) if idx not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), b" ".join(
            remaining_words
        ).decode()


def corpus():
    """Build rows with passages near the minimum length at every alignment, a hot passage and near duplicates."""
    rng = random.Random(2)
    source_words = generate_text(1, 3000).split()
    hot_passage = generate_text(2, 64)
    texts = [" ".join(source_words)]
    for i in range(50):
        start = 59 * i
        length = rng.choice([48, 49, 50, 51])
        texts.append(
            " ".join([generate_text(100 + i, i), *source_words[start : start + length]])
        )
    texts += [
        f"{generate_text(200 + n, n % 30, 3)} {hot_passage} {generate_text(300 + n, 20, 3)}"
        for n in range(60)
    ]
    texts += [apply_random_edits(generate_text(3, 400), 3, rng) for _ in range(12)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_removed_words_match_brute_force():
    rows = corpus() + make_edge_case_rows()
    result_df = remove_repeated_passages(documents(rows))
    assert_same_rows(result_df.drop("repeats"), list(brute_force_dedup(rows, 50)))


@pytest.mark.parametrize("width, crowd", [(1, 4), (9, 1), (12, 4), (12, 10_000)])
def test_matches_brute_force_with_two_word_vocabulary(width, crowd):
    rows = [(seed, generate_text(seed, seed % 60, vocabulary=2)) for seed in range(90)]
    result_df = remove_repeated_passages(documents(rows), width, crowd=crowd)
    assert_same_rows(result_df.drop("repeats"), list(brute_force_dedup(rows, width)))


@pytest.mark.parametrize("crowd", [1, 4])
def test_repeated_passage_is_reported_once_at_full_length(crowd):
    passage = generate_text(1, 333)
    rows = [
        (1, f"{generate_text(2, 17)} {passage} one"),
        (2, f"{generate_text(3, 40)} {passage} other"),
    ]
    result_df = remove_repeated_passages(documents(rows), crowd=crowd)
    assert_same_rows(
        result_df.select("doc_id", "repeats"), [(1, ()), (2, ((40, 333, 1, 17),))]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(rows):
    result_df = remove_repeated_passages(documents(rows))
    assert_same_rows(result_df, [(1, 0, 0, "", ())] * len(rows))
