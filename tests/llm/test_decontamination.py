import random
import re

import numpy as np
import pytest

from quayside.llm.decontamination import drop_contaminated, with_benchmark_overlap
from quayside.llm.wu_manber import PatternTable
from tests.comparison import assert_same_rows, make_df, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def benchmark(items):
    return make_df(items, "item_id bigint, text string")


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(rows, items):
    item_ids_by_ngram = {}
    for item_id, tokens in [(item_id, words(text)) for item_id, text in items]:
        for ngram in zip(*[tokens[start:] for start in range(min(10, len(tokens)))]):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, tokens in [(doc_id, words(text)) for doc_id, text in rows]:
        matched_positions, matched_ids = set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(zip(*[tokens[n:] for n in range(length)])):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), len(matched_positions), tuple(
            sorted(matched_ids - {None})
        )


BENCHMARK_ITEMS = [
    *[(seed, generate_text(seed, 3 * seed)) for seed in range(12)],
    (20, generate_text(5, 15)),
    (20, generate_text(5, 15)),
    (21, "東京 NO break"),
    (22, "Again!"),
    (23, None),
    (None, generate_text(30, 12)),
]


def corpus():
    rng, texts = random.Random(4), []
    for _, item in BENCHMARK_ITEMS * 4:
        excerpt = (item or "").split()[rng.randrange(3) :][
            : rng.choice([9, 10, 11, 40])
        ]
        texts.append(
            f"{generate_text(len(texts) + 50, 20)}, {rng.choice(' -.').join(excerpt).upper()}"
        )
    tokens = generate_text(11, 33).split()
    return [
        *enumerate([*texts, " ".join(tokens[:5]), " ".join(tokens[5:10])]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 600])
def test_overlap_matches_brute_force(part_bytes):
    result_df = with_benchmark_overlap(
        documents(corpus()), benchmark(BENCHMARK_ITEMS), part_bytes=part_bytes
    )
    result_df = result_df.select("doc_id", "overlap.*").drop("spans")
    assert_same_rows(result_df, list(brute_force_overlap(corpus(), BENCHMARK_ITEMS)))


def test_merges_spans_and_keeps_clean_rows_without_shuffle():
    item = generate_text(1, 14)
    df = documents([(1, f"a b {item} c {item}"), (2, "clean")])
    items_df = benchmark([(7, item)])
    spans_df = with_benchmark_overlap(df, items_df).select("overlap.spans")
    assert_same_rows(spans_df, [(((2, 16), (17, 31)),), ((),)])
    clean_df = drop_contaminated(df, items_df)
    assert clean_df.collect() == df.where("doc_id = 2").collect()
    assert "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_benchmark_or_corpus():
    assert (
        drop_contaminated(documents([(1, "text"), (2, None)]), benchmark([])).count()
        == 2
    )
    assert drop_contaminated(documents([]), benchmark(BENCHMARK_ITEMS)).count() == 0


@pytest.mark.parametrize("length", [1, 2, 3, 7, 10])
def test_search_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    tokens = rng.integers(-1, 2, 5000)
    patterns = np.unique(rng.integers(0, 2, (90, length)), axis=0)
    pattern_ids = {tuple(pattern): index for index, pattern in enumerate(patterns)}
    ngrams = enumerate(zip(*[tokens[start:] for start in range(length)]))
    expected = [
        (start, pattern_ids[ngram]) for start, ngram in ngrams if ngram in pattern_ids
    ]
    assert sorted(zip(*PatternTable(patterns).search(tokens))) == expected


def test_shift_table_prunes_most_positions():
    rng = np.random.default_rng(0)
    table = PatternTable(rng.integers(0, 1000, (500, 10)))
    assert len(table.stops(rng.integers(0, 1000, 100_000))) < 1000


@pytest.mark.parametrize("part_bytes", [1 << 20, 600])
def test_supports_string_item_ids(part_bytes):
    items = [
        (None if item_id is None else f"quiz/{item_id}", text)
        for item_id, text in BENCHMARK_ITEMS
    ]
    items_df = make_df(items, "item_id string, text string")
    result_df = with_benchmark_overlap(
        documents(corpus()), items_df, part_bytes=part_bytes
    )
    result_df = result_df.select("doc_id", "overlap.*").drop("spans")
    assert_same_rows(result_df, list(brute_force_overlap(corpus(), items)))
