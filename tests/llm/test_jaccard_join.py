import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.jaccard_join import (
    count_similar_documents,
    drop_near_duplicates,
    find_near_copies,
    find_similar_pairs,
)
from quayside.llm.segment_index import SegmentIndex
from quayside.llm.segments import (
    SegmentedSets,
    ShingleSets,
    JaccardThreshold,
    build_shingle_sets,
)
from quayside.llm.shards import SHARD_BYTES_SETTING
from quayside.session import setting, written
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    rank,
    split_into_words,
)


def make_shingles(text, width):
    words = split_into_words(text, lower=True)
    return frozenset(zip(*[words[start:] for start in range(min(width, len(words)))]))


def links(shingle_sets, threshold):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(a) + len(b) - overlap
        ):
            yield i, j, overlap, len(a) + len(b) - overlap


def brute_force_clusters(rows, threshold=0.75, width=5):
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    clusters = [{idx} for idx in range(len(rows))]
    for i, j, _, _ in links(shingle_sets, threshold):
        if clusters[i] is not clusters[j]:
            clusters[i] |= clusters[j]
            for member in clusters[j]:
                clusters[member] = clusters[i]
    for idx, cluster in enumerate(clusters):
        representative = min(
            cluster, key=lambda member: (rank(rows[member][0]), member)
        )
        yield rows[idx][0], len(shingle_sets[idx]), rows[representative][0], len(
            cluster
        ), representative == idx


def corpus():
    """Build rows with varied clusters near the threshold, a transitive chain, a hot cluster and a shared passage."""
    rng, texts = random.Random(3), []
    for seed in range(40):
        base = generate_text(seed, rng.choice([3, 6, 12, 30, 80, 200]))
        texts += [
            apply_random_edits(base, rng.randrange(1 + len(base) // 120), rng)
            for _ in range(4)
        ]
        texts += [
            f"{base} {generate_text(seed + 50, rng.randrange(1 + len(base) // 12))}"
        ]
    chain = generate_text(70, 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        apply_random_edits(generate_text(71, 150), rng.randrange(9), rng)
        for _ in range(120)
    ]
    texts += [f"{generate_text(72, 40)} {generate_text(80 + n, n)}" for n in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def small_shards(spark):
    """Lower the shard size so that the hot cluster must be split into a grid of blocks."""
    with setting(spark, SHARD_BYTES_SETTING, "60000"):
        yield


def test_clusters_match_brute_force(small_shards):
    rows = corpus() + make_edge_case_rows()
    result_df = find_near_copies(documents(rows))
    assert_same_rows(
        result_df.drop("set_id", "text_hash"), list(brute_force_clusters(rows))
    )


@pytest.mark.parametrize("threshold, width", [(0.75, 5), (0.5, 1), (0.9, 2)])
def test_similar_pairs_match_brute_force(small_shards, threshold, width):
    text_by_shingles = {make_shingles(text, width): text for _, text in corpus()}
    rows = list(enumerate(text_by_shingles.values()))
    result_df = find_similar_pairs(documents(rows), threshold, shingle_words=width)
    assert_same_rows(result_df, list(links(text_by_shingles, threshold)))


def test_similar_document_counts_match_brute_force():
    rows = corpus()
    rows += rows[:40] + make_edge_case_rows()
    shingle_sets = [make_shingles(text, 5) for _, text in rows]
    degrees = Counter(node for edge in links(shingle_sets, 0.75) for node in edge[:2])
    expected = [(doc_id, degrees[idx]) for idx, (doc_id, _) in enumerate(rows)]
    assert_same_rows(count_similar_documents(documents(rows)), expected)


def test_counts_links_in_large_clusters_without_materializing_all_pairs(
    small_shards, monkeypatch
):
    rng, row_counts = random.Random(5), []
    texts = [f"{generate_text(1, 100)} end{n}" for n in range(200)]
    texts += [
        apply_random_edits(generate_text(2, 100), 1 + n % 3, rng) for n in range(200)
    ]
    rows = list(enumerate(texts + texts[150:250]))

    def write_and_record_count(df, directory):
        materialized_df = written(df, directory)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("quayside.llm.corpus.written", write_and_record_count)
    result_df = find_near_copies(documents(rows), with_links=True).drop(
        "set_id", "text_hash"
    )
    shingle_sets = [make_shingles(text, 5) for _, text in rows]
    degrees = Counter(node for edge in links(shingle_sets, 0.75) for node in edge[:2])
    assert_same_rows(
        result_df,
        [(*row, degrees[idx]) for idx, row in enumerate(brute_force_clusters(rows))],
    )
    assert max(row_counts) < 10 * len(rows)


def test_sketch_hamming_distance_is_bounded_by_symmetric_difference():
    rng = random.Random(7)
    texts = [
        apply_random_edits(generate_text(1, 200), edits, rng) for edits in range(20)
    ] + [generate_text(2, 200)]
    sketch_words, _ = build_shingle_sets(pa.chunked_array([texts]), 5).sketches()
    sketches = sketch_words.view(np.uint64).reshape(len(texts), -1)
    distances = np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    assert all(
        distances
        <= [len(make_shingles(text, 5) ^ make_shingles(texts[0], 5)) for text in texts]
    )
    assert distances[-1] > JaccardThreshold(Fraction(3, 4)).most_differences(196, 196)


def test_screening_flags_candidates_without_rereading_texts():
    index = SegmentIndex(JaccardThreshold(Fraction(3, 4)), shingle_words=5, buckets=2)
    large_shard = [(n, "") for n in range(40_000)] + [
        (-1, generate_text(1, 80)),
        (None, generate_text(2, 80)),
    ]
    small_shard = [
        (-2, f"{generate_text(2, 80)} more"),
        (-3, generate_text(3, 80)),
        (-4, generate_text(3, 80)),
    ]
    packets = []
    for shard_id, rows in enumerate([large_shard, small_shard]):
        ids, texts = zip(*rows)
        table = pa.table({"doc_id": ids, "text": texts, "text_hash": range(len(rows))})
        packets.append(index.send_subsets(shard_id, table))

    def shuffle_and_apply(packets, step):
        destinations = packets["to"].to_numpy()
        return pa.concat_tables(
            step(n, packets.filter(destinations == n)) for n in np.unique(destinations)
        )

    responses = shuffle_and_apply(pa.concat_tables(packets), index.find_shared_subsets)
    screened = shuffle_and_apply(responses, index.screen)
    assert Counter(screened["doc_id"].to_pylist()) == Counter(
        row[0] for row in large_shard + small_shard
    )
    assert set(screened.filter(screened["may_link"])["doc_id"].to_pylist()) == {
        None,
        -2,
        -3,
        -4,
    }


def test_dedup_threshold_is_inclusive_and_keeps_one_original_row_per_cluster(
    join_strategy,
):
    words = generate_text(1, 105).split()
    other_words = generate_text(2, 105).split()
    rows = [
        (1, words[:104]),
        (2, words[:79]),
        (3, other_words),
        (4, other_words[:79]),
        (5, ["a"]),
        (5, ["a"]),
    ]
    input_df = documents(
        [(doc_id, " ".join(tokens)) for doc_id, tokens in rows] + [(6, None), (7, "")]
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, 5, 6, 7]
    )


def test_levels_are_allocated_to_lowest_cost_segments():
    hashes = np.sort(np.random.default_rng(0).integers(0, 2**64, 12, np.uint64))
    shingle_sets = ShingleSets(hashes, np.array([12]))
    segmented_sets = SegmentedSets(
        shingle_sets, JaccardThreshold(Fraction(3, 4)), below=False
    )
    assert segmented_sets.levels_needed.tolist() == [4]
    first_level_costs, second_level_costs = np.full((2, len(segmented_sets.owner)), 100)
    first_level_costs[:3], second_level_costs[:4] = [0, 1, 2], [0, 50, 50, 0]
    levels = segmented_sets.allocate(first_level_costs, second_level_costs)
    assert levels[:3].tolist() == [2, 1, 1] and not levels[3:].any()


def test_empty_input_returns_no_rows():
    assert find_near_copies(documents([])).count() == 0
