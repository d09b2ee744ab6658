import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

from quayside.llm.packing import best_fit, pack_best_fit
from tests.comparison import make_df, collect_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES


def make_sized_df(rows):
    extra_columns = [
        lit(0).alias(name)
        for name in (*CONFLICTING_COLUMN_NAMES, "piece", "length", "copies")
    ]
    df = make_df(rows, "doc_id bigint, n_tokens bigint, source string, group int")
    return df.select("*", *extra_columns)


def corpus():
    """Build skewed rows where about a third share one source and a tenth share one cluster."""
    rng = random.Random(5)
    sources = ["hot"] * 10 + [f"s{n}" for n in range(19)] + [None]
    rows = [
        (
            n,
            rng.randrange(1, 130),
            rng.choice(sources),
            0 if n % 10 == 0 else rng.randrange(900),
        )
        for n in range(1500)
    ]
    edge_cases = [
        (None, 7, None, None),
        (2001, 100_000, "s1", 1),
        *[(2002, 30, "s2", 5000)] * 3,
    ]
    return (
        rows
        + edge_cases
        + [(2003, None, "s1", 1), (2004, 0, None, None), (2005, -3, None, None)]
    )


def bin_count_lower_bound(sizes, capacity):
    """Return the Martello-Toth lower bound on the bin count, which holds even without conflicts."""

    def compute_bound(min_size):
        dedicated_bins = sum(size > capacity - min_size for size in sizes)
        remaining_size = sum(
            size for size in sizes if min_size <= size <= capacity - min_size
        )
        return dedicated_bins + math.ceil(remaining_size / capacity)

    return max(
        sum(2 * size > capacity for size in sizes),
        *map(compute_bound, range(capacity // 2 + 1)),
    )


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_selects_fullest_bin_without_conflicts(seed):
    rng = random.Random(seed)
    masks = [0, 1, 1, 1, 2, 4, 8, 16]
    pieces = [
        (rng.randrange(1, 21), rng.choice(masks), rng.choice(masks)) for _ in range(300)
    ]
    bins = {}
    for (size, source, cluster), (bin_id, offset) in zip(
        pieces, best_fit(pieces, 20), strict=True
    ):
        candidates = {
            candidate_id: used
            for candidate_id, (used, sources, clusters) in bins.items()
            if used + size <= 20 and not sources & source and not clusters & cluster
        }
        assert (
            candidates[bin_id] == max(candidates.values())
            if candidates
            else bin_id not in bins
        )
        used, sources, clusters = bins.get(bin_id, (0, 0, 0))
        assert offset == used
        bins[bin_id] = used + size, sources | source, clusters | cluster


def test_packs_every_token_once_with_high_utilization_and_no_conflicts():
    packed_rows = pack_best_fit(
        make_sized_df(corpus()), 100, cluster="group", pool_pieces=700
    ).collect()
    token_counts, bins = Counter(), defaultdict(list)
    for row in packed_rows:
        token_counts[row.doc_id] += row.n_tokens
        bins[row.bin_id].append(row)
        assert row.token_start == 100 * row.piece
    for doc_id, length, _, _ in corpus():
        token_counts[doc_id] -= max(length or 0, 0)
    assert not any(token_counts.values())
    assert sorted(row.doc_id for row in bins.pop(None)) == [2003, 2004, 2005]

    for pieces in bins.values():
        pieces.sort(key=lambda row: row.bin_offset)
        *offsets, used = accumulate((row.n_tokens for row in pieces), initial=0)
        assert [row.bin_offset for row in pieces] == offsets and used <= 100
        for field in ("source", "cluster"):
            labels = [row[field] for row in pieces if row[field] is not None]
            assert len(labels) == len(set(labels))
    assert sum(row.n_tokens for row in packed_rows) > 0.97 * 100 * len(bins)
    sizes_by_pool = defaultdict(list)
    for bin_id, pieces in bins.items():
        sizes_by_pool[bin_id >> 32] += [row.n_tokens for row in pieces]
    assert len(bins) <= 1.01 * sum(
        bin_count_lower_bound(sizes, 100) for sizes in sizes_by_pool.values()
    )


def test_packing_is_independent_of_row_order_and_partitioning():
    input_dfs = make_sized_df(corpus()), make_sized_df(corpus()[::-1]).repartition(5)
    expected, actual = (
        collect_sorted_rows(pack_best_fit(df, 100, cluster="group")) for df in input_dfs
    )
    assert expected == actual


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_empty_or_null_input_assigns_no_bins(rows):
    assert [row.bin_id for row in pack_best_fit(make_sized_df(rows)).collect()] == [
        None
    ] * len(rows)
