"""Tests for lookup and range joins against naive reference joins, under both join strategies."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from quayside.operators.joins import HOT_KEY_ROWS_SETTING, lookup_join, salted_join
from quayside.operators.ranges import (
    join_ranges,
    anti_join_ranges,
    find_overlapping_ranges,
)
from quayside.session import setting
from tests.comparison import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

SMALLEST, LARGEST = -(2**63), 2**63 - 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(join_strategy, how):
    keys = [1] * 40 + [2, 3, 3, 9, None, None, None]
    df = make_df([(key, n) for n, key in enumerate(keys)], "key bigint, n int")
    lookup_df = make_df(
        [(1, "a"), (1, "b"), (3, "c"), (4, "d"), (None, "e")], "key int, label string"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (
        join_strategy == "salted"
    )
    assert_same_rows(joined_df, collect_sorted_rows(df.join(lookup_df, "key", how)))


def test_salting_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 90_000, 1, 24).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(90_000).selectExpr("id AS key")
    with (
        setting(spark, HOT_KEY_ROWS_SETTING, "1000"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = salted_join(skewed_df, lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        row_counts = [
            count
            for _, count in joined_df.where("key = 0").groupBy("task").count().collect()
        ]
    assert sum(row_counts) == 30_000
    assert max(row_counts) < 10_000


def generate_random_ranges(rng: random.Random) -> list[tuple]:
    starts = [rng.randrange(-5_000, 5_000) for _ in range(150)]
    ranges = [
        (start, start + rng.choice([-1, 0, 15, 16, 255, 256, 3_000]))
        for start in starts
    ]
    return [*ranges, *ranges[:5], (None, 5), (5, None), (2**40, 2**50)]


def test_range_join_matches_points_to_containing_ranges(join_strategy):
    ranges = [
        *generate_random_ranges(random.Random(1)),
        (SMALLEST, LARGEST),
        (LARGEST, LARGEST),
    ]
    boundary_points = [
        bound + offset
        for bounds in ranges[:150]
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    points = [*boundary_points, *[0] * 20, None, SMALLEST, LARGEST, 2**45]
    joined_df = join_ranges(
        make_df([(point,) for point in points], "point bigint"),
        "point",
        make_df(ranges, "low bigint, high bigint"),
        "low",
        "high",
    )
    candidates = ((point, low, high) for point in points for low, high in ranges)
    assert_same_rows(
        joined_df,
        [row for row in candidates if None not in row and row[1] <= row[0] <= row[2]],
    )
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


def test_range_anti_join_keeps_all_points_without_valid_ranges():
    points_df = make_df([(1,), (None,)], "point bigint")
    ranges_df = make_df([(2, 0), (None, 5)], "low bigint, high bigint")
    assert_same_rows(
        anti_join_ranges(points_df, "point", ranges_df, "low", "high"), [(1,), (None,)]
    )


def test_each_overlapping_pair_is_found_once(join_strategy):
    ranges = generate_random_ranges(random.Random(2))
    valid_ranges = [
        bounds for bounds in ranges if None not in bounds and bounds[0] <= bounds[1]
    ]
    expected = [
        (*a, *b, min(a[1], b[1]) - b[0] + 1)
        for a in set(valid_ranges)
        for b in set(valid_ranges)
        if b[0] <= a[1] and (a < b or (a == b and valid_ranges.count(a) > 1))
    ]
    overlaps_df = find_overlapping_ranges(
        make_df(ranges, "low bigint, high bigint"), "low", "high"
    )
    assert_same_rows(overlaps_df, expected)
