"""Check that bucketed window operators match a single window partition per key."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from quayside.operators.numbering import add_row_number
from quayside.operators.windows import (
    top_n_per_key,
    repeat_rows,
    with_lead,
    with_rolling_aggregates,
)
from tests.comparison import assert_same_rows, make_df, get_physical_plan


def test_lead_finds_next_row_across_buckets_and_gaps(join_strategy):
    rng = random.Random(4)
    start = datetime(1969, 12, 31, 23)
    expected = []
    for key, num_rows in (("busy", 300), ("", 20), (None, 5), ("once", 1)):
        minutes = sorted(rng.choices(range(0, 600, 5), k=num_rows))
        events = [
            (start + timedelta(minutes=minute), n) for n, minute in enumerate(minutes)
        ]
        expected += [
            (key, *event, *next_event)
            for event, next_event in zip(events, [*events[1:], (None, None)])
        ]
    df = make_df([row[:3] for row in expected], "key string, time timestamp_ntz, n int")
    lead_df = with_lead(
        df, ["key"], "time", {"next_time": "time", "next_n": "n"}, tiebreak=["n"]
    )
    assert_same_rows(lead_df, expected)


def test_lead_shuffles_non_skewed_keys_once(spark):
    df = spark.range(1_000).selectExpr(
        "id % 50 AS key", "timestamp_seconds(id * 3600) AS time"
    )
    df = df.withColumn("time", col("time").cast("timestamp_ntz")).distinct()
    lead_df = with_lead(df, ["key"], "time", {"next_time": "time"})
    assert sum(row.next_time is None for row in lead_df.collect()) == 50
    # AQE prunes the bucket-boundary branch from the final plan only if that branch is empty.
    assert "Union" not in get_physical_plan(lead_df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("size", [1, 2, 60])
def test_rolling_window_spans_any_number_of_buckets(size):
    rng = random.Random(size)
    sequences = {
        "dense": [*range(2**14 - 200, 2**14 + 200), *range(2**28 - 70, 2**28 + 70)],
        "sparse": sorted(rng.sample(range(-(2**33), 2**33), 200)),
        "lumpy": sorted(rng.sample(range(2**17), 300)),
        "short": list(range(59)),
    }
    expected = []
    for key, seq_nums in sequences.items():
        values = [rng.randrange(1_000) for _ in seq_nums]
        for index, (seq_num, value) in enumerate(zip(seq_nums, values)):
            window = values[max(0, index + 1 - size) : index + 1]
            expected.append((key, seq_num, value, sum(window), min(window)))
    df = make_df([row[:3] for row in expected], "key string, number bigint, value int")
    aggregates = {"total": F.sum("value"), "lowest": F.min("value")}
    assert_same_rows(
        with_rolling_aggregates(df, ["key"], "number", size, aggregates), expected
    )


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(1_000).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 2
    )
    assert "Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, [(0, 998), (0, 996), (1, 999), (1, 997)])


def test_repeat_rows_distributes_large_counts_across_partitions():
    counts = [("none", 0), ("one", 1), ("chunk", 10_000), ("many", 95_001)]
    repeated_df = repeat_rows(make_df(counts, "name string, times bigint"), "times")
    grouped = repeated_df.withColumn("task", spark_partition_id()).groupBy("name")
    totals_df = grouped.agg(count("*"), count_distinct("task") > 1)
    assert_same_rows(
        totals_df, [("one", 1, False), ("chunk", 10_000, False), ("many", 95_001, True)]
    )


def test_row_numbers_are_consecutive_with_duplicates_and_empty_partitions(
    spark, join_strategy
):
    df = (
        spark.range(0, 100, 1, 10)
        .where("id NOT BETWEEN 25 AND 64")
        .selectExpr("id % 2 AS x")
    )
    assert_same_rows(add_row_number(df, "n").select("n"), [(n,) for n in range(1, 61)])
