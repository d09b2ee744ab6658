"""Tests for running independent jobs concurrently."""

from threading import Barrier

import pytest

from quayside.session import run_concurrently


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(3, timeout=60)
    results = {}

    def count_rows(size: int) -> None:
        start_barrier.wait()
        results[size] = spark.range(size).count(), sc.getLocalProperty("team")

    sc.setLocalProperty("team", "billing")
    try:
        run_concurrently(spark, count_rows, range(6), at_once=3)
    finally:
        sc.setLocalProperty("team", None)
    assert results == {size: (size, "billing") for size in range(6)}


@pytest.mark.parametrize(("at_once", "left"), [(1, [2, 3]), (8, [])])
def test_error_propagates_and_pending_items_are_not_consumed(spark, at_once, left):
    divisors = iter([1, 0, 2, 3])
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, divisors, at_once)
    assert list(divisors) == left
