"""Tests for recovering the store table from an accidental update."""

import shutil

import pytest
from pyspark.sql.functions import col, lit

from quayside.plans.stores import jobs, sql
from quayside.plans.stores.queries import ACCIDENT_TIME, STORE_CHANGES
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def changes(spark, odd_folder):
    return STORE_CHANGES.read(spark, odd_folder)


def test_restore_is_atomic_and_idempotent(warehouse, changes, odd_folder, crash):
    table = jobs.rebuild_stores(warehouse, changes)
    backup_df = jobs.STORE_LOG.before(changes, ACCIDENT_TIME)
    with crash():
        jobs.restore_column(warehouse, backup_df, "s_manager")
    assert_same_rows(
        table.read(), collect_sorted_rows(run_sql(odd_folder, sql.CURRENT_STORES))
    )

    expected = collect_sorted_rows(run_sql(odd_folder, sql.RESTORED_STORES))
    assert any(row[-1] for row in expected)
    for _ in range(2):
        jobs.restore_column(warehouse, backup_df, "s_manager")
        assert_same_rows(table.read(), [row[:-1] for row in expected])


def test_backup_is_unaffected_by_source_table_update_and_deletion(
    warehouse, changes, odd_folder
):
    table = jobs.rebuild_stores(warehouse, changes)
    backup_table = jobs.back_up(warehouse, changes, ACCIDENT_TIME, offset_seconds=-30)
    jobs.update_stores(
        warehouse, {"s_floor_space": lit(0)}, where=col("s_store_sk") < 10
    )
    shutil.rmtree(table.path)
    assert_same_rows(
        backup_table.read(),
        collect_sorted_rows(run_sql(odd_folder, sql.STORES_A_MINUTE_AGO)),
    )
