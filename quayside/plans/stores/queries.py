"""Store jobs and point-in-time queries over a folder's ``store_changes`` input."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.operators.history import valid_at
from quayside.plans.stores import jobs
from quayside.plans.stores.jobs import CHANGES_SCHEMA, KEY, STORE_LOG
from quayside.sinks.table import Table
from quayside.sinks.warehouse import Warehouse
from quayside.sources.inputs import ParquetInput

STORE_CHANGES = ParquetInput("store_changes", CHANGES_SCHEMA)

REPORTING_DATE = datetime(2024, 3, 15)
ACCIDENT_TIME = datetime(2024, 3, 25, 12)


def store_as_of(
    spark: SparkSession,
    folder: str,
    moment: datetime = REPORTING_DATE,
    offset_seconds: float = 0,
) -> DataFrame:
    """Return the store snapshot as of ``moment`` plus ``offset_seconds``."""
    return STORE_LOG.as_of(STORE_CHANGES.read(spark, folder), moment, offset_seconds)


def store_before_change(
    spark: SparkSession, folder: str, moment: datetime = ACCIDENT_TIME
) -> DataFrame:
    """Return the store snapshot immediately before the changes made at ``moment``."""
    return STORE_LOG.before(STORE_CHANGES.read(spark, folder), moment)


def store_clone_at_offset(
    spark: SparkSession,
    folder: str,
    now: datetime = datetime(2024, 3, 25, 12, 0, 30),
    offset_seconds: float = -60,
) -> DataFrame:
    """Back up a past snapshot, apply all changes to the store table, then read the backup."""
    warehouse = Warehouse.scratch(spark)
    changes = STORE_CHANGES.read(spark, folder)
    backup = jobs.back_up(warehouse, changes, now, offset_seconds)
    jobs.rebuild_stores(warehouse, changes)
    return backup.read()


def store_update_column(spark: SparkSession, folder: str) -> DataFrame:
    """Set every store's manager to null and return the updated rows with their previous manager."""
    warehouse = Warehouse.scratch(spark)
    table = jobs.rebuild_stores(warehouse, STORE_CHANGES.read(spark, folder))
    return _with_previous_manager(
        table, jobs.update_stores(warehouse, {"s_manager": lit(None)})
    )


def store_restore_managers(
    spark: SparkSession, folder: str, accident: datetime = ACCIDENT_TIME
) -> DataFrame:
    """Restore the managers cleared by an accidental update and return the store table."""
    warehouse = Warehouse.scratch(spark)
    changes = STORE_CHANGES.read(spark, folder)
    table = jobs.rebuild_stores(warehouse, changes)
    previous_version = jobs.restore_column(
        warehouse, STORE_LOG.before(changes, accident), "s_manager"
    )
    is_restored = col("manager_before").isNull() & col("s_manager").isNotNull()
    comparison = _with_previous_manager(table, previous_version)
    return comparison.withColumn("restored", is_restored).drop("manager_before")


def store_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history table: each store version with its validity interval."""
    return jobs.write_versions(
        Warehouse.scratch(spark), STORE_CHANGES.read(spark, folder)
    ).read()


def store_history_read(
    spark: SparkSession, folder: str, moment: datetime = REPORTING_DATE
) -> DataFrame:
    """Filter the materialized history table to the rows valid at ``moment``, without a shuffle."""
    return valid_at(store_versions(spark, folder), moment)


def store_state_diff(
    spark: SparkSession, folder: str, since: datetime = REPORTING_DATE
) -> DataFrame:
    """Return the stores added, removed or changed since the given timestamp."""
    return STORE_LOG.differences_since(STORE_CHANGES.read(spark, folder), since).select(
        KEY,
        "change",
        "changed_columns",
        col("old.s_manager").alias("old_manager"),
        col("new.s_manager").alias("new_manager"),
    )


def store_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the full change stream and return the current stores."""
    warehouse = Warehouse.scratch(spark)
    jobs.apply_changes(warehouse, STORE_CHANGES.stream(spark, folder))
    return jobs.read_streamed_stores(warehouse)


def _with_previous_manager(table: Table, version: int) -> DataFrame:
    previous = table.read(as_of=version).select(
        KEY, col("s_manager").alias("manager_before")
    )
    return table.read().join(previous, KEY)
