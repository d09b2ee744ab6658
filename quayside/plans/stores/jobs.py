"""Jobs that update, back up and restore the store table."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.history import ChangeLog
from quayside.sinks.table import KeyedTable, Table
from quayside.sinks.warehouse import Warehouse
from quayside.streaming.batches import run_batches

KEY = "s_store_sk"
ATTRIBUTES = {
    "s_store_name": "string",
    "s_manager": "string",
    "s_number_employees": "int",
    "s_floor_space": "int",
    "s_city": "string",
}
STORES_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in {KEY: "bigint", **ATTRIBUTES}.items()
)
CHANGES_SCHEMA = (
    f"change_id bigint, changed_at timestamp_ntz, op string, {STORES_SCHEMA}"
)
STORE_LOG = ChangeLog(KEY, tuple(ATTRIBUTES))


def store_table(warehouse: Warehouse) -> Table:
    return warehouse.table("refined/stores", STORES_SCHEMA)


def last_changes_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the latest change for each store.

    Deletes are retained as tombstones so that older, late-arriving changes can't undo them.
    """
    return warehouse.keyed(
        "raw/store_last_changes", CHANGES_SCHEMA, [KEY], STORE_LOG.order
    )


def rebuild_stores(warehouse: Warehouse, changes: DataFrame) -> Table:
    """Overwrite the store table with the result of applying all ``changes``."""
    table = store_table(warehouse)
    table.replace(STORE_LOG.current(changes))
    return table


def write_versions(warehouse: Warehouse, changes: DataFrame) -> Table:
    """Overwrite the SCD Type 2 history table, where a point-in-time read is a simple filter."""
    return warehouse.save("refined/store_versions", STORE_LOG.versions(changes))


def back_up(
    warehouse: Warehouse, changes: DataFrame, now: datetime, offset_seconds: float = 0
) -> Table:
    """Write the snapshot as of ``now`` plus ``offset_seconds`` to a separate backup table."""
    return warehouse.save(
        "backup/stores", STORE_LOG.as_of(changes, now, offset_seconds)
    )


def update_stores(
    warehouse: Warehouse, assignments: Mapping[str, Column], where: Column | None = None
) -> int:
    """Update columns of the store table and return the table version before the update."""
    table = store_table(warehouse)
    previous_version = table.latest()
    table.update(assignments, where)
    return previous_version


def restore_column(warehouse: Warehouse, backup: DataFrame, col_name: str) -> int:
    """Fill nulls in ``col_name`` from ``backup`` and return the table version before the restore.

    Non-null values written since the backup are preserved, so the restore is idempotent.
    """
    table = store_table(warehouse)
    previous_version = table.latest()
    backup_values = backup.select(KEY, col(col_name).alias("saved"))
    restored_col = coalesce(col_name, "saved")
    table.rewrite(
        lambda df: df.join(backup_values, KEY, "left").withColumn(
            col_name, restored_col
        )
    )
    return previous_version


def apply_changes(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a change stream in micro-batches, tolerating duplicate and out-of-order changes."""
    table = last_changes_table(warehouse)

    def upsert_batch(batch: DataFrame, tag: str) -> None:
        table.upsert(STORE_LOG.last_changes(batch), tag)

    return run_batches(
        changes, upsert_batch, warehouse.checkpoint("store_changes"), every
    )


def read_streamed_stores(warehouse: Warehouse) -> DataFrame:
    """Return the current, non-deleted stores from the changes merged by :func:`apply_changes`."""
    return STORE_LOG.live_rows(last_changes_table(warehouse).read())
