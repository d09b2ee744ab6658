"""Two-step pipeline: load new card files into the landing table, then refine incrementally."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import timestamp_ntz_literal
from quayside.plans.cards.transactions import TRANSACTIONS_SCHEMA, typed_transactions
from quayside.sinks.landing import LandingTable
from quayside.sinks.loaders import RAW_ELEMENTS_SCHEMA, load_arrays
from quayside.sinks.table import RowCounts, Table
from quayside.sinks.warehouse import Warehouse
from quayside.sources.stage import Stage
from quayside.streaming.batches import run_file_batches
from quayside.streaming.changes import ChangeStream

FILE_PATTERN = "CARD_"


def landing_table(warehouse: Warehouse) -> LandingTable:
    return warehouse.landing("raw/card_elements", RAW_ELEMENTS_SCHEMA)


def refined_table(warehouse: Warehouse) -> Table:
    return warehouse.table("refined/card_transactions", TRANSACTIONS_SCHEMA)


def change_stream(warehouse: Warehouse) -> ChangeStream:
    """Return the change stream of typed rows not yet written to the refined table."""
    return ChangeStream(
        landing_table(warehouse), refined_table(warehouse), typed_transactions
    )


def publish_view(warehouse: Warehouse, name: str = "landed_card_transactions") -> None:
    """Create or replace the typed view ``name`` over the landing table."""
    landing_table(warehouse).publish(name, typed_transactions)


def load_landing(
    warehouse: Warehouse, stage: Stage, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Load new files whose name contains ``pattern`` and return each file's load status."""
    return load_arrays(landing_table(warehouse), stage.select(pattern=pattern))


def refine(warehouse: Warehouse) -> bool:
    """Append pending rows to the refined table and return whether there were any."""
    return change_stream(warehouse).consume(refined_table(warehouse).append)


def stream_and_refine(
    warehouse: Warehouse,
    stage: Stage,
    pattern: str = FILE_PATTERN,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load and refine files as they arrive, keeping the typed view up to date."""
    filtered_stage = stage.select(pattern=pattern)
    publish_view(warehouse)

    def process_batch(files_df: DataFrame, _tag: str) -> None:
        load_arrays(landing_table(warehouse), filtered_stage, files_df)
        refine(warehouse)

    return run_file_batches(
        filtered_stage, process_batch, warehouse.checkpoint("cards"), trigger_interval
    )


def purge_landing(
    warehouse: Warehouse, now: datetime, retention_days: int = 14
) -> RowCounts:
    """Refine pending rows, then delete landing table rows older than ``retention_days``."""
    refine(warehouse)
    cutoff = timestamp_ntz_literal(now - timedelta(days=retention_days))
    return landing_table(warehouse).delete(col("arrived_at") < cutoff)
