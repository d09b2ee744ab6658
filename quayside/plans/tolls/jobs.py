"""Jobs that consolidate toll files and consume, aggregate and publish toll messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.tolls import files, messages
from quayside.plans.tolls.messages import (
    HOURLY_COUNTS_SCHEMA,
    HOURLY_KEY,
    PASSAGES_SCHEMA,
)
from quayside.session import cached
from quayside.sinks.exports import export_csv, read_exported_csv
from quayside.sinks.table import KeyedTable, Table
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.writes import merge_messages
from quayside.sources.database import Database
from quayside.sources.stage import Stage
from quayside.streaming.batches import run_batches
from quayside.streaming.changes import ChangeStream
from quayside.streaming.topics import MESSAGE_KEY, MESSAGES_SCHEMA, KafkaTopic

TABLE_NAME = "toll_passages"


def toll_table(warehouse: Warehouse) -> Table:
    return warehouse.table(f"refined/{TABLE_NAME}", PASSAGES_SCHEMA)


def rejects_table(warehouse: Warehouse) -> Table:
    return warehouse.table("rejects/toll_messages", f"{MESSAGES_SCHEMA}, error string")


def hourly_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed("reports/toll_hourly", HOURLY_COUNTS_SCHEMA, HOURLY_KEY)


def outbox_table(warehouse: Warehouse) -> Table:
    return warehouse.table("exports/toll_messages", MESSAGES_SCHEMA)


def consolidate_folders(warehouse: Warehouse, stage: Stage) -> DataFrame:
    """Overwrite the CSV export with the consolidated rows of all toll folders and read it back."""
    consolidated = files.consolidate(stage.named(*files.FILE_NAMES.values()).lines())
    export_path = export_csv(warehouse.output("exports/toll_data"), consolidated)
    return read_exported_csv(warehouse.spark, export_path, consolidated.schema)


def consume_messages(
    warehouse: Warehouse,
    message_stream: DataFrame,
    database: Database | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each valid message in ``message_stream`` exactly once and quarantine invalid ones.

    Messages are deduplicated by looking up their offsets in the target. This avoids both dropping
    late messages, as a watermark would, and the unbounded state of streaming deduplication.
    """
    target = (
        database.table(TABLE_NAME, PASSAGES_SCHEMA)
        if database
        else toll_table(warehouse)
    )
    is_valid = col("error").isNull()

    def load_batch(batch: DataFrame, _tag: str) -> None:
        with cached(messages.decode(batch)) as decoded:
            for table, predicate in (
                (target, is_valid),
                (rejects_table(warehouse), ~is_valid),
            ):
                merge_messages(table, decoded.where(predicate), *MESSAGE_KEY)

    return run_batches(
        message_stream, load_batch, warehouse.checkpoint(TABLE_NAME), every
    )


def stream_hourly_counts(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream new rows from the toll table and incrementally update the affected hourly counts."""
    table = hourly_table(warehouse)

    def upsert_counts(passages: DataFrame, tag: str) -> None:
        with cached(messages.count_hourly(passages)) as batch_counts:
            combined = batch_counts.unionByName(table.read(only=batch_counts))
            table.upsert(
                combined.groupBy(*HOURLY_KEY).agg(F.sum("vehicles").alias("vehicles")),
                tag,
            )

    stream = ChangeStream(toll_table(warehouse), table.log)
    return stream.follow(upsert_counts, warehouse.checkpoint("toll_hourly"), every)


def publish_messages(
    warehouse: Warehouse, topic: KafkaTopic | None = None, every: str | None = None
) -> StreamingQuery:
    """Stream new toll table rows to ``topic``, or to the outbox table if no topic is given."""
    outbox = outbox_table(warehouse)
    publish_batch = (
        outbox.append if topic is None else lambda batch, _tag: topic.publish(batch)
    )
    stream = ChangeStream(toll_table(warehouse), outbox, messages.encode)
    return stream.follow(publish_batch, warehouse.checkpoint("toll_publish"), every)
