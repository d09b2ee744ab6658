"""Archive a raw copy of every incoming file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, octet_length, sha2, translate
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.text import base_name
from quayside.functions.times import format_timestamp_seconds
from quayside.operators.joins import lookup_join
from quayside.sinks.table import Table
from quayside.sinks.warehouse import Warehouse
from quayside.sources.stage import Stage
from quayside.streaming.batches import run_file_batches

LANDED_FILES_SCHEMA = """
    source_key string, landed_key string, size_bytes bigint, sha256 string, content binary
"""


def get_landing_table(warehouse: Warehouse) -> Table:
    """Return the landing table, which stores one row per file to avoid the small files problem."""
    return warehouse.table("landed_files", LANDED_FILES_SCHEMA)


def read_manifest(warehouse: Warehouse) -> DataFrame:
    """Return the keys, size and checksum of every landed file without reading its content."""
    return get_landing_table(warehouse).read().drop("content")


def land_files(
    warehouse: Warehouse, stage: Stage, interval: str | None = None
) -> StreamingQuery:
    """Copy each incoming file once, under the key ``source/<yyyy-MM-dd-HH-mm-ss>/<base name>``.

    Files with colliding keys are all retained and can be distinguished by ``source_key``.
    """
    landing_table = get_landing_table(warehouse)
    timestamp = translate(format_timestamp_seconds(col("arrived_at")), " :", "--")
    metadata_cols = {
        "source_key": col("file_name"),
        "landed_key": concat_ws(
            "/", lit("source"), timestamp, base_name(col("file_name"))
        ),
        "size_bytes": octet_length("content"),
        "sha256": sha2("content", 256),
    }

    def append_new_files(entries: DataFrame, tag: str) -> None:
        if landing_table.exists():
            landed_df = landing_table.read().select(
                col("source_key").alias("file_name")
            )
            entries = lookup_join(entries, landed_df, ["file_name"], "left_anti")
        landing_table.append(stage.contents(entries).withColumns(metadata_cols), tag)

    return run_file_batches(
        stage, append_new_files, warehouse.checkpoint("landed_files"), interval
    )
