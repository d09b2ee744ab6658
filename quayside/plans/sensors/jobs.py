"""Jobs that incrementally update per-sensor statistics from streaming readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.text import parent_folder
from quayside.plans.sensors.readings import (
    LOG_FILE,
    WINDOW_SIZE,
    latest_readings,
    parse_readings,
    summarize_windows,
)
from quayside.session import cached, checkpoint_dataframe
from quayside.sinks.table import KeyedTable
from quayside.sinks.warehouse import Warehouse
from quayside.sources.stage import FolderStage, Stage
from quayside.streaming.batches import run_batches

WINDOWS_SCHEMA = """
    sensor string, last_line_no bigint, readings int, min_reading double, max_reading double,
    avg_reading double, kept array<struct<line_no:bigint,reading:double>>
"""


def window_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed("reports/sensor_windows", WINDOWS_SCHEMA, ["sensor"])


def read_current_stats(warehouse: Warehouse) -> DataFrame:
    return window_table(warehouse).read().where(col("readings") > 0).drop("kept")


def update_windows(
    warehouse: Warehouse,
    lines: DataFrame,
    window_size: int = WINDOW_SIZE,
    tag: str = "",
) -> None:
    """Upsert statistics for each sensor with new or replayed readings in ``lines``.

    A sensor's retained readings are stored in the same row as its statistics, so both update
    atomically. Each task emits at most ``window_size`` readings per sensor, regardless of skew.
    """
    table = window_table(warehouse)
    with cached(latest_readings(parse_readings(lines), window_size)) as incoming:
        existing = table.read(only=incoming).select("sensor", inline("kept"))
        candidates = incoming.unionByName(existing).repartition("sensor").distinct()
        table.upsert(summarize_windows(latest_readings(candidates, window_size)), tag)


def reprocess_changed_logs(
    warehouse: Warehouse, stage: FolderStage, window_size: int = WINDOW_SIZE
) -> None:
    """Recompute statistics for sensors whose logs were appended to or overwritten."""
    logs = stage.named(LOG_FILE)
    listing = logs.listing()
    processed_files = warehouse.keyed(
        "positions/sensor_logs", listing.schema, ["file_name"]
    )
    changed_files = checkpoint_dataframe(listing.subtract(processed_files.read()))
    if changed_files.isEmpty():
        return
    windows = summarize_windows(
        latest_readings(parse_readings(logs.lines(changed_files)), window_size)
    )
    sensors = changed_files.select(
        parent_folder(col("file_name")).alias("sensor")
    ).distinct()
    window_table(warehouse).upsert(sensors.join(windows, "sensor", "left"))
    processed_files.upsert(changed_files)


def track_sensors(
    warehouse: Warehouse,
    stage: Stage,
    window_size: int = WINDOW_SIZE,
    every: str | None = None,
) -> StreamingQuery | None:
    """Update sensor statistics after each micro-batch of log lines, or when log files change.

    A file stream reads each file only once, so folder stages are polled on every trigger instead.
    """
    logs = stage.named(LOG_FILE)

    def process_batch(entries: DataFrame, tag: str) -> None:
        update_windows(warehouse, logs.lines(entries), window_size, tag)

    def poll_logs(*_args) -> None:
        reprocess_changed_logs(warehouse, stage, window_size)

    if not isinstance(stage, FolderStage):
        return run_batches(
            logs.arrivals(),
            process_batch,
            warehouse.checkpoint("sensor_windows"),
            every,
        )
    if every is None:
        return poll_logs()
    trigger_stream = warehouse.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1
    )
    return run_batches(
        trigger_stream, poll_logs, warehouse.checkpoint("sensor_logs"), every
    )
