"""Sensor jobs and reports over a folder's ``text_lines`` input."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.sensors import jobs
from quayside.plans.sensors.readings import LOG_FILE, parse_readings, rolling_stats
from quayside.plans.text_files import read_text_files, stream_text_files
from quayside.sinks.warehouse import Warehouse
from quayside.sources.stage import TableStage


def sensor_stream_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all readings and return statistics over each sensor's latest 60 readings."""
    warehouse = Warehouse.scratch(spark)
    jobs.track_sensors(
        warehouse, TableStage(stream_text_files(spark, folder, LOG_FILE))
    )
    return jobs.read_current_stats(warehouse)


def sensor_trailing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading with its sensor's statistics over a trailing 60-row window."""
    return rolling_stats(parse_readings(read_text_files(spark, folder, LOG_FILE)))
