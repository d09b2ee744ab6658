"""Toll jobs and reports over a folder's ``text_lines`` and ``toll_messages`` inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.plans.text_files import read_text_files
from quayside.plans.tolls import files, jobs
from quayside.sinks.warehouse import Warehouse
from quayside.sources.inputs import ParquetInput
from quayside.sources.replay import stage_as_files
from quayside.streaming.topics import MESSAGE_KEY, MESSAGES_SCHEMA

TOLL_MESSAGES = ParquetInput("toll_messages", MESSAGES_SCHEMA)


def toll_consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """Join each folder's three text files by line number and return the exported rows."""
    warehouse = Warehouse.scratch(spark)
    stage = stage_as_files(_read_toll_lines(spark, folder), warehouse.path("stage"))
    return jobs.consolidate_folders(warehouse, stage)


def toll_alignment_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report misaligned lines in each folder's files before they are joined by position."""
    return files.check_alignment(_read_toll_lines(spark, folder))


def toll_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Consume all messages and return the typed toll table."""
    return jobs.toll_table(_load_warehouse(spark, folder)).read()


def toll_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the consumer's deduplicated rejected messages with their validation errors."""
    return jobs.rejects_table(_load_warehouse(spark, folder)).read()


def toll_plaza_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume all messages and return vehicle counts by plaza, vehicle type and hour."""
    warehouse = _load_warehouse(spark, folder)
    jobs.stream_hourly_counts(warehouse)
    return jobs.hourly_table(warehouse).read()


def toll_messages_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the toll table's rows to the outbox and return the messages as text."""
    warehouse = _load_warehouse(spark, folder)
    jobs.publish_messages(warehouse)
    published = jobs.outbox_table(warehouse).read()
    return published.select(
        *MESSAGE_KEY, col("payload").cast("string").alias("message")
    )


def _read_toll_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_files(spark, folder, *files.FILE_NAMES.values())


def _load_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    jobs.consume_messages(warehouse, TOLL_MESSAGES.stream(spark, folder))
    return warehouse
