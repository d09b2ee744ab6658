"""Telemetry jobs and reports that read the ``device_docs`` input from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.variants import plain_text_at
from quayside.operators.documents import parse_json_objects
from quayside.operators.relationalize import union_tables
from quayside.operators.shapes import profile_paths
from quayside.plans.devices import jobs, telemetry
from quayside.sinks.warehouse import Warehouse
from quayside.sources.inputs import ParquetInput
from quayside.sources.replay import stage_as_files
from quayside.sources.stage import TableStage

DEVICE_DOCS = ParquetInput(
    "device_docs",
    "file_name string, doc_no bigint, arrived_at timestamp_ntz, doc string",
    rename={"doc_no": "line_no", "doc": "line"},
)


def device_events_shred(spark: SparkSession, folder: str) -> DataFrame:
    """Load the JSON files, write the events table and return it with ``rv`` as text."""
    warehouse = Warehouse.scratch(spark)
    stage = stage_as_files(DEVICE_DOCS.read(spark, folder), warehouse.path("stage"))
    events_df = jobs.load_and_flatten(warehouse, stage).read()
    return events_df.withColumn("rv", plain_text_at(col("rv")))


def device_selected_files_load(
    spark: SparkSession,
    folder: str,
    prefix: str = "server/2.6/2024/03/",
    suffix: str = ".json",
) -> DataFrame:
    """Load only files matching ``prefix`` and ``suffix``, and summarize each raw document."""
    warehouse = Warehouse.scratch(spark)
    stage = TableStage(DEVICE_DOCS.read(spark, folder))
    jobs.load_raw(warehouse, stage.select(prefix, suffix))
    return telemetry.event_counts(jobs.raw_table(warehouse).read())


def device_relationalize_any_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as flat, linked tables and return the union of those tables."""
    tables = jobs.write_relational(
        Warehouse.scratch(spark), _read_docs(spark, folder), "device"
    )
    return union_tables({name: table.read() for name, table in tables.items()})


def device_docs_preview(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Any few staged documents, unparsed. The scan stops as soon as it has them."""
    lines_df = DEVICE_DOCS.read(spark, folder)
    return lines_df.selectExpr("file_name", "line_no AS doc_no", "line AS doc").limit(
        count
    )


def device_path_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON type and value of ``f`` in each document's second event."""
    return telemetry.extract_integer(
        _read_docs(spark, folder), "$.events[1].f", "second_f"
    )


def device_events_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per event, with its full JSON and its parent document's columns."""
    return telemetry.explode_events_as_json(_read_docs(spark, folder))


def device_raw_values_split(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each event's comma-separated raw samples into one row per sample."""
    return telemetry.explode_raw_values(_read_docs(spark, folder))


def device_json_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the documents' JSON paths and types for schema inference and drift detection."""
    return profile_paths(_read_docs(spark, folder))


def device_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily event, error and temperature metrics per device type and version."""
    return telemetry.daily_health(telemetry.flatten_events(_read_docs(spark, folder)))


def _read_docs(spark: SparkSession, folder: str) -> DataFrame:
    return parse_json_objects(DEVICE_DOCS.read(spark, folder))
