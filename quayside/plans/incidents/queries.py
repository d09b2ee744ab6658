"""Incident jobs and reports that read the ``incident_lines`` input in a folder."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from quayside.frames import create_literal_df
from quayside.functions.times import timestamp_ntz_literal
from quayside.operators.joins import lookup_join
from quayside.plans.incidents import jobs, reports
from quayside.sinks.landing import LOADED, LoadAborted, OnError
from quayside.sinks.warehouse import Warehouse
from quayside.sources.inputs import ParquetInput
from quayside.sources.replay import stage_as_files
from quayside.sources.stage import LINES_SCHEMA, FolderStage, TableStage

INCIDENT_LINES = ParquetInput("incident_lines", LINES_SCHEMA)

_CALL_REPORT_SCHEMA = """
    call_no int, status string, files_loaded bigint, rows_loaded bigint, table_rows bigint
"""


def incident_strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load gzip CSV files, skipping any with an invalid line, and return the incident table."""
    warehouse = Warehouse.scratch(spark)
    stage = stage_as_files(
        INCIDENT_LINES.read(spark, folder), warehouse.path("stage"), "gzip"
    )
    jobs.load_incidents(warehouse, stage)
    return jobs.incident_table(warehouse).read()


def incident_truncate_reload(
    spark: SparkSession,
    folder: str,
    append_before: datetime = datetime(2024, 3, 20),
    reload_since: datetime = datetime(2024, 3, 13),
) -> DataFrame:
    """Run and report on three loads: append, truncate and reload, and abort on error."""
    warehouse = Warehouse.scratch(spark)
    stage = TableStage(INCIDENT_LINES.read(spark, folder))

    def filter_files(arrival_condition: Column) -> TableStage:
        file_names = stage.listing().where(arrival_condition).select("file_name")
        return TableStage(
            lookup_join(stage.lines(), file_names, ["file_name"], "left_semi")
        )

    load_calls = [
        {
            "stage": filter_files(
                col("arrived_at") < timestamp_ntz_literal(append_before)
            )
        },
        {
            "stage": filter_files(
                col("arrived_at") >= timestamp_ntz_literal(reload_since)
            ),
            "truncate": True,
        },
        {"stage": stage, "on_error": OnError.ABORT},
    ]
    load_metrics = count_if(col("status") == LOADED), coalesce(
        F.sum("rows_loaded"), lit(0)
    )
    report_rows = []
    for call_no, kwargs in enumerate(load_calls, start=1):
        try:
            result = (
                "DONE",
                *jobs.load_incidents(warehouse, **kwargs).agg(*load_metrics).first(),
            )
        except LoadAborted:
            result = "ABORTED", 0, 0
        report_rows.append((call_no, *result, jobs.incident_table(warehouse).count()))
    return create_literal_df(spark, report_rows, _CALL_REPORT_SCHEMA)


def incident_csv_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Split well-formed incident CSV lines into fields without validating their values."""
    return reports.fields(INCIDENT_LINES.read(spark, folder))


def incident_row_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first validation error for each invalid line."""
    return reports.row_errors(INCIDENT_LINES.read(spark, folder))


def incident_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the incident files and return the audit record for each."""
    return (
        jobs.incident_table(_load_warehouse(spark, folder)).history().drop("arrived_at")
    )


def incident_unload_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the loaded table as CSV and read back the exported lines."""
    export_path = jobs.unload_incidents(_load_warehouse(spark, folder))
    return spark.read.text(export_path, lineSep="\n").toDF("line")


def incident_export_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Export the loaded table as CSV, restore it into a new warehouse and return the result."""
    export_path = jobs.unload_incidents(_load_warehouse(spark, folder), exact=True)
    warehouse = Warehouse.scratch(spark)
    jobs.restore_incidents(warehouse, FolderStage(spark, export_path))
    return jobs.incident_table(warehouse).read()


def incident_district_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count loaded offenses, incidents and shootings per district and offense group."""
    return reports.district_counts(
        jobs.incident_table(_load_warehouse(spark, folder)).read()
    )


def _load_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    jobs.load_incidents(warehouse, TableStage(INCIDENT_LINES.read(spark, folder)))
    return warehouse
