"""Athlete jobs and reports over the ``athlete_events`` dataset in an input folder."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import create_literal_df
from quayside.plans.athletes import entries, jobs
from quayside.session import cached
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.writes import IfExists, bulk_load
from quayside.sources.database import Database
from quayside.sources.files import STANDARD_CSV_OPTIONS, read_csv_inferred
from quayside.sources.inputs import ParquetInput

ATHLETE_EVENTS = ParquetInput(
    "athlete_events",
    """athlete_id bigint, name string, sex string, age string, height string, weight string,
    team string, year int, season string, city string, sport string, event string, medal string""",
)

LOAD_MODES = (IfExists.FAIL, IfExists.APPEND, IfExists.FAIL, IfExists.REPLACE)

_LOAD_REPORT_SCHEMA = """
    load_no int, mode string, status string, rows_before bigint, rows_after bigint,
    rows_inserted bigint
"""
_TYPE_REPORT_SCHEMA = """
    column_name string, kind string, null_count bigint, integer_count bigint,
    decimal_count bigint, text_count bigint
"""


def athlete_clean_load(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Overwrite the target table with the cleaned entries and return its contents."""
    destination = database or Warehouse.scratch(spark)
    return jobs.clean_and_load(
        ATHLETE_EVENTS.read(spark, folder), destination
    ).table.read()


def athlete_overall_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean age, height and weight of all cleaned entries."""
    return entries.compute_means(entries.clean(ATHLETE_EVENTS.read(spark, folder)))


def athlete_yearly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean age, height and weight of the cleaned entries per year."""
    return entries.compute_means(
        entries.clean(ATHLETE_EVENTS.read(spark, folder)), "year"
    )


def athlete_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entries dropped during cleaning, by year and reason."""
    return entries.summarize_dropped_entries(ATHLETE_EVENTS.read(spark, folder))


def athlete_weight_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate missing weights so that those entries need not be dropped."""
    return entries.estimate_weights(ATHLETE_EVENTS.read(spark, folder))


def table_snapshot_export(
    spark: SparkSession, folder: str, taken_at: datetime = datetime(2024, 4, 8, 6, 30)
) -> DataFrame:
    """Export the raw table as gzip CSV to a timestamped folder and return its records."""
    events_df = ATHLETE_EVENTS.read(spark, folder)
    return jobs.snapshot(
        events_df, Warehouse.scratch(spark).root, ATHLETE_EVENTS.name, taken_at
    )


def database_load_modes(
    spark: SparkSession,
    folder: str,
    modes: Sequence[IfExists] = LOAD_MODES,
    database: Database | None = None,
) -> DataFrame:
    """Load the cleaned entries into the same table once per mode, and report each load."""
    with cached(entries.clean(ATHLETE_EVENTS.read(spark, folder))) as cleaned_df:
        table = (database or Warehouse.scratch(spark)).table(
            "loaded_athletes", cleaned_df.schema
        )
        results = [
            (n, mode, *bulk_load(table, cleaned_df, mode))
            for n, mode in enumerate(modes, start=1)
        ]
    return create_literal_df(spark, results, _LOAD_REPORT_SCHEMA)


def csv_inferred_read(spark: SparkSession, folder: str) -> DataFrame:
    """Export the table as CSV with a header and report the inferred type of each column.

    The typed rows are registered as the temporary view ``inferred_athlete_events``.
    """
    export_path = Warehouse.scratch(spark).path("exports/athlete_events")
    ATHLETE_EVENTS.read(spark, folder).write.options(**STANDARD_CSV_OPTIONS).csv(
        export_path, header=True
    )
    typed_df, column_stats = read_csv_inferred(spark, export_path)
    typed_df.createOrReplaceTempView("inferred_athlete_events")
    report = [
        (
            s.column_name,
            s.kind,
            s.null_count,
            s.integer_count,
            s.decimal_count,
            s.text_count,
        )
        for s in column_stats
    ]
    return create_literal_df(spark, report, _TYPE_REPORT_SCHEMA)
