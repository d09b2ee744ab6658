"""Game log jobs and reports that read the ``game_logs`` and ``ip_locations`` inputs in a folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.addresses import register_address_functions
from quayside.functions.times import timestamp_ntz_literal
from quayside.operators.ranges import find_overlapping_ranges
from quayside.plans.games import jobs, quality, reports
from quayside.plans.games.logs import enrich, parse_logs
from quayside.sinks.warehouse import Warehouse
from quayside.sources.inputs import ParquetInput
from quayside.sources.replay import stage_as_files
from quayside.sources.stage import TableStage

GAME_LOGS = ParquetInput(
    "game_logs",
    "file_name string, row_no bigint, arrived_at timestamp_ntz, raw_log string",
    rename={"row_no": "line_no", "raw_log": "line"},
)
IP_LOCATIONS = ParquetInput(
    "ip_locations",
    """start_ip_int bigint, end_ip_int bigint, city string, region string, country string,
    timezone string""",
)

TEST_GAMER = "fake user"


def game_logs_raw_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load JSON log files into the raw table and return the typed view of both feeds."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_raw(
        warehouse,
        stage_as_files(GAME_LOGS.read(spark, folder), warehouse.path("stage")),
    )
    return jobs.publish_view(warehouse)


def game_logs_current_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed view without the retired first feed, keeping only logs with no agent."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_raw(warehouse, TableStage(GAME_LOGS.read(spark, folder)))
    return jobs.publish_view(warehouse, feeds=("address", "neither"))


def game_logs_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return events enriched with location, local time, weekday and time of day."""
    warehouse = Warehouse.scratch(spark)
    jobs.rebuild_enriched(
        warehouse, _read_logs(spark, folder), IP_LOCATIONS.read(spark, folder)
    )
    return jobs.read_enriched_events(warehouse)


def game_logs_incremental_merge(
    spark: SparkSession, folder: str, first_run: datetime = datetime(2024, 3, 20)
) -> DataFrame:
    """Merge logs that arrived before ``first_run``, then all logs; return the enriched table."""
    warehouse = Warehouse.scratch(spark)
    ip_ranges = IP_LOCATIONS.read(spark, folder)
    stage = TableStage(GAME_LOGS.read(spark, folder))
    first_run_stage = stage.where(col("arrived_at") < timestamp_ntz_literal(first_run))
    jobs.load_and_merge(warehouse, first_run_stage, ip_ranges, run_id="first")
    jobs.load_and_merge(warehouse, stage, ip_ranges, run_id="second")
    return jobs.read_enriched_events(warehouse)


def game_logs_auto_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the logs into the typed landing table and return its rows with file lineage."""
    warehouse = Warehouse.scratch(spark)
    jobs.auto_ingest(warehouse, TableStage(GAME_LOGS.stream(spark, folder)))
    return jobs.typed_landing_table(warehouse).read()


def game_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines rejected by the typed landing table, with source position and error."""
    warehouse = Warehouse.scratch(spark)
    jobs.auto_ingest(warehouse, TableStage(GAME_LOGS.stream(spark, folder)))
    return jobs.typed_landing_table(warehouse).rejects().drop("field_no")


def game_logs_stream_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the logs into the enriched table and return it, deduplicated by event key."""
    warehouse = Warehouse.scratch(spark)
    stage = TableStage(GAME_LOGS.stream(spark, folder))
    jobs.stream_and_merge(warehouse, stage, IP_LOCATIONS.read(spark, folder))
    return jobs.read_enriched_events(warehouse)


def game_raw_purge(
    spark: SparkSession, folder: str, text: str = TEST_GAMER
) -> DataFrame:
    """Delete documents containing ``text`` from the raw table and return the remaining rows."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_raw(warehouse, TableStage(GAME_LOGS.read(spark, folder)))
    jobs.purge_raw(warehouse, text)
    remaining_logs = jobs.raw_table(warehouse).read()
    return remaining_logs.selectExpr("file_name", "line_no AS row_no", "user_login")


def game_enriched_purge(
    spark: SparkSession, folder: str, gamer: str = TEST_GAMER
) -> DataFrame:
    """Back up the enriched table, delete one gamer's events and return the remaining rows."""
    warehouse = Warehouse.scratch(spark)
    jobs.rebuild_enriched(
        warehouse, _read_logs(spark, folder), IP_LOCATIONS.read(spark, folder)
    )
    jobs.purge_gamer(warehouse, gamer)
    return jobs.read_enriched_events(warehouse)


def game_session_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gap from each event to the gamer's next, with length bucket and time of day."""
    return reports.session_lengths(_build_enriched_events(spark, folder))


def session_length_by_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate session lengths by local time of day to show when gamers play longest."""
    return reports.session_lengths_by_time_of_day(_build_enriched_events(spark, folder))


def gamer_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct cities that each gamer has played from."""
    return reports.cities(_build_enriched_events(spark, folder))


def time_of_day_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Rank local times of day by event count."""
    return reports.rank_times_of_day(_build_enriched_events(spark, folder))


def daily_gamers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct gamers per country and local day."""
    return reports.daily_gamers(_build_enriched_events(spark, folder))


def gamer_play_time(spark: SparkSession, folder: str) -> DataFrame:
    """Calculate each gamer's play time from paired login and logoff events."""
    return reports.play_time(_read_logs(spark, folder))


def gamer_address_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that are linked by shared IP addresses."""
    return reports.address_groups(_read_logs(spark, folder))


def game_layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts per log file across the staged, raw, view and enriched layers."""
    warehouse = Warehouse.scratch(spark)
    stage = TableStage(GAME_LOGS.read(spark, folder))
    jobs.load_raw(warehouse, stage)
    raw_logs = jobs.raw_table(warehouse).read()
    jobs.rebuild_enriched(warehouse, raw_logs, IP_LOCATIONS.read(spark, folder))
    return jobs.reconcile(warehouse, stage)


def game_data_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run data quality checks on raw and enriched logs and return actual and expected values."""
    return quality.run_quality_checks(
        _read_logs(spark, folder), IP_LOCATIONS.read(spark, folder)
    )


def game_feed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily counts per feed version to track the migration between feeds."""
    return quality.feed_versions(_read_logs(spark, folder))


def game_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Report late-arriving events to help size the merge lookback window."""
    return quality.late_arrivals(_read_logs(spark, folder))


def game_unmatched_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Register the SQL address functions and return the unmatched IPs that enrichment drops."""
    register_address_functions(spark)
    return quality.unmatched_addresses(
        _read_logs(spark, folder), IP_LOCATIONS.read(spark, folder)
    )


def ip_range_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping or duplicate IP ranges, which cause fan-out in the enrichment join."""
    overlaps = find_overlapping_ranges(
        IP_LOCATIONS.read(spark, folder), "start_ip_int", "end_ip_int"
    )
    return overlaps.withColumnRenamed("shared", "shared_addresses")


def _read_logs(spark: SparkSession, folder: str) -> DataFrame:
    return parse_logs(GAME_LOGS.read(spark, folder))


def _build_enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(_read_logs(spark, folder), IP_LOCATIONS.read(spark, folder))
