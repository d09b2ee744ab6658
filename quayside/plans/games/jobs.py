"""Jobs that load game logs and keep the enriched table up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import utc_ntz_to_timestamp_seconds
from quayside.plans.games import quality
from quayside.plans.games.logs import (
    ENRICHED_SCHEMA,
    EVENT_KEY,
    enrich,
    feed_version,
    select_log_columns,
    with_log_fields,
)
from quayside.sinks.landing import LandingTable
from quayside.sinks.table import RowCounts, Table
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.writes import merge_unmatched, merge_new_keys
from quayside.sources.stage import LINES_SCHEMA, Stage
from quayside.streaming.batches import BatchHandler, run_batches
from quayside.streaming.changes import ChangeStream

RAW_LOGS_SCHEMA = f"""
    {LINES_SCHEMA}, agent string, ip_address string, user_event string, user_login string,
    datetime_iso8601 timestamp_ntz
"""
TYPED_LANDING_SCHEMA = """
    log_file_name string, log_file_row_id bigint, load_ltz timestamp,
    datetime_iso8601 timestamp_ntz, user_event string, user_login string, ip_address string
"""

# Maximum length, in code points, of each string column in the typed landing table.
MAX_TEXT_LENGTHS = {
    "log_file_name": 100,
    "user_event": 25,
    "user_login": 100,
    "ip_address": 100,
}


def raw_table(warehouse: Warehouse) -> LandingTable:
    """Return the table of valid raw documents, stored with typed fields to avoid reparsing."""
    return warehouse.landing("raw/game_logs", RAW_LOGS_SCHEMA)


def typed_landing_table(warehouse: Warehouse) -> LandingTable:
    return warehouse.landing("raw/game_logs_typed", TYPED_LANDING_SCHEMA)


def enriched_table(warehouse: Warehouse) -> Table:
    """Return the table of enriched events and their source file names, partitioned by day."""
    return warehouse.table(
        "refined/game_events", f"{ENRICHED_SCHEMA}, file_name string", "game_event_utc"
    )


def read_enriched_events(warehouse: Warehouse) -> DataFrame:
    return enriched_table(warehouse).read().drop("file_name")


def load_raw(
    warehouse: Warehouse,
    stage: Stage,
    tag: str = "",
    entries_df: DataFrame | None = None,
) -> DataFrame:
    """Load new files from the stage, or from ``entries_df``, and return per-file load results."""
    table = raw_table(warehouse)
    return table.load_new(
        stage,
        lambda new_files: with_log_fields(stage.lines(new_files)),
        entries_df,
        tag=tag,
    )


def publish_view(
    warehouse: Warehouse,
    name: str = "typed_game_logs",
    feeds: Sequence[str] | None = None,
) -> DataFrame:
    """Create or replace the typed view ``name`` over the raw table.

    ``feeds`` filters the view by :func:`feed_version`, for example to exclude a retired feed.
    """
    feed_filter = lit(True) if feeds is None else feed_version().isin(list(feeds))
    table = raw_table(warehouse)
    return table.publish(
        name, lambda df: select_log_columns(df).drop("arrived_at").where(feed_filter)
    )


def rebuild_enriched(
    warehouse: Warehouse, logs_df: DataFrame, ip_locations_df: DataFrame
) -> None:
    """Overwrite the enriched table using parsed logs from a stage or a landing table."""
    enriched_table(warehouse).replace(enrich(logs_df, ip_locations_df, "file_name"))


def reconcile(warehouse: Warehouse, stage: Stage) -> DataFrame:
    """Count rows per file in the stage and tables to detect missing or duplicate loads."""
    tables = raw_table(warehouse), enriched_table(warehouse)
    return quality.layer_counts(stage.lines(), *[table.read() for table in tables])


def load_and_merge(
    warehouse: Warehouse, stage: Stage, ip_locations_df: DataFrame, run_id: str
) -> None:
    """Run a scheduled load of new files, then merge the full raw table into the enriched table.

    Re-enriching existing rows backfills events whose IP address previously had no matching range.
    Retrying with the same ``run_id`` skips completed steps.
    """
    load_raw(warehouse, stage, tag=run_id)
    events_df = enrich(raw_table(warehouse).read(), ip_locations_df, "file_name")
    merge_unmatched(enriched_table(warehouse), events_df, EVENT_KEY, tag=run_id)


def merge_pending(warehouse: Warehouse, ip_locations_df: DataFrame) -> bool:
    """Enrich rows loaded since the last merge and insert new keys, with no late-data cutoff."""
    target = enriched_table(warehouse)
    return ChangeStream(raw_table(warehouse), target).consume(
        _merger(target, ip_locations_df)
    )


def stream_and_merge(
    warehouse: Warehouse,
    stage: Stage,
    ip_locations_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Stream incoming log files into the raw table and merge after each micro-batch."""

    def process_batch(entries_df: DataFrame, tag: str) -> None:
        load_raw(warehouse, stage, tag, entries_df)
        merge_pending(warehouse, ip_locations_df)

    return run_batches(
        stage.arrivals(), process_batch, warehouse.checkpoint("game_logs"), every
    )


def auto_ingest(
    warehouse: Warehouse, stage: Stage, every: str | None = None
) -> StreamingQuery:
    """Parse and load incoming log files, rejecting rows that are malformed or exceed length limits."""

    def ingest_batch(entries_df: DataFrame, tag: str) -> None:
        table = typed_landing_table(warehouse)
        table.load_new(
            stage,
            lambda new_files: _parse_records(stage.lines(new_files)),
            entries_df,
            tag=tag,
        )

    return run_batches(
        stage.arrivals(), ingest_batch, warehouse.checkpoint("game_logs_typed"), every
    )


def merge_ingested(
    warehouse: Warehouse, ip_locations_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream new events loaded by :func:`auto_ingest` and merge them into the enriched table."""
    target = enriched_table(warehouse)
    change_stream = ChangeStream(
        typed_landing_table(warehouse),
        target,
        lambda df: df.withColumnRenamed("log_file_name", "file_name"),
        name="ingested",
    )
    return change_stream.follow(
        _merger(target, ip_locations_df), warehouse.checkpoint("game_events"), every
    )


def purge_raw(warehouse: Warehouse, substring: str) -> RowCounts:
    """Delete raw rows whose original document text contains ``substring``."""
    return raw_table(warehouse).delete(col("line").contains(substring))


def purge_gamer(warehouse: Warehouse, gamer_name: str) -> RowCounts:
    """Back up the enriched table, then delete the given gamer's rows from it."""
    table = enriched_table(warehouse)
    table.clone(warehouse.path("backup/game_events"))
    return table.delete(col("gamer_name") == gamer_name)


def _merger(target: Table, ip_locations_df: DataFrame) -> BatchHandler:
    def merge_batch(logs_df: DataFrame, _tag: str) -> None:
        merge_new_keys(target, enrich(logs_df, ip_locations_df, "file_name"), EVENT_KEY)

    return merge_batch


def _parse_records(lines_df: DataFrame) -> DataFrame:
    typed_df = with_log_fields(lines_df).select(
        "*",
        col("file_name").alias("log_file_name"),
        col("line_no").alias("log_file_row_id"),
        utc_ntz_to_timestamp_seconds(col("arrived_at")).alias("load_ltz"),
    )
    length_errors = [
        when(
            length(column_name) > max_length,
            f"{column_name} is longer than {max_length}",
        )
        for column_name, max_length in MAX_TEXT_LENGTHS.items()
    ]
    return typed_df.withColumn("error", coalesce("error", *length_errors))
