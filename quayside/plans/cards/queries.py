"""Card jobs and reports that read the ``card_files`` input from a folder."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.frames import create_literal_df
from quayside.functions.times import timestamp_ntz_literal
from quayside.plans.cards import jobs, transactions
from quayside.plans.cards.transactions import typed_transactions
from quayside.sinks.loaders import read_staged_elements
from quayside.sinks.warehouse import Warehouse
from quayside.sources.inputs import ParquetInput
from quayside.sources.stage import Stage, TableStage
from quayside.streaming import archive

CARD_FILES = ParquetInput(
    "card_files", "file_name string, arrived_at timestamp_ntz, body string"
)

CYCLE_CUTOFFS = (
    datetime(2024, 3, 15),
    datetime(2024, 3, 15),
    datetime(2024, 3, 29),
    None,
)
_CYCLE_REPORT_SCHEMA = """
    cycle int, landed_rows bigint, pending_before bigint, refine_ran boolean,
    pending_after bigint, refined_rows bigint
"""


def card_transactions_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all card files as a stream and return the refined table."""
    warehouse = Warehouse.scratch(spark)
    jobs.stream_and_refine(warehouse, TableStage(CARD_FILES.stream(spark, folder)))
    return jobs.refined_table(warehouse).read()


def card_stream_skip_existing(
    spark: SparkSession, folder: str, created_at: datetime = datetime(2024, 3, 20)
) -> DataFrame:
    """Return the refined table when the change stream skips rows loaded before ``created_at``."""
    warehouse = Warehouse.scratch(spark)
    is_preexisting = col("arrived_at") < timestamp_ntz_literal(created_at)
    jobs.load_landing(warehouse, _stage(spark, folder).where(is_preexisting))
    jobs.change_stream(warehouse).create(initial_rows=False)
    jobs.stream_and_refine(
        warehouse, TableStage(CARD_FILES.stream(spark, folder)).where(~is_preexisting)
    )
    return jobs.refined_table(warehouse).read()


def card_stream_pending_counts(
    spark: SparkSession,
    folder: str,
    cycle_times: Sequence[datetime | None] = CYCLE_CUTOFFS,
) -> DataFrame:
    """Count the change stream's pending rows before and after each refine step.

    Each cycle loads the files that arrived before its cutoff, or all files if the cutoff is None.
    """
    warehouse = Warehouse.scratch(spark)
    stage = _stage(spark, folder)
    stream = jobs.change_stream(warehouse)
    report_rows = []
    for cycle, cutoff in enumerate(cycle_times, start=1):
        cycle_stage = (
            stage
            if cutoff is None
            else stage.where(col("arrived_at") < timestamp_ntz_literal(cutoff))
        )
        jobs.load_landing(warehouse, cycle_stage)
        landed_count = jobs.landing_table(warehouse).count()
        pending_before = stream.pending().count()
        refine_ran = jobs.refine(warehouse)
        pending_after = stream.pending().count()
        refined_count = jobs.refined_table(warehouse).count()
        report_rows.append(
            (
                cycle,
                landed_count,
                pending_before,
                refine_ran,
                pending_after,
                refined_count,
            )
        )
    return create_literal_df(spark, report_rows, _CYCLE_REPORT_SCHEMA)


def card_staging_purge(
    spark: SparkSession,
    folder: str,
    now: datetime = datetime(2024, 4, 8),
    keep_days: int = 14,
) -> DataFrame:
    """Return the landing rows retained after refining all rows and purging expired ones."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_landing(warehouse, _stage(spark, folder))
    jobs.purge_landing(warehouse, now, keep_days)
    retained_df = jobs.landing_table(warehouse).read()
    return typed_transactions(
        retained_df, "file_name", "line_no", "arrived_at"
    ).selectExpr(
        "file_name",
        "line_no AS element_no",
        "arrived_at AS loaded_at",
        "transaction_id",
    )


def card_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the card files and return the audit record for each file."""
    warehouse = Warehouse.scratch(spark)
    jobs.load_landing(warehouse, _stage(spark, folder))
    history_df = jobs.landing_table(warehouse).history()
    return history_df.select(
        "file_name",
        "status",
        col("rows_loaded").alias("row_count"),
        col("arrived_at").alias("last_load_time"),
        col("first_error").alias("error_message"),
    )


def land_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Copy each incoming file to the landing area and return the manifest."""
    warehouse = Warehouse.scratch(spark)
    archive.land_files(warehouse, TableStage(CARD_FILES.stream(spark, folder)))
    return archive.read_manifest(warehouse)


def card_stage_listing(
    spark: SparkSession, folder: str, pattern: str = jobs.FILE_PATTERN
) -> DataFrame:
    """List staged files whose names contain ``pattern``, with size and last modified time."""
    listing_df = _stage(spark, folder).select(pattern=pattern).listing()
    return listing_df.selectExpr(
        "file_name AS name", "size_bytes", "arrived_at AS last_modified"
    )


def card_small_amounts(
    spark: SparkSession, folder: str, limit: float = 600
) -> DataFrame:
    """Return transactions with an amount below ``limit``, read directly from the raw JSON."""
    return transactions.filter_below_amount(_elements(spark, folder), limit)


def card_latest_transaction(
    spark: SparkSession, folder: str, count: int = 1
) -> DataFrame:
    """Return the latest ``count`` transactions to check data freshness."""
    return transactions.latest(_elements(spark, folder), count)


def card_repeated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate transactions, which the append-only refine step does not remove."""
    return transactions.find_duplicates(_elements(spark, folder))


def card_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate amount percentiles per currency and transaction type."""
    return transactions.amount_quantiles(typed_transactions(_elements(spark, folder)))


def card_merchant_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate purchases, refunds and declines per merchant, day and currency."""
    return transactions.merchant_daily_totals(
        typed_transactions(_elements(spark, folder))
    )


def _stage(spark: SparkSession, folder: str) -> Stage:
    return TableStage(CARD_FILES.read(spark, folder))


def _elements(spark: SparkSession, folder: str) -> DataFrame:
    return read_staged_elements(_stage(spark, folder).select(pattern=jobs.FILE_PATTERN))
