"""Extract the athlete table from a database or DataFrame, then clean and reload it or export it."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from quayside.plans.athletes.entries import clean
from quayside.sinks.exports import export_snapshot
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.writes import IfExists, Target, bulk_load
from quayside.sources.database import Database, DatabaseTable

SNAPSHOT_FOLDER = "rds_extraction"

logger = logging.getLogger(__name__)


class CleanLoadResult(NamedTuple):
    table: Target
    rows_extracted: int
    rows_inserted: int


def clean_and_load(
    source: DataFrame | DatabaseTable,
    destination: Warehouse | Database,
    table: str = "clean_athletes",
) -> CleanLoadResult:
    """Extract all entries, clean them and overwrite ``table`` with the result."""
    entries_df = _extract(source)
    cleaned_df = clean(entries_df)
    target = destination.table(table, cleaned_df.schema)
    report = bulk_load(target, cleaned_df, IfExists.REPLACE)
    result = CleanLoadResult(target, source.count(), report.rows_inserted)
    logger.info("%s: %d rows extracted, %d inserted", table, *result[1:])
    return result


def snapshot(
    source: DataFrame | DatabaseTable, root: str, name: str, taken_at: datetime
) -> DataFrame:
    """Export a full snapshot under ``root`` and return each record with its relative folder."""
    records_df = export_snapshot(
        _extract(source), f"{root}/{SNAPSHOT_FOLDER}", name, taken_at
    )
    return records_df.withColumn("folder", concat(lit(f"{SNAPSHOT_FOLDER}/"), "folder"))


def _extract(source: DataFrame | DatabaseTable) -> DataFrame:
    return source.read() if isinstance(source, DatabaseTable) else source
