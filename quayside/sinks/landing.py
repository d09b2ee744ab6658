"""Landing tables: rows loaded from staged files, with rejected records and per-file load history.

A loader parses staged data into *records* and passes them to :meth:`LandingTable.load`.
Records contain the table's columns plus:

* ``file_name`` and ``arrived_at``;
* ``line_no``, the record's position in its file. It is null for non-data rows, such as headers,
  which only ensure that files with no records appear in the load history. A header may store
  its position in ``header_no``;
* ``error``, null for a valid record, and optionally ``field_no``, the invalid field;
* ``line``, the raw text to store if the record is rejected.
"""

from collections.abc import Callable, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    when,
)

from quayside import filesystem
from quayside.frames import column, create_empty_df
from quayside.operators.joins import lookup_join
from quayside.session import checkpoint_dataframe
from quayside.sinks.table import Table
from quayside.sinks.versions import VersionMode, Version
from quayside.sources.stage import Stage

LOADED = "LOADED"
PARTIALLY_LOADED = "PARTIALLY_LOADED"
LOAD_FAILED = "LOAD_FAILED"

_LINEAGE_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp_ntz"
_REJECTS_SCHEMA = f"{_LINEAGE_SCHEMA}, error string, field_no int, rejected_text string"
_HISTORY_SCHEMA = """
    file_name string, arrived_at timestamp_ntz, status string, rows_parsed bigint,
    rows_loaded bigint, errors_seen bigint, first_error_line bigint, first_error string
"""
# Bitmaps of loaded ("taken") and failed lines for each block of 64 consecutive lines in a file.
_LINE_BITMAP_SCHEMA = """
    file_name string, block bigint, taken bigint, failed bigint, failed_at timestamp_ntz
"""
_RECORD_POSITIONS_SCHEMA = (
    f"{_LINEAGE_SCHEMA}, header_no bigint, error string, is_row boolean"
)

# Small row groups let downstream tasks read a large file in parallel even if one task wrote it.
_ROW_GROUP_BYTES = 8 << 20

# Group by error first so that the many valid rows need only numeric aggregates.
_LOAD_RESULTS_SQL = f"""
    WITH per_error AS (
        SELECT file_name, error, max(arrived_at) AS arrived_at, count(line_no) AS parsed,
               count_if(is_row) AS loaded, count(error) AS errors,
               min(line_no) FILTER (WHERE error IS NOT NULL) AS bad_line
        FROM {{records}} GROUP BY file_name, error
    )
    SELECT file_name, max(arrived_at) AS arrived_at,
           CASE WHEN sum(errors) = 0 THEN '{LOADED}'
                WHEN sum(loaded) > 0 THEN '{PARTIALLY_LOADED}'
                ELSE '{LOAD_FAILED}' END AS status,
           sum(parsed) AS rows_parsed, sum(loaded) AS rows_loaded, sum(errors) AS errors_seen,
           min(bad_line) AS first_error_line, min_by(error, bad_line) AS first_error
    FROM per_error GROUP BY file_name
"""


class OnError(StrEnum):
    """How a load handles invalid records."""

    CONTINUE = "continue"  # skip only the invalid record
    SKIP_FILE = "skip_file"  # skip the file that contains it
    ABORT = "abort"  # abort the entire load


class LoadAborted(Exception):
    """Raised when a load finds an invalid record under ``OnError.ABORT``. Nothing is committed."""


class LandingTable(Table):
    """A table that commits each load's rows, rejects and history atomically.

    Deleting rows preserves the load history, so purged files aren't reloaded. Truncating clears
    the history.
    """

    def history(self) -> DataFrame:
        """Return one load history entry per file delivery since the last truncation."""
        return self._history_of(self.live_versions())

    def rejects(self) -> DataFrame:
        """Return records rejected since the last truncation, with position, error and raw text."""
        return self._rejects_of(self.live_versions())

    def new_entries(
        self, stage: Stage, entries: DataFrame | None = None, retry_failed: bool = False
    ) -> DataFrame:
        """Return the ``entries`` (by default, the stage's) that haven't been loaded yet.

        Line-level entries are tracked by line number, so a file may span multiple deliveries.
        Failed entries are retried when they are redelivered or when ``retry_failed`` is set.
        """
        entries = stage.entries() if entries is None else entries
        if not self.exists():
            return entries
        if "line_no" in entries.columns:
            block, mask = _get_bitmap_block_and_mask(col("line_no"))
            bitmaps = checkpoint_dataframe(self._line_blocks(self.live_versions()))
            keyed_df = entries.withColumn("block", block)
            joined_df = lookup_join(keyed_df, bitmaps, ["file_name", "block"], "left")
            is_loaded, is_failed = (
                col(name).bitwiseAND(mask) != 0 for name in ("taken", "failed")
            )
        else:
            any_loaded = bool_or(col("status") != LOAD_FAILED).alias("taken")
            file_status = self.history().groupBy("file_name")
            file_status = file_status.agg(
                any_loaded, F.max("arrived_at").alias("failed_at")
            )
            joined_df = lookup_join(entries, file_status, ["file_name"], "left")
            is_loaded = col("taken")
            is_failed = ~col("taken")
        should_retry = (col("arrived_at") > col("failed_at")).eqNullSafe(
            True
        ) | retry_failed
        should_skip = (is_loaded | (is_failed & ~should_retry)).eqNullSafe(True)
        return joined_df.where(~should_skip).select(entries.columns)

    def load_new(
        self,
        stage: Stage,
        read_records: Callable[[DataFrame], DataFrame],
        entries: DataFrame | None = None,
        on_error: OnError = OnError.CONTINUE,
        tag: str = "",
    ) -> DataFrame:
        """Parse new entries with ``read_records`` and load them; write nothing if there are none.

        ``OnError.ABORT`` also revalidates previously failed files, because it guarantees that all
        input is in the table after a successful load.
        """
        if self.has(tag):
            return create_empty_df(self.spark, _HISTORY_SCHEMA)
        pending_entries = self.new_entries(
            stage, entries, retry_failed=on_error == OnError.ABORT
        )
        if self.exists() and pending_entries.isEmpty():
            return create_empty_df(self.spark, _HISTORY_SCHEMA)
        return self.load(read_records(pending_entries), on_error, tag=tag)

    def load(
        self,
        records: DataFrame,
        on_error: OnError = OnError.CONTINUE,
        truncate: bool = False,
        tag: str = "",
    ) -> DataFrame:
        """Write ``records`` and return the history entries that this load added."""
        if self.has(tag):
            return create_empty_df(self.spark, _HISTORY_SCHEMA)
        with self.writing(
            VersionMode.REPLACE if truncate else VersionMode.APPEND, tag
        ) as folder:
            if on_error == OnError.SKIP_FILE:
                self._write_records(_mark_bad_files(records), folder)
            else:
                self._write_records(
                    records.withColumn("_in_bad_file", lit(None)), folder
                )
            history = self._write_history(folder)
            if on_error == OnError.ABORT:
                _abort_on_error(history)
        return history

    def _write_records(self, records: DataFrame, folder: str) -> None:
        """Write records partitioned into rows, rejects and skipped (position metadata only)."""
        required_cols = {"file_name", "line_no", "arrived_at", "error"}
        if missing := {*required_cols, *self.schema.names} - {*records.columns}:
            raise ValueError(f"The records lack the columns {sorted(missing)}")
        metadata_cols = [
            name
            for name in records.columns
            if name in {*required_cols, "field_no", "header_no"}
        ]
        is_reject = col("error").isNotNull()
        is_row = ~is_reject & col("line_no").isNotNull() & col("_in_bad_file").isNull()
        data_cols = [name for name in self.schema.names if name not in metadata_cols]
        classified_df = records.select(
            *metadata_cols,
            *[when(is_row, column(name)).alias(name) for name in data_cols],
            when(is_reject, col("line")).alias("rejected_text"),
            is_row.alias("is_row"),
            when(is_row, "rows")
            .when(is_reject, "rejects")
            .otherwise("skipped")
            .alias("part"),
        )
        writer = classified_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy("part").parquet(f"{folder}/records")
        for partition in ("rows", "rejects"):
            filesystem.make_directory(self.spark, _get_part_path(folder, partition))

    def _write_history(self, folder: str) -> DataFrame:
        records = self._read_folders([f"{folder}/records"], _RECORD_POSITIONS_SCHEMA)
        self.spark.sql(_LOAD_RESULTS_SQL, records=records).write.parquet(
            f"{folder}/history"
        )
        return self._read_folders([f"{folder}/history"], _HISTORY_SCHEMA)

    def _history_of(self, versions: Sequence[Version]) -> DataFrame:
        return self._read_folders(
            [f"{self.folder(version)}/history" for version in versions], _HISTORY_SCHEMA
        )

    def _rejects_of(self, versions: Sequence[Version]) -> DataFrame:
        folders = [
            _get_part_path(self.folder(version), "rejects") for version in versions
        ]
        return self._read_folders(folders, _REJECTS_SCHEMA)

    def _line_blocks(self, versions: Sequence[Version]) -> DataFrame:
        """Build ``_LINE_BITMAP_SCHEMA`` rows from load records and bitmaps stored by rewrites."""
        load_folders, rewrite_folders = [], []
        for version in versions:
            is_load = version.mode in (VersionMode.APPEND, VersionMode.REPLACE)
            (load_folders if is_load else rewrite_folders).append(self.folder(version))
        line_no = coalesce("line_no", "header_no")
        block, mask = _get_bitmap_block_and_mask(line_no)
        is_loaded = col("is_row") | col("header_no").isNotNull()
        status_cols = (
            when(is_loaded, mask),
            when(~is_loaded, mask),
            when(~is_loaded, col("arrived_at")),
        )
        lines = self._read_folders(
            [f"{folder}/records" for folder in load_folders], _RECORD_POSITIONS_SCHEMA
        )
        stored_bitmaps = self._read_folders(
            [f"{folder}/lines" for folder in rewrite_folders], _LINE_BITMAP_SCHEMA
        )
        bitmaps = stored_bitmaps.union(
            lines.where(line_no.isNotNull()).select("file_name", block, *status_cols)
        )
        agg_exprs = bit_or("taken"), bit_or("failed"), F.max("failed_at")
        return (
            bitmaps.groupBy("file_name", "block")
            .agg(*agg_exprs)
            .toDF(*stored_bitmaps.columns)
        )

    def _write(self, rows: DataFrame, mode: VersionMode, tag: str) -> None:
        raise TypeError(
            "New rows enter a landing table through load(), for the history's sake"
        )

    def _fill(
        self, folder: str, rows: DataFrame, source_versions: Sequence[Version] = ()
    ) -> None:
        """Write ``rows`` with the source versions' compacted history, line bitmaps and rejects."""
        super()._fill(folder, rows)
        metadata_by_path = {
            f"{folder}/history": self._history_of(source_versions),
            f"{folder}/lines": self._line_blocks(source_versions),
            _get_part_path(folder, "rejects"): self._rejects_of(source_versions),
        }
        for path, metadata_df in metadata_by_path.items():
            metadata_df.hint("rebalance").write.parquet(path)

    def _rows_folder(self, version_folder: str) -> str:
        return _get_part_path(version_folder, "rows")


def _get_part_path(version_folder: str, partition: str) -> str:
    return f"{version_folder}/records/part={partition}"


def _get_bitmap_block_and_mask(line_no: Column) -> tuple[Column, Column]:
    bit_offset = line_no.bitwiseAND(63).cast("int")
    return shiftright(line_no, 6), call_function(
        "shiftleft", lit(1).cast("bigint"), bit_offset
    )


def _mark_bad_files(records: DataFrame) -> DataFrame:
    bad_files = records.where(col("error").isNotNull()).select("file_name").distinct()
    bad_file_flags = checkpoint_dataframe(
        bad_files.withColumn("_in_bad_file", lit(True))
    )
    return lookup_join(records, bad_file_flags, ["file_name"], "left")


def _abort_on_error(history: DataFrame) -> None:
    failure = history.where(col("errors_seen") > 0).orderBy("file_name").first()
    if failure is not None:
        raise LoadAborted(
            f"{failure.file_name}, line {failure.first_error_line}: {failure.first_error}"
        )
