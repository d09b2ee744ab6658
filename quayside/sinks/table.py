"""Parquet tables with atomic, retry-safe writes."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when
from pyspark.sql.types import LongType, StructField, StructType

from quayside import filesystem
from quayside.frames import Schema, to_nullable_schema, column, create_empty_df
from quayside.operators.joins import lookup_join
from quayside.operators.windows import top_n_per_key
from quayside.session import maximize_write_parallelism
from quayside.sinks.versions import VersionMode, Version, VersionedFolder

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Rewrites use this column to record the version that originally added each row.
_ADDED_VERSION_COLUMN = "_added_in"

# Per-session registry of temporary views: view name -> (table path, transform).
_views: WeakKeyDictionary[SparkSession, dict[str, tuple[str, Transform]]] = (
    WeakKeyDictionary()
)


class RowCounts(NamedTuple):
    before: int
    after: int


class Table(VersionedFolder):
    """A versioned Parquet table. Writes select the declared columns by name and cast them.

    A write whose ``tag`` is already committed is a no-op. Without a ``schema``, the table accepts
    any columns and can't be read before its first write. If ``days_of`` names a date or timestamp
    column, each write is partitioned by day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        days_of: str = "",
    ):
        super().__init__(spark, path)
        self.schema = None if schema is None else to_nullable_schema(schema)
        self.days_of = days_of

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at the latest version, or at version ``as_of``."""
        return self._stored(self.live_versions(as_of)).drop(_ADDED_VERSION_COLUMN)

    def read_days(self, rows: DataFrame) -> DataFrame:
        """Read the partitions for the days in ``rows``, or the whole table if unpartitioned."""
        if not self.days_of:
            return self.read()
        partitions = {
            f"day={day}" for (day,) in rows.select(self._day()).distinct().collect()
        }
        folders = [
            f"{folder}/{name}"
            for folder in map(self.folder, self.live_versions())
            for name in partitions.intersection(
                filesystem.child_names(self.spark, folder)
            )
        ]
        return self._read_folders(folders, self.schema)

    def added_between(self, start_version: int, end_version: int) -> DataFrame:
        """Return rows added in ``(start_version, end_version]`` that remain at ``end_version``."""
        newer_versions = [
            version
            for version in self.live_versions(end_version)
            if version.number > start_version
        ]
        added_version = col(_ADDED_VERSION_COLUMN)
        return (
            self._stored(newer_versions)
            .where(added_version.isNull() | (added_version > start_version))
            .drop(_ADDED_VERSION_COLUMN)
        )

    def publish(self, name: str, transform: Transform) -> DataFrame:
        """Create or replace the temporary view ``name``, refreshed after this session's writes."""
        _views.setdefault(self.spark, {})[name] = self.path, transform
        rows = transform(self.read())
        rows.createOrReplaceTempView(name)
        return rows

    def count(self) -> int:
        return self.read().count() if self.exists() else 0

    def append(self, rows: DataFrame, tag: str = "") -> None:
        self._write(rows, VersionMode.APPEND, tag)

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        self._write(rows, VersionMode.REPLACE, tag)

    def rewrite(self, transform: Transform, where: Column | None = None) -> None:
        """Rewrite the current rows with ``transform``. Change streams don't re-emit them.

        With ``where``, only versions containing a matching row are rewritten. ``transform`` must
        pass through any columns it doesn't recognize.
        """
        live_versions = versions = self.live_versions()
        if where is not None and len(live_versions) > 1:
            matches = (
                self._stored(live_versions)
                .where(where)
                .select(_extract_file_version())
                .distinct()
                .collect()
            )
            version_numbers = {number for (number,) in matches}
            versions = [
                version
                for version in live_versions
                if version.number in version_numbers
            ]
        if versions:
            added_version = coalesce(_ADDED_VERSION_COLUMN, _extract_file_version())
            rows = self._stored(versions).withColumn(
                _ADDED_VERSION_COLUMN, added_version
            )
            mode = (
                VersionMode.REWRITE if versions == live_versions else VersionMode.PATCH
            )
            with self.writing(mode, patched=versions) as folder:
                self._fill(folder, transform(rows).to(rows.schema), versions)

    def update(
        self, assignments: Mapping[str, Column], where: Column | None = None
    ) -> None:
        """Update columns in the rows matching ``where``, or in all rows if it is omitted."""
        condition = lit(True) if where is None else where
        updated_cols = {
            name: when(condition, value).otherwise(column(name))
            for name, value in assignments.items()
        }
        self.rewrite(lambda rows: rows.withColumns(updated_cols), where)

    def delete(self, where: Column) -> RowCounts:
        """Delete the rows matching ``where``. Rows for which it evaluates to null are kept."""
        count_before = self.count()
        self.rewrite(lambda rows: rows.where(~where.eqNullSafe(True)), where)
        counts = RowCounts(count_before, self.count())
        logger.info("Deleted from %s: %d rows before, %d after", self.path, *counts)
        return counts

    def compact(self) -> None:
        """Compact small files from repeated appends to Spark's advisory partition size."""
        self.rewrite(lambda rows: rows if self.days_of else rows.hint("rebalance"))

    def clone(self, path: str, as_of: int | None = None) -> "Table":
        """Create a deep clone of the table's rows at ``path``, sharing no files with the source."""
        target = Table(self.spark, path, self.schema, self.days_of)
        target.replace(self.read(as_of))
        return target

    def _write(self, rows: DataFrame, mode: VersionMode, tag: str) -> None:
        if self.has(tag):
            return
        if self.schema is not None:
            rows = rows.to(self.schema)
        with self.writing(mode, tag) as folder:
            self._fill(folder, rows)

    def _fill(
        self, folder: str, rows: DataFrame, source_versions: Sequence[Version] = ()
    ) -> None:
        if not self.days_of:
            return rows.write.parquet(self._rows_folder(folder))
        with maximize_write_parallelism(self.spark):
            rebalanced_df = rows.withColumn("day", self._day()).hint("rebalance", "day")
            rebalanced_df.write.partitionBy("day").parquet(folder)

    def _committed(self) -> None:
        for name, (path, transform) in list(_views.get(self.spark, {}).items()):
            if path == self.path:
                self.publish(name, transform)

    def _day(self) -> Column:
        return coalesce(column(self.days_of).cast("date").cast("string"), lit("none"))

    def _rows_folder(self, version_folder: str) -> str:
        return version_folder

    def _stored(self, versions: Sequence[Version]) -> DataFrame:
        folders = [self._rows_folder(self.folder(version)) for version in versions]
        table_schema = (
            self.schema
            or self._read_folders(folders, None).drop(_ADDED_VERSION_COLUMN).schema
        )
        storage_schema = StructType(
            [*table_schema, StructField(_ADDED_VERSION_COLUMN, LongType())]
        )
        return self._read_folders(folders, storage_schema)

    def _read_folders(self, folders: Sequence[str], schema: Schema | None) -> DataFrame:
        if schema is not None and not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.option("recursiveFileLookup", True)
        reader = reader if schema is None else reader.schema(schema)
        return reader.parquet(*map(filesystem.literal_path, folders))


def _extract_file_version() -> Column:
    return regexp_extract("_metadata.file_path", r".*/(\d{6,})-[0-9a-f]{8}/", 1).cast(
        "bigint"
    )


class KeyedTable:
    """A merge-on-read table with one row per key, for streams with frequent small updates.

    An upsert appends only the given rows. Reads deduplicate by key, keeping the row that ranks
    highest by ``order`` and breaking ties by latest write. The log is compacted after
    ``compact_after`` upserts to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        order: Sequence[str] = (),
        compact_after: int = 16,
    ):
        log_schema = StructType(
            [*to_nullable_schema(schema), StructField("_version", LongType())]
        )
        self.log = Table(spark, path, log_schema)
        self.keys = list(keys)
        self.order = [*order, "_version"]
        self.compact_after = compact_after

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current row per key, optionally filtered to the non-null keys in ``only``."""
        log_df = self.log.read()
        if only is not None and self.log.exists():
            log_df = lookup_join(log_df, only.select(self.keys), self.keys, "left_semi")
        return top_n_per_key(log_df, self.keys, self.order).drop("_version")

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Insert or overwrite ``rows``, which must have one row per key."""
        self.log.append(rows.withColumn("_version", lit(self.log.latest() + 1)), tag)
        if len(self.log.live_versions()) > self.compact_after:
            self.log.rewrite(
                lambda log_df: top_n_per_key(log_df, self.keys, self.order)
            )
