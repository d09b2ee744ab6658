"""Stages: collections of files waiting to be ingested.

A stage exposes *entries*, rows with at least ``file_name`` and ``arrived_at``, and reads the
entries a job requests. Filters are applied before reading, so unselected or previously loaded
files are never read. Content is available in three formats:

* lines: ``file_name, line_no, arrived_at, line``, numbered from 1 and without the line feed;
* files: ``file_name, arrived_at, body``, the full text of each file;
* bytes: ``file_name, arrived_at, content``, the raw bytes of each file.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    split,
    substr,
    url_decode,
    when,
)

from quayside import filesystem
from quayside.frames import create_literal_df, union_all
from quayside.functions.text import drop_suffix, uncompressed_name
from quayside.functions.times import to_utc_ntz
from quayside.operators.joins import lookup_join
from quayside.operators.numbering import add_row_number_by_key
from quayside.session import checkpoint_dataframe, setting, written

LINES_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp_ntz, line string"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_BINARY_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Stage(ABC):
    @abstractmethod
    def entries(self) -> DataFrame:
        """Return the currently staged entries."""

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the entries as a streaming DataFrame."""

    @abstractmethod
    def where(self, condition: Column) -> Self:
        """Return a stage filtered to the entries matching ``condition``."""

    @abstractmethod
    def lines(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the given entries (default: all) as one row per line."""

    @abstractmethod
    def files(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the given entries (default: all) as text, one row per file."""

    @abstractmethod
    def contents(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the given entries (default: all) as bytes, one row per file."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return ``file_name, size_bytes, arrived_at``, one row per file."""

    def with_empty_files(
        self, entries: DataFrame, listed_df: DataFrame | None = None
    ) -> DataFrame:
        """Add empty files to ``entries`` if the stage does not already include them.

        If ``listed_df`` (columns ``uri`` and ``modified``) is given, only its files are checked.
        """
        return entries

    def select(
        self,
        prefix: str = "",
        suffix: str = "",
        pattern: str | None = None,
        names: Sequence[str] | None = None,
    ) -> Self:
        """Filter to files whose name matches all the given criteria.

        ``prefix``, ``suffix`` and ``names`` are literals. ``pattern`` is a regular expression that
        may match anywhere in the name. All matching is case-sensitive.
        """
        name = col("file_name")
        condition = name.startswith(prefix) & name.endswith(suffix)
        if pattern is not None:
            condition &= name.rlike(pattern)
        if names is not None:
            condition &= name.isin(list(names))
        return self.where(condition)

    def named(self, *base_names: str) -> Self:
        """Filter to files with one of these base names, in any directory, plain or gzipped."""
        return self.where(uncompressed_name(col("file_name")).isin(*base_names))


@dataclass(frozen=True)
class TableStage(Stage):
    """A stage backed by a batch or streaming DataFrame of either lines or whole files.

    Duplicate rows for the same whole file are treated as a single file.
    """

    rows: DataFrame

    def entries(self) -> DataFrame:
        return self.rows

    def arrivals(self) -> DataFrame:
        return self.rows

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def lines(self, entries: DataFrame | None = None) -> DataFrame:
        df = self.rows if entries is None else entries
        return split_into_lines(self.files(df)) if "body" in df.columns else df

    def files(self, entries: DataFrame | None = None) -> DataFrame:
        """Deduplicate files, detecting duplicates by name so only their bodies are shuffled."""
        df = self.rows if entries is None else entries
        keys = ["file_name"]
        dup_keys_df = checkpoint_dataframe(
            df.groupBy(keys).count().where("count > 1").select(keys)
        )
        deduped_df = lookup_join(df, dup_keys_df, keys, "left_semi").dropDuplicates(
            keys
        )
        return lookup_join(df, dup_keys_df, keys, "left_anti").union(deduped_df)

    def contents(self, entries: DataFrame | None = None) -> DataFrame:
        content = col("body").cast("binary").alias("content")
        return self.files(entries).select("file_name", "arrived_at", content)

    def listing(self) -> DataFrame:
        if "body" in self.rows.columns:
            size = F.max(octet_length("body")).cast("bigint")
        else:
            size = F.sum(octet_length("line") + 1)
        first_arrival = F.min("arrived_at").alias("arrived_at")
        return self.rows.groupBy("file_name").agg(
            size.alias("size_bytes"), first_arrival
        )


@dataclass(frozen=True)
class FolderStage(Stage):
    """A stage backed by the files under ``root``, identified by relative path.

    Arrival time is the file's modification time. Compression is inferred from the extension, such
    as ``.gz``. As in all Spark file sources, names starting with a dot or underscore are ignored.

    Lines are read in parallel splits and numbered using per-split line counts. Selected files are
    opened by name in batches of ``files_per_batch``.
    """

    spark: SparkSession
    root: str
    files_per_batch: int = 50_000
    subfolder: str = ""
    conditions: tuple[Column, ...] = ()

    def entries(self) -> DataFrame:
        return self._entries_of(self._binary_files())

    def arrivals(self) -> DataFrame:
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILES_SCHEMA)
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=self.files_per_batch
        )
        # By default, a file stream ignores files more than a week older than its newest file.
        reader = reader.option("maxFileAge", "36500d")
        return self._entries_of(reader.load(filesystem.literal_path(self.root)))

    def with_empty_files(
        self, entries: DataFrame, listed_df: DataFrame | None = None
    ) -> DataFrame:
        """Add entries for zero-byte files, which Spark lists but omits from scan results."""
        scanned_df = entries
        name = self._relative(_decode_uri(col("uri")))
        if listed_df is None:
            files_df = self._binary_files()
            listed_df = filesystem.listed_files(files_df)
            scanned_df = files_df.select(
                self._relative(files_df.path).alias("file_name")
            )
        names_df = scanned_df.select("file_name")
        empty_df = listed_df.withColumn("file_name", name).join(
            names_df, "file_name", "left_anti"
        )
        if "modified" not in empty_df.columns:
            empty_df = self._in_batches(empty_df, self._modification_times)
        arrived_at = to_utc_ntz(col("modified")).alias("arrived_at")
        empty_df = empty_df.select("file_name", lit(0).alias("size_bytes"), arrived_at)
        return entries.union(self._selected(empty_df))

    def where(self, condition: Column) -> Self:
        return replace(self, conditions=(*self.conditions, condition))

    def select(self, prefix: str = "", *args, **kwargs) -> Self:
        """Filter like :meth:`Stage.select`, but list only the directory given in ``prefix``."""
        folder = prefix.rpartition("/")[0]
        selected = super().select(prefix, *args, **kwargs)
        return replace(selected, subfolder=max(self.subfolder, folder, key=len))

    def lines(self, entries: DataFrame | None = None) -> DataFrame:
        reader = self.spark.read.format("text").option("lineSep", "\n")
        scanned_df = self._scan(reader, entries).drop("size_bytes")
        lines_df = add_row_number_by_key(scanned_df, "line_no", ["file_name"], "split")
        return lines_df.select(
            "file_name", "line_no", "arrived_at", col("value").alias("line")
        )

    def files(self, entries: DataFrame | None = None) -> DataFrame:
        return _include_empty_files(self._texts(entries), entries, "body")

    def contents(self, entries: DataFrame | None = None) -> DataFrame:
        binary_df = self._scan(self.spark.read.format("binaryFile"), entries)
        return _include_empty_files(binary_df, entries, "content")

    def listing(self) -> DataFrame:
        return self.with_empty_files(self.entries())

    @property
    def _absolute_root(self) -> str:
        return filesystem.absolute_path(self.spark, self.root).rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _relative(self, location: Column) -> Column:
        without_scheme_and_host = regexp_replace(location, r"\A[^:/]+:(?://[^/]*)?", "")
        return substr(without_scheme_and_host, lit(len(self._absolute_root) + 2))

    def _selected(self, df: DataFrame) -> DataFrame:
        return reduce(lambda acc, condition: acc.where(condition), self.conditions, df)

    def _binary_files(self) -> DataFrame:
        return self._load(self.spark.read.format("binaryFile"), None)

    def _entries_of(self, binary_df: DataFrame) -> DataFrame:
        entries = binary_df.select(
            self._relative(col("path")).alias("file_name"),
            col("length").alias("size_bytes"),
            to_utc_ntz(col("modificationTime")).alias("arrived_at"),
        )
        return self._selected(entries)

    def _texts(self, entries: DataFrame | None) -> DataFrame:
        text_df = self._scan(
            self.spark.read.format("text").option("wholetext", True), entries
        )
        text = col("value")
        body = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
            text
        )
        return text_df.withColumn("body", body)

    def _scan(self, reader: DataFrameReader, entries: DataFrame | None) -> DataFrame:
        """Read the files with ``reader``, adding file metadata and the split's start offset."""
        if entries is None:
            return self._selected(self._with_origin(self._load(reader, None)))
        df = self._selected(entries)
        return self._in_batches(
            df, lambda names: self._with_origin(self._load(reader, names))
        )

    def _in_batches(
        self, entries: DataFrame, read_batch: Callable[[Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Call ``read_batch`` on each batch of file names and union the results.

        Each result is materialized before the next batch of files is read.
        """
        names = (
            entries.select("file_name").hint("rebalance", "file_name").toLocalIterator()
        )
        batches = batched((name for (name,) in names), self.files_per_batch)
        materialized_dfs = []
        batch_df = read_batch(next(batches, ()))
        for batch in batches:
            materialized_dfs.append(written(batch_df))
            batch_df = read_batch(batch)
        return union_all([*materialized_dfs, batch_df])

    def _modification_times(self, names: Sequence[str]) -> DataFrame:
        mtimes = [
            (name, filesystem.modified(self.spark, self._path(name))) for name in names
        ]
        return create_literal_df(
            self.spark, mtimes, "file_name string, modified timestamp"
        )

    def _load(self, reader: DataFrameReader, names: Sequence[str] | None) -> DataFrame:
        if names is None:
            folder = self._path(self.subfolder)
            folder_exists = not self.subfolder or filesystem.exists(self.spark, folder)
            names = [self.subfolder] if folder_exists else []
        paths = [filesystem.literal_path(self._path(name)) for name in names]
        # Cap listing parallelism: by default, Spark runs one task per directory in large listings.
        num_tasks = max(self.spark.sparkContext.defaultParallelism, 8)
        with setting(self.spark, _LISTING_PARALLELISM_KEY, str(num_tasks)):
            return reader.option("recursiveFileLookup", True).load(paths)

    def _with_origin(self, scanned_df: DataFrame) -> DataFrame:
        return scanned_df.select(
            "*",
            self._relative(_decode_uri(col("_metadata.file_path"))).alias("file_name"),
            col("_metadata.file_size").alias("size_bytes"),
            to_utc_ntz(col("_metadata.file_modification_time")).alias("arrived_at"),
            col("_metadata.file_block_start").alias("split"),
        )


def split_into_lines(files_df: DataFrame) -> DataFrame:
    """Split whole files into numbered lines. A trailing line feed does not add an empty line."""
    body = col("body")
    line_array = when(body != "", split(drop_suffix(body, "\n"), "\n"))
    lines_df = files_df.select("*", posexplode(line_array).alias("position", "line"))
    line_no = col("position").cast("bigint") + 1
    return lines_df.select("file_name", line_no.alias("line_no"), "arrived_at", "line")


def _decode_uri(uri: Column) -> Column:
    return url_decode(F.replace(uri, lit("+"), lit("%2B")))


def _include_empty_files(
    df: DataFrame, entries: DataFrame | None, col_name: str
) -> DataFrame:
    """Select ``col_name`` for each scanned file, adding an empty value for zero-byte entries."""
    files_df = df.select("file_name", "arrived_at", col_name)
    if entries is None:
        return files_df
    empty = lit("").cast(files_df.schema[col_name].dataType)
    return files_df.union(
        entries.where("size_bytes = 0").select("file_name", "arrived_at", empty)
    )
