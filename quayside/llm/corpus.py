"""Spark utilities shared by the operators: document selection and temporary staging tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    crc32,
    lit,
    min_by,
    struct,
    to_json,
    translate,
    xxhash64,
)

from quayside.frames import column
from quayside.operators.joins import lookup_join
from quayside.session import setting, temporary_folder, written

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return documents.select(
        column(id_column).cast("bigint").alias("doc_id"),
        coalesce(column(text_column).cast("string"), lit("")).alias("text"),
    )


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and clean up the shuffle files used to compute it."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return written(df.select("*"), folder)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a :func:`materialize` wrapper whose tables are deleted when the context exits."""
    with temporary_folder(spark) as folder:
        table_ids = count()
        yield lambda df: materialize(df, f"{folder}/{next(table_ids)}")


def assign_fold(doc_id: Column | str, num_folds: int) -> Column:
    """Assign each ID a deterministic fold: the CRC-32 of its string form modulo ``num_folds``."""
    doc_id = column(doc_id) if isinstance(doc_id, str) else doc_id
    return crc32(doc_id.cast("string").cast("binary")) % num_folds


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def dedup_sort_key() -> Column:
    """Return a sort key ordering by ``doc_id`` (nulls last), then ``text_hash``, then ``row``."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "row")


def kept_rows(
    documents: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Filter ``documents`` to the rows marked ``kept`` in ``decisions``, preserving all columns.

    The join key is ``doc_id`` plus ``text_hash`` (the ``xxhash64`` of the text), so IDs may be null
    or duplicated. If only some of the rows sharing a key are marked ``kept``, one is retained.
    """
    removals_df = materialize(
        decisions.groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .where(~col("all_stay"))
        .drop("all_stay")
    )
    join_key = struct(
        column(id_column).cast("bigint").alias("doc_id"),
        xxhash64(coalesce(column(text_column), lit(""))).alias("text_hash"),
    )
    keyed_df = documents.select(join_key.alias("key"), struct("*").alias("whole"))
    joined_df = lookup_join(keyed_df, removals_df, ["key"], "left")
    retained_df = joined_df.where(col("one_stays").isNull()).select("whole")
    if not removals_df.where("one_stays").isEmpty():
        canonical_row = min_by("whole", xxhash64(to_json("whole"))).alias("whole")
        retained_df = retained_df.union(
            joined_df.where("one_stays")
            .groupBy("key")
            .agg(canonical_row)
            .select("whole")
        )
    return retained_df.select("whole.*")
