"""Skew-resistant window operations that never send all rows of a hot key to a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from quayside.frames import union_all
from quayside.functions.times import MINUTE, time_bucket_index
from quayside.operators.joins import build_hot_key_marker

# Sizes of the sequence number buckets processed by a single task, as powers of two.
_RUN_BITS = (14, 28)
_COPIES_PER_CHUNK = 10_000


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    bucket_exprs: Sequence[Column],
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that depend on a row and at most ``lookback_rows`` preceding rows.

    Equivalent to applying ``build_columns`` over one window per key, but each key is first split
    into buckets that are processed in parallel. This resolves all but the first ``lookback_rows``
    rows of each bucket. Only those and the bucket's last ``lookback_rows`` rows are passed to the
    next, coarser bucket level, and finally to a window over the whole key.

    Each bucket must cover a contiguous range of rows, and ``order_by`` must have no ties.
    A null bucket represents all rows of its key, which are then resolved in a single pass.
    """
    is_pending = col("_open")
    is_head = col("_head")
    is_tail = col("_tail")
    temp_cols = ("_run", "_open", "_head", "_tail")
    remaining_df = df.withColumn("_open", lit(True))
    result_dfs = []
    for bucket in bucket_exprs:
        window = Window.partitionBy(*keys, "_run").orderBy(*order_by)
        # A plain null check would be pushed below the shuffle, preventing exchange reuse.
        is_bucketed = count("_run").over(window.rowsBetween(0, 0)) > 0
        boundary_flags = {
            "_head": is_bucketed & (row_number().over(window) <= lookback_rows),
            "_tail": is_bucketed
            & lead(is_pending, lookback_rows).over(window).isNull(),
        }
        bucketed_df = remaining_df.withColumn("_run", bucket).withColumns(
            boundary_flags
        )
        result_dfs.append(
            bucketed_df.withColumns(build_columns(window)).where(is_pending & ~is_head)
        )
        remaining_df = bucketed_df.where(is_head | is_tail).withColumn(
            "_open", is_pending & is_head
        )
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    result_dfs.append(
        remaining_df.withColumns(build_columns(key_window)).where(is_pending)
    )
    return union_all(result_df.drop(*temp_cols) for result_df in result_dfs)


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lead_cols: Mapping[str, str],
    tiebreak: Sequence[str] = (),
    bucket_seconds: int = 15 * MINUTE,
) -> DataFrame:
    """Add values from each key's next row in time; ``lead_cols`` maps new names to source columns.

    ``time_col`` and ``tiebreak`` together must be unique within a key. Rows are shuffled once. Only
    hot keys are split into buckets of ``bucket_seconds``, whose first and last rows are reshuffled.
    """
    newest_first = [desc(name) for name in (time_col, *tiebreak)]

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: lag(source).over(window) for name, source in lead_cols.items()}

    bucket = when(
        col("_hot").isNotNull(),
        struct(time_bucket_index(col(time_col), bucket_seconds)),
    )
    marked_df = build_hot_key_marker(df, keys, "_hot")(df)
    return with_lookback(
        marked_df, keys, newest_first, [bucket], 1, build_lead_columns
    ).drop("_hot")


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    window_size: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add ``aggregates`` over each row and the ``window_size - 1`` preceding rows of its key.

    ``sequence_col`` is an integer column that is unique within a key and may have gaps.
    """

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, Window.currentRow)
        return {name: aggregate.over(frame) for name, aggregate in aggregates.items()}

    bucket_exprs = [shiftright(sequence_col, bits) for bits in _RUN_BITS]
    return with_lookback(
        df,
        keys,
        [col(sequence_col)],
        bucket_exprs,
        window_size - 1,
        build_rolling_columns,
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked by ``order_by`` descending.

    Spark applies this limit in every task before the shuffle, so a hot key shuffles few rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*map(desc, order_by)))
    return df.withColumn("_rank", rank).where(col("_rank") <= n).drop("_rank")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the count in ``count_col``, distributing large counts across tasks."""
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_CHUNK))
    chunk_size = least(col(count_col) - col("_start"), lit(_COPIES_PER_CHUNK))
    chunks_df = df.where(col(count_col) > 0).withColumn("_start", explode(chunk_starts))
    repartitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks_df.columns
    )
    exploded_df = repartitioned_df.withColumn(
        "_copy", explode(sequence(lit(1), chunk_size))
    )
    return exploded_df.drop(count_col, "_start", "_copy")
