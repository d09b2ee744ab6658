"""Selecting the source rows that an insert-only merge adds to its target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct

from quayside.operators.joins import salted_join

# The ranges form one predicate, which must stay small. Beyond this limit, sequences share ranges.
_MAX_RANGES = 128


def find_unmatched_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that ``WHEN NOT MATCHED THEN INSERT`` would insert, reading the target once.

    Source rows that share a new key are all kept, and a key containing a null never matches.
    """
    return salted_join(source, target, keys, "left_anti")


def find_unmatched_rows_null_safe(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, using null-safe equality.

    Keys must be unique on both sides, so the join needs no skew handling.
    """
    target_keys = target.select(struct(*keys).alias("_seen"))
    return source.join(target_keys, struct(*keys) == col("_seen"), "left_anti")


def build_range_filter(
    source: DataFrame, sequence_column: str, position_column: str
) -> Column:
    """Build a predicate that covers each sequence's range of positions in ``source``.

    Both columns are integers, such as a topic's partition and offset. The bounds are pushed down
    to the scan, so a merge skips old data in a large target but still covers late-arriving rows.
    """
    bounds = [
        agg_func(name)
        for name in (sequence_column, position_column)
        for agg_func in (F.min, F.max)
    ]
    ranges = (
        source.groupBy(pmod(sequence_column, _MAX_RANGES))
        .agg(*bounds)
        .dropna()
        .collect()
    )
    predicate = col(sequence_column).isNull() | col(position_column).isNull()
    for _, min_seq, max_seq, min_pos, max_pos in ranges:
        predicate |= col(sequence_column).between(min_seq, max_seq) & col(
            position_column
        ).between(min_pos, max_pos)
    return predicate
