"""Consecutive row numbers without a global sort or a single-partition shuffle.

Rows are tagged with their index within their partition and materialized, so the indices are stable
across later reads and task retries. Only the partition sizes then need a cumulative sum.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from quayside.operators.joins import lookup_join
from quayside.session import checkpoint_dataframe, written

# monotonically_increasing_id() stores the 0-based index within a partition in this many low bits.
_ROW_IN_PARTITION_BITS = 33


def row_index_in_partition() -> Column:
    """Return each row's 0-based index within its partition."""
    return monotonically_increasing_id() % (1 << _ROW_IN_PARTITION_BITS)


def add_row_number(df: DataFrame, output_column: str) -> DataFrame:
    """Add ``output_column``, which numbers all rows from 1 in no particular order.

    The rows are materialized as Parquet, so each use of the result benefits from column pruning.
    """
    index_columns = {
        "_partition": spark_partition_id(),
        output_column: row_index_in_partition(),
    }
    indexed = written(df.withColumns(index_columns))
    partition_sizes = dict(indexed.groupBy("_partition").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), "_partition"
    )
    return indexed.withColumn(output_column, offset + col(output_column)).drop(
        "_partition"
    )


def add_row_number_by_key(
    df: DataFrame, output_column: str, keys: Sequence[str], block_column: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``block_column`` and then by read order.

    Rows with the same key and block must be contiguous within one partition, like the lines of a
    file split.
    """
    indexed = checkpoint_dataframe(
        df.withColumn("_stamp", monotonically_increasing_id())
    )
    block_stats = indexed.groupBy(*keys, block_column).agg(
        F.max("_stamp").alias("last_stamp"), count("*").alias("size")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*keys).orderBy(block_column)
    )
    offsets = block_stats.select(
        *keys, block_column, (cumulative_count - col("last_stamp")).alias("_shift")
    )
    joined = lookup_join(indexed, checkpoint_dataframe(offsets), [*keys, block_column])
    return joined.withColumn(output_column, col("_stamp") + col("_shift")).drop(
        "_stamp", "_shift"
    )
