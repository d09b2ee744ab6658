"""Equi-joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from quayside.frames import column
from quayside.session import checkpoint_dataframe

BROADCAST_BYTES_SETTING = "spark.quayside.join.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.quayside.join.hotKeyRows"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_DEFAULT_HOT_KEY_ROWS = 10_000
_SALTS_PER_TASK = 4
_MAX_SALTED_KEYS = 100_000
_ROW_OVERHEAD_BYTES = 32
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the broadcast join threshold, in bytes, for the session of ``df``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def estimate_size_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the uncompressed in-memory size of rows of ``schema``."""
    row_size = lit(_ROW_OVERHEAD_BYTES + 8 * len(schema)).cast("bigint")
    for field in schema:
        value = column(field.name)
        if isinstance(field.dataType, _NESTED_TYPES):
            value = to_json(value)
        elif not isinstance(field.dataType, StringType | BinaryType):
            continue
        row_size += coalesce(octet_length(value), lit(0))
    return coalesce(F.sum(row_size), lit(0))


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a ``lookup`` table of unknown size.

    The lookup's size is estimated first. A small one is broadcast to avoid shuffling ``df``;
    a large one is joined with :func:`salted_join`. ``how`` is inner, left, left_semi or left_anti.
    """
    if lookup.agg(estimate_size_bytes(lookup.schema)).first()[
        0
    ] <= get_broadcast_threshold(df):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def build_hot_key_marker(
    df: DataFrame, keys: Sequence[str], output_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Find the hottest keys of ``df`` and return a transform that adds ``output_column``.

    The column holds the number of tasks needed for a hot key's rows, and is null for other keys.
    """
    rows_per_task = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    key_hash = xxhash64(*keys)
    hot_keys = checkpoint_dataframe(
        df.groupBy(key_hash.alias("_key_hash"))
        .agg(ceil(count("*") / rows_per_task).alias(output_column))
        .where(col(output_column) > 1)
        .orderBy(desc(output_column))
        .limit(_MAX_SALTED_KEYS)
    )
    join_condition = key_hash == col("_key_hash")
    return lambda input_df: input_df.join(
        broadcast(hot_keys), join_condition, "left"
    ).drop("_key_hash")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    strategy: Literal["merge", "shuffle_hash"] = "merge",
) -> DataFrame:
    """Shuffle join that salts each hot key of ``df`` across tasks in proportion to its row count.

    Only the lookup rows of hot keys are replicated. A row's salt is derived from its values and
    its input partition, so it is deterministic on task retry and duplicate rows are still spread
    out. Keys beyond the hottest ones are joined unsalted, with the same result.
    """
    max_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    mark_hot_keys = build_hot_key_marker(df, keys, "_shares")

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return mark_hot_keys(side).withColumn("_salt", salt).drop("_shares")

    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys).distinct()
    # Equal keys only have the same hash if their types match.
    schema = df.schema.toNullable()
    lookup = lookup.withColumns(
        {key: col(key).cast(schema[key].dataType) for key in keys}
    )
    num_salts = least(coalesce("_shares", lit(1)), lit(max_salts)).cast("int")
    scalar_columns = [
        column(field.name)
        for field in df.schema
        if not isinstance(field.dataType, _NESTED_TYPES)
    ]
    row_hash = F.hash(*keys, *scalar_columns).cast("bigint")
    left = add_salt(df, pmod(row_hash + spark_partition_id(), num_salts).cast("int"))
    right = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return left.join(right.hint(strategy), [*keys, "_salt"], how).drop("_salt")


def align_by_position(
    df: DataFrame, position_columns: Sequence[str], sides: Mapping[str, Column]
) -> DataFrame:
    """Combine the values of several interleaved join sides into one row per position.

    Each expression in ``sides`` must be null outside that side's rows, with at most one row per
    position. This is a full outer join of any number of sides in one scan and one shuffle.
    """
    projected = df.select(
        *position_columns, *[value.alias(name) for name, value in sides.items()]
    )
    aggregates = [any_value(name, ignoreNulls=True).alias(name) for name in sides]
    return projected.groupBy(*position_columns).agg(*aggregates)
