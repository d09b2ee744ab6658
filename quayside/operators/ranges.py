"""Range joins of integer points to inclusive ranges, implemented as equi-joins.

Integers are binned into grids with cell sizes of 16, 256, 4096, ... Each range is assigned to the
one or two cells it overlaps on the finest grid whose cell size is at least the range's length, and
each point probes its own cell on every grid in use. A cell holds at most 17 disjoint ranges, so a
point has few false-positive candidates regardless of the length or density of the ranges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    sequence,
    shiftleft,
    shiftright,
    try_add,
    try_subtract,
)

from quayside.operators.joins import (
    get_broadcast_threshold,
    lookup_join,
    estimate_size_bytes,
)
from quayside.session import checkpoint_dataframe

_GRID_STEP_BITS = 4
_MAX_GRID_BITS = 60


def join_ranges(
    df: DataFrame, point_col: str, ranges_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Inner join ``df`` to ``ranges_df`` on ``start_col <= point_col <= end_col``.

    Ranges may overlap or be duplicated; those with null or reversed bounds never match. The ranges
    are broadcast if their estimated size is within the threshold. Otherwise each distinct point is
    matched once, and the matches are joined back with hot keys salted.
    """
    cells_df = _explode_to_grid_cells(ranges_df, col(start_col), col(end_col))
    size_bytes, grid_bits = cells_df.agg(
        estimate_size_bytes(cells_df.schema), collect_set("_bits")
    ).first()
    cell_ids = [
        _cell_id(shiftright(point_col, bits), lit(bits)) for bits in sorted(grid_bits)
    ]

    def join_on_cell(points_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        probe_df = points_df.withColumn(
            "_cell", explode(array(*cell_ids).cast("array<bigint>"))
        )
        joined_df = probe_df.join(candidates_df, "_cell")
        return joined_df.where(
            col(point_col).between(col(start_col), col(end_col))
        ).drop("_cell", "_bits")

    if size_bytes <= get_broadcast_threshold(df):
        return join_on_cell(df, broadcast(cells_df))
    df = checkpoint_dataframe(df)
    matches_df = join_on_cell(df.select(point_col).distinct(), cells_df.hint("merge"))
    return lookup_join(df, checkpoint_dataframe(matches_df), [point_col])


def anti_join_ranges(
    df: DataFrame, point_col: str, ranges_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return the rows whose ``point_col`` is null or outside every range."""
    matches_df = join_ranges(
        df.select(point_col),
        point_col,
        ranges_df.select(start_col, end_col).distinct(),
        start_col,
        end_col,
    )
    return df.join(matches_df.select(point_col), point_col, "left_anti")


def find_overlapping_ranges(
    ranges_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Find each pair of distinct ranges that overlap; a duplicated range pairs with itself.

    Two ranges overlap if and only if the later one starts inside the earlier one, so only starts
    are looked up. Returns ``a_start, a_end, b_start, b_end, shared``, where ``a`` sorts first.
    """
    distinct_df = checkpoint_dataframe(
        ranges_df.where(col(start_col) <= col(end_col))
        .groupBy(col(start_col).alias("a_start"), col(end_col).alias("a_end"))
        .agg(count("*").alias("copies"))
    )
    later_df = distinct_df.select(
        col("a_start").alias("b_start"), col("a_end").alias("b_end")
    )
    a_sorts_first = expr(
        "a_start < b_start OR a_end < b_end OR (a_end = b_end AND copies > 1)"
    )
    overlap_size = try_add(try_subtract(least("a_end", "b_end"), "b_start"), lit(1))
    return (
        join_ranges(later_df, "b_start", distinct_df, "a_start", "a_end")
        .where(a_sorts_first)
        .select("a_start", "a_end", "b_start", "b_end", overlap_size.alias("shared"))
    )


def _explode_to_grid_cells(
    ranges_df: DataFrame, start: Column, end: Column
) -> DataFrame:
    length = end.cast("double") - start.cast("double") + 1
    grid_level = greatest(ceil(log2(length) / _GRID_STEP_BITS), lit(1))
    grid_bits = least(grid_level * _GRID_STEP_BITS, lit(_MAX_GRID_BITS)).cast("int")
    bits = col("_bits")
    cell_indices = sequence(
        *[call_function("shiftright", bound, bits) for bound in (start, end)]
    )
    return (
        ranges_df.where(start <= end)
        .withColumn("_bits", grid_bits)
        .withColumn("_cell", explode(cell_indices))
        .withColumn("_cell", _cell_id(col("_cell"), bits))
    )


def _cell_id(cell_index: Column, bits: Column) -> Column:
    """Pack the cell index and grid level into one bigint, the fastest key type for hash joins."""
    grid_level = (bits / _GRID_STEP_BITS).cast("bigint")
    return shiftleft(cell_index.cast("bigint"), _GRID_STEP_BITS).bitwiseOR(grid_level)
