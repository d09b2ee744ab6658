"""Bulk loads and insert-only merges for Parquet and database tables."""

from collections.abc import Mapping, Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame

from quayside.operators.merge import (
    build_range_filter,
    find_unmatched_rows,
    find_unmatched_rows_null_safe,
)
from quayside.session import cached, run_concurrently, temporary_folder, written
from quayside.sinks.table import Table, Transform
from quayside.sinks.warehouse import Warehouse
from quayside.sources.database import Database, DatabaseTable

Target = Table | DatabaseTable


class IfExists(StrEnum):
    """Bulk load behavior when the target table already exists, even if it is empty."""

    FAIL = "fail"
    APPEND = "append"
    REPLACE = "replace"


class LoadReport(NamedTuple):
    status: str
    rows_before: int
    rows_after: int
    rows_inserted: int


def bulk_load(target: Target, df: DataFrame, if_exists: IfExists) -> LoadReport:
    """Write ``df`` and report row counts before and after. A refused load does not raise."""
    if_exists = IfExists(if_exists)
    rows_before = target.count()
    if if_exists is IfExists.FAIL and target.exists():
        return LoadReport("REFUSED", rows_before, rows_before, 0)
    if if_exists is IfExists.REPLACE:
        target.replace(df)
    else:
        target.append(df)
    rows_after = target.count()
    rows_retained = 0 if if_exists is IfExists.REPLACE else rows_before
    return LoadReport("LOADED", rows_before, rows_after, rows_after - rows_retained)


def replace_tables(
    store: Warehouse | Database, dfs_by_name: Mapping[str, DataFrame]
) -> dict[str, Target]:
    """Overwrite each named table with its DataFrame. Database tables are written sequentially."""
    tables = {name: store.table(name, df.schema) for name, df in dfs_by_name.items()}
    if isinstance(store, Warehouse):
        run_concurrently(
            store.spark, lambda name: tables[name].replace(dfs_by_name[name]), tables
        )
    else:
        for name, table in tables.items():
            table.replace(dfs_by_name[name])
    return tables


def merge_unmatched(
    target: Table, source: DataFrame, keys: Sequence[str], tag: str
) -> None:
    """Apply the equivalent of an insert-only SQL ``MERGE``, at most once per ``tag``.

    The tag makes retries idempotent. Without it, every merge would reinsert rows with null keys.
    """
    if target.has(tag) or not target.exists():
        return target.append(source, tag)
    with temporary_folder(target.spark) as temp_dir:
        source = written(source, f"{temp_dir}/source")
        target.append(
            find_unmatched_rows(source, _prune_target(target, source, keys), keys), tag
        )


def merge_new_keys(target: Table, source: DataFrame, keys: Sequence[str]) -> None:
    """Insert one row for each key missing from the target. The merge is idempotent."""
    _insert_new_keys(target, source, keys, lambda df: _prune_target(target, df, keys))


def merge_messages(
    target: Target, source: DataFrame, sequence_col: str, position_col: str
) -> None:
    """Merge messages like :func:`merge_new_keys`, scanning only each sequence's position range."""

    def read_matching_ranges(df: DataFrame) -> DataFrame:
        return target.read().where(build_range_filter(df, sequence_col, position_col))

    _insert_new_keys(target, source, [sequence_col, position_col], read_matching_ranges)


def _prune_target(target: Table, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Read the target, pruned to the source's dates if it is date-partitioned on a merge key."""
    return target.read_days(source) if target.days_of in keys else target.read()


def _insert_new_keys(
    target: Target, source: DataFrame, keys: Sequence[str], read_candidates: Transform
) -> None:
    source = source.dropDuplicates(list(keys))
    if not target.exists():
        return target.append(source)
    with cached(source):
        target.append(
            find_unmatched_rows_null_safe(source, read_candidates(source), keys)
        )
