"""Normalize nested rows into flat tables linked by surrogate keys, and join them back."""

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    lit,
    map_entries,
    posexplode,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from quayside.frames import column, quoted, union_all, unique_name
from quayside.operators.numbering import add_row_number

# Metadata key on a join key column that names the child table holding the array's elements.
_CHILD_TABLE = "child_table"
_MAX_TABLE_NAME_LENGTH = 120


class Leaf(NamedTuple):
    """A flattened column. For arrays, ``expand`` maps an element's name and value to its leaves."""

    name: str
    value: Column
    expand: Callable[[str, Column], Iterable["Leaf"]] | None = None


def relationalize(
    df: DataFrame, root_name: str, leaves: Iterable[Leaf] | None = None
) -> dict[str, DataFrame]:
    """Split ``df`` into a root table and one child table per array, at any depth.

    Each array is replaced by a surrogate key, the 1-based row number within its table. The
    array's elements go to the table ``<root>_<array>``, with that key as ``id``, their 0-based
    position as ``index``, and their value as ``<array>.val``. Null and empty arrays produce
    no child rows.

    By default the root's ``leaves`` are derived from the schema: structs become dotted columns,
    and maps are treated as arrays of entries.
    """
    if leaves is None:
        fields = df.schema
        leaves = (
            leaf
            for f in fields
            for leaf in _iter_leaves(f.name, column(f.name), f.dataType)
        )
    tables, table_names = {}, [root_name]
    queue = deque([(root_name, df, list(leaves))])
    while queue:
        table_name, nested_df, table_leaves = queue.popleft()
        if any(leaf.expand for leaf in table_leaves):
            nested_df = add_row_number(nested_df, "_key")
        key, columns = col("_key"), {}
        for leaf in table_leaves:
            path = unique_name(leaf.name, columns)
            if leaf.expand is None:
                columns[path] = leaf.value.alias(path)
                continue
            table_names.append(
                unique_name(_child_table_name(root_name, path), table_names)
            )
            columns[path] = key.alias(path, metadata={_CHILD_TABLE: table_names[-1]})
            exploded_df = nested_df.select(key.alias("id"), posexplode(leaf.value))
            key_leaves = [Leaf("id", col("id")), Leaf("index", col("pos"))]
            value_leaves = leaf.expand(f"{path}.val", col("col"))
            queue.append((table_names[-1], exploded_df, [*key_leaves, *value_leaves]))
        tables[table_name] = nested_df.select(*columns.values())
    return tables


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables returned by :func:`relationalize` under a common schema.

    A child row is the array element at ``index`` of the ``parent_table`` row whose
    ``parent_column`` equals its ``id``. ``cells`` holds the other non-null columns as flat JSON.
    """
    parents = {
        field.metadata[_CHILD_TABLE]: (name, field.name)
        for name, df in tables.items()
        for field in df.schema
        if _CHILD_TABLE in field.metadata
    }

    def to_common_schema(name: str, df: DataFrame) -> DataFrame:
        key_cols = ("id", "index") if name in parents else ()
        parent_table, parent_column = parents.get(name, (None, None))
        row_id, index = map(col, key_cols) if key_cols else (lit(None), lit(None))
        return df.select(
            lit(name).alias("table_name"),
            lit(parent_table).cast("string").alias("parent_table"),
            lit(parent_column).cast("string").alias("parent_column"),
            row_id.cast("bigint").alias("id"),
            index.cast("int").alias("index"),
            to_json(struct(*map(quoted, df.drop(*key_cols).columns))).alias("cells"),
        )

    return union_all(to_common_schema(name, df) for name, df in tables.items())


def rebuild_list(
    parent_df: DataFrame, child_df: DataFrame, array_col: str
) -> DataFrame:
    """Replace the surrogate key in the parent's ``array_col`` with the array from ``child_df``.

    A null array is restored as empty, and a null struct as a struct of nulls. Each collected
    group originally came from a single row, so it fits in one row.
    """
    prefix = f"{array_col}.val"
    fields = [
        column(path).alias(path.removeprefix(f"{prefix}."))
        for path in child_df.columns
        if path.startswith(f"{prefix}.")
    ]
    element = struct(*fields) if fields else column(prefix)
    sorted_items = array_sort(collect_list(struct("index", element.alias("element"))))
    arrays_df = child_df.groupBy(col("id").alias("_key")).agg(
        sorted_items["element"].alias("_list")
    )
    joined_df = parent_df.join(arrays_df, column(array_col) == col("_key"), "left")
    return joined_df.withColumn(array_col, coalesce("_list", array())).drop(
        "_key", "_list"
    )


def _child_table_name(root_name: str, path: str) -> str:
    return re.sub(r"\W", "_", f"{root_name}_{path}", flags=re.ASCII)[
        :_MAX_TABLE_NAME_LENGTH
    ]


def _iter_leaves(path: str, value: Column, kind: DataType) -> Iterator[Leaf]:
    if isinstance(kind, StructType):
        for field in kind:
            yield from _iter_leaves(
                f"{path}.{field.name}", value[field.name], field.dataType
            )
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        yield from _iter_leaves(path, map_entries(value), ArrayType(entry_type))
    elif isinstance(kind, ArrayType):
        yield Leaf(path, value, partial(_iter_leaves, kind=kind.elementType))
    else:
        yield Leaf(path, value)
