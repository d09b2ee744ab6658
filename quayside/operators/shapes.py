"""Schema inference and profiling for arbitrary JSON documents.

Input rows have valid JSON text in ``line`` and its variant in ``doc``. A single expression
traverses each document breadth-first to any depth, so only partial aggregates per path are shuffled.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    desc,
    element_at,
    explode_outer,
    flatten,
    get,
    length,
    lit,
    ltrim,
    map_entries,
    posexplode_outer,
    regexp_count,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from quayside.frames import with_column_evaluated_once
from quayside.functions import variants
from quayside.operators.documents import depth_upper_bound
from quayside.operators.relationalize import Leaf

_NODES_SCHEMA = (
    "array<struct<path: string, pointer: string, kind: string, value: variant>>"
)
_BIGINT_DIGITS = 18
_DECIMAL_DIGITS = 38


def profile_paths(docs_df: DataFrame) -> DataFrame:
    """Return the value count, document count and first arrival time per path and JSON type.

    Paths look like ``$.events[].f``. Requires an ``arrived_at`` column.
    """
    nodes = _flatten_nodes(col("doc"), spell_key=lambda key: key)
    labels = transform(nodes, lambda node: concat_ws(" ", node["kind"], node["path"]))
    labeled_df = with_column_evaluated_once(docs_df, "labels", labels)
    labeled_df = with_column_evaluated_once(
        labeled_df, "distinct", array_distinct("labels")
    )
    exploded_df = labeled_df.select(
        "arrived_at",
        size("labels").alias("values"),
        posexplode_outer(concat("labels", "distinct")).alias("place", "label"),
    )
    is_value = col("place") < col("values")
    parts = split("label", " ", 2)
    totals_df = exploded_df.groupBy("label").agg(
        count_if(is_value).alias("value_count"),
        count_if(~is_value).alias("doc_count"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    return totals_df.select(
        parts[1].alias("path"), parts[0].alias("kind"), *totals_df.columns[1:]
    )


@dataclass
class Shape:
    """A node of the inferred schema: the JSON types seen at one path, and its child nodes."""

    kinds: set[str] = field(default_factory=set)
    members: dict[str, "Shape"] = field(default_factory=dict)
    element: "Shape | None" = None
    number_type: str | None = None

    def at(self, path: str) -> "Shape":
        """Get or create the node at ``path``, whose keys are hex-encoded."""
        shape = self
        for segment in re.findall(r"\[\]|\.[0-9A-F]*", path):
            if segment == "[]":
                shape.element = shape.element or Shape()
                shape = shape.element
            else:
                key = bytes.fromhex(segment[1:]).decode(errors="replace")
                shape = shape.members.setdefault(key, Shape())
        return shape

    def leaves(self, name: str, value: Column) -> Iterator[Leaf]:
        """Yield the flattened columns and arrays of a variant with this schema.

        A path with mixed types gets one column per type, such as ``rv.string`` and ``rv.array``,
        so no value is lost. Empty containers with no known children are kept as ``[]`` or ``{}``.
        """
        json_types = sorted(self.kinds - {"null"}) or ["string"]
        for json_type in json_types:
            path = name
            text = variants.strip_number_marker(variants.text_at(value))
            if len(json_types) > 1:
                path = f"{name}.{json_type}"
                text = when(variants.kind_at(value) == json_type, text)
            if json_type == "array" and self.element:
                yield Leaf(path, variants.elements_at(value), self.element.leaves)
            elif json_type == "object" and self.members:
                for key, shape in sorted(self.members.items()):
                    yield from shape.leaves(f"{path}.{key}", _get_member(value, key))
            elif json_type in ("array", "object"):
                yield Leaf(path, when(text.isin("[]", "{}"), text))
            else:
                sql_type = {"number": self.number_type, "boolean": "boolean"}.get(
                    json_type, "string"
                )
                yield Leaf(path, text.cast(sql_type))


def discover_leaves(
    docs_df: DataFrame, name: str, max_paths: int = 500, depth: int = 16
) -> list[Leaf]:
    """Infer the flattened columns and arrays needed to hold every value in the documents.

    The ``max_paths`` most frequent paths, up to ``depth`` levels deep, get their own columns.
    Scalars on any remaining paths, e.g. from dynamic keys, go to the overflow array ``other`` as
    a JSON pointer ``key``, a ``kind`` and a text ``value``, so no process has to hold every key.
    """
    doc, node = col("doc"), col("node")
    # Hex-encode keys so that dots and brackets in them aren't mistaken for path separators.
    nodes_df = with_column_evaluated_once(
        docs_df, "nodes", _flatten_nodes(doc, spell_key=F.hex)
    )
    number_text = when(
        node["kind"] == "number",
        variants.strip_number_marker(node["value"].cast("string")),
    )
    number_parts = split(ltrim(number_text, lit("-")), r"\.")
    scale = when(number_text.rlike("[eE]"), _DECIMAL_DIGITS).otherwise(
        length(get(number_parts, 1))
    )
    # Add one marker node with a null kind per path and document, to count documents.
    # A parent path is always at least as frequent as its children.
    doc_markers = transform(
        array_distinct(col("nodes")["path"]), lambda path: _build_node(path)
    )
    top_paths = (
        nodes_df.select(
            explode_outer(concat("nodes", doc_markers.cast(_NODES_SCHEMA))).alias(
                "node"
            )
        )
        .groupBy(node["path"].alias("path"))
        .agg(
            count_if(node["kind"].isNull()).alias("documents"),
            collect_set(node["kind"]).alias("kinds"),
            F.max(length(get(number_parts, 0))).alias("whole_digits"),
            F.max(scale).alias("fraction_digits"),
        )
        .withColumn("too_deep", regexp_count("path", lit(r"[.\[]")) > depth)
        .orderBy("too_deep", desc("documents"), "path")
        .take(max_paths + 1)
    )

    root = Shape()
    selected_paths = [row for row in top_paths[:max_paths] if not row.too_deep]
    for row in selected_paths:
        shape = root.at(row.path)
        shape.kinds = set(row.kinds)
        shape.number_type = _infer_numeric_type(
            row.whole_digits or 0, row.fraction_digits or 0
        )
    leaves = list(root.leaves(name, doc))
    if len(selected_paths) < len(top_paths):
        leaves.append(_build_overflow_leaf(doc, [row.path for row in selected_paths]))
    return leaves


def _build_overflow_leaf(doc: Column, known_paths: list[str]) -> Leaf:
    def is_overflow(node: Column) -> Column:
        return ~node["path"].isin(known_paths) & ~node["kind"].isin("array", "object")

    def expand_node(_path: str, node: Column) -> list[Leaf]:
        text = variants.strip_number_marker(variants.text_at(node["value"]))
        return [
            Leaf("key", node["pointer"]),
            Leaf("kind", node["kind"]),
            Leaf("value", text),
        ]

    return Leaf(
        "other",
        F.filter(_flatten_nodes(doc, F.hex, with_pointers=True), is_overflow),
        expand_node,
    )


def _build_node(
    path: Column, pointer: Column | None = None, value: Column | None = None
) -> Column:
    json_type = None if value is None else variants.kind_at(value)
    fields = {"path": path, "pointer": pointer, "kind": json_type, "value": value}
    return struct(*[lit(expr).alias(name) for name, expr in fields.items()])


def _flatten_nodes(
    doc: Column, spell_key: Callable[[Column], Column], with_pointers=False
) -> Column:
    """Return a ``_NODES_SCHEMA`` array with a node for the document and each nested value."""

    def get_children(parent: Column) -> Column:
        def build_child(
            segment: Column, pointer_token: Column, value: Column
        ) -> Column:
            pointer = None
            if with_pointers:
                for char, escaped in (("~", "~0"), ("/", "~1")):
                    pointer_token = replace(pointer_token, lit(char), lit(escaped))
                pointer = concat(parent["pointer"], lit("/"), pointer_token)
            return _build_node(concat(parent["path"], segment), pointer, value)

        members = transform(
            map_entries(variants.members_at(parent["value"])),
            lambda entry: build_child(
                concat(lit("."), spell_key(entry.key)), entry.key, entry.value
            ),
        )
        elements = transform(
            variants.elements_at(parent["value"]),
            lambda value, index: build_child(lit("[]"), index.cast("string"), value),
        )
        children = when(parent["kind"] == "object", members)
        return children.when(parent["kind"] == "array", elements).otherwise(array())

    def append_next_level(levels: Column, _: Column) -> Column:
        return concat(
            levels, array(flatten(transform(element_at(levels, -1), get_children)))
        )

    initial_levels = array(array(_build_node(lit("$"), lit(""), doc))).cast(
        f"array<{_NODES_SCHEMA}>"
    )
    return flatten(
        aggregate(
            sequence(lit(1), depth_upper_bound(col("line"))),
            initial_levels,
            append_next_level,
        )
    )


def _infer_numeric_type(integer_digits: int, scale: int) -> str:
    """Return the narrowest lossless numeric type, falling back to string if none fits."""
    precision = integer_digits + scale
    if scale == 0 and precision <= _BIGINT_DIGITS:
        return "bigint"
    return f"decimal({precision},{scale})" if precision <= _DECIMAL_DIGITS else "string"


def _get_member(value: Column, key: str) -> Column:
    if re.fullmatch(r"\w+", key, re.ASCII):
        return variants.value_at(value, f"$.{key}")
    return try_element_at(variants.members_at(value), lit(key))
