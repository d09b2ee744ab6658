"""Tests that nested rows and documents can be reconstructed from their flattened tables."""

import json
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from quayside.operators import shapes
from quayside.operators.documents import to_lossless_document, parse_json_objects
from quayside.operators.relationalize import rebuild_list, relationalize
from quayside.plans.devices import queries as devices
from quayside.plans.members import queries as members
from quayside.plans.members.sql import HISTORY
from tests.comparison import assert_same_rows, make_df, collect_sorted_rows, run_sql
from tests.odd_inputs import write_parquet


def test_relationalize_flattens_structs_maps_and_nested_arrays():
    schema = """
        who struct<name:string,tags:array<string>>, grid array<array<int>>, marks map<string,int>
    """
    row = {"name": "a", "tags": ["x", None, "x"]}, [[1, 2], [], None, [3]], [("m", 5)]
    tables = relationalize(make_df([row], schema), "t")
    assert {name: table.columns for name, table in tables.items()} == {
        "t": ["who.name", "who.tags", "grid", "marks"],
        "t_who_tags": ["id", "index", "who.tags.val"],
        "t_grid": ["id", "index", "grid.val"],
        "t_marks": ["id", "index", "marks.val.key", "marks.val.value"],
        "t_grid_val": ["id", "index", "grid.val.val"],
    }
    grid_df = rebuild_list(tables["t_grid"], tables["t_grid_val"], "grid.val")
    root_df = rebuild_list(
        rebuild_list(tables["t"], grid_df, "grid"), tables["t_who_tags"], "who.tags"
    )
    assert_same_rows(root_df, [("a", ("x", None, "x"), ((1, 2), (), (), (3,)), 1)])


def test_history_child_rows_regroup_into_original_arrays(spark, input_folder):
    actual = defaultdict(list)
    for table, key, *element in collect_sorted_rows(
        members.member_history_relationalize(spark, input_folder)
    ):
        actual[key].append((table, *element))

    expected = []
    history = run_sql(input_folder, HISTORY).to_pylist()
    for row in history:
        root_ids = row["id"], row["organization_id"], row["legislative_period_id"]
        arrays = {name: value for name, value in row.items() if isinstance(value, list)}
        expected.append(
            [
                (
                    f"hist_root_{name}",
                    index,
                    *[*(element or {}).values(), None, None, None][:3],
                    *root_ids,
                )
                for name, elements in arrays.items()
                for index, element in enumerate(elements)
            ]
        )

    assert set(actual) <= set(range(1, len(history) + 1))
    assert sum(map(len, actual.values())) == sum(map(len, expected))
    non_empty_groups = filter(None, expected)
    assert Counter(map(frozenset, actual.values())) == Counter(
        map(frozenset, non_empty_groups)
    )


def read_valid_documents(folder: str) -> dict[tuple, dict]:
    documents = {}
    for row in run_sql(folder, "FROM device_docs").to_pylist():
        try:
            value = json.loads(row["doc"], parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            continue
        if isinstance(value, dict):
            documents[row["file_name"], row["doc_no"]] = value
    return documents


def test_every_document_scalar_is_reachable_from_root_row(spark, input_folder):
    def iter_document_scalars(value, positions, key=""):
        if isinstance(value, dict):
            for name, member in value.items():
                yield from iter_document_scalars(member, positions, name)
        elif isinstance(value, list):
            for index, element in enumerate(value):
                yield from iter_document_scalars(element, (*positions, index), key)
        elif value is not None:
            yield positions, key.rpartition(".")[2], type(value), value

    rows = devices.device_relationalize_any_depth(spark, input_folder).collect()
    rows_by_parent = defaultdict(list)
    for row in rows:
        rows_by_parent[row.parent_table, row.parent_column, row.id].append(row)

    array_columns = {(row.parent_table, row.parent_column) for row in rows}

    def iter_row_scalars(row, positions):
        for name, cell in json.loads(
            row.cells, parse_float=Decimal, parse_int=Decimal
        ).items():
            assert not isinstance(cell, dict | list)
            if (row.table_name, name) in array_columns:
                for child in rows_by_parent.pop((row.table_name, name, cell), []):
                    yield from iter_row_scalars(child, (*positions, child["index"]))
            elif name not in ("file_name", "doc_no") and cell not in ("{}", "[]"):
                generated_parts = {
                    "val",
                    "string",
                    "number",
                    "boolean",
                    "array",
                    "object",
                }
                key = [
                    part
                    for part in name.removesuffix("_2").split(".")
                    if part not in generated_parts
                ][-1]
                value = Decimal(cell) if name.endswith(".number") else cell
                yield positions, key, type(value), value

    actual = Counter()
    for root in rows_by_parent.pop((None, None, None)):
        root_cells = json.loads(root.cells)
        actual.update(
            iter_row_scalars(root, (root_cells["file_name"], root_cells["doc_no"]))
        )
    documents = read_valid_documents(input_folder).items()
    assert actual == Counter(
        scalar
        for doc_key, doc in documents
        for scalar in iter_document_scalars(doc, doc_key)
    )
    assert not rows_by_parent


def test_flattened_events_match_source_elements(spark, input_folder):
    expected = {
        (*doc_key, index): (event, len(event) if isinstance(event, dict) else None)
        for doc_key, doc in read_valid_documents(input_folder).items()
        if isinstance(doc.get("events"), list)
        for index, event in enumerate(doc["events"])
    }
    rows = devices.device_events_flatten(spark, input_folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (json.loads(row.value, parse_float=Decimal), row.key_count) == expected[
            row[:3]
        ]


def write_documents(folder, *docs):
    rows = [
        ("a.json", doc_no, datetime(2024, 3, 4), doc) for doc_no, doc in enumerate(docs)
    ]
    write_parquet(
        Path(devices.DEVICE_DOCS.path(folder)), rows, devices.DEVICE_DOCS.schema
    )
    return str(folder)


def test_relationalize_preserves_values_with_dynamic_keys(spark, tmp_path):
    folder = write_documents(
        tmp_path, *[f'{{"common":1,"k/{n}":{n}}}' for n in range(6_000)]
    )
    rows = devices.device_relationalize_any_depth(spark, folder).collect()
    roots = [json.loads(row.cells) for row in rows if row.parent_table is None]
    actual = {
        (root["doc_no"], key[4:], root[key])
        for root in roots
        for key in root
        if "/" in key
    }
    doc_no_by_join_key = {root["other"]: root["doc_no"] for root in roots}
    for row in rows:
        if row.parent_column == "other":
            cells = json.loads(row.cells)
            actual.add(
                (
                    doc_no_by_join_key[row.id],
                    cells["key"][1:].replace("~1", "/"),
                    int(cells["value"]),
                )
            )
    assert actual == {(n, f"k/{n}", n) for n in range(6_000)}
    assert all(root["doc.common"] == 1 for root in roots)


def test_profile_and_relationalize_handle_200_nesting_levels(spark, tmp_path):
    folder = write_documents(tmp_path, '{"a":[' * 100 + '"]}",1e999' + "]}" * 100)
    profile = devices.device_json_profile(spark, folder).collect()
    assert len(profile) == 202
    assert {row.kind for row in profile if row.path == "$" + ".a[]" * 100} == {
        "string",
        "number",
    }

    docs_df = parse_json_objects(devices.DEVICE_DOCS.read(spark, folder))
    docs_df = docs_df.withColumn("doc", to_lossless_document(docs_df.line, docs_df.doc))
    tables = relationalize(
        docs_df, "t", shapes.discover_leaves(docs_df, "doc", depth=2)
    )
    leaf_prefix = "/a/0" * 99 + "/a/"
    expected = [
        (f"{leaf_prefix}0", "string", "]}"),
        (f"{leaf_prefix}1", "number", "1e999"),
    ]
    assert_same_rows(tables["t_other"].select("key", "kind", "value"), expected)
