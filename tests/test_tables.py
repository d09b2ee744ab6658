"""Tests for atomic table writes and version history."""

import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from quayside.operators.merge import build_range_filter
from quayside.sinks.table import KeyedTable
from quayside.sinks.writes import merge_messages, merge_new_keys
from quayside.streaming.changes import ChangeStream
from tests.comparison import assert_same_rows, make_df

SCHEMA = "key int, value string"
ROWS = [(1, "a"), (2, None), (3, "c")]


@pytest.fixture
def table(warehouse):
    return warehouse.save("odd [name]*", make_df(ROWS, SCHEMA))


def test_unwritten_table_reads_as_empty(warehouse):
    table = warehouse.table("new", SCHEMA)
    assert not table.exists()
    assert (table.read().columns, table.read().count(), table.count()) == (
        ["key", "value"],
        0,
        0,
    )


def test_tagged_append_is_idempotent(table):
    for _ in range(2):
        table.append(
            make_df([("d", 4, "unused")], "value string, key int, extra string"),
            "run.1/a",
        )
    assert_same_rows(table.read(), [*ROWS, (4, "d")])


def test_update_and_delete_treat_null_condition_as_false(table):
    table.update({"key": col("key") * 10}, where=col("value") != "a")
    assert table.delete(col("value") == "a") == (3, 2)
    assert_same_rows(table.read(), [(2, None), (30, "c")])
    assert_same_rows(table.read(as_of=1), ROWS)


def test_delete_rewrites_only_commits_with_matching_rows(warehouse, table):
    initial_files = set(table.read().inputFiles())
    stream = ChangeStream(table, warehouse.table("copy", SCHEMA))
    stream.create(initial_rows=False)
    table.append(make_df([(4, "d"), (5, "e"), (6, "f")], SCHEMA))
    assert table.delete(col("key") == 4) == (6, 5)
    assert table.delete(col("key") == 99) == (5, 5)
    assert initial_files < set(table.read().inputFiles())
    table.delete(col("key").isin(1, 5))
    assert_same_rows(table.read(), [*ROWS[1:], (6, "f")])
    assert_same_rows(stream.pending(), [(6, "f")])


def test_interrupted_delete_leaves_table_unchanged(table, crash):
    with crash():
        table.delete(col("key") > 1)
    assert_same_rows(table.read(), ROWS)
    assert table.delete(col("key") > 1) == (3, 1)


def test_append_with_failed_task_adds_no_rows(spark, table):
    value_expr = "if(id < 7, '', raise_error('lost')) AS value"
    failing_df = spark.range(0, 8, 1, 8).selectExpr("int(id) AS key", value_expr)
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df)
    assert_same_rows(table.read(), ROWS)


def test_concurrent_write_is_detected(table):
    with pytest.raises(RuntimeError, match="Another job"), table.writing():
        table.note("other")
    assert table.count() == 3


def test_clone_is_readable_after_source_is_deleted(warehouse, table):
    table.replace(make_df([], SCHEMA))
    backup = table.clone(warehouse.path("backup"), as_of=1)
    assert table.exists() and table.count() == 0
    shutil.rmtree(table.path)
    assert_same_rows(backup.read(), ROWS)


def test_compaction_writes_single_file_and_preserves_rows(table):
    table.append(make_df(ROWS, SCHEMA))
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert_same_rows(table.read(), ROWS * 2)


def test_upsert_keeps_highest_ranked_row_per_key_across_compactions(spark, tmp_path):
    schema = "key int, rank int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["rank"], compact_after=2)
    batches = [
        [(1, 5, "a"), (2, 1, "b")],
        [(1, 4, "old")],
        [(2, 1, "tie")],
        [(1, 3, "older"), (3, 0, "c")],
    ]
    for batch in batches:
        table.upsert(make_df(batch, schema))
    assert len(table.log.live_versions()) == 2
    assert_same_rows(table.read(), [(1, 5, "a"), (2, 1, "tie"), (3, 0, "c")])
    assert_same_rows(
        table.read(only=make_df([(2,), (2,), (9,)], "key int")), [(2, 1, "tie")]
    )


def test_merge_new_keys_is_idempotent(table):
    source_df = make_df(
        [(2, None), (2, "b"), (2, "b"), (None, None), (-7, "late")], SCHEMA
    )
    for _ in range(2):
        merge_new_keys(table, source_df, ["key", "value"])
    assert_same_rows(table.read(), [*ROWS, (2, "b"), (None, None), (-7, "late")])


def test_merge_with_late_event_reads_only_affected_day_partitions(warehouse):
    schema = "time timestamp_ntz, name string"
    start = datetime(2024, 3, 1, 23, 30)
    existing = [(start + timedelta(days=day), "old") for day in range(30)] + [
        (None, "old")
    ]
    table = warehouse.table("events", schema, days_of="time")
    table.append(make_df(existing, schema))
    incoming = [existing[2], existing[29], (existing[29][0], "new")]
    files = table.read_days(make_df(incoming, schema)).inputFiles()
    assert {path.split("/")[-2] for path in files} == {
        "day=2024-03-03",
        "day=2024-03-30",
    }
    merge_new_keys(table, make_df([*incoming, existing[-1]], schema), ["time", "name"])
    assert_same_rows(table.read(), [*existing, incoming[-1]])


def test_range_filter_bounds_offsets_per_topic_partition(warehouse):
    schema = "part bigint, offset bigint"
    existing = [(partition, offset) for partition in (0, 1) for offset in range(100)]
    table = warehouse.save("log", make_df(existing, schema))
    incoming = [(0, 3), (1, 99), (1, 100)]
    filtered_df = table.read().where(
        build_range_filter(make_df(incoming, schema), "part", "offset")
    )
    assert_same_rows(filtered_df, incoming[:2])
    merge_messages(table, make_df(incoming, schema), "part", "offset")
    assert_same_rows(table.read(), [*existing, (1, 100)])


def test_change_stream_advances_only_on_commit(warehouse, table, crash):
    target = warehouse.table("copy", SCHEMA)
    stream = ChangeStream(table, target)
    with crash():
        stream.consume(target.append)
    assert stream.pending().count() == stream.pending().count() == 3
    with crash(committed=True):
        stream.consume(target.append)
    assert not stream.consume(target.append)
    assert_same_rows(target.read(), ROWS)


def test_change_stream_keeps_starting_version_and_ignores_compaction(warehouse, table):
    target = warehouse.table("copy", SCHEMA)
    ChangeStream(table, target).create(initial_rows=False)
    table.append(make_df([(4, "d")], SCHEMA))
    table.compact()
    restarted_stream = ChangeStream(table, target)
    restarted_stream.create(initial_rows=False)
    assert_same_rows(restarted_stream.pending(), [(4, "d")])
