"""Tests for batch loads from files on disk: idempotency, reject handling and atomicity.

All file contents are synthetic.
"""

import json
import os
import shutil
from datetime import datetime

import pytest

from quayside.plans.cards import jobs as cards
from quayside.plans.devices import jobs as devices
from quayside.plans.games import jobs as games
from quayside.plans.games.logs import with_log_fields
from quayside.plans.games.queries import IP_LOCATIONS
from quayside.plans.incidents import jobs as incidents
from quayside.sinks.landing import LoadAborted, OnError
from quayside.sinks.loaders import read_staged_elements
from quayside.sources.stage import (
    BYTE_ORDER_MARK,
    LINES_SCHEMA,
    FolderStage,
    TableStage,
)
from tests.comparison import assert_same_rows, make_df, collect_sorted_rows
from tests.odd_inputs import (
    make_card_element,
    make_incident_line,
    ip_locations,
    make_log_line,
)

LOAD_RESULT_COLUMNS = (
    "file_name",
    "status",
    "rows_parsed",
    "rows_loaded",
    "first_error_line",
    "first_error",
)


@pytest.fixture
def ranges():
    return make_df(ip_locations(), IP_LOCATIONS.schema)


@pytest.fixture
def incident_files(put):
    put("good.csv.gz", "header", make_incident_line(), make_incident_line())
    put(
        "bad.csv.gz",
        "header",
        make_incident_line(f1="I2"),
        make_incident_line(f8="x"),
        "short",
    )
    put("header.csv", "header")


def test_invalid_file_is_skipped_until_corrected(warehouse, stage, put, incident_files):
    table = incidents.incident_table(warehouse)
    initial_results = [
        ("good.csv.gz", "LOADED", 2, 2, None, None),
        ("bad.csv.gz", "LOAD_FAILED", 3, 0, 3, "type"),
        ("header.csv", "LOADED", 0, 0, None, None),
    ]
    assert_same_rows(
        incidents.load_incidents(warehouse, stage).select(*LOAD_RESULT_COLUMNS),
        initial_results,
    )
    assert incidents.load_incidents(warehouse, stage).isEmpty()
    assert_same_rows(
        table.rejects().select("line_no", "error", "field_no", "rejected_text"),
        [
            (3, "type", 8, make_incident_line(f8="x")),
            (4, "column_count", None, "short"),
        ],
    )

    put("bad.csv.gz", "header", make_incident_line(f1="I2"))
    put("good.csv.gz", "header", make_incident_line(), make_incident_line())
    incidents.load_incidents(warehouse, stage)
    reload_result = ("bad.csv.gz", "LOADED", 1, 1, None, None)
    assert_same_rows(
        table.history().select(*LOAD_RESULT_COLUMNS), [*initial_results, reload_result]
    )
    assert_same_rows(
        table.read().select("incident_number"), [("I1",), ("I1",), ("I2",)]
    )


def test_aborted_or_interrupted_truncate_leaves_table_unchanged(
    warehouse, stage, crash, incident_files
):
    table = incidents.incident_table(warehouse)
    results_df = incidents.load_incidents(warehouse, stage, on_error=OnError.CONTINUE)
    assert results_df.where("status = 'PARTIALLY_LOADED'").count() == 1
    with pytest.raises(LoadAborted, match="bad.csv.gz, line 3: type"):
        incidents.load_incidents(
            warehouse, stage, truncate=True, on_error=OnError.ABORT
        )
    with crash():
        incidents.load_incidents(warehouse, stage.select("header"), truncate=True)
    assert (table.count(), table.history().count()) == (3, 3)

    incidents.load_incidents(warehouse, stage.select("absent"), truncate=True)
    assert (table.count(), table.history().count(), table.rejects().count()) == (
        0,
        0,
        0,
    )
    incidents.load_incidents(warehouse, stage.select("good"), on_error=OnError.ABORT)
    assert table.count() == 2


def test_typed_view_can_be_replaced_when_feed_changes(spark, warehouse, stage, put):
    put(
        "logs.json",
        make_log_line("old", ip=None, agent="Browser"),
        "cut {",
        make_log_line("new"),
    )
    games.load_raw(warehouse, stage)
    games.load_raw(warehouse, stage)
    logins_query = "SELECT row_no, user_login FROM logs"
    games.publish_view(warehouse, "logs")
    assert_same_rows(spark.sql(logins_query), [(1, "old"), (3, "new")])
    games.publish_view(warehouse, "logs", feeds=["address", "both"])
    assert_same_rows(spark.sql(logins_query), [(3, "new")])
    assert_same_rows(
        games.raw_table(warehouse).rejects().select("rejected_text"), [("cut {",)]
    )


def test_restarted_merge_run_inserts_null_keys_only_once(
    warehouse, stage, put, crash, ranges
):
    put("1.json", make_log_line("ann"), make_log_line("ann"), make_log_line(None))
    with crash(commit=1):
        games.load_and_merge(warehouse, stage, ranges, "monday")
    assert not games.enriched_table(warehouse).exists()
    with crash(commit=2, committed=True):
        games.load_and_merge(warehouse, stage, ranges, "monday")
    games.load_and_merge(warehouse, stage, ranges, "monday")

    put("2.json", make_log_line("ann"), make_log_line("bob"))
    games.load_and_merge(warehouse, stage, ranges, "tuesday")
    names_df = games.enriched_table(warehouse).read().select("gamer_name")
    assert_same_rows(names_df, [("ann",), ("ann",), (None,), (None,), ("bob",)])

    assert games.purge_gamer(warehouse, "ann") == (5, 3)
    assert warehouse.table("backup/game_events").count() == 5


def test_purge_does_not_trigger_reprocessing(warehouse, stage, put):
    expired_file = put("CARD_old.json.gz", json.dumps([make_card_element(id=1)]))
    os.utime(expired_file, (0, 0))
    put("CARD_new.json", json.dumps([make_card_element(id=2)], indent=2))
    cards.load_landing(warehouse, stage)
    assert cards.purge_landing(warehouse, now=datetime(2000, 1, 1)) == (2, 1)
    (superseded_folder,) = cards.landing_table(warehouse).superseded_folders()
    shutil.rmtree(superseded_folder)

    cards.load_landing(warehouse, stage)
    assert not cards.refine(warehouse)
    assert cards.landing_table(warehouse).count() == 1
    refined_df = cards.refined_table(warehouse).read()
    assert_same_rows(refined_df.select("transaction_id"), [("1",), ("2",)])


def test_read_staged_elements_skips_malformed_files(stage, put):
    for name, body in {
        "a.json": "[1]",
        "b.json": "[2,null,4]",
        "cut.json": "[5,6,7,8",
    }.items():
        put(name, body)
    expected = [
        ("a.json", 1, 1),
        ("b.json", 1, 2),
        ("b.json", 2, None),
        ("b.json", 3, 4),
    ]
    elements_df = read_staged_elements(stage)
    assert_same_rows(
        elements_df.selectExpr("file_name", "line_no", "int(doc)"), expected
    )


def test_events_table_is_overwritten_and_keeps_raw_values_as_json(
    warehouse, stage, put
):
    put("a.json", '{"events":[{"rv":"7"},{"rv":7}]}')
    devices.load_and_flatten(warehouse, stage)
    put("b.json", '{"events":[{"rv":{"cells":[1]}}]}')
    events_df = devices.load_and_flatten(warehouse, stage).read()
    assert_same_rows(
        events_df.selectExpr("to_json(rv)"), [('"7"',), ("7",), ('{"cells":[1]}',)]
    )


def test_stream_after_batch_run_loads_no_duplicates(warehouse, stage, put, ranges):
    put("1.json", make_log_line("ann"), make_log_line("bob"))
    games.load_and_merge(warehouse, stage, ranges, "monday")
    put("2.json", make_log_line("cy"))
    games.stream_and_merge(warehouse, stage, ranges)
    expected = [("1.json", 2, 2, 2, 0, 2), ("2.json", 1, 1, 1, 0, 1)]
    assert_same_rows(games.reconcile(warehouse, stage), expected)


def test_reconciliation_counts_reflect_duplicate_load(warehouse, stage, put):
    put("1.json", make_log_line("ann"), "cut {")
    for _ in range(2):
        games.raw_table(warehouse).load(with_log_fields(stage.lines()))
    assert_same_rows(games.reconcile(warehouse, stage), [("1.json", 2, 2, 2, 0, 0)])


@pytest.mark.parametrize("arrival", [None, datetime(2024, 3, 4)])
def test_additional_lines_load_once_regardless_of_arrival_time(warehouse, arrival):
    text_by_line_no = {
        200: make_log_line("ann"),
        7: "cut {",
        -1: make_log_line("fake user"),
        8: make_log_line("bob"),
    }
    lines = [
        ("logs.json", line_no, arrival, text)
        for line_no, text in text_by_line_no.items()
    ]
    games.load_raw(warehouse, TableStage(make_df(lines[:1], LINES_SCHEMA)))
    games.load_raw(warehouse, TableStage(make_df(lines[:3], LINES_SCHEMA)))
    games.purge_raw(warehouse, "fake user")
    games.load_raw(warehouse, TableStage(make_df(lines, LINES_SCHEMA)))
    table = games.raw_table(warehouse)
    assert_same_rows(
        table.read().select("line_no", "user_login"), [(200, "ann"), (8, "bob")]
    )
    assert (table.rejects().count(), table.history().count()) == (1, 3)


def test_purged_row_is_excluded_from_view_and_enriched_table(
    spark, warehouse, stage, put, ranges
):
    games.publish_view(warehouse, "logs")
    put("1.json", make_log_line("ann"), make_log_line("fake user"))
    games.load_raw(warehouse, stage)
    assert spark.table("logs").count() == 2
    games.purge_raw(warehouse, "fake user")
    assert_same_rows(spark.table("logs").select("user_login"), [("ann",)])
    games.merge_pending(warehouse, ranges)
    assert_same_rows(
        games.read_enriched_events(warehouse).select("gamer_name"), [("ann",)]
    )


def test_exact_export_round_trips_and_lossy_export_warns(warehouse, stage, put, caplog):
    streets = ['"\\N"', '"MAIN ST\r"', "NULL"]
    incident_number = f"{BYTE_ORDER_MARK}I1"
    put(
        "1.csv",
        "header",
        *[make_incident_line(f1=incident_number, f13=street) for street in streets],
    )
    incidents.load_incidents(warehouse, stage)
    loaded_rows = collect_sorted_rows(incidents.incident_table(warehouse).read())
    assert {row[-1] for row in loaded_rows} == {"\\N", "MAIN ST\r", None}

    export_stage = FolderStage(
        warehouse.spark, incidents.unload_incidents(warehouse, exact=True)
    )
    incidents.restore_incidents(warehouse, export_stage, "restored")
    assert_same_rows(
        incidents.incident_table(warehouse, "restored").read(), loaded_rows
    )
    incidents.unload_incidents(warehouse)
    assert "1 rows of refined/incidents have the text" in caplog.text
