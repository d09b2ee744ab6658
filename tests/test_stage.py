"""Tests for listing, filtering and reading staged files on disk."""

import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from quayside.session import setting
from quayside.sources.replay import stage_as_files
from quayside.sources.stage import BYTE_ORDER_MARK, LINES_SCHEMA, TableStage
from tests.comparison import assert_same_rows, make_df, get_physical_plan


def names(stage) -> list[str]:
    return sorted(row.file_name for row in stage.listing().collect())


def test_lines_are_numbered_per_file(spark, stage, put):
    files = {
        "long.txt": [f"line {n}" for n in range(5_000)],
        "a b/c+d%41 [x]*.txt.gz": ["first\r", "", "é\rx", ""],
        "key=value/blank.txt": [""],
        "nothing.txt.gz": [],
    }
    for name, lines in files.items():
        put(name, *lines)
    Path(stage.root, "marked.txt").write_text(f"{BYTE_ORDER_MARK}one\nno line feed")
    files["marked.txt"] = ["one", "no line feed"]

    with setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        lines = stage.lines()
        assert_same_rows(
            lines.select("file_name", "line_no", "line"),
            [
                (name, n, line)
                for name in files
                for n, line in enumerate(files[name], start=1)
            ],
        )


def test_listing_reports_file_size_and_utc_modification_time(stage, put):
    os.utime(put("a/x.json", "12"), (0, 1_710_037_800.25))
    arrived_at = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    assert_same_rows(stage.listing(), [("a/x.json", 3, arrived_at)])
    assert_same_rows(stage.files(), [("a/x.json", arrived_at, "12\n")])
    assert_same_rows(stage.contents(), [("a/x.json", arrived_at, b"12\n")])


def test_files_are_selected_by_prefix_suffix_pattern_or_name(stage, put):
    for name in (
        "v/2.6/a.json",
        "v/2.6/b.json.tmp",
        "v/2.61/a.json",
        "v/2x6/A.json.gz",
    ):
        put(name, "{}")
    assert names(stage.select("v/2.6/", ".json")) == ["v/2.6/a.json"]
    assert names(stage.select("v/2.6", ".json")) == ["v/2.6/a.json", "v/2.61/a.json"]
    assert names(stage.select(pattern="/[A-Z]")) == ["v/2x6/A.json.gz"]
    assert names(stage.named("A.json")) == ["v/2x6/A.json.gz"]
    assert names(stage.select(names=["v/2.61/a.json", "absent"])) == ["v/2.61/a.json"]
    assert stage.select("absent/").lines().count() == 0


def test_line_bytes_are_preserved_regardless_of_file_size(stage):
    for name, padding in (("small.txt", 0), ("large.txt", 5 << 20)):
        Path(stage.root, name).write_bytes(b"caf\xe9\n" + b"x" * padding)
    first_lines_df = stage.lines().where("line_no = 1").selectExpr("binary(line)")
    assert_same_rows(first_lines_df, [(b"caf\xe9",)] * 2)


def test_selection_exceeding_batch_size_opens_only_selected_files(stage, put):
    for i in range(5):
        put(f"{i}.txt", "x" * i)
    # Deliberately corrupt file: any attempt to decompress it would fail.
    Path(stage.root, "corrupt.txt.gz").write_bytes(b"not gzip")
    stage = replace(stage, files_per_batch=2)
    lines = stage.lines(stage.entries().where("file_name LIKE '%.txt'"))
    assert_same_rows(
        lines.select("file_name", "line"), [(f"{n}.txt", "x" * n) for n in range(5)]
    )


def test_empty_files_are_listed_and_have_an_empty_body(stage, put):
    os.utime(put("a b/em+pty.json"), (0, 60))
    put("unselected.tmp")
    stage = stage.select(suffix=".json")
    arrived_at = datetime(1970, 1, 1, 0, 1)
    assert_same_rows(stage.listing(), [("a b/em+pty.json", 0, arrived_at)])
    assert_same_rows(
        stage.files(stage.listing()), [("a b/em+pty.json", arrived_at, "")]
    )


def test_unselected_files_are_not_opened(stage, put):
    put("good.txt", "fine")
    # Deliberately corrupt file: any attempt to decompress it would fail.
    Path(stage.root, "corrupt.txt.gz").write_bytes(b"not gzip")
    assert stage.select(suffix=".txt").lines().count() == 1


def test_table_stage_deduplicates_files_and_splits_lines():
    files_df = make_df(
        [("a", None, "x\n\ny")] * 2, "file_name string, arrived_at date, body string"
    )
    lines = TableStage(files_df).lines().select("line_no", "line")
    assert_same_rows(lines, [(1, "x"), (2, ""), (3, "y")])


def test_replay_round_trips_archived_lines(tmp_path, join_strategy):
    arrived_at = datetime(2024, 3, 4)
    rows = [
        ("long/file.txt", n, arrived_at, f"line {n}") for n in range(80_000, 50_000, -1)
    ]
    rows += [
        (name, n, None, line)
        for name in ("", "_é/.=")
        for n, line in [(-1, "\r"), (-2, "")]
    ]
    rows += [("gaps", n * 7, arrived_at, "") for n in range(3)]
    rows += [
        ("two lines", 1, arrived_at, "a\nb"),
        ("marked", 1, arrived_at, BYTE_ORDER_MARK),
    ]
    rows += [("two arrivals", 1, arrived_at, "a"), ("two arrivals", 2, None, "b")]
    replayed = stage_as_files(
        make_df(rows, LINES_SCHEMA), str(tmp_path / "files"), "gzip"
    )
    assert_same_rows(replayed.lines(), rows)
    assert len(list(tmp_path.glob("files/*-file.txt/*.gz"))) == 2
    assert len(list(tmp_path.glob("files/*/*.gz"))) == 8


def test_replay_bounds_part_file_size_for_long_lines(tmp_path):
    rows = [("wide.txt", n, None, str(n) * 10_000) for n in range(1, 10)]
    replayed = stage_as_files(
        make_df(rows, LINES_SCHEMA), str(tmp_path / "files"), piece_bytes=25_000
    )
    assert_same_rows(replayed.lines(), rows)
    assert (
        max(path.stat().st_size for path in tmp_path.glob("files/*/part-*")) <= 35_001
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(replayed.lines())
