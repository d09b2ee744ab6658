"""Tests for tables whose commit markers span multiple pages (marker directories)."""

from pathlib import Path

import pytest

from quayside import filesystem
from quayside.sinks import versions
from quayside.streaming.changes import ChangeStream
from tests.comparison import assert_same_rows


@pytest.fixture(autouse=True)
def short_pages(monkeypatch):
    monkeypatch.setattr(versions, "_PAGE_VERSIONS", 3)


def test_full_page_listings_are_cached(warehouse, monkeypatch):
    output = warehouse.output("notes")
    tags = [f"batch.{batch_id}" for batch_id in range(20)]
    for tag in tags:
        output.note(tag)
    original_child_names = filesystem.child_names
    listed_dirs = []

    def spy_child_names(spark, directory):
        listed_dirs.append(directory)
        return original_child_names(spark, directory)

    monkeypatch.setattr(filesystem, "child_names", spy_child_names)
    assert warehouse.output("notes").tags() == tags
    assert len(listed_dirs) == 2

    versions._read_version_page_cached.cache_clear()
    assert warehouse.output("notes").tags() == tags


def test_empty_page_left_by_crash_does_not_hide_commits(warehouse):
    output = warehouse.output("notes")
    for version in range(1, 9):
        if version == 4:
            Path(output.markers, "000004-ffffffff").mkdir()
        output.note(str(version))
        assert output.latest() == version
    assert output.tags() == list("12345678")


def test_change_stream_reads_commits_across_pages(spark, warehouse):
    source, target = (
        warehouse.table(name, "id bigint") for name in ("source", "target")
    )
    stream = ChangeStream(source, target)
    for batch_id in range(3):
        source.append(spark.range(batch_id, batch_id + 1, numPartitions=1))
        source.note("")
        source.note("")
        stream.follow(target.append, warehouse.checkpoint("follower"))
        assert_same_rows(target.read(), [(i,) for i in range(batch_id + 1)])
