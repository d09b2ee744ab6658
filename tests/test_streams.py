"""Check that streaming jobs match the batch result regardless of batch boundaries or crashes.

The recovery tests feed shuffled edge-case inputs in two batches. The job crashes just before or
after a commit in the second batch and is restarted, which makes Spark replay that batch.
"""

import hashlib
import random
import threading
import time
from collections import Counter
from pathlib import Path

import pytest

from quayside import filesystem
from quayside.plans.cards import jobs as cards
from quayside.plans.cards import sql as cards_sql
from quayside.plans.cards.queries import CARD_FILES
from quayside.plans.games import jobs as games
from quayside.plans.games import sql as games_sql
from quayside.plans.games.logs import EVENT_KEY, enrich
from quayside.plans.games.queries import GAME_LOGS, IP_LOCATIONS
from quayside.plans.sensors import jobs as sensors
from quayside.plans.sensors import sql as sensors_sql
from quayside.plans.stores import jobs as stores
from quayside.plans.stores import sql as stores_sql
from quayside.plans.stores.queries import STORE_CHANGES
from quayside.plans.text_files import TEXT_LINES, stream_text_files
from quayside.plans.tolls import jobs as tolls
from quayside.plans.tolls import messages
from quayside.plans.tolls import sql as tolls_sql
from quayside.plans.tolls.queries import TOLL_MESSAGES
from quayside.sources.stage import TableStage
from quayside.streaming import archive, topics
from tests import odd_inputs
from tests.comparison import assert_same_rows, make_df, collect_sorted_rows, run_sql


@pytest.fixture
def in_waves(tmp_path, crash):
    """Return a helper that runs ``job(input_dir)`` on ``rows`` split into two batches.

    The job crashes and restarts during the second batch. The helper returns the result of
    calling ``after_first_batch`` between the batches.
    """

    def run_in_batches(
        dataset, rows, job, after_first_batch=lambda: None, **crash_kwargs
    ):
        input_dir = tmp_path / "inputs"
        shuffled = random.Random(11).sample(rows, len(rows))
        dataset_dir = Path(dataset.path(input_dir))
        odd_inputs.write_parquet(
            dataset_dir / "1.parquet", shuffled[::2], dataset.schema
        )
        job(str(input_dir))
        first_batch_result = after_first_batch()
        odd_inputs.write_parquet(
            dataset_dir / "2.parquet", shuffled[1::2], dataset.schema
        )
        with crash(**crash_kwargs):
            job(str(input_dir))
        job(str(input_dir))
        return first_batch_result

    return run_in_batches


@pytest.fixture
def stated(odd_folder):
    return lambda sql: collect_sorted_rows(run_sql(odd_folder, sql))


def test_auto_ingest_recovers_from_crash(spark, warehouse, in_waves, stated):
    def run_job(input_dir):
        games.auto_ingest(warehouse, TableStage(GAME_LOGS.stream(spark, input_dir)))

    in_waves(GAME_LOGS, odd_inputs.game_logs(), run_job, committed=True)
    table = games.typed_landing_table(warehouse)
    assert_same_rows(table.read(), stated(games_sql.TYPED_LANDING))
    assert_same_rows(table.rejects().drop("field_no"), stated(games_sql.REJECTED_LINES))


def test_ingested_logs_are_merged_exactly_once(spark, warehouse, in_waves, odd_folder):
    ip_ranges = IP_LOCATIONS.read(spark, odd_folder)

    def run_job(input_dir):
        games.auto_ingest(warehouse, TableStage(GAME_LOGS.stream(spark, input_dir)))
        games.merge_ingested(warehouse, ip_ranges)

    in_waves(GAME_LOGS, odd_inputs.game_logs(), run_job, commit=2)
    events_df = enrich(games.typed_landing_table(warehouse).read(), ip_ranges)
    expected = Counter(events_df.select(*EVENT_KEY).distinct().collect())
    actual = Counter(games.read_enriched_events(warehouse).select(*EVENT_KEY).collect())
    assert actual and actual == expected


@pytest.mark.parametrize("commit", [1, 2], ids=["after landing", "after merging"])
def test_stream_merge_recovers_from_crash(
    spark, warehouse, in_waves, stated, odd_folder, commit
):
    table = games.enriched_table(warehouse)
    ip_ranges = IP_LOCATIONS.read(spark, odd_folder)

    def run_job(input_dir):
        games.stream_and_merge(
            warehouse, TableStage(GAME_LOGS.stream(spark, input_dir)), ip_ranges
        )

    def read_merged():
        return collect_sorted_rows(games.read_enriched_events(warehouse))

    initial_rows = in_waves(
        GAME_LOGS,
        odd_inputs.game_logs(),
        run_job,
        read_merged,
        commit=commit,
        committed=True,
    )
    final_rows = read_merged()
    reference_rows = stated(games_sql.ENRICHED_EVENTS)
    assert set(initial_rows) < set(final_rows) <= set(reference_rows)
    assert_same_rows(
        [row[1:4] for row in final_rows], list({row[1:4] for row in reference_rows})
    )

    version = table.latest()
    assert not games.merge_pending(warehouse, ip_ranges)
    assert table.latest() == version


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before refining", "after refining"]
)
def test_card_refinement_recovers_from_crash(
    spark, warehouse, in_waves, stated, committed
):
    def run_job(input_dir):
        cards.stream_and_refine(
            warehouse, TableStage(CARD_FILES.stream(spark, input_dir))
        )

    in_waves(
        CARD_FILES, odd_inputs.card_files() * 3, run_job, commit=2, committed=committed
    )
    expected = stated(cards_sql.REFINED_TRANSACTIONS)
    assert_same_rows(cards.refined_table(warehouse).read(), expected)
    assert_same_rows(spark.table("landed_card_transactions"), expected)
    assert cards.landing_table(warehouse).history().count() == len(
        stated(cards_sql.LOAD_HISTORY)
    )


def test_raw_file_landing_recovers_from_crash(spark, warehouse, in_waves, stated):
    def run_job(input_dir):
        archive.land_files(warehouse, TableStage(CARD_FILES.stream(spark, input_dir)))

    in_waves(CARD_FILES, odd_inputs.card_files() * 3, run_job, committed=True)
    assert_same_rows(
        archive.read_manifest(warehouse), stated(cards_sql.LANDING_MANIFEST)
    )


@pytest.mark.parametrize("commit", [1, 3, 4], ids=["loading", "counting", "publishing"])
def test_toll_pipeline_recovers_from_crash(spark, warehouse, in_waves, stated, commit):
    def run_job(input_dir):
        tolls.consume_messages(warehouse, TOLL_MESSAGES.stream(spark, input_dir))
        tolls.stream_hourly_counts(warehouse)
        tolls.publish_messages(warehouse)

    in_waves(
        TOLL_MESSAGES,
        odd_inputs.toll_messages(),
        run_job,
        commit=commit,
        committed=True,
    )
    assert_same_rows(tolls.toll_table(warehouse).read(), stated(tolls_sql.PASSAGES))
    assert_same_rows(
        tolls.rejects_table(warehouse).read(), stated(tolls_sql.REJECTED_MESSAGES)
    )
    assert_same_rows(
        tolls.hourly_table(warehouse).read(), stated(tolls_sql.HOURLY_COUNTS)
    )
    round_trip_df = messages.decode(tolls.outbox_table(warehouse).read()).drop(
        "payload", "error"
    )
    assert_same_rows(round_trip_df, stated(tolls_sql.PASSAGES))


def test_sensor_statistics_recover_from_crash(spark, warehouse, in_waves, stated):
    def run_job(input_dir):
        sensors.track_sensors(
            warehouse, TableStage(stream_text_files(spark, input_dir))
        )

    in_waves(TEXT_LINES, odd_inputs.text_lines(), run_job, committed=True)
    assert_same_rows(
        sensors.read_current_stats(warehouse), stated(sensors_sql.LATEST_STATS)
    )
    assert (
        sensors.window_table(warehouse)
        .log.read()
        .selectExpr("max(size(kept))")
        .first()[0]
        == 60
    )


def test_store_upserts_recover_from_crash(spark, warehouse, in_waves, stated):
    def run_job(input_dir):
        stores.apply_changes(warehouse, STORE_CHANGES.stream(spark, input_dir))

    in_waves(STORE_CHANGES, odd_inputs.store_changes(), run_job, committed=False)
    assert_same_rows(
        stores.read_streamed_stores(warehouse), stated(stores_sql.CURRENT_STORES)
    )


def test_auto_ingest_picks_up_files_added_while_stopped(warehouse, stage, put):
    put("1.json", odd_inputs.make_log_line("ann"), "")
    query = games.auto_ingest(warehouse, stage, every="200 milliseconds")
    query.processAllAvailable()
    query.stop()

    put("paused/2.json.gz", "not JSON", odd_inputs.make_log_line("bob"))
    games.auto_ingest(warehouse, stage)
    landed_df = games.typed_landing_table(warehouse).read()
    assert_same_rows(
        landed_df.select("log_file_name", "log_file_row_id", "user_login"),
        [("1.json", 1, "ann"), ("paused/2.json.gz", 2, "bob")],
    )


def test_landing_preserves_file_bytes(warehouse, stage, put):
    files = {
        "a/x.gz": put("a/x.gz", "1"),
        "b/x.gz": put("b/x.gz", "2"),
        "empty": put("empty"),
    }
    archive.land_files(warehouse, stage)
    contents = {name: path.read_bytes() for name, path in files.items()}
    assert_same_rows(
        archive.get_landing_table(warehouse)
        .read()
        .select("source_key", "content", "sha256"),
        [
            (name, raw, hashlib.sha256(raw).hexdigest())
            for name, raw in contents.items()
        ],
    )


def test_only_new_rows_are_published_to_topic(warehouse):
    class RecordingTopic:
        def __init__(self):
            self.records = []

        def publish(self, df):
            self.records += collect_sorted_rows(topics.to_kafka(df))

    topic = RecordingTopic()
    payload = b"Tue Mar  5 07:04:09 2024,1,car,4007"
    for offset in (8, 9):
        kafka_df = make_df(
            [(0, offset, payload)], "partition int, offset bigint, value binary"
        )
        tolls.toll_table(warehouse).append(messages.decode(topics.from_kafka(kafka_df)))
        tolls.publish_messages(warehouse, topic)
    assert topic.records == [(b"0:8", payload), (b"0:9", payload)]


def test_batch_skips_stage_listing_and_lists_each_table_at_most_twice(
    warehouse, stage, put, monkeypatch
):
    listing_counts = Counter()
    original_child_names = filesystem.child_names

    def spy_child_names(spark, directory):
        listing_counts[directory] += (
            threading.current_thread() is not threading.main_thread()
        )
        return original_child_names(spark, directory)

    put("CARD_1.json", "[{}]")
    put("a b/CARD_empty.json")
    monkeypatch.setattr(filesystem, "child_names", spy_child_names)
    monkeypatch.delattr(filesystem, "listed_files")
    cards.stream_and_refine(warehouse, stage)
    assert max(listing_counts.values()) == 2
    history_df = cards.landing_table(warehouse).history().select("file_name", "status")
    assert_same_rows(
        history_df, [("CARD_1.json", "LOADED"), ("a b/CARD_empty.json", "LOAD_FAILED")]
    )


def test_running_query_picks_up_appended_and_overwritten_sensor_logs(
    warehouse, stage, put
):
    def wait_for_stats(*expected):
        deadline = time.monotonic() + 120
        while collect_sorted_rows(sensors.read_current_stats(warehouse)) != list(
            expected
        ):
            assert query.isActive and time.monotonic() < deadline

    put("roof/temperature.log", "1", "2")
    put("yard/temperature.log", "5", "6", "7")
    query = sensors.track_sensors(warehouse, stage, every="200 milliseconds")
    try:
        wait_for_stats(("roof", 2, 2, 1.0, 2.0, 1.5), ("yard", 3, 3, 5.0, 7.0, 6.0))
        put("roof/temperature.log", "1", "2", "3", "6")
        put("yard/temperature.log", "9")
        wait_for_stats(("roof", 4, 4, 1.0, 6.0, 3.0), ("yard", 1, 1, 9.0, 9.0, 9.0))
    finally:
        query.stop()
