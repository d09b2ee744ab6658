"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest

from quayside import filesystem
from quayside.plans.cards import queries as cards
from quayside.plans.devices import queries as devices
from quayside.plans.games import queries as games
from quayside.plans.incidents import queries as incidents
from quayside.plans.sensors import queries as sensors
from quayside.plans.stores import queries as stores
from quayside.plans.tolls import queries as tolls
from quayside.session import (
    new_scratch_path,
    get_checkpoint_dir,
    temporary_folder,
    written,
)
from tests.comparison import get_physical_plan


@pytest.fixture
def plan_of(spark, odd_folder):
    return lambda query: get_physical_plan(query(spark, str(odd_folder)))


def test_enrichment_parses_each_line_once_without_shuffling_events(plan_of):
    plan = plan_of(games.gamer_cities)
    assert plan.count("from_json(StructField(agent") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["gamer_name"]


def test_telemetry_and_csv_lines_are_parsed_once_without_python_udfs(plan_of):
    telemetry_plan = plan_of(devices.device_daily_health)
    csv_plan = plan_of(incidents.incident_row_errors)
    parse_inputs = re.findall(r"parseJson\((\w+)", telemetry_plan)
    # The second parse handles the rare documents whose numbers need tagging to preserve precision.
    assert sorted(parse_inputs) == ["concat", "regexp_replace"]
    assert csv_plan.count("regexp_extract_all") == 1
    assert "Python" not in telemetry_plan + csv_plan


def test_documents_are_profiled_in_the_jvm(plan_of):
    plan = plan_of(devices.device_json_profile)
    assert "Arrow" not in plan and "Python" not in plan


def test_only_duplicate_card_files_are_shuffled(plan_of):
    unique_plan, duplicate_plan = plan_of(cards.card_small_amounts).split("LeftAnti")
    assert (
        "Exchange" not in unique_plan
        and duplicate_plan.count("Exchange hashpartitioning") == 1
    )
    assert "LeftSemi" in duplicate_plan.partition("Exchange hashpartitioning")[2]
    assert unique_plan.count("from_json(ArrayType(ArrayType") == 1


def test_three_toll_files_are_aligned_in_one_scan_without_a_join(plan_of):
    plan = plan_of(tolls.toll_alignment_check)
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "PushedFilters: [In(file_name" in plan


def test_as_of_query_pushes_down_timestamp_filter(plan_of):
    assert "LessThanOrEqual(changed_at" in plan_of(stores.store_as_of)


def test_split_window_branches_reuse_exchanges(spark, odd_folder):
    result_df = sensors.sensor_trailing_stats(spark, str(odd_folder))
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    assert new_scratch_path(spark).startswith(checkpoint_dir)


def test_temporary_folder_is_deleted_on_error(spark):
    with pytest.raises(KeyError), temporary_folder(spark) as folder:
        assert written(spark.range(3), f"{folder}/rows").count() == 3
        raise KeyError
    assert not filesystem.exists(spark, folder) and filesystem.exists(
        spark, get_checkpoint_dir(spark)
    )
