"""End-to-end tests that run CLI jobs against real directories. All file contents are synthetic."""

import json
from pathlib import Path

import pytest

from quayside import cli
from quayside.plans.sensors.jobs import read_current_stats
from tests.comparison import assert_same_rows
from tests.odd_inputs import make_incident_line


def test_missing_required_options_are_reported(capsys):
    with pytest.raises(SystemExit):
        cli.main(["game-merge", "--warehouse", "unused"])
    assert "--stage, --ip-locations, --run-id" in capsys.readouterr().err


def test_incidents_are_loaded_and_unloaded(warehouse, stage, put, capsys):
    put("1.csv.gz", "header", make_incident_line(), "bad")
    warehouse_args = ["--warehouse", warehouse.root]
    cli.main(
        [
            "incident-load",
            *warehouse_args,
            "--stage",
            stage.root,
            "--on-error",
            "continue",
        ]
    )
    assert "PARTIALLY_LOADED" in capsys.readouterr().out
    cli.main(["incident-unload", *warehouse_args])
    (export_file,) = Path(capsys.readouterr().out.strip()).glob("part-*")
    assert export_file.read_text().startswith(
        r"I1,001,Theft,THEFT,A1,\\N,2024-03-04 07:05:00.000,2024,"
    )


def test_toll_folders_are_consolidated(warehouse, stage, put):
    put("day1/vehicle-data.csv", "1,noon,9,van,2,KC20")
    put("day1/tollplaza-data.tsv.gz", "1\tnoon\t9\tvan\t2\t4008\tG4")
    put("day1/payment-data.txt", "   1 Mon Mar  4 12:00:00 2024 9   4008 G4 tag  KC20")
    cli.main(["toll-consolidate", "--warehouse", warehouse.root, "--stage", stage.root])
    (export_file,) = Path(warehouse.output("exports/toll_data").current_folder()).glob(
        "*.csv"
    )
    assert export_file.read_text() == "day1,1,1,noon,9,VAN,2,4008,G4,tag,KC20\n"


def test_member_history_is_built_from_json(warehouse, stage, put):
    organization = {
        "id": "o",
        "name": "Upper",
        "classification": "chamber",
        "type": "house",
        "seats": 9,
    }
    put(
        "persons/1.json", json.dumps({"id": "p", "links": [{"url": "a"}, {"url": "b"}]})
    )
    put("memberships/1.json", json.dumps({"person_id": "p", "organization_id": "o"}))
    put("organizations/1.json", json.dumps(organization))
    cli.main(
        ["member-history", "--warehouse", warehouse.root, "--datasets", stage.root]
    )
    assert_same_rows(
        warehouse.table("hist_root_links").read(), [(1, 0, "a"), (1, 1, "b")]
    )
    export_dir = warehouse.output(
        "exports/member_history_by_organization"
    ).current_folder()
    assert Path(export_dir, "org_name=Upper").is_dir()


def test_sensor_stats_include_appended_readings(warehouse, stage, put):
    for readings in (["1", "2"], ["1", "2", "6"]):
        put("roof/temperature.log", *readings)
        cli.main(["sensor-stats", "--warehouse", warehouse.root, "--stage", stage.root])
    assert_same_rows(read_current_stats(warehouse), [("roof", 3, 3, 1.0, 6.0, 3.0)])


def test_crawled_datasets_are_registered_as_tables(warehouse, stage, put):
    put("stock/day1.tsv", "sku\tcount", "a1\t3", "b2\t4")
    cli.main(["crawl", "--warehouse", warehouse.root, "--stage", stage.root])
    stock_df = warehouse.spark.table("crawled.stock_day_tsv")
    assert_same_rows(stock_df.select("sku", "count"), [("a1", 3), ("b2", 4)])


def test_listed_query_can_be_run_by_name(spark, odd_folder, tmp_path, capsys):
    cli.main(["queries"])
    assert "\ndevice_docs_preview: Any few staged documents" in capsys.readouterr().out
    path_args = ["--inputs", str(odd_folder), "--output", str(tmp_path / "result")]
    cli.main(["query", "--name", "device_docs_preview", *path_args])
    assert spark.read.parquet(path_args[-1]).count() == 10
