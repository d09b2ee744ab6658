"""Test that the crawler infers formats, headers and column types from the files alone."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from quayside.plans.discovery.queries import crawl_staged_folders
from quayside.sources.catalog import Catalog
from quayside.sources.crawler import crawl
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def crawled(spark, warehouse, stage):
    catalog = Catalog.create(spark, "found")
    return lambda **options: crawl(stage.lines(), warehouse, catalog, **options)


def test_infers_table_schemas_from_mixed_file_formats(spark, crawled, put):
    sales_lines = [f'{n},"Kim, {n}",00{n},{n}.5,4/3/2024 7:05' for n in range(30)]
    put(
        "shop/2024/sales_1.csv",
        "Id,Name,Code,Price,Sold At",
        *sales_lines[:29],
        "x,y,z,,",
    )
    put("shop/2025/sales_2.csv", "Id,Name,Code,Price,Sold At")
    put("shop/2025/sales_3.csv", *["a|b"] * 25)
    put(
        "app/events.json",
        *['{"n":1,"N":"x","ok":true,"tags":[1],"never":null}'] * 3,
        "cut",
        "",
    )
    report_df = crawled()

    columns_expr = "collect_list(column_name || ' ' || data_type)"
    by_table = report_df.groupBy("table_name", "format", "has_header", "file_count")
    schemas = {
        row[:4]: sorted(row[4]) for row in by_table.agg(expr(columns_expr)).collect()
    }
    assert schemas == {
        ("shop_sales_csv", "delimited", True, 2): [
            "code string",
            "id string",
            "name string",
            "price double",
            "sold at timestamp_ntz",
        ],
        ("shop_sales_csv_2", "delimited", False, 1): [
            "field_1 string",
            "field_2 string",
        ],
        ("app_events_json", "json", False, 1): [
            "N string",
            "n_2 bigint",
            "never string",
            "ok boolean",
            "tags variant",
        ],
    }
    assert (
        report_df.where("misfit_count = 1 AND usual_type = 'bigint'")
        .first()
        .column_name
        == "id"
    )
    assert not spark.catalog.getTable("found.shop_sales_csv").isTemporary
    sales_df = spark.table("found.shop_sales_csv").drop("file_name", "unplaced")
    assert_same_rows(
        sales_df.where("line_no IN (3, 31)"),
        [
            (3, "1", "Kim, 1", "001", 1.5, datetime(2024, 3, 4, 7, 5)),
            (31, "x", "y", "z", None, None),
        ],
    )
    events_df = spark.table("found.app_events_json").selectExpr(
        "n", "n_2", "ok", "to_json(tags)"
    )
    assert_same_rows(events_df, [("x", 1, True, "[1]")] * 3 + [(None,) * 4])


def test_no_value_is_changed_or_lost(spark, crawled, put):
    put(
        "pay/day1.csv",
        "amount,code",
        *[f"{n},{n}" for n in range(98)],
        "98.75,0098",
        "1,2,extra",
    )
    put("pay/day2.csv", "1|2|3", "4|5|6")
    put("app/events.json", '{"a":1e999,"b":1}', '{"a":2}', "cut {")
    report_row = crawled(most_columns=1).where("format = 'json'").first()
    assert (report_row.column_name, report_row.unplaced_count) == ("a", 2)
    events_df = (
        spark.table("found.app_events_json").orderBy("line_no").select("a", "unplaced")
    )
    assert events_df.collect() == [
        ("1e999", {"b": "1"}),
        ("2", {}),
        (None, {"": "cut {"}),
    ]

    crawled()
    payments_df = (
        spark.table("found.pay_day_csv").where("line_no >= 100").orderBy("line_no")
    )
    assert [row[2:] for row in payments_df.collect()] == [
        (98.75, "0098", {}),
        (1.0, "2", {"3": "extra"}),
    ]
    headerless_df = spark.table("found.pay_day_csv_2").select(
        "field_1", "field_2", "field_3"
    )
    assert_same_rows(headerless_df, [(1, 2, 3), (4, 5, 6)])


def test_each_generated_file_type_maps_to_one_dataset(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    report_df = crawl_staged_folders(spark, str(input_dir))
    assert_same_rows(
        report_df.select(
            "file_pattern", "format", "delimiter", "has_header"
        ).distinct(),
        [
            ("feed/**/logs_*.json", "json", None, False),
            ("kickoff/**/first_feed.json", "json", None, False),
            ("server/**/batch_*.json", "json", None, False),
            ("server/**/batch_*.json.tmp", "json", None, False),
            ("incidents_*.csv", "delimited", ",", True),
            ("toll/**/vehicle-data.csv", "delimited", ",", False),
            ("toll/**/tollplaza-data.tsv", "delimited", "\t", False),
            ("toll/**/payment-data.txt", "padded", " ", False),
            ("web/**/access-log.txt", "delimited", "#", True),
            ("hosts/**/accounts.txt", "delimited", ":", False),
            ("sensors/**/temperature.log", "single", None, False),
        ],
    )
    data_lines_sql = (
        "FROM incident_lines WHERE line_no > 1 AND trim(line, ' ' || chr(13)) <> ''"
    )
    incidents_df = spark.table("crawled.incidents_csv")
    assert incidents_df.count() == run_sql(input_dir, data_lines_sql).num_rows
    assert (
        report_df.where("column_name = 'occurred_on_date'").first().usual_type
        == "timestamp_ntz"
    )
