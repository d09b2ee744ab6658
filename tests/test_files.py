"""Tests for export compatibility with external readers and for file schema inference."""

import csv
import gzip
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from quayside.plans.servers import jobs as servers
from quayside.sinks import exports
from quayside.sources.catalog import Catalog
from quayside.sources.files import read_csv_inferred, read_json_inferred
from tests.comparison import assert_same_rows, make_df

NOON = datetime(2024, 4, 8, 12)


def test_every_snapshot_file_starts_with_header(spark, tmp_path):
    note_expr = "concat('a \"b\",\\n', sha2(string(id), 512)) AS note"
    df = spark.range(60_000).selectExpr("id", note_expr)
    exports.export_snapshot(df, str(tmp_path), "notes", NOON)
    files = list(tmp_path.glob("2024/04/08/12/00/00/notes.csv/*.gz"))
    assert len(files) > 1
    records = []
    for path in files:
        with gzip.open(path, "rt", newline="") as csv_file:
            header, *data_rows = csv.reader(csv_file, quoting=csv.QUOTE_NONNUMERIC)
        assert header == ["id", "note"]
        records += [(int(row_id), note) for row_id, note in data_rows]
    assert_same_rows(df, records)


def test_snapshot_skips_empty_input_and_never_overwrites(spark, tmp_path):
    assert (
        exports.export_snapshot(spark.range(0), str(tmp_path), "t", NOON).count() == 0
    )
    assert not list(tmp_path.iterdir())
    exports.export_snapshot(spark.range(1), str(tmp_path), "t", NOON)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.export_snapshot(spark.range(2), str(tmp_path), "t", NOON)


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_csv_export_round_trips(spark, warehouse, delimiter):
    values = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,\tb",
        "\\",
        '\\"',
        "#",
        "\r",
        "a\r\nb",
        "\n",
        "é😀",
        "\0",
    ]
    rows = [(a, b) for a in values for b in values]
    schema = "a string, b string"
    folder = exports.export_csv(
        warehouse.output("out"), make_df(rows, schema), delimiter, "gzip"
    )
    assert_same_rows(exports.read_exported_csv(spark, folder, schema, delimiter), rows)


def test_compaction_writes_requested_file_count(spark, warehouse):
    df = spark.range(0, 1_000, 1, 20)
    compacted_df = spark.read.parquet(
        exports.export_compacted(warehouse.output("out"), df, 3)
    )
    assert len(compacted_df.inputFiles()) == 3
    assert_same_rows(compacted_df, [(n,) for n in range(1_000)])


def test_single_file_compaction_avoids_shuffle(spark, warehouse):
    source_df = warehouse.save("numbers", spark.range(0, 1_000, 1, 20)).read()
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "compaction")
    try:
        folder = exports.export_compacted(warehouse.output("out"), source_df, 1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    compacted_df = spark.read.parquet(folder)
    assert len(compacted_df.inputFiles()) == 1
    assert_same_rows(compacted_df, [(n,) for n in range(1_000)])
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("compaction"))
    assert [len(job.stageIds) for job in jobs] == [1]


def test_arbitrary_partition_values_round_trip(spark, warehouse):
    names = [
        "007",
        "a/b=%41",
        "Zoë",
        "/" * 300,
        "/" * 301,
        "__HIVE_DEFAULT_PARTITION__",
        None,
    ]
    rows = [(name, n) for n, name in enumerate(names)]
    schema = "name string, n int"
    folder = exports.export_partitioned(
        warehouse.output("out"), make_df(rows, schema), "name"
    )
    assert len(list(Path(folder).glob("name=*"))) == len(names)
    assert_same_rows(exports.read_partitioned(spark, folder, schema, "name"), rows)


def test_native_reader_reads_partition_values_within_filename_limit(spark, warehouse):
    rows = [(1, "Committee " * 9), (2, "x" * 250), (3, "/" * 83)]
    output = warehouse.output("out")
    folder = exports.export_partitioned(
        output, make_df(rows, "n int, name string"), "name"
    )
    assert_same_rows(spark.read.parquet(folder), rows)


def test_rerun_replaces_export_atomically(warehouse, stage, put, crash):
    def read_exported_lines() -> list[bytes]:
        folder = Path(warehouse.output("exports/visitors").current_folder())
        return [line for path in folder.glob("*.gz") for line in gzip.open(path)]

    put("site/access-log.txt", "header", "noon#1#2#AB")
    servers.export_visitors(warehouse, stage)
    put("site/access-log.txt", "header", "night#1#2#CD")
    with crash():
        servers.export_visitors(warehouse, stage)
    assert read_exported_lines() == [b"noon ab\n"]
    servers.export_visitors(warehouse, stage)
    assert read_exported_lines() == [b"night cd\n"]


def test_csv_inference_selects_narrowest_lossless_type(spark, put):
    lines = [
        "n,big,huge,x,word,none",
        f" +1 ,{'9' * 19},{'9' * 39},1,NaN,NA",
        'NA,1,1,2.5,"a,b",',
    ]
    typed_df, _ = read_csv_inferred(spark, str(put("t.csv", *lines)))
    expected_types = ["bigint", "decimal(38,0)", "string", "double", "string", "string"]
    assert [dtype for _, dtype in typed_df.dtypes] == expected_types
    assert_same_rows(
        typed_df,
        [
            (1, Decimal("9" * 19), "9" * 39, 1.0, "NaN", None),
            (None, 1, "1", 2.5, "a,b", None),
        ],
    )


def test_json_inference_keeps_rare_and_unexpected_fields_and_adds_missing_fields(
    spark, put
):
    path = put(
        "t.json",
        *['{"tags":[]}'] * 2_000,
        '{"tags":[{}],"n":1,"surprise":"2024-01-01"}',
    )
    expected_schema = "absent string, tags array<struct<a:string>>, n int"
    df = read_json_inferred(spark, str(path), expected_schema)
    assert df.columns == ["absent", "tags", "n", "surprise"]
    assert_same_rows(
        df.distinct(), [(None, (), None, None), (None, ((None,),), 1, "2024-01-01")]
    )


def test_register_is_idempotent_and_never_drops_managed_tables(spark, put):
    catalog = Catalog.create(spark, "registered")
    path = put("people/1.json", '{"name":null,"n":1}')
    for _ in range(2):
        catalog.register("people", str(path.parent), "json")
    expected = [("people", "n", "integer", 1, 0), ("people", "name", "text", 1, 1)]
    assert_same_rows(catalog.describe(["people"]), expected)

    spark.range(1).write.saveAsTable("owned")
    with pytest.raises(ValueError, match="owns its data"):
        Catalog(spark, "default").register("owned", str(path.parent), "json")
    assert spark.table("owned").count() == 1
