"""Test jobs over JDBC against an in-memory Derby database embedded in the Spark process."""

import uuid
from pathlib import Path

import pytest

from quayside.plans.athletes import jobs as athletes
from quayside.plans.athletes import queries as athlete_queries
from quayside.plans.athletes import sql as athletes_sql
from quayside.plans.members import jobs as members
from quayside.plans.servers import jobs as servers
from quayside.plans.tolls import jobs as tolls
from quayside.plans.tolls import sql as tolls_sql
from quayside.plans.tolls.queries import TOLL_MESSAGES
from quayside.sources.database import Database, DatabaseTable
from tests import odd_inputs
from tests.comparison import assert_same_rows, make_df, collect_sorted_rows, run_sql


@pytest.fixture
def database(spark):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    return Database(
        spark, url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}, 3
    )


def list_table_names(database) -> list[tuple]:
    query = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    return collect_sorted_rows(database.reader().load(query=query))


def test_athletes_are_cleaned_and_loaded_into_target_table(spark, database, odd_folder):
    entries_df = athlete_queries.ATHLETE_EVENTS.read(spark, odd_folder)
    source_table = database.table("entries")
    source_table.append(entries_df.toDF(*map(str.title, entries_df.columns)))
    expected = collect_sorted_rows(run_sql(odd_folder, athletes_sql.CLEAN_ENTRIES))
    result = athletes.clean_and_load(source_table, database)
    assert result[1:] == (entries_df.count(), len(expected))
    assert_same_rows(result.table.read(), expected)


def test_load_modes(spark, database, odd_folder):
    report_df = athlete_queries.database_load_modes(
        spark, odd_folder, database=database
    )
    assert_same_rows(
        report_df,
        collect_sorted_rows(run_sql(odd_folder, athletes_sql.LOAD_MODE_REPORT)),
    )


def test_partitioned_read_includes_null_keys(database):
    rows = [(str(n), n) for n in range(30)] + [("none", None)]
    table = database.table("numbers")
    table.append(make_df(rows, "name string, n int"))
    assert table.read().selectExpr("spark_partition_id()").distinct().count() == 3
    assert_same_rows(table.read(), rows)


def test_failed_or_duplicated_task_write_leaves_table_unchanged(
    spark, database, monkeypatch
):
    table = database.table("numbers")
    table.append(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id")
        )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="twice"):
        patch.setattr(DatabaseTable, "count", lambda _: 9)
        table.replace(spark.range(8))
    assert table.count() == 2
    assert list_table_names(database) == [("NUMBERS",)]


def test_access_logs_are_appended_by_column_name(warehouse, stage, put, database):
    database.execute(
        "CREATE TABLE access_log (note VARCHAR(9) DEFAULT 'kept', visitorid VARCHAR(40), "
        "longitude DOUBLE, latitude DOUBLE, timestamp TIMESTAMP)"
    )
    put(
        "site/access-log.txt.gz",
        "header",
        "2024-03-04 10:00:00#1.5# 2#AB#No",
        "##3#",
        "bad",
    )
    for _ in range(2):
        servers.load_access_logs(warehouse, stage, database)
    loaded_df = database.table("access_log").read().drop("timestamp")
    assert_same_rows(loaded_df, [("kept", "AB", 2.0, 1.5), ("kept", None, 3.0, None)])
    assert_same_rows(
        servers.access_log_table(warehouse).rejects().select("line_no"), [(4,)]
    )


def test_accounts_are_loaded_into_users_table_unchanged(
    warehouse, stage, put, database
):
    # Synthetic test data: these accounts do not exist.
    put("host/accounts.txt", 'a,"é":x:007:1::/home/a:/bin/sh', "# comment")
    users_table = servers.extract_accounts(warehouse, stage, database)
    assert_same_rows(users_table.read(), [("host", 'a,"é"', 7, "/home/a")])
    assert_same_rows(
        warehouse.table("rejects/accounts").read().select("line"), [("# comment",)]
    )


def test_write_relational_creates_root_and_child_tables(database):
    history_df = make_df(
        [("p", [{"url": "a"}, None])], "id string, links array<struct<url:string>>"
    )
    tables = members.write_relational(database, history_df)
    assert list_table_names(database) == [("HIST_ROOT",), ("HIST_ROOT_LINKS",)]
    assert_same_rows(tables["hist_root"].read(), [("p", 1)])
    assert_same_rows(tables["hist_root_links"].read(), [(1, 0, "a"), (1, 1, None)])


def test_replayed_toll_batch_is_inserted_exactly_once(
    spark, warehouse, database, crash, tmp_path
):
    rows = odd_inputs.toll_messages()
    for batch_index, batch_rows in enumerate([rows[:9], rows[5:]]):
        path = Path(TOLL_MESSAGES.path(tmp_path), f"{batch_index}.parquet")
        odd_inputs.write_parquet(path, batch_rows, TOLL_MESSAGES.schema)
        with crash():
            tolls.consume_messages(
                warehouse, TOLL_MESSAGES.stream(spark, tmp_path), database
            )
    tolls.consume_messages(warehouse, TOLL_MESSAGES.stream(spark, tmp_path), database)
    loaded_df = database.table(tolls.TABLE_NAME).read()
    assert_same_rows(
        loaded_df, collect_sorted_rows(run_sql(tmp_path, tolls_sql.PASSAGES))
    )


def test_permission_error_is_not_treated_as_missing_table(spark):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    owner_db = Database(spark, f"{url};create=true", {"user": "keeper"})
    setting = "'derby.database.sqlAuthorization', 'true'"
    owner_db.execute(f"CALL syscs_util.syscs_set_database_property({setting})")
    with pytest.raises(Exception, match="shutdown"):
        Database(spark, f"{url};shutdown=true", {"user": "keeper"}).execute()
    owner_db.execute("CREATE TABLE secrets (n INT)")
    with pytest.raises(Exception, match="permission"):
        Database(spark, url, {"user": "guest"}).table("keeper.secrets").count()


def test_access_logs_appended_before_crash_are_not_duplicated(
    warehouse, stage, put, database, monkeypatch
):
    original_append = DatabaseTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("simulated crash")

    put("one/access-log.txt", "header", "2024-03-04 10:00:00#1#2#AB")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DatabaseTable, "append", append_then_fail)
        servers.load_access_logs(warehouse, stage, database)
    put("two/access-log.txt", "header", "2024-03-04 11:00:00#1#2#CD")
    servers.load_access_logs(warehouse, stage, database)
    assert_same_rows(
        database.table("access_log").read().select("visitorid"), [("AB",), ("CD",)]
    )


def test_replace_supports_schema_changes(database):
    table = database.table("things")
    for row, schema in {
        (1,): "n int",
        (2,): "n int",
        ("a", 1.5): "n string, x double",
    }.items():
        table.replace(make_df([row], schema))
        assert_same_rows(table.read(), [row])
    assert list_table_names(database) == [("THINGS",)]
