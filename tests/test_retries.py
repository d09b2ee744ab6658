"""Tests that results stay correct when tasks fail mid-execution and are retried."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from quayside.operators.relationalize import rebuild_list, relationalize
from quayside.plans.incidents import jobs as incidents
from quayside.plans.incidents import sql as incidents_sql
from quayside.plans.incidents.queries import INCIDENT_LINES
from quayside.sinks.writes import replace_tables
from quayside.sources.stage import TableStage
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Fail each task's first attempt after its last row, then reverse each batch on retry."""

    def fail_first_attempt(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        for batch in batches:
            yield batch if is_first_attempt else batch[::-1]
        if is_first_attempt:
            raise OSError("simulated loss")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_load_writes_each_row_once_despite_task_retries(spark, warehouse, odd_folder):
    incidents.load_incidents(
        warehouse,
        TableStage(inject_task_failures(INCIDENT_LINES.read(spark, odd_folder))),
    )
    expected = collect_sorted_rows(run_sql(odd_folder, incidents_sql.LOADED_INCIDENTS))
    assert_same_rows(incidents.incident_table(warehouse).read(), expected)


def test_root_and_child_join_keys_match_after_task_retries(spark, warehouse):
    df = spark.range(0, 50, 1, 3).selectExpr("id AS n", "sequence(0, id) AS items")
    root_table, items_table = replace_tables(
        warehouse, relationalize(inject_task_failures(df), "t")
    ).values()
    assert_same_rows(
        rebuild_list(root_table.read(), items_table.read(), "items"),
        collect_sorted_rows(df),
    )
