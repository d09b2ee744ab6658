"""Jobs that write the legislator history in the layouts that downstream consumers need."""

from pyspark.sql import DataFrame

from quayside.operators.relationalize import relationalize
from quayside.plans.members.history import join_history
from quayside.sinks.exports import (
    export_compacted,
    export_partitioned,
    read_partitioned,
)
from quayside.sinks.table import Table
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.writes import Target, replace_tables
from quayside.sources.catalog import Catalog
from quayside.sources.database import Database

DATASETS = ("persons", "memberships", "organizations")
HISTORY_TABLE = "refined/member_history"
ROOT_TABLE = "hist_root"


def build_history(warehouse: Warehouse, catalog: Catalog) -> Table:
    """Join the catalog's three datasets and overwrite the history table with the result."""
    return warehouse.save(HISTORY_TABLE, join_history(*map(catalog.table, DATASETS)))


def write_by_organization(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Export the history partitioned by organization name and read it back."""
    output = warehouse.output("exports/member_history_by_organization")
    export_path = export_partitioned(output, history, "org_name")
    return read_partitioned(warehouse.spark, export_path, history.schema, "org_name")


def compact_history(
    warehouse: Warehouse, history: DataFrame, file_count: int
) -> DataFrame:
    """Export the history as ``file_count`` files and read it back."""
    output = warehouse.output("exports/member_history_compacted")
    export_path = export_compacted(output, history, file_count)
    return warehouse.spark.read.schema(history.schema).parquet(export_path)


def write_relational(
    store: Warehouse | Database, history: DataFrame
) -> dict[str, Target]:
    """Write the root table and one child table per array column to a warehouse or database."""
    return replace_tables(store, relationalize(history, ROOT_TABLE))
