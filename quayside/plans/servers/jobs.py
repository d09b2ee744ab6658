"""Jobs that load and export access logs and account files."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside import filesystem
from quayside.operators.validation import table_schema
from quayside.plans.servers import records
from quayside.session import cached
from quayside.sinks.exports import export_csv, export_text, read_exported_csv
from quayside.sinks.landing import LandingTable
from quayside.sinks.loaders import mark_header_lines
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.writes import Target
from quayside.sources.database import Database
from quayside.sources.stage import Stage
from quayside.streaming.changes import ChangeStream

ACCESS_LOG_SCHEMA = table_schema(records.ACCESS_LOG_FIELDS.values())


def access_log_table(warehouse: Warehouse) -> LandingTable:
    return warehouse.landing("refined/access_log", ACCESS_LOG_SCHEMA)


def load_access_logs(
    warehouse: Warehouse, stage: Stage, database: Database | None = None
) -> DataFrame:
    """Append new access logs, quarantine invalid lines and return the load result for each file.

    If ``database`` is given, incrementally replicate the rows to its ``access_log`` table.
    The replication offset is stored in that database, in the same transaction as the inserts.
    """
    table = access_log_table(warehouse)
    logs = stage.named(records.ACCESS_LOG_FILE)

    def read_records(entries: DataFrame) -> DataFrame:
        parsed = records.parse_access_records(logs.lines(entries))
        return mark_header_lines(parsed, records.ACCESS_LOG_HEADER_LINES)

    load_results = table.load_new(logs, read_records)
    if database is not None:
        replica = database.table("access_log", ACCESS_LOG_SCHEMA)
        source_id = hashlib.sha256(
            filesystem.qualified_path(table.spark, table.path).encode()
        ).hexdigest()
        ChangeStream(table, replica, name=source_id).consume(replica.append)
    return load_results


def export_visitors(warehouse: Warehouse, stage: Stage) -> DataFrame:
    """Overwrite the gzip export of timestamps and visitor IDs.

    Return each exported line with its source folder and line number.
    """
    visitors = records.extract_visitor_lines(
        stage.named(records.ACCESS_LOG_FILE).lines()
    )
    export_text(warehouse.output("exports/visitors"), visitors.select("line"), "gzip")
    return visitors


def extract_accounts(
    warehouse: Warehouse, stage: Stage, database: Database | None = None
) -> Target:
    """Export all hosts' accounts as CSV and load the export into the ``users`` table.

    Account files are full snapshots, so each run overwrites the export, the table and the rejects.
    """
    is_valid = col("error").isNull()
    with cached(
        records.parse_account_records(stage.named(records.ACCOUNTS_FILE).lines())
    ) as parsed:
        rejects = parsed.where(~is_valid).select(
            "file_name", "line_no", "error", "field_no", "line"
        )
        warehouse.save("rejects/accounts", rejects)
        users = parsed.where(is_valid).select(
            "folder", "user_name", "user_id", "home_directory"
        )
        export_path = export_csv(warehouse.output("exports/accounts"), users)
    table = (database or warehouse).table("users", users.schema)
    table.replace(read_exported_csv(warehouse.spark, export_path, users.schema))
    return table
