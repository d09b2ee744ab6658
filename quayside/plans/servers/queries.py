"""Access-log and account jobs over a folder's ``text_lines`` input."""

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.servers import jobs
from quayside.plans.servers.records import ACCESS_LOG_FILE, ACCOUNTS_FILE
from quayside.plans.text_files import read_text_files
from quayside.sinks.warehouse import Warehouse
from quayside.sources.replay import stage_as_files


def access_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each site's gzipped log and return the access-log table."""
    warehouse = Warehouse.scratch(spark)
    lines = read_text_files(spark, folder, ACCESS_LOG_FILE)
    jobs.load_access_logs(
        warehouse, stage_as_files(lines, warehouse.path("stage"), "gzip")
    )
    return jobs.access_log_table(warehouse).read()


def access_log_visitor_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each visit's timestamp and lowercased visitor ID, and return the exported lines."""
    warehouse = Warehouse.scratch(spark)
    lines = read_text_files(spark, folder, ACCESS_LOG_FILE)
    return jobs.export_visitors(
        warehouse, stage_as_files(lines, warehouse.path("stage"))
    )


def account_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the users table: name, ID and home directory of each host's accounts."""
    warehouse = Warehouse.scratch(spark)
    lines = read_text_files(spark, folder, ACCOUNTS_FILE)
    return jobs.extract_accounts(
        warehouse, stage_as_files(lines, warehouse.path("stage"))
    ).read()
