"""Crawl all line-delimited inputs in a folder as a single stage."""

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import union_all
from quayside.plans.devices.queries import DEVICE_DOCS
from quayside.plans.games.queries import GAME_LOGS
from quayside.plans.incidents.queries import INCIDENT_LINES
from quayside.plans.text_files import read_text_files
from quayside.sinks.warehouse import Warehouse
from quayside.sources.catalog import Catalog
from quayside.sources.crawler import crawl


def crawl_staged_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each file's format, register the datasets as tables and list their typed columns."""
    source_dfs = [
        source.read(spark, folder)
        for source in (INCIDENT_LINES, DEVICE_DOCS, GAME_LOGS)
    ]
    lines_df = union_all([read_text_files(spark, folder), *source_dfs])
    return crawl(lines_df, Warehouse.scratch(spark), Catalog.create(spark, "crawled"))
