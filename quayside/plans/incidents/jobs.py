"""Jobs that load, export and restore the incident table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains

from quayside.functions.csv import ESCAPED_FORMAT, format_escaped_record
from quayside.operators.validation import table_schema
from quayside.plans.incidents.layout import (
    EXPORTED_COLUMNS,
    INCIDENT_COLUMNS,
    INCIDENT_FORMAT,
)
from quayside.sinks.exports import export_text
from quayside.sinks.landing import LandingTable, OnError
from quayside.sinks.loaders import load_csv
from quayside.sinks.warehouse import Warehouse
from quayside.sources.stage import Stage

logger = logging.getLogger(__name__)

TABLE_NAME = "refined/incidents"


def incident_table(warehouse: Warehouse, name: str = TABLE_NAME) -> LandingTable:
    return warehouse.landing(name, table_schema(INCIDENT_COLUMNS))


def load_incidents(
    warehouse: Warehouse,
    stage: Stage,
    table: str = TABLE_NAME,
    truncate: bool = False,
    on_error: OnError = OnError.SKIP_FILE,
) -> DataFrame:
    """Load the staged CSV files, plain or gzip, and return the load result for each file."""
    target = incident_table(warehouse, table)
    return load_csv(
        target, stage, INCIDENT_FORMAT, INCIDENT_COLUMNS, truncate, on_error
    )


def unload_incidents(
    warehouse: Warehouse, table: str = TABLE_NAME, exact: bool = False
) -> str:
    r"""Export the table as headerless, backslash-escaped CSV and return the output directory.

    Use ``exact=True`` for backups. Otherwise, the literal string ``\N`` is indistinguishable from
    null, and a warning is logged with the number of affected rows.
    """
    incidents = incident_table(warehouse, table).read()
    string_values = array(
        *[name for name, dtype in incidents.dtypes if dtype == "string"]
    )
    if not exact and (
        ambiguous_count := incidents.where(array_contains(string_values, r"\N")).count()
    ):
        logger.warning(
            r"%d rows of %s have the text \N, which reads back as null",
            ambiguous_count,
            table,
        )
    lines = incidents.select(format_escaped_record(incidents.schema, exact))
    return export_text(warehouse.output("exports/incidents"), lines)


def restore_incidents(
    warehouse: Warehouse, export_stage: Stage, table: str = TABLE_NAME
) -> DataFrame:
    """Overwrite the table from an export, leaving it unchanged if any line is invalid."""
    target = incident_table(warehouse, table)
    return load_csv(
        target, export_stage, ESCAPED_FORMAT, EXPORTED_COLUMNS, truncate=True
    )
