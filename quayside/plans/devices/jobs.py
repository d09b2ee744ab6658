"""Jobs that load telemetry files into warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.frames import with_column_evaluated_once
from quayside.operators.documents import to_lossless_document
from quayside.operators.relationalize import Leaf, relationalize
from quayside.operators.shapes import discover_leaves
from quayside.plans.devices.telemetry import flatten_events
from quayside.sinks.landing import LandingTable
from quayside.sinks.loaders import RAW_DOCUMENTS_SCHEMA, load_documents
from quayside.sinks.table import Table
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.writes import replace_tables
from quayside.sources.stage import Stage


def raw_table(warehouse: Warehouse) -> LandingTable:
    return warehouse.landing("raw/device_docs", RAW_DOCUMENTS_SCHEMA)


def load_raw(warehouse: Warehouse, stage: Stage) -> DataFrame:
    """Load new files from the stage and return the load result for each file.

    To load a subset, pass ``stage.select(...)`` with a prefix, a pattern or a list of file names.
    """
    return load_documents(raw_table(warehouse), stage)


def load_and_flatten(warehouse: Warehouse, stage: Stage) -> Table:
    """Load new files, then overwrite the events table with events from all raw documents."""
    load_raw(warehouse, stage)
    return warehouse.save(
        "refined/device_events", flatten_events(raw_table(warehouse).read())
    )


def write_relational(
    warehouse: Warehouse, docs_df: DataFrame, root_name: str
) -> dict[str, Table]:
    """Infer the documents' schema and write them as a root table and linked child tables."""
    source_leaves = [
        Leaf("file_name", col("file_name")),
        Leaf("doc_no", col("line_no")),
    ]
    lossless_df = with_column_evaluated_once(
        docs_df, "doc", to_lossless_document(col("line"), col("doc"))
    )
    parsed_df = lossless_df.select("file_name", "line_no", "line", "doc")
    doc_leaves = discover_leaves(parsed_df, "doc")
    return replace_tables(
        warehouse, relationalize(parsed_df, root_name, [*source_leaves, *doc_leaves])
    )
