"""Legislator jobs that read ``persons``, ``memberships`` and ``organizations`` from a folder."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, get, lit

from quayside import filesystem
from quayside.frames import column, union_all
from quayside.operators.relationalize import rebuild_list
from quayside.plans.members import history, jobs
from quayside.sinks.exports import export_json
from quayside.sinks.warehouse import Warehouse
from quayside.sources.catalog import Catalog
from quayside.sources.files import read_json_inferred
from quayside.sources.inputs import ParquetInput

PERSONS = ParquetInput(
    "persons",
    """id string, name string, given_name string, family_name string, sort_name string,
    gender string, birth_date string, death_date string, image string,
    contact_details array<struct<type:string,value:string>>,
    identifiers array<struct<identifier:string,scheme:string>>,
    images array<struct<url:string>>,
    links array<struct<note:string,url:string>>,
    other_names array<struct<lang:string,name:string,note:string>>""",
)
MEMBERSHIPS = ParquetInput(
    "memberships",
    """person_id string, organization_id string, role string, area_id string,
    on_behalf_of_id string, legislative_period_id string, start_date string, end_date string""",
)
ORGANIZATIONS = ParquetInput(
    "organizations",
    "id string, name string, classification string, type string, seats int",
)
INPUTS = (PERSONS, MEMBERSHIPS, ORGANIZATIONS)

_MAX_ELEMENT_FIELDS = 3


def member_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Join the three catalog datasets, then write and return the history table."""
    return jobs.build_history(
        Warehouse.scratch(spark), _get_catalog(spark, folder)
    ).read()


def member_history_by_organization(spark: SparkSession, folder: str) -> DataFrame:
    """Write one partition per organization name and return row and person counts for each."""
    partitioned_history = jobs.write_by_organization(
        Warehouse.scratch(spark), _build_history(spark, folder)
    )
    return history.organization_sizes(partitioned_history)


def member_history_compact(
    spark: SparkSession, folder: str, file_count: int = 1
) -> DataFrame:
    """Compact the stored history into ``file_count`` files and report their totals."""
    warehouse = Warehouse.scratch(spark)
    stored_history = warehouse.save(
        jobs.HISTORY_TABLE, _build_history(spark, folder)
    ).read()
    return history.stored_totals(
        jobs.compact_history(warehouse, stored_history, file_count)
    )


def member_history_relationalize(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history as six flat tables and return each child row joined to its root row."""
    tables = jobs.write_relational(
        Warehouse.scratch(spark), _build_history(spark, folder)
    )
    root = tables.pop(jobs.ROOT_TABLE).read()
    children = union_all(
        _with_positional_columns(name, table.read()) for name, table in tables.items()
    )
    # A root row's array columns are all replaced by the same key, so one join covers every child.
    parents = root.selectExpr(
        "contact_details AS id",
        "id AS person_id",
        "organization_id",
        "legislative_period_id",
    )
    return children.join(parents, "id").select(*children.columns, *parents.columns[1:])


def member_contacts_rejoin(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each history row's contact array from the stored root and child tables."""
    root_columns = (
        "id",
        "given_name",
        "family_name",
        "org_name",
        "legislative_period_id",
    )
    history_df = _build_history(spark, folder).select(*root_columns, "contact_details")
    tables = jobs.write_relational(Warehouse.scratch(spark), history_df)
    root, contacts = (table.read() for table in tables.values())
    return rebuild_list(root, contacts, "contact_details")


def member_catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """Register the three datasets and report their columns, row counts and null counts."""
    return _get_catalog(spark, folder).describe(jobs.DATASETS)


def member_join_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the memberships dropped by the history join, with the reason for each."""
    return history.find_orphan_memberships(
        *[dataset.read(spark, folder) for dataset in INPUTS]
    )


def membership_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct organization IDs referenced by memberships, including unmatched IDs."""
    return MEMBERSHIPS.read(spark, folder).select("organization_id").distinct()


def persons_json_inferred_read(spark: SparkSession, folder: str) -> DataFrame:
    """Export the persons as JSON Lines and read them back using schema inference."""
    output = Warehouse.scratch(spark).output("exports/persons")
    export_path = export_json(output, PERSONS.read(spark, folder))
    return read_json_inferred(spark, export_path, expected=PERSONS.schema)


def _get_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Get or create this folder's catalog database and ensure the datasets are registered."""
    digest = hashlib.sha256(
        filesystem.qualified_path(spark, str(folder)).encode()
    ).hexdigest()
    catalog = Catalog.create(spark, f"members_{digest[:12]}")
    for dataset in INPUTS:
        catalog.ensure(dataset.name, dataset.path(folder))
    return catalog


def _build_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.join_history(*[dataset.read(spark, folder) for dataset in INPUTS])


def _with_positional_columns(table_name: str, child_df: DataFrame) -> DataFrame:
    """Return a child table with its element fields aliased as ``val_1``, ``val_2`` and so on."""
    fields = array(*map(column, child_df.drop("id", "index").columns))
    value_columns = [
        get(fields, i).alias(f"val_{i + 1}") for i in range(_MAX_ELEMENT_FIELDS)
    ]
    return child_df.select(
        lit(table_name).alias("child_table"), "id", "index", *value_columns
    )
