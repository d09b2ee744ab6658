"""Build the legislator membership history and find the memberships that its joins drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from quayside.operators.joins import lookup_join, salted_join


def join_history(
    persons: DataFrame, memberships: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Join memberships to their persons and organizations, returning one row per match.

    The persons table grows with the number of memberships, so it is never broadcast.
    """
    org_lookup = organizations.selectExpr(
        "id AS organization_id", "name AS org_name", "classification", "type", "seats"
    )
    org_memberships = lookup_join(memberships, org_lookup, ["organization_id"])
    org_memberships = org_memberships.withColumnRenamed("person_id", "id")
    return salted_join(org_memberships, persons, ["id"]).select(
        *persons.columns,
        *memberships.drop("person_id").columns,
        *org_lookup.columns[1:],
    )


def find_orphan_memberships(
    persons: DataFrame, memberships: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Return memberships that are missing a matching person, organization or both."""
    flagged_memberships = memberships
    for entity, entity_df in (("person", persons), ("organization", organizations)):
        ids = entity_df.selectExpr(f"id AS {entity}_id", f"true AS {entity}").distinct()
        flagged_memberships = lookup_join(
            flagged_memberships, ids, [f"{entity}_id"], "left"
        )
    no_person = col("person").isNull()
    no_organization = col("organization").isNull()
    missing_entity = (
        when(~no_organization, "person")
        .when(~no_person, "organization")
        .otherwise("both")
    )
    return flagged_memberships.where(no_person | no_organization).select(
        "person_id",
        "organization_id",
        "legislative_period_id",
        missing_entity.alias("missing"),
    )


def organization_sizes(history: DataFrame) -> DataFrame:
    return history.groupBy("org_name").agg(
        count("*").alias("row_count"), count_distinct("id").alias("person_count")
    )


def stored_totals(history: DataFrame) -> DataFrame:
    """Count files, rows, persons and contacts. ``history`` must be read directly from files."""
    return history.agg(
        count_distinct("_metadata.file_path").cast("int").alias("file_count"),
        count("*").alias("row_count"),
        count_distinct("id").alias("person_count"),
        coalesce(F.sum(array_size("contact_details")), lit(0)).alias("contact_count"),
    )
