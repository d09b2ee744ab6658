"""Connected components of members linked by shared values, directly or transitively.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020), which takes a logarithmic number of iterations even on long chains.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from quayside.operators.joins import lookup_join
from quayside.session import checkpoint_dataframe, temporary_folder, written


def find_connected_components(
    df: DataFrame, member_column: str, shared_column: str
) -> DataFrame:
    """Group the members that are transitively connected by values of ``shared_column``.

    Returns ``member_column``, ``group_name`` (the group's smallest member) and ``group_size``.
    Members that share a value are linked to the smallest of them rather than pairwise, so the
    number of edges stays linear in the number of members even for a very common value.
    """
    df = checkpoint_dataframe(
        df.select(col(member_column).alias("node"), shared_column).dropna().distinct()
    )
    hubs = df.groupBy(shared_column).agg(
        F.min("node").alias("other"), F.count("*").alias("users")
    )
    hubs = hubs.where(col("users") > 1).drop("users")
    labels = component_labels(lookup_join(df, hubs, [shared_column]))

    members = df.select(col("node").alias(member_column)).distinct()
    labelled = checkpoint_dataframe(
        relabel(members.withColumn("label", col(member_column)), "label", labels)
    )
    components = labelled.groupBy("label").agg(
        F.min(member_column).alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup_join(labelled, components, ["label"]).drop("label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its component ``label``, given ``(node, other)`` edges.

    The label is an arbitrary node of the component. The graph is contracted until no edges remain.
    """
    with temporary_folder(edges.sparkSession) as temp_dir:
        contractions = []
        for iteration in count():
            edges = edges.select("node", "other").where("node <> other").distinct()
            edges = written(edges, f"{temp_dir}/links-{iteration}")
            if edges.isEmpty():
                break
            # Use each seed twice: the same order collapses a star graph; a new one only halves it.
            representatives = written(
                _label_by_min_hash_neighbor(edges, seed=iteration // 2),
                f"{temp_dir}/leaders-{iteration}",
            )
            contractions.append(representatives)
            edges = relabel(
                relabel(edges, "node", representatives), "other", representatives
            )

        labels = contractions.pop() if contractions else edges.toDF("node", "label")
        while len(contractions) > 1:
            labels = relabel(contractions.pop(), "label", labels)
            labels = written(labels, f"{temp_dir}/labels-{len(contractions)}")
        return written(
            relabel(contractions[0], "label", labels) if contractions else labels
        )


def _label_by_min_hash_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest hash among itself and its neighbors."""
    ranked_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("label")
        )
        for endpoint in ("node", "other")
    ]
    endpoints = explode(array("node", "other")).alias("node")
    candidates = edges.select(endpoints, least(*ranked_endpoints).alias("offer"))
    return candidates.groupBy("node").agg(F.min("offer")["label"].alias("label"))


def relabel(df: DataFrame, node_column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_column`` with their labels; unlabelled nodes are unchanged."""
    lookup = labels.select(col("node").alias(node_column), col("label").alias("_new"))
    joined = lookup_join(df, lookup, [node_column], "left")
    return joined.withColumn(node_column, coalesce("_new", node_column)).drop("_new")
