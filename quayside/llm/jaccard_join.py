"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

Candidate pairs come from the partition index in :mod:`quayside.llm.segment_index`, which has no
false negatives, and are verified on their full shingle sets. Four optimizations keep the cost well
below quadratic:

- Sets that provably have no match are pruned after the first pass, and equal sets share one node.
- Each node is first compared with one likely match, its hub. This connects most of each component.
- The remaining candidates are compared in blocks of bounded size, and only if not yet connected.
  Skipping an already connected pair cannot change the components.
- A text is shuffled only to partitions where a small sketch of its set indicates a possible match.

Edges are counted in the blocks that find them and are never stored. Sets close to the same hub form
a clique, so their edges are counted without comparison. Any other pair is compared once.
"""

from collections.abc import Callable
from dataclasses import replace
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    listagg,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.llm import comparisons
from quayside.llm.corpus import (
    Stage,
    select_id_and_text,
    kept_rows,
    dedup_sort_key,
    materialize,
    staging,
)
from quayside.llm.segment_index import (
    PROBE_PLANS_SCHEMA,
    SCREENED_SCHEMA,
    PARTITION_ASSIGNMENTS_SCHEMA,
    SegmentIndex,
)
from quayside.llm.segments import JaccardThreshold
from quayside.llm.shards import (
    map_buckets,
    map_shards,
    get_shard_bytes,
    estimate_shard_count,
    with_shard_id,
)
from quayside.operators.components import component_labels, relabel
from quayside.operators.joins import lookup_join

# Approximate factor by which deletion variants increase a set's number of index keys.
_KEYS_FACTOR = 3
_VISIT_BYTES = 32


def find_near_copies(
    documents: DataFrame,
    threshold: float = 0.75,
    *,
    with_links: bool = False,
    **options,
) -> DataFrame:
    """Group documents into connected components of pairs with Jaccard similarity >= ``threshold``.

    Each document is represented by the set of 64-bit hashes of its shingles of ``shingle_words``
    words (default 5), split on ASCII whitespace with A-Z lowercased. A shorter text yields a single
    shingle. ``options`` also accepts ``id_column`` and ``text_column``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the component's
    smallest id), ``component_size``, ``set_id`` (the smallest id with an equal set), ``kept`` and
    ``text_hash``. ``with_links`` adds ``n_links`` as in :func:`count_similar_documents`, and incurs
    the cost of that function.

    Null and blank texts have no shingles and match nothing. Exactly one row per component is kept,
    even with duplicate ids, because rows are matched on text alone. Null ids sort last. Other
    columns are ignored, and empty input produces empty output.
    """
    with staging(documents.sparkSession) as stage:
        join = _JaccardJoin(documents, threshold, stage, **options)
        nodes = join.nodes.withColumn("label", col("node"))
        nodes = nodes.select("set_hash", "senior", "copies", "node", "label")
        if with_links:
            nodes, neighbor_counts = join.with_link_counts(nodes)
        else:
            neighbor_counts = join.tallies(join.homes, every_pair=False)
        nodes = relabel(
            relabel(nodes, "label", join.homes),
            "label",
            join.merged_homes(neighbor_counts),
        )

        nodes = stage(nodes.drop("node"))
        components = nodes.groupBy("label").agg(
            F.min("senior").alias("first"), F.sum("copies").alias("size")
        )
        duplicate_nodes = stage(
            lookup_join(nodes, stage(components.where(col("size") > 1)), ["label"])
        )
        members = lookup_join(
            join.members, duplicate_nodes.drop("label", "copies"), ["set_hash"], "left"
        )
        canonical_key = coalesce("first", dedup_sort_key())
        return materialize(
            members.select(
                "doc_id",
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                coalesce("size", lit(1)).alias("component_size"),
                coalesce("senior", dedup_sort_key())["doc_id"].alias("set_id"),
                (canonical_key["row"] == col("row")).alias("kept"),
                "text_hash",
                *([zeroifnull("n_links").alias("n_links")] if with_links else []),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Return the rows kept by :func:`find_near_copies`, with all columns unchanged."""
    column_options = {"id_column": id_column, "text_column": text_column}
    return kept_rows(
        documents,
        find_near_copies(documents, threshold, **column_options, **options),
        **column_options,
    )


def find_similar_pairs(
    documents: DataFrame, threshold: float = 0.75, **options
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets.

    The output columns are ``set_id``, ``other_set_id``, ``n_shared`` and ``n_union``. Sets, set ids
    and ``options`` are as in :func:`find_near_copies`. A large near-duplicate component produces
    very many pairs, so prefer that function if you only need the components.
    """
    with staging(documents.sparkSession) as stage:
        join = _JaccardJoin(documents, threshold, stage, **options)
        edges = join.all_links()
        for endpoint in ("node", "other"):
            ids = join.nodes.select("node", "senior.doc_id").toDF(
                endpoint, f"{endpoint}_id"
            )
            edges = lookup_join(edges, ids, [endpoint])
        ids = array_sort(array("node_id", "other_id"))
        id_columns = ids[0].alias("set_id"), ids[1].alias("other_set_id")
        return materialize(edges.select(*id_columns, "n_shared", "n_union"))


def count_similar_documents(
    documents: DataFrame, threshold: float = 0.75, **options
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows similar to it.

    Equal sets are counted without generating pairs; the rest costs as much as
    :func:`find_similar_pairs`. Null and blank texts match nothing, duplicate rows match each other,
    and empty input produces empty output.
    """
    with staging(documents.sparkSession) as stage:
        join = _JaccardJoin(documents, threshold, stage, **options)
        nodes_with_counts, _ = join.with_link_counts(
            join.nodes.select("set_hash", "copies", "node")
        )
        counts_by_set = stage(nodes_with_counts.select("set_hash", "n_links"))
        members = lookup_join(join.members, counts_by_set, ["set_hash"], "left")
        return materialize(
            members.select("doc_id", zeroifnull("n_links").alias("n_links"))
        )


class _JaccardJoin:
    """Graph nodes and index probe plans for a Jaccard self-join.

    ``nodes`` holds the distinct shingle sets that may have a match. ``homes`` labels the initial
    connected components, formed by the edges between nodes and their hubs.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float,
        stage: Stage,
        *,
        shingle_words: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if not 0.1 <= threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be between 0.1 and 1, and shingle_words positive"
            )
        self._stage = stage
        self._block_bytes = get_shard_bytes(documents) / _KEYS_FACTOR
        similarity = JaccardThreshold(Fraction(threshold).limit_denominator(1_000_000))
        texts = select_id_and_text(documents, id_column, text_column)
        index = SegmentIndex(similarity, shingle_words, estimate_shard_count(texts))
        texts = texts.withColumn("text_hash", xxhash64("text"))
        subsets = map_shards(with_shard_id(texts, index.buckets), index.send_subsets)
        shared_subsets = map_buckets(subsets, index.find_shared_subsets)
        screened = map_buckets(shared_subsets, index.screen, SCREENED_SCHEMA)
        screened = stage(screened.withColumn("row", monotonically_increasing_id()))

        self.members = screened.drop("may_link", "oddness")
        distinct_sets = stage(
            screened.where("may_link")
            .groupBy("set_hash", "oddness", col("n_shingles").alias("size"))
            .agg(
                F.min("row").alias("node"),
                F.min(dedup_sort_key()).alias("senior"),
                count("*").alias("copies"),
            )
            .withColumn("key", struct("senior.doc_id", "senior.text_hash"))
        )
        texts = texts.select(struct("doc_id", "text_hash").alias("key"), "text")
        canonical_texts = lookup_join(
            texts, distinct_sets.select("key"), ["key"], "left_semi"
        )
        canonical_texts = canonical_texts.groupBy("key").agg(
            F.min("text").alias("text")
        )
        self.nodes = stage(
            distinct_sets.hint("shuffle_hash").join(canonical_texts, "key").drop("key")
        )
        self._index = index = replace(
            index, buckets=estimate_shard_count(self.nodes, _KEYS_FACTOR)
        )
        rows = self.nodes.select("node", "size", "copies", "oddness", "text")
        rows = with_shard_id(rows, index.buckets, "node")
        with staging(documents.sparkSession) as temp_stage:
            posting_stats = temp_stage(
                map_buckets(map_shards(rows, index.send_entries), index.measure_lists)
            )
            self._plans = stage(
                map_shards(rows, index.plan, posting_stats, PROBE_PLANS_SCHEMA)
            )
        self._hub_links = stage(self._links(self._hub_visits()))
        self.homes = component_labels(self._hub_links)

    def all_links(self) -> DataFrame:
        """Return every edge between two nodes exactly once."""
        return self._stage(
            self._links(self._visits(self.homes.limit(0), every_pair=True))
        )

    def tallies(self, labels: DataFrame, every_pair: bool) -> DataFrame:
        """Count the edges between nodes with different ``labels``.

        Counts all edges if ``every_pair`` is set, otherwise only enough to preserve connectivity.
        """
        count_edges = partial(comparisons.tally_links, every_pair=every_pair)
        return self._in_cells(
            self._visits(labels, every_pair),
            count_edges,
            comparisons.NEIGHBOR_COUNTS_SCHEMA,
        )

    def merged_homes(self, neighbor_counts: DataFrame) -> DataFrame:
        """Return labels that merge the initial components connected in ``neighbor_counts``."""
        edges = neighbor_counts.select(col("label").alias("node"), "other")
        return component_labels(
            relabel(relabel(edges, "node", self.homes), "other", self.homes)
        )

    def with_link_counts(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add ``n_links``: the sum of ``copies`` over each node and its neighbors, minus one.

        Jaccard distance is a metric, so the sets within half the maximum distance of the same hub
        form a clique. Also returns the neighbor counts for edges between cliques.
        """
        numerator, denominator = (
            (1 + self._index.similarity.threshold) / 2
        ).as_integer_ratio()
        clique_edges = self._hub_links.where(
            col("n_shared") * denominator >= col("n_union") * numerator
        )
        cliques = clique_edges.select("node", col("other").alias("label"))
        neighbor_counts = self._stage(self.tallies(cliques, every_pair=True))

        nodes = relabel(nodes.withColumn("clique", col("node")), "clique", cliques)
        clique_sizes = self._stage(
            nodes.groupBy("clique").agg(F.sum("copies").alias("inside"))
        )
        cross_clique_counts = neighbor_counts.groupBy("node").agg(
            F.sum("partners").alias("outside")
        )
        nodes = lookup_join(nodes, clique_sizes, ["clique"]).join(
            cross_clique_counts, "node", "left"
        )
        nodes = nodes.withColumn("n_links", col("inside") - 1 + zeroifnull("outside"))
        return nodes.drop("clique", "inside", "outside"), neighbor_counts

    def _venue(self, key_column: str) -> Column:
        return pmod(xxhash64(key_column), self._index.buckets)

    def _hub_visits(self) -> DataFrame:
        """Return partition assignments that colocate each node with its hub."""

        def assign_partitions(
            plans: DataFrame, hub_column: str, is_probe: bool
        ) -> DataFrame:
            return plans.select(
                self._venue(hub_column).alias("venue"),
                lit(is_probe).alias("probing"),
                "node",
                col("node").alias("label"),
                "text",
                unhex(lpad(F.hex(hub_column), 16, "0")).alias("keys"),
            )

        probes = self._plans.where("hub <> node")
        hub_ids = probes.select(col("hub").alias("node"))
        hubs = lookup_join(self._plans, hub_ids, ["node"], "left_semi")
        return assign_partitions(probes, "hub", True).union(
            assign_partitions(hubs, "node", False)
        )

    def _visits(self, labels: DataFrame, every_pair: bool) -> DataFrame:
        """Return partition assignments that colocate candidate pairs with different ``labels``."""
        index = self._index
        plans = self._plans.drop("text").selectExpr(
            "*", "node AS label", "node AS home"
        )
        plans = relabel(relabel(plans, "label", labels), "home", self.homes)
        plans = plans.withColumn("venue", self._venue("home"))
        with staging(plans.sparkSession) as temp_stage:
            representatives = map_shards(plans.drop("sketch"), index.send_champions)
            candidates = temp_stage(map_buckets(representatives, index.name_rivals))
            assignments = temp_stage(
                map_shards(
                    plans, index.visit_venues, candidates, PARTITION_ASSIGNMENTS_SCHEMA
                )
            )
            assignments = self._in_cells(
                assignments, comparisons.plausible_visits, comparisons.CANDIDATES_SCHEMA
            )
            texts = self._plans.select("node", "copies", "text")
            assignments = (
                assignments.distinct().hint("shuffle_hash").join(texts, "node")
            )
            if every_pair:
                node_window = Window.partitionBy("node", "probing").orderBy("venue")
                preceding_window = node_window.rowsBetween(
                    Window.unboundedPreceding, -1
                )
                assignments = assignments.withColumn(
                    "earlier", listagg("keys").over(preceding_window)
                )
            return self._stage(assignments)

    def _links(self, assignments: DataFrame) -> DataFrame:
        return self._in_cells(
            assignments, comparisons.list_links, comparisons.EDGES_SCHEMA
        )

    def _in_cells(
        self,
        assignments: DataFrame,
        compare: Callable[[pa.Table, SegmentIndex], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Compare sets that share a key.

        A large partition (``venue``) is split into a grid of probe-side by index-side blocks.
        """
        index, is_probe = self._index, col("probing")
        variable_width_columns = [
            name for name, dtype in assignments.dtypes if dtype in ("string", "binary")
        ]
        row_bytes = (
            sum(zeroifnull(octet_length(name)) for name in variable_width_columns)
            + _VISIT_BYTES
        )
        sides = {"across": is_probe, "down": ~is_probe}
        block_counts = [
            ceil(F.sum(when(side, row_bytes)) / self._block_bytes)
            for side in sides.values()
        ]
        grid_sizes = (
            assignments.groupBy("venue")
            .agg(*block_counts)
            .toDF("venue", *sides)
            .dropna()
        )

        cells = lookup_join(assignments, self._stage(grid_sizes), ["venue"])
        for name, side in sides.items():
            block_id = pmod(F.hash("node"), name)
            all_block_ids = sequence(lit(0), col(name) - 1)
            cells = cells.withColumn(
                name, explode(when(side, array(block_id)).otherwise(all_block_ids))
            )

        def compare_cell(cell: pa.Table) -> pa.Table:
            return compare(cell, index)

        return cells.groupBy("venue", *sides).applyInArrow(compare_cell, schema)
