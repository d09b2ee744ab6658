"""Queries that run the operators with production settings on a folder of Parquet tables."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    octet_length,
    sha2,
    size,
    struct,
    xxhash64,
)

from quayside.filesystem import literal_path
from quayside.llm import arrays
from quayside.llm.corpus import assign_fold, select_id_and_text, materialize
from quayside.llm.decontamination import with_benchmark_overlap
from quayside.llm.exact_dedup import find_exact_copies
from quayside.llm.jaccard_join import find_near_copies
from quayside.llm.language_model import fit_language_model
from quayside.llm.packing import pack_best_fit
from quayside.llm.quality import QualityModel, fit_quality_model
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.token_counts import MergeRules, token_count
from quayside.llm.unigrams import with_unigram_scores
from quayside.llm.words import map_texts, split_words
from quayside.operators.joins import lookup_join

QUALITY_THRESHOLD = 0.7
SEQUENCE_WORDS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``folder``.

    ``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id`` and
    ``quality``; ``benchmark`` has ``item_id`` and ``text``.
    """
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    return find_exact_copies(read_table(spark, folder, "documents")).drop("text_hash")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count.

    Uses a Jaccard threshold of 0.75 on five-word shingles.
    """
    documents = read_table(spark, folder, "documents")
    return find_near_copies(documents, with_links=True).drop("text_hash")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return word counts and the result's hash."""
    deduplicated_df = remove_repeated_passages(read_table(spark, folder, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark and the items matched."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    overlap_df = with_benchmark_overlap(documents, benchmark).select(
        "doc_id", "overlap.*"
    )
    item_ids = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    documents = read_table(spark, folder, "documents")
    model = train_quality_model(documents, read_table(spark, folder, "labels"))
    held_out = assign_fold("doc_id", 4).eqNullSafe(2).alias("held_out")
    scored_df = documents.select(
        "doc_id", held_out, model.assess("text")["score"].alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding the fold held out for evaluation."""
    return fit_quality_model(documents, labels.where(assign_fold("doc_id", 4) != 2))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with byte- and word-level language models trained on 4 of 5 folds."""
    texts_df = select_id_and_text(
        read_table(spark, folder, "documents"), "doc_id", "text"
    )
    texts_df = texts_df.withColumn("held_out", assign_fold("doc_id", 5).eqNullSafe(1))
    model = fit_language_model(texts_df.where(~col("held_out")))
    # Each model scans the texts separately: chaining them would need two Python workers per task.
    # Ids may be null or duplicated, so join the scores on both id and text hash.
    join_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    unigram_scores_df = with_unigram_scores(texts_df).withColumn("key", join_key)
    byte_scores_df = model.scores(texts_df.withColumn("key", join_key)).select(
        "key", "score.*"
    )
    return unigram_scores_df.join(byte_scores_df.dropDuplicates(["key"]), "key").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count BPE tokens per document. The ``tokenizers`` folder defaults to ``$TOKENIZER_DIR``."""
    rules = MergeRules.from_file(
        f"{tokenizers or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    texts_df = select_id_and_text(
        read_table(spark, folder, "documents"), "doc_id", "text"
    )
    counts_df = texts_df.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        token_count("text", rules).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-word sequences, placing near duplicates in different sequences."""
    documents = read_table(spark, folder, "documents")
    # Ids may be null or duplicated, so use text hashes instead to give each group a unique id.
    near_duplicates_df = find_near_copies(
        documents.select(xxhash64("text").alias("doc_id"), "text")
    )
    groups = near_duplicates_df.where(col("component_size") > 1).select(
        "text_hash", "component_id"
    )
    return pack_by_words(documents, materialize(groups.distinct()))


def pack_by_words(documents: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Pack documents by word count, plus one end-of-document token each.

    Texts with the same word sequence share a cluster. If ``groups`` maps a text's ``text_hash`` to
    a ``component_id``, that id is used as its cluster instead.
    """
    text_stats = map_texts(
        "text", _compute_length_and_cluster, "struct<n_tokens: bigint, cluster: bigint>"
    )
    text_hash = xxhash64("text").alias("text_hash")
    stats_df = documents.select(
        "doc_id", "source", text_hash, text_stats.alias("measures")
    )
    lengths_df = stats_df.select("doc_id", "source", "text_hash", "measures.*")
    if groups is not None:
        lengths_df = lookup_join(lengths_df, groups, ["text_hash"], "left")
        lengths_df = lengths_df.withColumn(
            "cluster", coalesce("component_id", "cluster")
        )
    return pack_best_fit(lengths_df, SEQUENCE_WORDS, cluster="cluster")


def _compute_length_and_cluster(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, lower=True)
    padded_hashes = np.append(words.hashes(), np.uint64(0))
    cluster = arrays.span_hashes(padded_hashes, words.offsets[:-1], words.counts).view(
        np.int64
    )
    return arrays.build_struct_array(n_tokens=words.counts + 1, cluster=cluster)
