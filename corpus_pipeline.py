"""Pipeline that turns raw documents into packed training sequences.

The input directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage consumes the full output of the previous one. All stages but the last only filter rows and
leave the columns unchanged.

Every stage processes texts of any length without truncation, treats null text as empty, accepts
extra columns with any name, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.corpus import materialize, staging
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.exact_dedup import drop_exact_duplicates
from quayside.llm.jaccard_join import drop_near_duplicates
from quayside.llm.quality import drop_low_quality
from quayside.llm.queries import (
    QUALITY_THRESHOLD,
    pack_by_words,
    train_quality_model,
    read_table,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Empty texts are scored like any other, and identical texts get the same result. If there are no
    labels, all rows are kept.
    """
    model = train_quality_model(
        *[read_table(spark, sf_dir, name) for name in ("documents", "labels")]
    )
    return drop_low_quality(docs, model, QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the first.

    Empty texts are duplicates of each other, as are repeated rows. Null ids sort last.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by shingle similarity and keep the first document of each cluster.

    Texts with no words never match and are all kept. Other repeated rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Empty texts and clean duplicates are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence.

    An empty text contributes only its end-of-document token, duplicate rows are packed separately,
    and a null source never conflicts with another source.
    """
    return pack_by_words(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with staging(spark) as checkpoint:
        for _, apply_filter in filter_stages:
            docs = checkpoint(apply_filter(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
