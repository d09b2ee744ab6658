"""Document quality classifier using attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded, gated attention weights the encodings,
and their weighted sum is scored. Training needs only document-level labels.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, octet_length, xxhash64

from quayside.frames import column, create_literal_df
from quayside.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    build_struct_array,
)
from quayside.llm.attention import GatedAttention
from quayside.llm.corpus import select_id_and_text, staging
from quayside.llm.passages import PassageFeatures
from quayside.llm.words import map_texts, text_bytes


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. If ``network`` is None, every text scores 1."""

    features: PassageFeatures
    network: GatedAttention | None

    def assess(self, text: Column | str) -> Column:
        """Return a struct of each text's ``score`` (0 to 1) and per-passage ``attention`` weights.

        The score depends only on the text. A null or empty text is treated as one empty passage.
        A model fitted on no examples scores every text 1. Does not shuffle.
        """
        return map_texts(
            text, self._assess, "struct<score: double, attention: array<float>>"
        )

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        passages, bag_sizes = self.features.describe(texts)
        scores = np.ones(len(bag_sizes))
        attention = np.repeat(1 / bag_sizes, bag_sizes)
        if self.network:
            result = self.network.forward(passages, bag_sizes)
            scores = result.scores
            attention = result.attention
        weights = build_list_array(
            attention.astype(np.float32),
            lengths_to_parent_indices(bag_sizes),
            len(bag_sizes),
        )
        return build_struct_array(score=scores, attention=weights)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    features: PassageFeatures = PassageFeatures(),
    sample_documents: int = 8_000,
    sample_passages: int = 100_000,
    steps: int = 400,
) -> QualityModel:
    """Train a classifier on the documents labeled from 0 (low quality) to 1 (high quality).

    Training runs on the driver, on whole documents sampled by id hash: at most
    ``sample_documents`` documents and ``sample_passages`` passages in total.

    Null ids and null or out-of-range labels are dropped. For duplicate ids, labels are averaged
    and the lexicographically greatest text is used. Other columns are ignored.
    """
    texts_df = select_id_and_text(documents, id_column, text_column)
    label = column(label_column).cast("double")
    sampled_labels_df = (
        labels.where(label.between(0, 1))
        .groupBy(column(id_column).cast("bigint").alias("doc_id"))
        .agg(avg(label).alias("label"))
        .join(texts_df.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(sample_documents)
    )

    def extract_features(batch: pa.Array) -> pa.Array:
        passages, bag_sizes = features.describe(batch)
        bags = (
            passages[start:end]
            for start, end in pairwise(lengths_to_offsets(bag_sizes))
        )
        return pa.array([bag.astype(np.float16).tobytes() for bag in bags], pa.binary())

    bytes_per_passage = 2 * features.width
    with staging(documents.sparkSession) as stage:
        examples_df = stage(
            texts_df.join(broadcast(sampled_labels_df), "doc_id")
            .groupBy("draw", "label")
            .agg(F.max("text").alias("text"))
            .select(
                "draw",
                "label",
                map_texts("text", extract_features, "binary").alias("bag"),
            )
        )
        sample = (
            _sample_within_budget(examples_df, sample_passages * bytes_per_passage)
            .toArrow()
            .sort_by("draw")
        )
    if not len(sample):
        return QualityModel(features, None)

    data, offsets = text_bytes(sample["bag"])
    passages = np.frombuffer(data, np.float16).reshape(-1, features.width)
    network = GatedAttention.untrained(features.width)
    network.fit(
        passages,
        np.diff(offsets) // bytes_per_passage,
        sample["label"].to_numpy(),
        steps,
    )
    return QualityModel(features, network)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return documents.where(model.assess(column(text_column))["score"] >= threshold)


def _sample_within_budget(examples_df: DataFrame, budget_bytes: int) -> DataFrame:
    """Select examples in ``draw`` order, skipping any that exceed the remaining byte budget."""
    skipped_keys = []
    for sample_key, size in sorted(
        examples_df.select("draw", octet_length("bag")).collect()
    ):
        if size <= budget_bytes:
            budget_bytes -= size
        else:
            skipped_keys.append([sample_key])
    skipped_df = create_literal_df(
        examples_df.sparkSession, skipped_keys, "draw bigint"
    )
    return examples_df.join(broadcast(skipped_df), "draw", "left_anti")
