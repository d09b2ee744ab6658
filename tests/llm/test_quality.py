import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, crc32, when

from quayside.llm.attention import GatedAttention
from quayside.llm.quality import drop_low_quality, fit_quality_model
from quayside.llm.queries import train_quality_model, quality_scores, read_table
from tests.comparison import make_df
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def labels(rows):
    return make_df(rows, "doc_id bigint, quality int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = rng.normal(size=(9, 5)), np.array([1, 5, 3])
    targets = np.array([1.0, 0.0, 0.5])
    network = GatedAttention.untrained(5, hidden=4, heads=3)

    def compute_loss():
        scores = network.forward(*bags).scores
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    for name, gradient in network.gradients(*bags, targets).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        initial_loss = compute_loss()
        network.weights[name] += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name
        network.weights[name] -= step


def test_attention_identifies_corrupted_passage_in_held_out_documents():
    rng = random.Random(6)
    rows = []
    corrupted_positions = {}
    for doc_id in range(400):
        passages = [generate_text(8 * doc_id + idx, 64) for idx in range(8)]
        if doc_id % 2:
            corrupted_positions[doc_id] = rng.randrange(8)
            # Inject a synthetic low-quality passage.
            passages[corrupted_positions[doc_id]] = passages[0].replace(" ", "#! ")
        rows.append((doc_id, " ".join(passages)))
    input_df = documents(rows)
    model = fit_quality_model(input_df, labels([(n, 1 - n % 2) for n in range(300)]))
    results = (
        input_df.where("doc_id >= 300").select("doc_id", model.assess("text")).collect()
    )
    assert all(
        (result.score < 0.5) == (doc_id in corrupted_positions)
        for doc_id, result in results
    )
    assert all(
        np.argmax(result.attention) == corrupted_positions[n]
        for n, result in results
        if n in corrupted_positions
    )


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    label_rows = pq.read_table(input_dir / "labels.parquet").to_pylist()
    true_labels = {row["doc_id"]: row["quality"] for row in label_rows}
    results = quality_scores(spark, str(input_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in results
    )
    is_correct = [
        r.predicted == true_labels[r.doc_id]
        for r in results
        if r.held_out and r.doc_id in true_labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    docs_df, labels_df = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    relabeled_df = labels_df.withColumn(
        "quality", when(is_held_out, 0).otherwise(col("quality"))
    )
    baseline = train_quality_model(docs_df, labels_df)
    refitted = train_quality_model(docs_df.repartition(3), relabeled_df)
    np.testing.assert_equal(baseline.network.weights, refitted.network.weights)


def test_edge_case_rows_are_scored_and_training_skips_text_over_sample_limit():
    input_df = documents(make_edge_case_rows())
    label_rows = [
        (9001, 0),
        (9002, 0),
        (9004, 1),
        (9008, 1),
        (9008, 0),
        (None, 1),
        (9007, None),
        (1, 1),
    ]
    model = fit_quality_model(
        input_df, labels([*label_rows, (9005, 0)]), sample_passages=100, steps=20
    )
    baseline = fit_quality_model(input_df, labels(label_rows), steps=20)
    np.testing.assert_equal(model.network.weights, baseline.network.weights)
    results = input_df.select("doc_id", model.assess("text")).collect()
    assert len(results) == len(make_edge_case_rows()) and all(
        0 <= result.score <= 1 for _, result in results
    )
    results_by_id = dict(results)
    assert results_by_id[9001].score == pytest.approx(results_by_id[9002].score)
    assert len(results_by_id[9005].attention) == 120_000 // 64


def test_no_documents_are_dropped_without_labels():
    for input_df in (documents([(1, "text"), (2, None)]), documents([])):
        model = fit_quality_model(input_df, labels([]))
        assert drop_low_quality(input_df, model, 0.7).collect() == input_df.collect()
