import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from quayside.llm.context_mixing import Mixer, extract_ngrams
from quayside.llm.corpus import assign_fold, select_id_and_text
from quayside.llm.language_model import LanguageModel, fit_language_model
from quayside.llm.queries import language_model_scores, read_table
from quayside.llm.unigrams import with_unigram_scores
from quayside.llm.words import split_words
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_into_words,
)


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return read_table(spark, data_dir / "sf0.001", "documents")


@pytest.fixture(scope="module")
def model(texts):
    return fit_language_model(
        texts.where("doc_id < 150"), table_bits=20, stream_grams=50_000
    )


def mean_bits_per_byte(df, model):
    return df.agg(avg(model.score("text")["bits_per_byte"])).first()[0]


def compute_text_bits(model, data: bytes) -> float:
    padded = b"\t" * 5 + data
    ngrams = [int.from_bytes(padded[n : n + 6], "little") for n in range(len(data))]
    return model.mixer.text_bits(
        model.table, np.array(ngrams, np.uint64), np.array([len(data)])
    )[0]


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("start", [b"a", b"of th", b"\xff\x00qq7 " * 64])
def test_next_byte_probabilities_sum_to_one(model, start):
    bits = [
        compute_text_bits(model, start + bytes([byte]))
        - compute_text_bits(model, start)
        for byte in range(256)
    ]
    assert np.exp2(-np.array(bits)).sum() == pytest.approx(1, abs=1e-3)


def test_scores_match_per_document_reference(model):
    def compute_reference_bits(text):
        data = b"\t" * 5 + b" ".join(split_into_words(text, lower=True)) + b"\n"
        ngrams = [
            int.from_bytes(data[n : n + 6], "little") for n in range(len(data) - 5)
        ]
        scaled_logits = model.mixer.votes(model.table, np.array(ngrams, np.uint64))
        weights = np.eye(8)[-1]
        squared_gradient_sum = 1e5
        bits = 0
        for start in range(0, len(ngrams), 128):
            logits = scaled_logits[start : start + 128].reshape(-1, 8) / 256
            probabilities = 1 / (1 + np.exp(-logits @ weights))
            bits -= np.log2(probabilities).sum()
            gradient = (1 - probabilities) @ logits
            squared_gradient_sum += gradient**2
            weights += 0.02 * gradient / np.sqrt(squared_gradient_sum)
        return bits, len(ngrams)

    results = (
        documents(make_edge_case_rows()).select("text", model.score("text")).collect()
    )
    assert len(results) == len(make_edge_case_rows())
    for text, score in results:
        bits, n_bytes = compute_reference_bits(text)
        assert score == pytest.approx(
            (-bits * math.log10(2), bits, bits / n_bytes), rel=1e-3
        )


def test_mixer_adapts_to_out_of_distribution_text(model):
    unseen_text = generate_text(1, 300).encode() + b" "
    first_bits = compute_text_bits(model, unseen_text)
    total_bits = compute_text_bits(model, unseen_text * 2)
    assert total_bits - first_bits < 0.98 * first_bits


def test_short_texts_in_large_batch_are_scored_independently(model):
    batch = extract_ngrams(split_words(pa.array(["the", "", "zq"] * 30_000)))
    bits = model.mixer.text_bits(model.table, *batch).reshape(-1, 3)
    np.testing.assert_allclose(bits, np.broadcast_to(bits[0], bits.shape), rtol=1e-5)


def test_learned_weights_outperform_uniform_and_prose_scores_better_than_noise(
    texts, model
):
    held_out_df = texts.where("doc_id >= 150")
    trained_bpb = mean_bits_per_byte(held_out_df, model)
    assert trained_bpb < 0.95 * mean_bits_per_byte(
        held_out_df, LanguageModel(model.table, Mixer())
    )
    chars = list("".join(row.text for row in held_out_df.take(5)))
    random.Random(0).shuffle(chars)
    assert 1.5 * trained_bpb < mean_bits_per_byte(
        documents([(1, "".join(chars))]), model
    )


def test_model_is_independent_of_partitioning(texts, model):
    repartitioned_df = texts.where("doc_id < 150").repartition(5)
    refitted_model = fit_language_model(
        repartitioned_df, table_bits=20, stream_grams=50_000
    )
    assert (refitted_model.table == model.table).all()
    np.testing.assert_allclose(
        refitted_model.mixer.parameters, model.mixer.parameters, atol=1e-6
    )


def test_logits_match_per_context_bit_counts():
    def iter_context_bits(text):
        data = b"\t" * 5 + text.encode() + b"\n"
        for end in range(5, len(data)):
            history, bits = data[end - 5 : end], f"{data[end]:08b}"
            word = history.replace(b"\t", b" ").split(b" ")[-1]
            contexts = [*(history[5 - order :] for order in range(6)), word]
            for bit_idx in range(8):
                for context in enumerate(contexts):
                    yield (context, bits[:bit_idx]), int(bits[bit_idx])

    train_text = generate_text(1, 4000)
    test_text = f"{generate_text(1, 50)} {generate_text(2, 50)} 東京 zebra"
    counts = Counter(iter_context_bits(train_text))
    expected = [
        256 * math.log((counts[context, bit] + 0.2) / (counts[context, 1 - bit] + 0.2))
        for context, bit in iter_context_bits(test_text)
    ]
    fitted_model = fit_language_model(documents([(1, train_text)]))
    scaled_logits = fitted_model.mixer.votes(
        fitted_model.table, extract_ngrams(split_words(pa.array([test_text])))[0]
    )
    np.testing.assert_allclose(scaled_logits[..., :-1].ravel(), expected, atol=0.51)


def test_distributed_model_scores_match_local_model():
    train_text = generate_text(1, 4000)
    train_df = documents([(1, train_text)])
    input_df = documents([(1, train_text), *make_edge_case_rows()])
    local_model = fit_language_model(train_df)
    distributed_model = fit_language_model(train_df, table_bits=10)
    assert local_model.spread is None and distributed_model.spread is not None

    def collect_columns(df):
        df = df.select("doc_id", "shard", "`a.b`", "score.bits").sort("doc_id", "bits")
        *passthrough_columns, bits = zip(*df.collect())
        return passthrough_columns, bits

    passthrough_columns, bits = collect_columns(
        input_df.withColumn("score", local_model.score("text"))
    )
    for fitted_model in (local_model, distributed_model):
        assert collect_columns(fitted_model.scores(input_df)) == (
            passthrough_columns,
            pytest.approx(bits, rel=1e-5),
        )
    assert distributed_model.scores(documents([])).count() == 0
    with pytest.raises(ValueError, match="spread over the cluster"):
        distributed_model.score("text")


def test_scoring_memory_is_bounded_for_high_cardinality_ngrams(model):
    # Use synthetic random bytes so that almost every n-gram is distinct.
    noise = pa.array(
        [random.Random(seed).randbytes(3000 + seed) for seed in range(500)]
    )
    ngrams, lengths = extract_ngrams(split_words(noise))
    bits, peak_bytes = measure_peak_memory(
        lambda: model.mixer.text_bits(model.table, ngrams, lengths)
    )
    assert peak_bytes < 128 * len(ngrams)
    for idx in (0, 249, 250, 499):
        unbatched_bits = model.mixer.text_bits(
            model.table, *extract_ngrams(split_words(noise[idx : idx + 1]))
        )
        assert bits[idx] == pytest.approx(unbatched_bits[0], rel=1e-6)


def test_table_is_not_copied_into_scoring_udf(model):
    large_model = LanguageModel(np.zeros(1_000_000, model.table.dtype), model.mixer)
    model.score("text")
    _, peak_bytes = measure_peak_memory(lambda: large_model.score("text"))
    assert peak_bytes < large_model.table.nbytes / 2


def test_untrained_model_scores_eight_bits_per_byte():
    untrained_model = fit_language_model(documents([]), table_bits=10)
    assert mean_bits_per_byte(
        documents([(1, "any text"), (2, None)]), untrained_model
    ) == pytest.approx(8)


@pytest.mark.parametrize("rows", [[], [(1, "only held out")], "many"])
def test_unigram_scores_match_reference(rows):
    if rows == "many":
        rows = [
            (seed, generate_text(seed, seed, 300).title()) for seed in range(60)
        ] + make_edge_case_rows()
    tokenized_docs = [
        (n, (n or 0) % 3 == 1 and n > 0, [*split_into_words(text, True), None])
        for n, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            n,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),)
        for n, held_out, tokens in tokenized_docs
    ]
    input_df = select_id_and_text(documents(rows), "doc_id", "text")
    input_df = input_df.withColumn("held_out", (col("doc_id") % 3).eqNullSafe(1))
    assert_same_rows(with_unigram_scores(input_df).drop("text"), expected)


def test_query_reports_higher_bits_per_byte_for_held_out_texts(spark, data_dir):
    scores_pdf = language_model_scores(spark, str(data_dir / "sf0.001")).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    train_pdf = scores_pdf[~scores_pdf.held_out]
    assert len(scores_pdf) == 200 and (scores_pdf.score < 0).all()
    assert (train_pdf.n_known == train_pdf.n_tokens).all()
    assert set(scores_pdf.train_tokens) == {train_pdf.n_tokens.sum()}
    assert train_pdf.bits_per_byte.median() < held_out_pdf.bits_per_byte.median() < 3


@pytest.fixture(scope="module")
def odd_scores(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    documents(make_edge_case_rows()).write.parquet(str(input_dir / "documents.parquet"))
    return language_model_scores(spark, str(input_dir))


def test_query_uses_at_most_one_python_worker_per_task(odd_scores):
    def count_max_workers(node, ancestor_workers=0):
        name, children = node.nodeName(), node.children()
        workers = (
            0
            if "Exchange" in name
            else ancestor_workers + bool(re.search("Python|Arrow|Pandas", name))
        )
        return max(
            [
                workers,
                *(
                    count_max_workers(children.apply(n), workers)
                    for n in range(children.size())
                ),
            ]
        )

    assert (
        count_max_workers(odd_scores._jdf.queryExecution().executedPlan().initialPlan())
        == 1
    )


def test_both_models_score_rows_with_null_or_duplicate_ids_independently(odd_scores):
    input_df = select_id_and_text(documents(make_edge_case_rows()), "doc_id", "text")
    input_df = input_df.withColumn("held_out", assign_fold("doc_id", 5).eqNullSafe(1))
    fitted_model = fit_language_model(input_df.where("not held_out"))
    expected_df = fitted_model.scores(with_unigram_scores(input_df)).sort(
        "doc_id", "score.bits_per_byte"
    )
    results = odd_scores.sort("doc_id", "bits_per_byte").collect()
    assert len(results) == len(make_edge_case_rows())
    for row, (*unigram_fields, model_score) in zip(
        results, expected_df.collect(), strict=True
    ):
        assert row == pytest.approx(
            (*unigram_fields, model_score.log10_probability, model_score.bits_per_byte)
        )
