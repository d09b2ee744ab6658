"""Smoothed unigram scores, used as a baseline for language model scores."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10

from quayside.llm.arrays import lengths_to_parent_indices
from quayside.llm.corpus import materialize
from quayside.llm.shards import (
    RecordType,
    hash_to_bucket,
    map_buckets,
    map_shards,
    estimate_shard_count,
    with_shard_id,
)
from quayside.llm.words import split_words

_TOKEN_OCCURRENCES = RecordType("uses", token="u8", count="u4")
# Buckets respond in request order, so responses don't need to include the tokens.
_COUNTS = RecordType("counts", count="i8")
_TOTALS = RecordType("totals", tokens="i8", vocabulary="i8")

_EOS_TOKEN = 0
_SMOOTHING = 0.5
_LOG_COUNT_SUMS_SCHEMA = (
    "doc_id bigint, text string, held_out boolean, n_tokens bigint, n_known bigint,"
    " log_counts double"
)


def with_unigram_scores(texts_df: DataFrame) -> DataFrame:
    """Score each row with a unigram model trained on the rows that are not held out.

    Expects ``doc_id``, ``text`` and ``held_out``. Tokens are the ASCII-lowercased words plus an EOS
    token; a null text has only EOS. Adds ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``base_score``, the log10 probability with add-0.5 smoothing over the
    vocabulary and one unknown token. The vocabulary stays distributed, regardless of its size.
    """
    num_shards = estimate_shard_count(texts_df)
    sharded_df = with_shard_id(texts_df, num_shards)
    counts_df = materialize(
        map_buckets(
            map_shards(sharded_df, partial(_send_token_counts, buckets=num_shards)),
            _sum_token_counts,
        )
    )
    totals = _TOTALS.rows(counts_df).agg(F.sum("tokens"), F.sum("vocabulary")).first()
    total_tokens, vocab_size = (total or 0 for total in totals)

    log_total = log10(lit(total_tokens + _SMOOTHING * (vocab_size + 1)))
    score_columns = {
        "train_tokens": lit(total_tokens).cast("bigint"),
        "base_score": col("log_counts") - col("n_tokens") * log_total,
    }
    responses_df = counts_df.where(col("topic") == _COUNTS.name)
    return (
        map_shards(sharded_df, _sum_log_counts, responses_df, _LOG_COUNT_SUMS_SCHEMA)
        .withColumns(score_columns)
        .drop("log_counts")
    )


def _tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct token hashes, each token's index into them, and its row index."""
    words = split_words(rows["text"], lower=True)
    token_hashes = np.insert(words.hashes(), words.offsets[1:], _EOS_TOKEN)
    return *np.unique(token_hashes, return_inverse=True), lengths_to_parent_indices(
        words.counts + 1
    )


def _send_token_counts(shard: int, rows: pa.Table, buckets: int) -> pa.Table:
    vocab, token_idx, row_idx = _tokens(rows)
    counts = np.bincount(
        token_idx[~rows["held_out"].to_numpy()[row_idx]], minlength=len(vocab)
    )
    return _TOKEN_OCCURRENCES.send(
        shard, hash_to_bucket(vocab, buckets), token=vocab, count=counts
    )


def _sum_token_counts(bucket: int, packets: pa.Table) -> pa.Table:
    occurrences, shards = _TOKEN_OCCURRENCES.read(packets)
    _, token_idx = np.unique(occurrences["token"], return_inverse=True)
    counts = np.bincount(token_idx, occurrences["count"]).astype(np.int64)
    totals = {"tokens": counts.sum(), "vocabulary": np.count_nonzero(counts)}
    responses = _COUNTS.send(bucket, shards, count=counts[token_idx])
    return pa.concat_tables(
        [responses, _TOTALS.send(bucket, np.array([bucket]), **totals)]
    )


def _sum_log_counts(shard: int, rows: pa.Table, inbox: pa.Table) -> pa.Table:
    _, token_idx, row_idx = _tokens(rows)
    counts = _COUNTS.read(inbox)[0]["count"]
    return pa.table(
        {
            **{name: rows[name] for name in ("doc_id", "text", "held_out")},
            "n_tokens": np.bincount(row_idx),
            "n_known": np.bincount(row_idx[counts[token_idx] > 0], minlength=len(rows)),
            "log_counts": np.bincount(
                row_idx, np.log10(counts + _SMOOTHING)[token_idx]
            ),
        }
    )
