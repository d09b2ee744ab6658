"""Train a context-mixing language model on a full corpus and use it to score documents.

Training counts every n-gram in the corpus and aggregates those counts into the predictors'
counters. The mixer is then trained online on the n-grams, in parallel streams whose parameters are
averaged. Adaptive state is reset for each scored text, so a score depends only on that text and the
training corpus.

Each context has its own counters. Short contexts (up to two bytes) are bounded by the alphabet size
and always broadcast. Longer contexts are also broadcast if there are few enough; otherwise they are
bucketed by a hash of their last bytes, and each shard of texts sends lookup requests for its
n-grams. Both strategies produce the same scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct
from pyspark.sql.types import StructType

from quayside.frames import column
from quayside.llm import arrays
from quayside.llm.context_mixing import (
    MIN_LONG_CONTEXT_KEY,
    OPINIONS_SHAPE,
    TABLE_ROW_DTYPE,
    VOTES_SHAPE,
    Mixer,
    compute_code_lengths,
    count_contexts,
    deduplicate_ngrams,
    context_group_hash,
    extract_ngrams,
    lookup_predictions,
    build_prediction_table,
)
from quayside.llm.corpus import materialize, staging
from quayside.llm.shards import (
    PACKETS_SCHEMA,
    RecordType,
    hash_to_bucket,
    map_buckets,
    map_shards,
    estimate_shard_count,
    with_shard_id,
)
from quayside.llm.words import map_texts, split_words, text_slices

_NGRAM_COUNTS = RecordType("grams", gram="u8", count="i8")
_TRAINING_EXAMPLES = RecordType(
    "lessons", gram="u8", count="i8", unaided=("i2", OPINIONS_SHAPE)
)
_TABLE_ROWS = RecordType(
    "rows", **{name: TABLE_ROW_DTYPE[name] for name in TABLE_ROW_DTYPE.names}
)
_LOOKUP_REQUESTS = RecordType("questions", gram="u8")
# Buckets respond in request order, with values laid out by predictor, which compresses best.
_PREDICTIONS = RecordType("votes", votes=("i2", VOTES_SHAPE[::-1]))

_SCORE_SCHEMA = "struct<log10_probability: double, bits: double, bits_per_byte: double>"

# Larger slices contain a higher share of duplicate n-grams.
_SLICE_BYTES = 3 << 20
# Each task pre-aggregates counts and flushes them once it buffers more than this many n-grams.
_MAX_BUFFERED_NGRAMS = 1_000_000
# Predictions are much larger than their texts, so score shards in rounds and free disk in between.
_NUM_ROUNDS = 8
_REQUEST_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A table of per-context predictions and the mixer that combines them.

    In a distributed model, ``table`` holds only the short contexts, and ``spread`` holds the n-gram
    counts, partitioned into ``buckets`` hash buckets.
    """

    table: np.ndarray
    mixer: Mixer
    spread: DataFrame | None = None
    buckets: int = 0

    def score(self, text: Column | str) -> Column:
        """Return a struct of ``log10_probability``, ``bits`` and ``bits_per_byte`` for each text.

        Texts are normalized by lowercasing A-Z, joining words with single spaces and appending an
        end-of-text byte. A null or empty text consists of that byte alone. There is no shuffle, so
        the model must fit in a task's memory; use :meth:`scores` for models of any size.
        """
        if self.spread is not None:
            raise ValueError(
                "This model is spread over the cluster: use scores() instead"
            )
        # Broadcast the table: in a closure, workers would hold both pickled and unpickled copies.
        table = SparkSession.active().sparkContext.broadcast(self.table)
        return map_texts(
            text,
            partial(_score_texts, table=table, mixer=self.mixer),
            _SCORE_SCHEMA,
            _SLICE_BYTES,
        )

    def scores(self, texts: DataFrame, name: str = "score") -> DataFrame:
        """Replace ``text`` with its :meth:`score` in column ``name``. Requires ``doc_id``."""
        rows = texts.select(
            "doc_id", "text", struct("*").dropFields("text").alias("rest")
        )
        if self.spread is None:
            scored = rows.select("rest", self.score("text").alias("score"))
        else:
            scored = self._scored_in_shards(rows)
        quoted_name = "`" + name.replace("`", "``") + "`"
        output_struct = col("rest").withField(quoted_name, col("score"))
        return scored.select(output_struct.alias("whole")).select("whole.*")

    def _scored_in_shards(self, rows: DataFrame) -> DataFrame:
        sc = rows.sparkSession.sparkContext
        short_broadcast = sc.broadcast(self.table)
        results = []
        with staging(rows.sparkSession) as stage:
            rows = stage(rows.fillna({"text": ""}))
            schema = StructType([rows.schema["rest"]]).add(
                "score", StructType.fromDDL(_SCORE_SCHEMA)
            )
            num_shards = estimate_shard_count(rows)
            num_rounds = min(_NUM_ROUNDS, math.ceil(num_shards / sc.defaultParallelism))
            for round_id in range(num_rounds):
                round_rows = with_shard_id(rows, num_shards).where(
                    col("shard") % num_rounds == round_id
                )
                requests = map_shards(round_rows, partial(_ask, buckets=self.buckets))
                responses = (
                    self.spread.union(requests)
                    .repartition("to")
                    .sortWithinPartitions("to", col("topic") != _NGRAM_COUNTS.name)
                    .mapInArrow(
                        partial(
                            _serve_lookup_requests,
                            short=short_broadcast,
                            mixer=self.mixer,
                        ),
                        PACKETS_SCHEMA,
                    )
                )
                score_shard = partial(_score_shard, buckets=self.buckets)
                results.append(
                    materialize(map_shards(round_rows, score_shard, responses, schema))
                )
        short_broadcast.destroy()
        return reduce(DataFrame.union, results)


def fit_language_model(
    documents: DataFrame,
    *,
    text_column: str = "text",
    table_bits: int = 22,
    stream_grams: int = 250_000,
) -> LanguageModel:
    """Train a language model on all texts, in streams of about ``stream_grams`` n-grams.

    A model with more than ``2 ** table_bits`` rows stays distributed, which does not affect scores.

    Null texts are treated as empty, duplicates count each time, and other columns are ignored. A
    model trained on empty input scores eight bits per byte. The result is independent of row order
    and partitioning.
    """
    if table_bits < 10:
        raise ValueError("table_bits must be at least 10")
    texts = documents.select(column(text_column).cast("string").alias("text"))
    buckets = estimate_shard_count(texts)
    partial_counts = texts.mapInArrow(
        partial(_send_ngram_counts, buckets=buckets), PACKETS_SCHEMA
    )
    ngram_counts = materialize(map_buckets(partial_counts, _sum_ngram_counts))

    totals = map_buckets(
        ngram_counts, _compute_bucket_stats, "kind string, key bigint, count bigint"
    )
    totals = totals.groupBy("kind", "key").agg(F.sum("count").alias("count")).toArrow()
    kinds = "short", "long", "grams"
    short_stats, long_stats, ngram_stats = (
        totals.filter(pc.field("kind") == kind) for kind in kinds
    )
    short_stats = short_stats.sort_by("key")
    short_counts = (
        short_stats["key"].to_numpy().view(np.uint64),
        short_stats["count"].to_numpy(),
    )
    num_streams = math.ceil(ngram_stats["count"].to_numpy().sum() / stream_grams)
    mixer = (
        _train_mixer(
            ngram_counts, build_prediction_table(*short_counts, 1), num_streams
        )
        if num_streams
        else Mixer()
    )

    table = build_prediction_table(*short_counts)
    if len(table) + long_stats["count"].to_numpy().sum() > 1 << table_bits:
        return LanguageModel(table, mixer, ngram_counts, buckets)
    return LanguageModel(
        _assemble_full_table(
            table, map_buckets(ngram_counts, _send_long_context_table).toArrow()
        ),
        mixer,
    )


def _send_ngram_counts(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    def build_packets(ngrams: np.ndarray, counts: np.ndarray) -> list[pa.RecordBatch]:
        bucket_ids = hash_to_bucket(context_group_hash(ngrams), buckets)
        return _NGRAM_COUNTS.send(0, bucket_ids, gram=ngrams, count=counts).to_batches()

    buffer = empty_buffer = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        for part in text_slices(batch["text"], _SLICE_BYTES):
            ngrams, _ = extract_ngrams(split_words(batch["text"][part], lower=True))
            slice_counts = np.unique(ngrams, return_counts=True)
            buffer = arrays.sum_by_key(*map(np.concatenate, zip(buffer, slice_counts)))
            if len(buffer[0]) > _MAX_BUFFERED_NGRAMS:
                yield from build_packets(*buffer)
                buffer = empty_buffer
    yield from build_packets(*buffer)


def _sum_ngram_counts(bucket: int, packets: pa.Table) -> pa.Table:
    records, _ = _NGRAM_COUNTS.read(packets)
    ngrams, counts = arrays.sum_by_key(records["gram"], records["count"])
    return _NGRAM_COUNTS.send(
        bucket, np.full(len(ngrams), bucket), gram=ngrams, count=counts
    )


def _compute_bucket_stats(bucket: int, packets: pa.Table) -> pa.Table:
    """Return a bucket's short-context counts and its numbers of long-context keys and n-grams."""
    records, _ = _NGRAM_COUNTS.read(packets)
    keys, counts = count_contexts(records["gram"], records["count"])
    num_short = np.count_nonzero(keys < MIN_LONG_CONTEXT_KEY)
    return pa.table(
        {
            "kind": ["short"] * num_short + ["long", "grams"],
            "key": np.append(keys[:num_short].view(np.int64), [0, 0]),
            "count": np.append(
                counts[:num_short], [len(keys) - num_short, len(records)]
            ),
        }
    )


def _build_long_context_table(
    records: np.ndarray, holdout_count: int = 0
) -> np.ndarray:
    keys, counts = count_contexts(records["gram"], records["count"])
    is_long = keys >= MIN_LONG_CONTEXT_KEY
    return build_prediction_table(keys[is_long], counts[is_long], holdout_count)


def _send_long_context_table(bucket: int, packets: pa.Table) -> pa.Table:
    table = _build_long_context_table(_NGRAM_COUNTS.read(packets)[0])
    bucket_ids = np.full(len(table), bucket)
    return _TABLE_ROWS.send(
        bucket, bucket_ids, key=table["key"], opinions=table["opinions"]
    )


def _assemble_full_table(short_table: np.ndarray, packets: pa.Table) -> np.ndarray:
    """Merge short- and long-context rows in key order, copying each directly into position."""
    long_tables = (
        np.frombuffer(packet.as_buffer(), TABLE_ROW_DTYPE)
        for packet in packets["records"]
    )
    parts = [short_table, *long_tables]
    keys = np.concatenate([part["key"] for part in parts])
    keys.sort()
    table = np.empty(len(keys), TABLE_ROW_DTYPE)
    for part in parts:
        table[np.searchsorted(keys, part["key"])] = part
    return table


def _train_mixer(
    ngram_counts: DataFrame, short_table: np.ndarray, num_streams: int
) -> Mixer:
    short_broadcast = ngram_counts.sparkSession.sparkContext.broadcast(short_table)

    def send_training_examples(bucket: int, packets: pa.Table) -> pa.Table:
        records, _ = _NGRAM_COUNTS.read(packets)
        ngrams = records["gram"]
        table = np.concatenate(
            [short_broadcast.value, _build_long_context_table(records, 1)]
        )
        stream_ids = arrays.mix64(ngrams) % num_streams
        holdout_predictions = lookup_predictions(table, ngrams).swapaxes(0, 1)
        return _TRAINING_EXAMPLES.send(
            bucket,
            stream_ids,
            gram=ngrams,
            count=records["count"],
            unaided=holdout_predictions,
        )

    def train_stream(stream_id: int, packets: pa.Table) -> pa.Table:
        examples = _TRAINING_EXAMPLES.read(packets)[0]
        mixer = Mixer()
        examples = examples.take(np.argsort(arrays.mix64(examples["gram"])))
        mixer.learn(
            examples["unaided"].swapaxes(0, 1), examples["gram"], examples["count"]
        )
        return pa.table(
            {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    stream_params = map_buckets(
        map_buckets(ngram_counts, send_training_examples),
        train_stream,
        "place bigint, value float",
    )
    with staging(ngram_counts.sparkSession) as stage:
        mean_params = stream_params.groupBy("place").agg(
            avg("value").cast("float").alias("value")
        )
        mean_params = stage(mean_params).toArrow()
    short_broadcast.destroy()
    return Mixer(mean_params.sort_by("place")["value"].to_numpy())


def _score_texts(texts: pa.Array, table: Broadcast, mixer: Mixer) -> pa.StructArray:
    ngrams, text_lengths = extract_ngrams(split_words(texts, lower=True))
    return _bits_to_scores(
        mixer.text_bits(table.value, ngrams, text_lengths), text_lengths
    )


def _ask(shard: int, rows: pa.Table, buckets: int) -> pa.Table:
    unique_ngrams, _ = deduplicate_ngrams(
        extract_ngrams(split_words(rows["text"], lower=True))[0]
    )
    return _LOOKUP_REQUESTS.send(
        shard,
        hash_to_bucket(context_group_hash(unique_ngrams), buckets),
        gram=unique_ngrams,
    )


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch], short: Broadcast, mixer: Mixer
) -> Iterator[pa.RecordBatch]:
    """Serve lookup requests in small batches. Each bucket's n-gram counts must arrive first."""
    current_bucket, table = None, short.value
    for batch in batches:
        bucket_ids = batch["to"].to_numpy()
        for start, end in pairwise([*arrays.run_starts(bucket_ids), len(bucket_ids)]):
            bucket = bucket_ids[start]
            packets = batch[start:end]
            if bucket != current_bucket:
                long_table = _build_long_context_table(
                    _NGRAM_COUNTS.read(packets[:1])[0]
                )
                current_bucket = bucket
                table = np.concatenate([short.value, long_table])
            for part in text_slices(packets["records"], _REQUEST_BATCH_BYTES):
                requests, shard_ids = _LOOKUP_REQUESTS.read(packets[part])
                unique_ngrams, inverse_indices = deduplicate_ngrams(requests["gram"])
                predictions = np.ascontiguousarray(
                    mixer.votes(table, unique_ngrams).swapaxes(1, 2)
                )
                yield from _PREDICTIONS.send(
                    bucket, shard_ids, votes=predictions.take(inverse_indices, axis=0)
                ).to_batches()


def _score_shard(shard: int, rows: pa.Table, inbox: pa.Table, buckets: int) -> pa.Table:
    ngrams, text_lengths = extract_ngrams(split_words(rows["text"], lower=True))
    unique_ngrams, inverse_indices = deduplicate_ngrams(ngrams)
    bucket_ids = hash_to_bucket(context_group_hash(unique_ngrams), buckets)
    request_order = np.argsort(bucket_ids, kind="stable")
    offsets = arrays.lengths_to_offsets(np.bincount(bucket_ids))
    predictions = np.empty((len(unique_ngrams), *VOTES_SHAPE), np.int16)
    # Read one packet at a time, because reading the whole inbox would copy it several times.
    for bucket, packet in zip(inbox["sender"].to_numpy(), inbox["records"]):
        responses = np.frombuffer(packet.as_buffer(), np.int16).reshape(
            -1, *VOTES_SHAPE[::-1]
        )
        predictions[request_order[offsets[bucket] : offsets[bucket + 1]]] = (
            responses.swapaxes(1, 2)
        )
    scores = _bits_to_scores(
        compute_code_lengths(predictions, inverse_indices, text_lengths), text_lengths
    )
    return pa.table({"rest": rows["rest"], "score": scores})


def _bits_to_scores(bits: np.ndarray, text_lengths: np.ndarray) -> pa.StructArray:
    return arrays.build_struct_array(
        log10_probability=-bits * np.log10(2),
        bits=bits,
        bits_per_byte=bits / text_lengths,
    )
