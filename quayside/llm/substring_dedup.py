"""Cross-document substring deduplication, using seed-and-extend with fixed-block anchors.

Each document is split into blocks of half the minimum match length, so every duplicate passage
covers a whole block of its source. These anchor blocks are indexed, and a block-sized sliding
window probes the index at every word. Each hit is extended word by word in both directions against
the anchor's context, and hits on the same diagonal (alignment offset) merge into a maximal match.

For a hot anchor, one that many windows hit, pairwise extension would take quadratic time. Instead,
each of its hits is expanded into every n-gram of the minimum match length that contains it, and
the earliest document that produced the same n-gram becomes the source.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.llm import arrays
from quayside.llm.corpus import select_id_and_text, materialize, staging
from quayside.llm.shards import (
    RecordType,
    hash_to_bucket,
    map_buckets,
    map_shards,
    estimate_shard_count,
    with_shard_id,
    short_keys,
)
from quayside.llm.words import split_words

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, repeats"
    " array<struct<start: bigint, length: bigint, source_id: bigint, source_start: bigint>>"
)

_ANCHORS = RecordType("anchors", check="u4")
_PROBES = RecordType("probes", check="u4")
_HITS = RecordType("hits", check="u4", shard="u4")
_HOT_KEYS = RecordType("crowded", check="u4")
_DEFERRED_HOT_KEYS = RecordType("reminders", crowded_key="i8")
_EXTENDED_HITS = RecordType("grown", fingerprint="u8", doc_id="i8", position="i4")

_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowd: int = 4,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Returns,
    for every row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined
    by spaces) and ``repeats``, each with its zero-based start word, length and source. An anchor is
    a hot key if more than ``crowd`` windows hit it; this does not affect which words are removed.

    A null text has no words. Duplicates within a document, or between rows with the same id, are
    kept. Null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    if min_words < 1 or crowd < 1:
        raise ValueError("min_words and crowd must be positive")
    texts_df = select_id_and_text(documents, id_column, text_column)
    search = _AnchorSearch(min_words, crowd, estimate_shard_count(texts_df))
    sharded_df = with_shard_id(texts_df, search.buckets)
    is_extended_hit = col("topic") == _EXTENDED_HITS.name
    with staging(documents.sparkSession) as stage:
        hits_df = stage(
            map_buckets(
                map_shards(sharded_df, search.index_and_probe), search.find_hits
            )
        )
        candidates_df = materialize(
            map_shards(sharded_df, search.offer_sources, hits_df)
        )
    sources_df = materialize(
        map_buckets(candidates_df.where(is_extended_hit), _send_first_occurrences)
    )
    return map_shards(
        sharded_df,
        search.cut_repeats,
        candidates_df.where(~is_extended_hit).union(sources_df),
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _AnchorSearch:
    """The per-shard and per-bucket steps of the search, in execution order."""

    min_words: int
    crowd: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def surroundings(self) -> RecordType:
        """Record type for an anchor plus a block of context on each side, enough to extend a hit."""
        words_dtype = ("u8", (3 * self.block,))
        return RecordType(
            "surroundings", key="i8", doc_id="i8", position="i8", words=words_dtype
        )

    def index_and_probe(self, shard: int, rows: pa.Table) -> pa.Table:
        texts = _Texts(rows, self)
        anchor_keys = arrays.limit_duplicates(texts.keys[texts.anchors], copies=1)
        # One probe over the threshold is enough to detect a hot key, so drop the rest.
        probe_keys = arrays.limit_duplicates(texts.keys, copies=self.crowd + 1)
        outgoing = ((_ANCHORS, anchor_keys), (_PROBES, probe_keys))
        return pa.concat_tables(
            topic.send(shard, keys >> 32, check=keys) for topic, keys in outgoing
        )

    def find_hits(self, bucket: int, packets: pa.Table) -> pa.Table:
        """Join probes to anchors. Send hot keys to probe shards and other hits to anchor shards."""
        (anchors, anchor_shards), (probes, probe_shards) = _ANCHORS.read(
            packets
        ), _PROBES.read(packets)
        keys, anchor_key_idx = np.unique(anchors["check"], return_inverse=True)
        key_idx = arrays.lookup_indices(probes["check"], keys)
        key_idx, probe_shards = (
            key_idx[key_idx >= 0].astype(np.int64),
            probe_shards[key_idx >= 0],
        )
        hits_per_key = np.bincount(key_idx, minlength=len(keys))
        key_shard_pairs, pair_counts = np.unique(
            key_idx * self.buckets + probe_shards, return_counts=True
        )
        key_idx, probe_shards = np.divmod(key_shard_pairs, self.buckets)

        is_hot = hits_per_key[key_idx] > self.crowd
        hot_key_packets = _HOT_KEYS.send(
            bucket, probe_shards[is_hot], check=keys[key_idx[is_hot]]
        )
        key_idx = key_idx[~is_hot]
        probe_shards = probe_shards[~is_hot]
        pair_counts = pair_counts[~is_hot]
        anchor_idx, probe_idx = arrays.inner_join_indices(anchor_key_idx, key_idx)
        not_self_match = (anchor_shards[anchor_idx] != probe_shards[probe_idx]) | (
            pair_counts[probe_idx] > 1
        )
        anchor_idx = anchor_idx[not_self_match]
        probe_idx = probe_idx[not_self_match]
        hit_packets = _HITS.send(
            bucket,
            anchor_shards[anchor_idx],
            check=keys[key_idx[probe_idx]],
            shard=probe_shards[probe_idx],
        )
        return pa.concat_tables([hot_key_packets, hit_packets])

    def offer_sources(self, shard: int, rows: pa.Table, packets: pa.Table) -> pa.Table:
        """Send anchor context to the shards that hit it, and hash-partition hot-key n-grams."""
        texts = _Texts(rows, self)
        hits, hit_keys = _HITS.read_keyed(packets)
        hit_idx, anchor_idx = arrays.inner_join_indices(
            hit_keys, texts.keys[texts.anchors]
        )
        # In text order, adjacent anchors have overlapping context, which compresses well.
        anchor_idx, hit_idx = arrays.distinct_rows(anchor_idx, hit_idx)
        starts = texts.starts[texts.anchors[anchor_idx]]
        anchor_fields = {
            "key": hit_keys[hit_idx],
            "words": texts.around(starts, 0),
            **texts.places(starts),
        }

        _, hot_keys = _HOT_KEYS.read_keyed(packets)
        starts, fingerprints = texts.grown(hot_keys)
        fingerprints, first_idx = np.unique(fingerprints, return_index=True)
        # Partition by a second hash, so fingerprints only need to be unique within a bucket.
        partition_hashes = arrays.span_hashes(
            texts.hashes, starts[first_idx], self.min_words, seed=1
        )
        ngram_fields = {"fingerprint": fingerprints, **texts.places(starts[first_idx])}
        return pa.concat_tables(
            [
                self.surroundings.send(shard, hits["shard"][hit_idx], **anchor_fields),
                _EXTENDED_HITS.send(
                    shard,
                    hash_to_bucket(partition_hashes, self.buckets),
                    **ngram_fields,
                ),
                _DEFERRED_HOT_KEYS.send(
                    shard, np.full(len(hot_keys), shard), crowded_key=hot_keys
                ),
            ]
        )

    def cut_repeats(self, shard: int, rows: pa.Table, packets: pa.Table) -> pa.Table:
        texts = _Texts(rows, self)
        matches = [
            self._extended_hits(texts, packets),
            self._grown_hits(texts, packets),
        ]
        start, end, source_id, source_start = np.concatenate(matches, axis=1)
        is_duplicate = (end - start >= self.min_words) & (
            source_id < texts.ids[texts.owner[start]]
        )
        start, end, source_id, source_start = _merge_adjacent_matches(
            texts.owner,
            start[is_duplicate],
            end[is_duplicate],
            source_id[is_duplicate],
            source_start[is_duplicate],
        )
        is_removed = arrays.range_coverage_mask(len(texts.owner), start, end)
        repeats = arrays.build_struct_array(
            start=texts.places(start)["position"],
            length=end - start,
            source_id=source_id,
            source_start=source_start,
        )
        return pa.table(
            {
                "doc_id": texts.doc_ids,
                "n_words": texts.words.counts,
                "n_removed": np.bincount(texts.owner[is_removed], minlength=len(rows)),
                "kept_text": texts.words.joined(~is_removed)
                .cast(pa.binary())
                .view(pa.string()),
                "repeats": arrays.build_list_array(
                    repeats, texts.owner[start], len(rows)
                ),
            }
        )

    def _extended_hits(self, texts: "_Texts", packets: pa.Table) -> list[np.ndarray]:
        """Verify each hit against its anchor and extend it in both directions while words match."""
        anchors, _ = self.surroundings.read(packets)
        window_idx, anchor_idx = arrays.inner_join_indices(texts.keys, anchors["key"])
        words_equal = (
            texts.around(texts.starts[window_idx], 1) == anchors["words"][anchor_idx]
        )
        is_match = words_equal[:, self.block : -self.block].all(axis=1)
        words_equal = words_equal[is_match]
        starts = texts.starts[window_idx[is_match]]
        anchor_idx = anchor_idx[is_match]
        left_len = np.logical_and.accumulate(
            words_equal[:, self.block - 1 :: -1], axis=1
        ).sum(axis=1)
        right_len = np.logical_and.accumulate(
            words_equal[:, -self.block :], axis=1
        ).sum(axis=1)
        source = (
            anchors["doc_id"][anchor_idx],
            anchors["position"][anchor_idx] - left_len,
        )
        return [starts - left_len, starts + self.block + right_len, *source]

    def _grown_hits(self, texts: "_Texts", packets: pa.Table) -> list[np.ndarray]:
        """Resolve each hot-key n-gram to its bucket's source, or else its first local occurrence."""
        starts, fingerprints = texts.grown(
            _DEFERRED_HOT_KEYS.read(packets)[0]["crowded_key"]
        )
        remote_sources = _EXTENDED_HITS.read(packets)[0]
        local_sources = texts.places(starts)
        first_idx = arrays.lookup_indices(
            fingerprints, np.append(remote_sources["fingerprint"], fingerprints)
        )
        source = (
            np.append(remote_sources[field], local_sources[field])[first_idx]
            for field in ("doc_id", "position")
        )
        return [starts, starts + self.min_words, *source]


class _Texts:
    """A shard's tokenized documents, sorted by id, with the key of each sliding window."""

    def __init__(self, rows: pa.Table, search: _AnchorSearch):
        rows = rows.sort_by("doc_id")
        self._search = search
        self.doc_ids = rows["doc_id"]
        self.ids = rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        self.words = split_words(rows["text"])
        self.hashes, self.owner = self.words.hashes(), self.words.owners()
        self.starts = self.words.window_starts(search.block)
        window_hashes = arrays.span_hashes(self.hashes, self.starts, search.block)
        self.keys = short_keys(window_hashes, search.buckets)

    @property
    def anchors(self) -> np.ndarray:
        """Indices of the windows that start on a block boundary."""
        block_size = self._search.block
        word_counts = self.words.counts
        window_offsets = arrays.lengths_to_offsets(
            np.maximum(word_counts - block_size + 1, 0)
        )[:-1]
        return np.repeat(
            window_offsets, word_counts // block_size
        ) + block_size * arrays.concat_ranges(0, word_counts // block_size)

    def places(self, word_idx: np.ndarray) -> dict[str, np.ndarray]:
        doc_idx = self.owner[word_idx]
        return {
            "doc_id": self.ids[doc_idx],
            "position": word_idx - self.words.offsets[doc_idx],
        }

    def around(self, starts: np.ndarray, fill_value: int) -> np.ndarray:
        """Return the word hashes of the blocks before, at and after each start.

        Positions outside the document are padded with ``fill_value``.
        """
        block_size = self._search.block
        doc_idx = self.owner[starts][:, None]
        word_idx = starts[:, None] + np.arange(-block_size, 2 * block_size)
        hashes = self.hashes.take(word_idx, mode="clip")
        doc_start = self.words.offsets[doc_idx]
        doc_end = self.words.offsets[doc_idx + 1]
        hashes[(word_idx < doc_start) | (word_idx >= doc_end)] = fill_value
        return hashes

    def grown(self, hot_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and fingerprint of each ``min_words``-gram containing a hot-key hit."""
        ngram_size = self._search.min_words
        is_hot = arrays.lookup_indices(self.keys, hot_keys) >= 0
        min_starts = np.maximum(
            self.starts[is_hot] - (ngram_size - self._search.block), 0
        )
        starts = self.words.window_starts(ngram_size)
        starts = starts[
            arrays.range_coverage_mask(
                len(self.owner), min_starts, self.starts[is_hot] + 1
            )[starts]
        ]
        return starts, arrays.span_hashes(self.hashes, starts, ngram_size)


def _send_first_occurrences(bucket: int, packets: pa.Table) -> pa.Table:
    """Send the first occurrence of each hot-key n-gram to the other shards that contain it."""
    ngrams, shards = _EXTENDED_HITS.read(packets)
    id_order = np.argsort(ngrams["doc_id"], kind="stable")
    ngrams, shards = ngrams.take(id_order), shards[id_order]
    first_idx = arrays.lookup_indices(ngrams["fingerprint"], ngrams["fingerprint"])
    is_duplicate = first_idx != np.arange(len(ngrams))
    sources = {
        field: ngrams[field][first_idx[is_duplicate]] for field in ngrams.dtype.names
    }
    return _EXTENDED_HITS.send(bucket, shards[is_duplicate], **sources)


def _merge_adjacent_matches(
    word_to_doc: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    source_id: np.ndarray,
    source_start: np.ndarray,
) -> list[np.ndarray]:
    """Merge overlapping or adjacent matches per document pair and diagonal, and sort by start."""
    group_keys = [word_to_doc[start], source_id, start - source_start]
    order = np.lexsort([start, *group_keys])
    group_starts = arrays.run_starts(*[values[order] for values in group_keys])
    group_shift = arrays.lengths_to_parent_indices(
        np.diff(group_starts, append=len(order))
    ) * (len(word_to_doc) + 1)
    running_max_end = np.maximum.accumulate(end[order] + group_shift)
    interval_starts = np.flatnonzero(
        start[order] + group_shift > np.append(-1, running_max_end)[:-1]
    )
    first_idx = order[interval_starts]
    merged_ends = np.maximum.reduceat(end[order], interval_starts)
    start_order = np.lexsort(
        [source_start[first_idx], source_id[first_idx], start[first_idx]]
    )
    first_idx = first_idx[start_order]
    merged_ends = merged_ends[start_order]
    return [
        start[first_idx],
        merged_ends,
        source_id[first_idx],
        source_start[first_idx],
    ]
