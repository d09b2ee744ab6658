"""Benchmark contamination detection using a word-level Wu-Manber search.

The pattern tables are shipped to the executors, so the documents are never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import IntegralType

from quayside.frames import column, unique_name
from quayside.llm import arrays
from quayside.llm.corpus import materialize
from quayside.llm.words import ALPHANUMERIC, WordSpans, split_words, text_slices
from quayside.llm.wu_manber import PatternTable

_OVERLAP_SCHEMA_TEMPLATE = (
    "struct<n_words: bigint, n_hit: bigint, spans: array<struct<start: bigint, end: bigint>>,"
    " item_ids: array<{}>>"
)


def with_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    name: str = "overlap",
    *,
    window: int = 10,
    text_column: str = "text",
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a struct column ``name`` describing each document's overlap with ``benchmark``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. The search patterns are each item's
    n-grams of ``window`` words, or the whole item if it is shorter. The struct contains
    ``n_words``, ``n_hit`` (the number of words covered by a match), ``spans`` (the matched word
    ranges, zero-based and end-exclusive) and the sorted ``item_ids`` of the matching items.
    Non-integer ids are cast to strings.

    The benchmark is processed in batches of about ``part_bytes``. Each batch takes one pass over
    the documents; batching does not affect the result.

    Null and empty texts have no words, in either input. Item ids are deduplicated, and an item with
    a null id still matches but is omitted from ``item_ids``. All rows and columns of ``documents``
    are preserved, except that an existing column called ``name`` is replaced.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    has_integer_ids = isinstance(
        benchmark.select("item_id").schema[0].dataType, IntegralType
    )
    id_type = "bigint" if has_integer_ids else "string"
    overlap_schema = _OVERLAP_SCHEMA_TEMPLATE.format(id_type)
    items = benchmark.select(col("item_id").cast(id_type), col("text").cast("string"))
    items = items.toDF("item_id", "text").fillna({"text": ""}).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_batches = math.ceil(total_bytes / part_bytes)

    overlap_column = unique_name(name, documents.columns)
    result = documents.withColumn(overlap_column, lit(None).cast(overlap_schema))
    for batch_id in range(num_batches):
        batch = items.where(pmod(xxhash64("item_id", "text"), num_batches) == batch_id)
        search = _BenchmarkSearch(batch.toArrow(), window, overlap_schema)
        result = materialize(result) if batch_id else result
        result = result.withColumn(
            overlap_column, search.column(column(text_column), column(overlap_column))
        )
    return (
        result
        if overlap_column == name
        else result.drop(name).withColumnRenamed(overlap_column, name)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop documents that overlap ``benchmark``. See :func:`with_benchmark_overlap` for options."""
    overlap_column = unique_name("overlap", documents.columns)
    annotated = with_benchmark_overlap(documents, benchmark, overlap_column, **options)
    return annotated.where(column(overlap_column)["n_hit"] == 0).drop(overlap_column)


class _BenchmarkSearch:
    """Matcher for benchmark n-grams encoded as token ids, with one table per pattern length.

    In a single shared table, one single-word item would prevent Wu-Manber from skipping ahead.
    """

    def __init__(self, items: pa.Table, window: int, overlap_schema: str):
        self._ids = items["item_id"].combine_chunks()
        self._overlap_type = overlap_schema
        words = split_words(items["text"], ALPHANUMERIC, lower=True)
        encoded = words.values().dictionary_encode()
        self._vocabulary = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        has_id = items["item_id"].is_valid().to_numpy()

        lengths = np.minimum(words.counts, window)
        self._tables: list[tuple[PatternTable, np.ndarray, np.ndarray]] = []
        for length in np.unique(lengths[lengths > 0]):
            ngram_counts = np.where(lengths == length, words.counts - length + 1, 0)
            starts = arrays.concat_ranges(words.offsets[:-1], ngram_counts)
            item_idx = arrays.lengths_to_parent_indices(ngram_counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(token_ids, length)[starts]
            patterns, pattern_idx = np.unique(ngrams, axis=0, return_inverse=True)
            pattern_item_pairs = arrays.distinct_rows(
                pattern_idx[has_id[item_idx]], item_idx[has_id[item_idx]]
            )
            self._tables.append((PatternTable(patterns), *pattern_item_pairs))

    def column(self, text: Column, previous_overlap: Column) -> Column:
        @arrow_udf(self._overlap_type)
        def search(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
            slices = text_slices(texts)
            return pa.concat_arrays(
                [self._overlaps(texts[part], overlaps[part]) for part in slices]
            )

        return search(text, previous_overlap)

    def _overlaps(
        self, texts: pa.Array, previous_overlap: pa.StructArray
    ) -> pa.StructArray:
        words = split_words(texts, ALPHANUMERIC, lower=True)
        word_to_doc = words.owners()
        token_ids = (
            pc.index_in(words.values(), value_set=self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        spans = [_get_previous_spans(previous_overlap, words)]
        item_matches = [_flatten_previous_field(previous_overlap, "item_ids")]

        for table, pattern_keys, pattern_items in self._tables:
            starts, pattern_idx = table.search(token_ids)
            within_doc = word_to_doc[starts] == word_to_doc[starts + table.length - 1]
            starts = starts[within_doc]
            pattern_idx = pattern_idx[within_doc]
            spans.append((starts, starts + table.length))
            doc_idx, pattern_idx = arrays.distinct_rows(
                word_to_doc[starts], pattern_idx
            )
            run_starts, item_counts = arrays.equal_ranges(pattern_keys, pattern_idx)
            item_ids = self._ids.take(
                pattern_items[arrays.concat_ranges(run_starts, item_counts)]
            )
            item_matches.append((np.repeat(doc_idx, item_counts), item_ids))

        hit_positions = np.flatnonzero(
            arrays.range_coverage_mask(len(word_to_doc), *np.concatenate(spans, axis=1))
        )
        run_starts = arrays.run_starts(
            word_to_doc[hit_positions], hit_positions - np.arange(len(hit_positions))
        )
        span_to_doc = word_to_doc[hit_positions[run_starts]]
        span_starts = hit_positions[run_starts] - words.offsets[span_to_doc]
        merged_spans = arrays.build_struct_array(
            start=span_starts,
            end=span_starts + np.diff(run_starts, append=len(hit_positions)),
        )
        return arrays.build_struct_array(
            n_words=words.counts,
            n_hit=np.bincount(word_to_doc[hit_positions], minlength=len(texts)),
            spans=arrays.build_list_array(merged_spans, span_to_doc, len(texts)),
            item_ids=_collect_distinct_ids(item_matches, len(texts)),
        )


def _flatten_previous_field(
    previous_overlap: pa.StructArray, field: str
) -> tuple[np.ndarray, pa.Array]:
    lists = pc.struct_field(previous_overlap, field)
    return (
        arrays.lengths_to_parent_indices(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def _get_previous_spans(
    previous_overlap: pa.StructArray, words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    doc_idx, spans = _flatten_previous_field(previous_overlap, "spans")
    starts, ends = (
        words.offsets[doc_idx] + bound.to_numpy() for bound in spans.flatten()
    )
    return starts, ends


def _collect_distinct_ids(
    item_matches: list[tuple[np.ndarray, pa.Array]], num_docs: int
) -> pa.ListArray:
    """Return each document's sorted, distinct item ids from (document indices, item ids) pairs."""
    doc_idx_arrays, id_arrays = zip(*item_matches)
    item_ids = pa.concat_arrays([ids.cast(id_arrays[0].type) for ids in id_arrays])
    sorted_ids = item_ids.unique().sort()
    ranks = pc.index_in(item_ids, value_set=sorted_ids).to_numpy()
    doc_idx, distinct_ranks = arrays.distinct_rows(
        np.concatenate(doc_idx_arrays), ranks
    )
    return arrays.build_list_array(sorted_ids.take(distinct_ranks), doc_idx, num_docs)
