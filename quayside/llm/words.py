"""Vectorized word tokenization for batches of texts, operating directly on their UTF-8 bytes."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quayside.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
    mix64,
)

# Lookup tables that flag which byte values can be part of a word.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# A task processes about this much text at a time, which bounds its arrays and keeps them in cache.
_SLICE_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts. ``offsets`` indexes each text's first word."""

    data: bytes
    letters: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.counts)

    def values(self) -> pa.LargeBinaryArray:
        delimiters = bytes(byte for byte in range(256) if not self.letters[byte])
        return binary_array(
            self.data.translate(None, delimiters), lengths_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, in eight-byte chunks."""
        uint64_view = sliding_uint64_view(self.data)

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO)

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_chunks)
        byte_offsets = 8 * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(
                self.starts[word_ids] + byte_offsets,
                self.lengths[word_ids] - byte_offsets,
            ),
        )
        hashes[long_words] = mix64(hashes[long_words])
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def joined(self, mask: np.ndarray | None = None) -> pa.LargeBinaryArray:
        """Join each text's words with single spaces, optionally filtering them by ``mask``."""
        values, offsets = self.values(), self.offsets
        if mask is not None:
            values = values.filter(pa.array(mask))
            offsets = lengths_to_offsets(mask)[offsets]
        word_lists = pa.LargeListArray.from_arrays(offsets, values)
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    if len(binary) == 0:
        return b"", np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow array of the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    letters: bytes = NON_WHITESPACE,
    lower: bool = False,
) -> WordSpans:
    """Tokenize each text into maximal runs of ``letters``. ``lower`` lowercases ASCII only."""
    data, text_offsets = text_bytes(texts)
    is_word_byte = np.frombuffer(data.translate(letters), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    offsets = np.searchsorted(starts, text_offsets)
    return WordSpans(
        data.lower() if lower else data,
        letters,
        starts,
        inclusive_ends + 1 - starts,
        offsets,
    )


def text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Split a column at text boundaries into slices of about ``slice_bytes`` bytes."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    boundaries = [0, *run_starts(starts // slice_bytes)[1:], len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    kind: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF with SQL return type ``kind``."""

    @arrow_udf(kind)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in text_slices(texts, slice_bytes)]
        )

    return map_slices(text)
