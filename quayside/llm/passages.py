"""Split texts into passages of a fixed number of words and extract a feature vector for each."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from quayside.llm import arrays
from quayside.llm.words import split_words, text_bytes

_BYTE_CLASSES = [ascii_lowercase, ascii_uppercase, digits, " ", "\n", *punctuation]
_CONTROL = len(_BYTE_CLASSES)
_NOT_ASCII = len(_BYTE_CLASSES) + 1
_CLASS_BY_BYTE = {
    ord(char): class_id
    for class_id, chars in enumerate(_BYTE_CLASSES)
    for char in chars
}
_BYTE_CLASS_TABLE = bytes(
    _CLASS_BY_BYTE.get(byte, _NOT_ASCII if byte > 0x7F else _CONTROL)
    for byte in range(256)
)
_MAX_WORD_LENGTH = 16


@dataclass(frozen=True)
class PassageFeatures:
    """Feature extractor for passages.

    The features are normalized histograms of byte classes, word lengths and hashed words, plus
    repetition rates, the relative passage length and the reciprocal of the text's passage count.
    """

    passage_words: int = 64
    word_buckets: int = 128

    @property
    def width(self) -> int:
        return self.describe(pa.array([""]))[0].shape[1]

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one feature row per passage, and the passage count (at least 1) of each text."""
        words = split_words(texts)
        text_idx, hashes = words.owners(), words.hashes()
        passage_counts = np.maximum(-(-words.counts // self.passage_words), 1)
        first_passage = arrays.lengths_to_offsets(passage_counts)[:-1]
        num_passages = int(passage_counts.sum())
        word_positions = np.arange(len(text_idx)) - words.offsets[text_idx]
        passage_idx = first_passage[text_idx] + word_positions // self.passage_words
        word_counts = np.bincount(passage_idx, minlength=num_passages)

        byte_starts = np.zeros(num_passages, np.int64)
        is_passage_start = word_positions % self.passage_words == 0
        byte_starts[passage_idx[is_passage_start]] = words.starts[is_passage_start]
        byte_starts[first_passage] = text_bytes(texts)[1][:-1]
        byte_passage_idx = arrays.lengths_to_parent_indices(
            np.diff(byte_starts, append=len(words.data))
        )

        def build_histograms(
            parent_idx: np.ndarray, bins: np.ndarray, num_bins: int
        ) -> np.ndarray:
            counts = np.bincount(
                parent_idx * num_bins + bins, minlength=num_passages * num_bins
            ).reshape(-1, num_bins)
            return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

        def word_fraction(selected: np.ndarray) -> np.ndarray:
            return np.bincount(
                passage_idx[selected], minlength=num_passages
            ) / np.maximum(word_counts, 1)

        bigrams = words.window_starts(2)
        trigrams = words.window_starts(3)
        columns = [
            build_histograms(
                byte_passage_idx,
                np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), "u1"),
                _NOT_ASCII + 1,
            ),
            build_histograms(
                passage_idx,
                np.minimum(words.lengths, _MAX_WORD_LENGTH) - 1,
                _MAX_WORD_LENGTH,
            ),
            build_histograms(
                passage_idx,
                (hashes % self.word_buckets).view(np.int64),
                self.word_buckets,
            ),
            word_fraction(bigrams[hashes[bigrams] == hashes[bigrams + 1]]),
            word_fraction(_duplicate_mask(hashes, passage_idx)),
            word_fraction(
                trigrams[
                    _duplicate_mask(
                        arrays.span_hashes(hashes, trigrams, 3), text_idx[trigrams]
                    )
                ]
            ),
            word_counts / self.passage_words,
            np.repeat(1 / passage_counts, passage_counts),
        ]
        return np.column_stack(columns).astype(np.float32), passage_counts


def _duplicate_mask(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    _, inverse, counts = np.unique(
        hashes + group_ids.view(np.uint64), False, True, True
    )
    return counts[inverse] > 1
