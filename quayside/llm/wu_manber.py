"""Multi-pattern matching (Wu and Manber, "A fast algorithm for multi-pattern searching").

Symbols are integers. The last block of symbols in the search window determines how far the window
can shift. When the shift is zero, the block's hash selects the patterns with that suffix, a prefix
hash filters them, and the remaining candidates are compared with the text symbol by symbol.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.arrays import GOLDEN_RATIO, equal_ranges

_BLOCK_SIZE = 3
# The text is split into lanes of this many positions; one vectorized step advances all cursors.
_LANE_SIZE = 128


class PatternTable:
    """Shift table and suffix buckets for a matrix of distinct patterns, one per row."""

    def __init__(self, patterns: np.ndarray):
        num_patterns, self.length = patterns.shape
        self._patterns = patterns
        self._block = min(_BLOCK_SIZE, (self.length + 1) // 2)
        self._bits = int(np.clip((32 * num_patterns).bit_length(), 10, 24))

        symbols = patterns.ravel()
        starts = np.arange(num_patterns) * self.length
        max_shift = min(self.length - self._block + 1, 255)
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(symbols, starts + self.length - shift)] = (
                shift
            )

        keys = self._bucket_keys(symbols, starts)
        self._by_bucket = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_bucket]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match in ``symbols``."""
        starts = self.stops(symbols) - self.length
        bucket_starts, remaining_counts = equal_ranges(
            self._keys, self._bucket_keys(symbols, starts)
        )
        pattern_ids = np.full(len(starts), -1)
        pending = np.flatnonzero(remaining_counts)
        while len(pending):
            candidates = self._by_bucket[
                bucket_starts[pending] + remaining_counts[pending] - 1
            ]
            windows = sliding_window_view(symbols, self.length)[starts[pending]]
            is_match = (windows == self._patterns[candidates]).all(axis=1)
            pattern_ids[pending[is_match]] = candidates[is_match]
            remaining_counts[pending] -= 1
            pending = pending[~is_match & (remaining_counts[pending] > 0)]
        return starts[pattern_ids >= 0], pattern_ids[pattern_ids >= 0]

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the window end positions that the shift table can't rule out."""
        ends = np.arange(self.length, len(symbols) + 1, _LANE_SIZE)
        lane_limits = np.minimum(ends + _LANE_SIZE, len(symbols) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._block_hashes(symbols, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, lane_limits = (
                ends[ends < lane_limits],
                lane_limits[ends < lane_limits],
            )
        return np.concatenate(candidate_ends)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hashes = self._block_hashes(symbols, starts + self.length)
        return suffix_hashes << self._bits | self._block_hashes(
            symbols, starts + self._block
        )

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(1, self._block + 1):
            hashes = (hashes + symbols[ends - offset].astype(np.uint64)) * GOLDEN_RATIO
        return (hashes >> (64 - self._bits)).astype(np.int64)
