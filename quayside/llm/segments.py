"""Shingle sets and the signatures used to generate candidates for a set similarity join.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins", 2015. Similar sets differ in at most H shingles. Shingles are hash-partitioned into
segments, whose number depends on the set's size band. A set probes each segment at level 0
(skipped), 1 (equal subsets) or 2 (also subsets that differ by one deletion). If the levels sum to
H + 1, the pigeonhole principle guarantees no false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quayside.llm import arrays
from quayside.llm.words import split_words

_MAX_SET_SIZE = 1 << 31
_MIN_BAND_RATIO = Fraction(5, 4)
# Use more segments than the H + 1 levels require, so allocation can choose the cheap ones.
_SEGMENTS_PER_LEVEL = 1.5
_SHINGLES_PER_SKETCH_WORD = 32


class ShingleSets(NamedTuple):
    """Shingle sets stored as a flat array of 64-bit hashes, sorted within each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-shingle ``values`` within each set, modulo 2^64."""
        return _run_sums(values, self.sizes)

    def sketches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a parity bitmap for each set and its width in 64-bit words.

        Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on
        the size of the sets' symmetric difference. Widths are powers of two, so a bitmap can be
        XOR-folded to any narrower width.
        """
        min_widths = np.maximum(self.sizes / _SHINGLES_PER_SKETCH_WORD, 1)
        widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
        offsets = 64 * arrays.lengths_to_offsets(widths)
        bit_positions = self.hashes.view(np.int64) & np.repeat(
            64 * widths - 1, self.sizes
        )
        flip_counts = np.zeros(offsets[-1], np.uint8)
        np.add.at(
            flip_counts,
            bit_positions + np.repeat(offsets[:-1], self.sizes),
            np.uint8(1),
        )
        return np.packbits(flip_counts & 1).view(np.int64), widths


def build_shingle_sets(texts: pa.ChunkedArray, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles. A shorter, non-empty text yields one."""
    words = split_words(texts, lower=True)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    lengths = np.repeat(np.minimum(words.counts, width), counts)
    hashes = arrays.span_hashes(
        words.hashes(), arrays.concat_ranges(words.offsets[:-1], counts), lengths
    )
    for start, end in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    text_idx = arrays.lengths_to_parent_indices(counts)
    distinct_idx = arrays.run_starts(text_idx, hashes)
    return ShingleSets(
        hashes[distinct_idx], np.bincount(text_idx[distinct_idx], minlength=len(counts))
    )


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity and the bounds derived from it, in exact arithmetic."""

    threshold: Fraction

    def is_reached(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def most_differences(
        self, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (sizes + other_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def band_tops(self) -> np.ndarray:
        """Return the inclusive upper bound of each size band.

        A set's smaller matches are always in its own band or the one below.
        """
        growth_factor = max(1 / self.threshold, _MIN_BAND_RATIO)
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(int((upper_bounds[-1] + 1) * growth_factor))
        return np.array(upper_bounds)


class Signatures(NamedTuple):
    """Subset hashes and the segment index of each."""

    hashes: np.ndarray
    segments: np.ndarray


class SegmentedSets:
    """Sets partitioned into the segments of their size band, or the next lower band if ``below``.

    Only sets that can have a match in that band are included; ``rows`` holds their indices.
    Segments are numbered consecutively across sets, and ``owner`` maps each to an index in ``rows``.
    """

    def __init__(self, sets: ShingleSets, similarity: JaccardThreshold, below: bool):
        upper_bounds = similarity.band_tops()
        bands = np.searchsorted(upper_bounds, sets.sizes) - below
        is_eligible = (bands > 0) & similarity.is_reached(
            upper_bounds[bands], sets.sizes
        )
        self.rows = np.flatnonzero(is_eligible)
        self._shingles = sets.hashes
        if not is_eligible.all():
            self._shingles = sets.hashes[np.repeat(is_eligible, sets.sizes)]
        sizes = sets.sizes[self.rows]
        bands = bands[self.rows]

        # A set probes for matches up to its own size, but larger sets must also be able to find it.
        self.levels_needed = (
            similarity.most_differences(sizes, np.minimum(sizes, upper_bounds[bands]))
            + 1
        )
        max_match_sizes = (
            upper_bounds[bands] if below else similarity.largest_partner(sizes)
        )
        self.most_differences = similarity.most_differences(sizes, max_match_sizes)

        band_max_differences = similarity.most_differences(
            upper_bounds, similarity.largest_partner(upper_bounds)
        )
        segment_counts = np.ceil(
            (band_max_differences[bands] + 1) * _SEGMENTS_PER_LEVEL
        ).astype(np.int64)
        self.owner = arrays.lengths_to_parent_indices(segment_counts)
        local_segments = (self._shingles >> 32) * np.repeat(
            segment_counts.view(np.uint64), sizes
        ) >> 32
        self._segment = np.repeat(
            arrays.lengths_to_offsets(segment_counts)[:-1], sizes
        ) + local_segments.view(np.int64)
        self.subset_sizes = np.bincount(self._segment, minlength=len(self.owner))
        salts = (
            arrays.concat_ranges(bands << 40, segment_counts).view(np.uint64)
            * arrays.GOLDEN_RATIO
        )
        self._sums = _run_sums(self._shingles, self.subset_sizes) + salts

    def subsets(self) -> Signatures:
        return Signatures(arrays.mix64(self._sums), np.arange(len(self._sums)))

    def deletions(self) -> Signatures:
        """Return the signatures of every subset with each of its shingles removed in turn."""
        sums = self._sums[self._segment] - self._shingles
        return Signatures(arrays.mix64(sums), self._segment)

    def allocate(
        self, exact_costs: np.ndarray, neighbor_costs: np.ndarray
    ) -> np.ndarray:
        """Return each segment's probe level, greedily taking the cheapest increments per set.

        Each set takes ``levels_needed`` increments. The costs are the number of posting list
        entries read by going from level 0 to 1 and from level 1 to 2, respectively.
        """
        costs = np.concatenate([exact_costs, np.maximum(exact_costs, neighbor_costs)])
        set_idx = np.tile(self.owner, 2)
        costs = 2 * costs.clip(max=1 << 30).astype(np.int64) + np.repeat(
            [0, 1], len(self.owner)
        )
        order = np.argsort(set_idx << 32 | costs)
        starts = arrays.lengths_to_offsets(
            np.bincount(set_idx, minlength=len(self.rows))
        )[:-1]
        selected = order[arrays.concat_ranges(starts, self.levels_needed)]
        return np.bincount(
            selected % max(len(self.owner), 1), minlength=len(self.owner)
        )


def _run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[arrays.lengths_to_offsets(lengths)])
