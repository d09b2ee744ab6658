"""Count byte-pair encoding (BPE) tokens without emitting them.

Each piece of text starts as a linked list of single bytes. A min-heap yields the lowest-ranked
adjacent pair, leftmost on ties, until no pair can be merged. The token count is the number of bytes
minus the number of merges.
"""

import heapq
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np

from quayside.llm.arrays import lookup_indices, concat_ranges

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Length buckets: pieces shorter than these widths are merged in vectorized batches.
_WIDTHS = (4, 8, 16, 32, 64)
_REMOVED_SYMBOL = -1
_NO_PAIR = np.iinfo(np.int32).max


class BpeMerger:
    """Applies BPE merge rules, given in ascending rank order. Symbols 0 to 255 are raw bytes."""

    def __init__(self, merges: Iterable[Sequence[str]]):
        unprintable = sorted(set(range(256)) - set(_PRINTABLE))
        vocab = {chr(byte): byte for byte in _PRINTABLE}
        vocab |= {chr(0x100 + i): byte for i, byte in enumerate(unprintable)}
        text_rules = ((left, right, left + right) for left, right in merges)
        rules = [
            [vocab.setdefault(token, len(vocab)) for token in rule]
            for rule in text_rules
        ]
        left_ids, right_ids, self._results = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs = left_ids << 32 | right_ids
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }

    def count(self, piece: bytes) -> int:
        """Count the tokens in a single piece of any length."""
        symbols = [*piece, _REMOVED_SYMBOL]
        get_rank = self._ranks.get
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        ranks = enumerate(map(get_rank, pairwise(piece)))
        heap = [(rank, pos) for pos, rank in ranks if rank is not None]
        heapq.heapify(heap)

        num_merges = 0
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_pos[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            symbols[left], symbols[right] = int(self._results[rank]), _REMOVED_SYMBOL
            before, after = prev_pos[left], next_pos[right]
            next_pos[left], prev_pos[after] = after, left
            num_merges += 1
            for pos, neighbor in ((before, left), (left, after)):
                if (rank := get_rank((symbols[pos], symbols[neighbor]))) is not None:
                    heapq.heappush(heap, (rank, pos))
        return len(piece) - num_merges

    def count_all(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Compute :meth:`count` for each piece of ``data`` between consecutive offsets."""
        counts = np.diff(offsets)
        all_bytes = np.frombuffer(data, np.uint8)
        length_buckets = np.searchsorted(_WIDTHS, counts, "right")
        for bucket, width in enumerate(_WIDTHS):
            pieces = np.flatnonzero(length_buckets == bucket)
            symbols = np.full(len(pieces) * width, _REMOVED_SYMBOL, np.int32)
            positions = concat_ranges(np.arange(len(pieces)) * width, counts[pieces])
            symbols[positions] = all_bytes[
                concat_ranges(offsets[pieces], counts[pieces])
            ]
            counts[pieces] -= self._merge_side_by_side(symbols, width)
        for piece in np.flatnonzero(length_buckets == len(_WIDTHS)):
            counts[piece] = self.count(data[offsets[piece] : offsets[piece + 1]])
        return counts

    def _merge_side_by_side(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Return the merge count for each row of ``width`` symbols. Rows must end in padding.

        Each row has a tournament tree: leaves hold its pairs and internal nodes hold the minimum of
        their children. Updates propagate from leaf to root, vectorized across all rows.
        """
        next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        prev_pos[::width] += width
        next_pos[width - 1 :: width] -= width

        def get_priorities(positions: np.ndarray) -> np.ndarray:
            pairs = (
                symbols[positions].astype(np.int64) << 32 | symbols[next_pos[positions]]
            )
            ranks = lookup_indices(pairs, self._pairs)
            return np.where(
                ranks < 0, _NO_PAIR, ranks * width + (positions & width - 1)
            )

        trees = np.full((len(symbols) // width, 2 * width), _NO_PAIR, np.int32)
        trees[:, width:][symbols.reshape(-1, width) >= 0] = get_priorities(
            np.flatnonzero(symbols >= 0)
        )
        for level in reversed(1 << np.arange(width.bit_length() - 1)):
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        num_merges = np.zeros(len(trees), np.int64)
        nodes = trees.ravel()
        rows = np.arange(len(trees))
        while len(rows := rows[trees[rows, 1] != _NO_PAIR]):
            rank, column = np.divmod(trees[rows, 1], width)
            left = rows * width + column
            right = next_pos[left]
            symbols[left], symbols[right] = self._results[rank], _REMOVED_SYMBOL
            before, after = prev_pos[left], next_pos[right]
            next_pos[left], prev_pos[after] = after, left
            num_merges[rows] += 1

            changed = np.column_stack([before, left, right]).ravel()
            tree_offset = 2 * (changed & -width)
            leaf = changed & width - 1 | width
            pos = tree_offset + leaf
            nodes[pos] = minima = get_priorities(changed).astype(np.int32)
            for height in range(1, width.bit_length()):
                minima = np.minimum(minima, nodes[pos ^ 1])
                pos = tree_offset + (leaf >> height)
                nodes[pos] = minima
        return num_merges
