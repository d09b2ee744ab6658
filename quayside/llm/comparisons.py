"""Task-level Jaccard join logic for one cell: a block of probe sets and a block of indexed sets."""

from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quayside.llm import arrays
from quayside.llm.segment_index import SegmentIndex
from quayside.llm.segments import build_shingle_sets
from quayside.llm.shards import unpack_lists

EDGES_SCHEMA = "node bigint, other bigint, n_shared bigint, n_union bigint"
NEIGHBOR_COUNTS_SCHEMA = "node bigint, partners bigint, label bigint, other bigint"
CANDIDATES_SCHEMA = (
    "venue bigint, probing boolean, node bigint, label bigint, keys binary"
)

_MASK_BITS = 64


def plausible_visits(cell: pa.Table, index: SegmentIndex) -> pa.Table:
    """Keep rows with a candidate pair that passes the sketch filter, with no false negatives."""
    sizes, (words, widths) = cell["size"].to_numpy(), unpack_lists(cell["sketch"])
    row_ids = arrays.lengths_to_parent_indices(widths)
    positions = arrays.concat_ranges(0, widths)

    @cache
    def fold_sketches(width: int) -> tuple[np.ndarray, np.ndarray]:
        sketch_ids = np.cumsum(widths >= width) - 1
        mask = widths[row_ids] >= width
        sketches = np.zeros((sketch_ids[-1] + 1) * width, np.int64)
        np.bitwise_xor.at(
            sketches,
            sketch_ids[row_ids[mask]] * width + positions[mask] % width,
            words[mask],
        )
        return sketches.view(np.uint64).reshape(-1, width), sketch_ids

    is_candidate = np.zeros(len(cell), bool)
    for pairs in _generate_candidate_pairs(cell, sizes, index):
        pairs = pairs[
            :, (sizes[pairs[0]] <= sizes[pairs[1]]) & ~is_candidate[pairs].all(axis=0)
        ]
        for width in np.unique(widths[pairs[0]]).tolist():
            batch, (sketches, sketch_ids) = pairs[
                :, widths[pairs[0]] == width
            ], fold_sketches(width)
            distances = np.bitwise_count(
                sketches[sketch_ids[batch[0]]] ^ sketches[sketch_ids[batch[1]]]
            ).sum(axis=1)
            is_candidate[
                batch[:, distances <= index.similarity.most_differences(*sizes[batch])]
            ] = True
    return cell.select(["venue", "probing", "node", "label", "keys"]).filter(
        is_candidate
    )


def list_links(cell: pa.Table, index: SegmentIndex) -> pa.Table:
    """Return one edge per similar pair, from the probe ``node`` to the indexed ``other``."""
    nodes = cell["node"].to_numpy()
    edges = [np.zeros((4, 0), np.int64)]
    for indexed_row, probe_rows, n_shared, n_union in _find_similar_rows(cell, index):
        edges.append(
            np.broadcast_arrays(
                nodes[probe_rows], nodes[indexed_row], n_shared, n_union
            )
        )
    return pa.table(
        list(np.concatenate(edges, axis=1)), ["node", "other", "n_shared", "n_union"]
    )


def tally_links(cell: pa.Table, index: SegmentIndex, every_pair: bool) -> pa.Table:
    """Aggregate edges into at most one row per set.

    ``partners`` sums ``copies`` over the set's neighbors, and ``other`` is a label in the same
    connected component. Unless ``every_pair`` is set, pairs that are already connected are neither
    compared nor counted.
    """
    labels = cell["label"].to_numpy()
    copies = cell["copies"].to_numpy()
    unique_labels, components = np.unique(labels, return_inverse=True)
    neighbor_counts = np.zeros(len(cell), np.int64)
    for indexed_row, probe_rows, _, _ in _find_similar_rows(
        cell, index, None if every_pair else components
    ):
        neighbor_counts[indexed_row] += copies[probe_rows].sum()
        neighbor_counts[probe_rows] += copies[indexed_row]
        merge_mask = np.zeros(len(unique_labels), bool)
        merge_mask[components[probe_rows]] = merge_mask[components[indexed_row]] = True
        components[merge_mask[components]] = merge_mask.argmax()
    columns = {
        "node": cell["node"],
        "partners": neighbor_counts,
        "label": labels,
        "other": unique_labels[components],
    }
    return pa.table(columns).filter(neighbor_counts > 0)


def _find_similar_rows(
    cell: pa.Table, index: SegmentIndex, components: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each indexed row with its similar probe rows and their intersection and union sizes.

    Pairs in the same component are skipped. The caller may merge ``components`` while iterating.
    """
    hashes, sizes = build_shingle_sets(cell["text"], index.shingle_words)
    unique_hashes, shingles = np.unique(hashes, return_inverse=True)
    offsets = arrays.lengths_to_offsets(sizes)
    in_indexed_set = np.zeros(len(unique_hashes), bool)
    for indexed_rows, probe_rows in _generate_candidate_pairs(cell, sizes, index):
        for start, end in pairwise(
            [*arrays.run_starts(indexed_rows), len(indexed_rows)]
        ):
            indexed_row = indexed_rows[start]
            candidates = probe_rows[start:end]
            if components is not None:
                candidates = candidates[
                    components[candidates] != components[indexed_row]
                ]
            if not len(candidates):
                continue

            indexed_shingles = shingles[offsets[indexed_row] : offsets[indexed_row + 1]]
            in_indexed_set[indexed_shingles] = True
            is_shared = in_indexed_set[
                shingles[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_indexed_set[indexed_shingles] = False
            n_shared = np.add.reduceat(
                is_shared,
                arrays.lengths_to_offsets(sizes[candidates])[:-1],
                dtype=np.int64,
            )
            n_union = sizes[indexed_row] + sizes[candidates] - n_shared
            is_similar = index.similarity.is_reached(n_shared, n_union)
            if is_similar.any():
                yield indexed_row, candidates[is_similar], n_shared[
                    is_similar
                ], n_union[is_similar]


def _generate_candidate_pairs(
    cell: pa.Table, sizes: np.ndarray, index: SegmentIndex
) -> Iterator[np.ndarray]:
    """Yield pairs that share a key, in bounded batches of ``[indexed_rows, probe_rows]``.

    If the cell has an ``earlier`` column with the keys of earlier buckets (``venue`` values), each
    pair is emitted only once across the join: in the first bucket where it shares a key. The larger
    set is the probe side, with ties going to the larger node ID.
    """
    nodes, labels, is_probe = (
        cell[name].to_numpy() for name in ("node", "label", "probing")
    )
    deduplicate = "earlier" in cell.column_names
    meets_threshold = index.similarity.is_reached
    match_current = _build_shared_key_lookup(cell["keys"], is_probe)
    match_earlier = (
        _build_shared_key_lookup(cell["earlier"], is_probe) if deduplicate else None
    )
    ranks = np.argsort(np.lexsort([nodes, sizes]))
    indexed_rows = np.flatnonzero(~is_probe)
    indexed_rows = indexed_rows[np.argsort(ranks[indexed_rows])]
    for start in range(0, len(indexed_rows), _MASK_BITS):
        batch = indexed_rows[start : start + _MASK_BITS]
        masks = (
            match_current(batch) & ~match_earlier(batch)
            if deduplicate
            else match_current(batch)
        )
        matched_rows = np.flatnonzero(masks)
        bits = np.unpackbits(
            masks[matched_rows].view(np.uint8), bitorder="little"
        ).view(bool)
        batch_pos, probe = np.nonzero(bits.reshape(-1, _MASK_BITS).T)
        indexed = batch[batch_pos]
        probe = matched_rows[probe]
        keep_mask = meets_threshold(sizes[indexed], sizes[probe]) & meets_threshold(
            sizes[probe], sizes[indexed]
        )
        keep_mask &= labels[indexed] != labels[probe]
        if deduplicate:
            keep_mask &= ranks[indexed] < ranks[probe]
        yield np.array([indexed[keep_mask], probe[keep_mask]])


def _build_shared_key_lookup(
    key_lists: pa.ChunkedArray, is_probe: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps a batch of indexed rows to one bitmask per row of the cell.

    Bit ``i`` of a probe row's mask is set if the row shares a key with ``batch[i]``.
    """
    keys, counts = unpack_lists(key_lists)
    unique_keys, keys = np.unique(keys, return_inverse=True)
    offsets = arrays.lengths_to_offsets(counts)
    probe_rows = np.flatnonzero(is_probe & (counts > 0))
    probe_keys = keys[np.repeat(is_probe, counts)]
    probe_starts = arrays.lengths_to_offsets(counts[probe_rows])[:-1]

    def lookup_masks(batch: np.ndarray) -> np.ndarray:
        key_masks = np.zeros(len(unique_keys), np.uint64)
        row_masks = np.zeros(len(is_probe), "<u8")
        bits = 1 << arrays.lengths_to_parent_indices(counts[batch]).view(np.uint64)
        np.bitwise_or.at(
            key_masks, keys[arrays.concat_ranges(offsets[batch], counts[batch])], bits
        )
        row_masks[probe_rows] = np.bitwise_or.reduceat(
            key_masks[probe_keys], probe_starts
        )
        return row_masks

    return lookup_masks
