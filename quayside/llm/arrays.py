"""NumPy utilities shared by the tasks of several operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Standard odd multiplier for multiplicative hashing: 2^64 divided by the golden ratio.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def span_hashes(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, seed: int = 0
) -> np.ndarray:
    """Compute a rolling polynomial hash of each span, at a cost independent of span length."""
    base = GOLDEN_RATIO + 8 * seed
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(base, -1, 1 << 64), len(values))[starts]
    return mix64((prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def argmin_per_run(run_ids: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Return the index of the smallest row, ordered by ``columns``, in each run of ``run_ids``."""
    rows = np.arange(len(run_ids))
    for column in columns:
        starts = run_starts(run_ids[rows])
        values = column[rows]
        minima = np.minimum.reduceat(values, starts)
        rows = rows[values == np.repeat(minima, np.diff(starts, append=len(rows)))]
    return rows[run_starts(run_ids[rows])]


def distinct_rows(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted, distinct rows of the given columns."""
    order = np.lexsort(columns[::-1])
    unique_indices = order[run_starts(*[values[order] for values in columns])]
    return tuple(values[unique_indices] for values in columns)


def limit_duplicates(keys: np.ndarray, copies: int) -> np.ndarray:
    """Sort the keys and keep at most ``copies`` occurrences of each."""
    keys, keep_mask = np.sort(keys), np.ones(len(keys), bool)
    keep_mask[copies:] = keys[copies:] != keys[:-copies]
    return keys[keep_mask]


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct keys and the total count for each."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts, dtype=np.int64)


def lookup_indices(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence in ``table``, or -1 if it is missing."""
    keys, table = (pa.array(np.ascontiguousarray(values)) for values in (keys, table))
    return pc.index_in(keys, value_set=table).fill_null(-1).to_numpy()


def lookup_indices_many(keys: list[np.ndarray], table: np.ndarray) -> list[np.ndarray]:
    """Apply :func:`lookup_indices` to several key arrays, hashing ``table`` only once."""
    ends = np.cumsum([len(key_array) for key_array in keys])
    return np.split(lookup_indices(np.concatenate(keys), table), ends[:-1])


def inner_join_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices ``(i, j)`` where ``left[i] == right[j]``, ordered by ``i``."""
    order = np.argsort(right, kind="stable")
    matched = np.flatnonzero(lookup_indices(left, right) >= 0)
    starts, counts = equal_ranges(right[order], left[matched])
    return np.repeat(matched, counts), order[concat_ranges(starts, counts)]


def equal_ranges(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each key in a sorted array."""
    starts = np.searchsorted(sorted_values, keys, "left")
    return starts, np.searchsorted(sorted_values, keys, "right") - starts


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def build_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists. Values must be ordered by parent index."""
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
