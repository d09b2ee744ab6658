"""Distributed inverted index for the Jaccard join: messages between set shards and key buckets.

There are two indexes, one of the sets' subsets and one of their one-deletion neighbors. A posting
list is never collected in one place: its bucket receives only its length, its most typical set,
and a few representatives that show whether it still pairs sets from different components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from quayside.llm import arrays
from quayside.llm.segments import (
    SegmentedSets,
    ShingleSets,
    JaccardThreshold,
    build_shingle_sets,
)
from quayside.llm.shards import RecordType, packed, short_keys, unpack_lists

SCREENED_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, set_hash struct<a: bigint, b: bigint>,"
    " oddness float, may_link boolean"
)
PROBE_PLANS_SCHEMA = (
    "shard bigint, node bigint, text string, size bigint, copies bigint, hub bigint,"
    " sketch binary, probes binary, postings binary"
)
PARTITION_ASSIGNMENTS_SCHEMA = (
    "venue bigint, probing boolean, node bigint, label bigint, size bigint, sketch binary,"
    " keys binary"
)

# Each set has one slot for each of its two partitionings. Slot ids are 16 bits wide.
_NO_SLOT = 0xFFFF
_SETS_PER_SENDER = _NO_SLOT // 2

_SUBSETS = RecordType("subsets", check="u4", slot="u2")
_SHARED_SLOTS = RecordType("shared", slot="u2")
_SETS = RecordType(
    "sets",
    doc_id="i8",
    unnamed="?",
    text_hash="i8",
    size="i8",
    set_hash=("u8", 2),
    private=("i4", 2),
    most_differences=("i8", 2),
)
_INDEX_ENTRIES = RecordType(
    "entries", check="u4", length="u4", asks="u1", oddness="f2", hub="i8"
)
_LOOKUP_REQUESTS = RecordType("questions", check="u4")
_POSTING_LISTS = RecordType("lists", check="u4", length="i8", hub="i8")
_LIST_ACCESSES = RecordType(
    "uses", check="u4", probing="u1", label="i8", size="i4", venue="u4"
)
_COMPETING_ACCESSES = RecordType(
    "rivals", check="u4", probing="u1", label="i8", size="i4", venue="u4"
)


class _IndexKeys(NamedTuple):
    """Subset-index keys for one partitioning. Add 1 to get the matching deletion-index key."""

    partitions: SegmentedSets
    indexed: bool
    subsets: np.ndarray
    deletions: np.ndarray
    deletion_segments: np.ndarray


class _ListAccesses(NamedTuple):
    """Posting list probes and memberships.

    Each has the set's component ``label``, ``size`` and verification partition (``venue``).
    """

    key: np.ndarray
    probing: np.ndarray
    label: np.ndarray
    size: np.ndarray
    venue: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, records: np.ndarray) -> Self:
        columns = keys, *(records[name] for name in cls._fields[1:])
        return cls(*(values.astype(np.int64) for values in columns))

    def at(self, indices: np.ndarray) -> Self:
        return self._make(values[indices] for values in self)

    def records(self) -> dict[str, np.ndarray]:
        return dict(zip(("check", *self._fields[1:]), self))

    def champions(self) -> Self:
        """Select the representative accesses of each posting list.

        These are the smallest member and the largest probing set, plus the next best of each with
        a different label. A set only needs to find matches up to its own size, so any access with
        a candidate on the opposite side of the list also has one among the representatives.
        """
        group_keys = 2 * self.key + self.probing
        order = np.argsort(group_keys)
        rank = self.size * (1 - 2 * self.probing)

        def select_best(indices: np.ndarray) -> np.ndarray:
            return indices[
                arrays.argmin_per_run(
                    group_keys[indices], rank[indices], self.label[indices]
                )
            ]

        best = select_best(order)
        group_sizes = np.diff(arrays.run_starts(group_keys[order]), append=len(order))
        other_label_idx = order[
            self.label[order] != np.repeat(self.label[best], group_sizes)
        ]
        return self.at(np.append(best, select_best(other_label_idx)))

    def rivalries(self, representatives: Self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the (access, representative) pairs that still need comparing."""
        opposite_keys = 2 * representatives.key + 1 - representatives.probing
        access_idx, candidate_idx = arrays.inner_join_indices(
            2 * self.key + self.probing, opposite_keys
        )
        size_diff = (self.size[access_idx] - representatives.size[candidate_idx]) * (
            2 * self.probing[access_idx] - 1
        )
        is_pending = (size_diff >= 0) & (
            self.label[access_idx] != representatives.label[candidate_idx]
        )
        return access_idx[is_pending], candidate_idx[is_pending]


@dataclass(frozen=True)
class SegmentIndex:
    """The per-shard and per-bucket stages of candidate generation, in execution order."""

    similarity: JaccardThreshold
    shingle_words: int
    buckets: int

    def send_subsets(self, shard: int, rows: pa.Table) -> pa.Table:
        """Send the subsets, plus the metadata :meth:`screen` needs to avoid reading the texts.

        Rows are sorted so that a retried task assigns the same slots.
        """
        rows = rows.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        return pa.concat_tables(
            self._subset_packets(
                shard + batch_idx * self.buckets, rows.slice(start, _SETS_PER_SENDER)
            )
            for batch_idx, start in enumerate(range(0, len(rows), _SETS_PER_SENDER))
        )

    def find_shared_subsets(self, bucket: int, packets: pa.Table) -> pa.Table:
        """Report the slot of every duplicate subset to its sender, and forward the set metadata."""
        subsets, senders = _SUBSETS.read(packets)
        fingerprints = np.sort(subsets["check"])
        is_duplicate = (
            arrays.lookup_indices(
                subsets["check"],
                fingerprints[1:][fingerprints[1:] == fingerprints[:-1]],
            )
            >= 0
        )
        shared_idx = np.flatnonzero(is_duplicate & (subsets["slot"] != _NO_SLOT))
        responses = _SHARED_SLOTS.send(
            bucket, senders[shared_idx], slot=subsets["slot"][shared_idx]
        )
        sets, senders = _SETS.read(packets)
        fields = {name: sets[name] for name in sets.dtype.names}
        return pa.concat_tables([responses, _SETS.send(bucket, senders, **fields)])

    def screen(self, sender: int, packets: pa.Table) -> pa.Table:
        """Flag the sets that may have a match: those with no zero-cost probe allocation.

        A zero-cost allocation uses only subsets unique to the set, which proves it has no match.
        ``oddness`` is the number of unique subsets per shingle.
        """
        (sets, _), (shared_slots, _) = _SETS.read(packets), _SHARED_SLOTS.read(packets)
        shared_counts = np.bincount(
            shared_slots["slot"], minlength=2 * len(sets)
        ).reshape(-1, 2)
        unique_counts, (a, b) = sets["private"] - shared_counts, sets[
            "set_hash"
        ].T.astype(np.int64)
        return pa.table(
            {
                "doc_id": pa.array(sets["doc_id"].copy(), mask=sets["unnamed"].copy()),
                "text_hash": sets["text_hash"].copy(),
                "n_shingles": sets["size"].copy(),
                "set_hash": arrays.build_struct_array(a=a, b=b),
                "oddness": (
                    unique_counts.max(axis=1) / sets["size"].clip(min=1)
                ).astype(np.float32),
                "may_link": (unique_counts <= sets["most_differences"]).any(axis=1),
            }
        )

    def send_entries(self, shard: int, rows: pa.Table) -> pa.Table:
        """Add the sets to both indexes and request the length of every list they might probe."""
        rows = rows.sort_by([("oddness", "ascending"), ("node", "ascending")])
        entries, requests = [], []
        for keys in self._keys(build_shingle_sets(rows["text"], self.shingle_words)):
            row_idx = keys.partitions.rows[keys.partitions.owner]
            entries.append(
                np.broadcast_arrays(keys.subsets, row_idx, int(keys.indexed), 1)
            )
            if keys.indexed:
                deletion_row_idx = row_idx[keys.deletion_segments]
                entries.append(
                    np.broadcast_arrays(keys.deletions + 1, deletion_row_idx, 1, 0)
                )
            requests += [keys.subsets + 1, keys.deletions]

        entry_keys, row_idx, is_indexed, is_probe = np.concatenate(entries, axis=1)
        order = np.argsort(entry_keys)
        starts = arrays.run_starts(entry_keys[order])
        entry_keys = entry_keys[order[starts]]
        hub_rows = np.minimum.reduceat(row_idx[order], starts)
        fields = {
            "length": np.add.reduceat(is_indexed[order], starts),
            "asks": np.add.reduceat(is_probe[order], starts).clip(max=2),
            "oddness": rows["oddness"].to_numpy()[hub_rows],
            "hub": rows["node"].to_numpy()[hub_rows],
        }
        request_keys = arrays.limit_duplicates(np.concatenate(requests), copies=1)
        entry_packets = _INDEX_ENTRIES.send(
            shard, entry_keys >> 32, check=entry_keys, **fields
        )
        return pa.concat_tables(
            [
                entry_packets,
                _LOOKUP_REQUESTS.send(shard, request_keys >> 32, check=request_keys),
            ]
        )

    def measure_lists(self, bucket: int, packets: pa.Table) -> pa.Table:
        """Report the length and lowest-``oddness`` set of each list that could yield a pair."""
        (entries, senders), (requests, requesters) = _INDEX_ENTRIES.read(
            packets
        ), _LOOKUP_REQUESTS.read(packets)
        order = np.argsort(entries["check"])
        entries = entries.take(order)
        senders = senders[order]
        starts = arrays.run_starts(entries["check"])
        fingerprints = entries["check"][starts]
        list_idx = arrays.lengths_to_parent_indices(np.diff(starts, append=len(order)))
        requested_idx = arrays.lookup_indices(requests["check"], fingerprints)
        requested_idx, requesters = (
            requested_idx[requested_idx >= 0],
            requesters[requested_idx >= 0],
        )
        lengths = np.bincount(list_idx, entries["length"], len(fingerprints)).astype(
            np.int64
        )
        is_needed = np.bincount(list_idx, entries["asks"], len(fingerprints)) > 1
        is_needed[requested_idx] = True
        is_needed &= lengths > 0

        needed_idx = np.flatnonzero(is_needed[list_idx])
        entries = entries.take(needed_idx)
        senders = senders[needed_idx]
        list_idx = list_idx[needed_idx]
        hub_idx = arrays.argmin_per_run(
            list_idx, entries["oddness"].astype(np.float32), entries["hub"]
        )
        hubs = np.zeros(len(fingerprints), np.int64)
        hubs[list_idx[hub_idx]] = entries["hub"][hub_idx]
        reply_idx = np.concatenate([list_idx, requested_idx[is_needed[requested_idx]]])
        shards = np.concatenate([senders, requesters[is_needed[requested_idx]]])
        return _POSTING_LISTS.send(
            bucket,
            shards,
            check=fingerprints[reply_idx],
            length=lengths[reply_idx],
            hub=hubs[reply_idx],
        )

    def plan(self, shard: int, rows: pa.Table, packets: pa.Table) -> pa.Table:
        """Allocate probe levels by cost and return each set's probes, postings and hub.

        The hub is the other set that represents the most probed lists, making it a likely match.
        """
        posting_lists, list_keys = _POSTING_LISTS.read_keyed(packets)
        lengths = np.append(posting_lists["length"], 0)
        nodes = rows["node"].to_numpy()
        sets = build_shingle_sets(rows["text"], self.shingle_words)
        probes = []
        postings = []
        for keys in self._keys(sets):
            row_idx = keys.partitions.rows[keys.partitions.owner]
            subset_segments = np.arange(len(row_idx))
            deletion_segments = keys.deletion_segments
            deletion_keys = keys.deletions + 1 if keys.indexed else keys.deletions[:0]
            exact_idx, larger_idx, smaller_idx, deletion_idx = (
                arrays.lookup_indices_many(
                    [keys.subsets, keys.subsets + 1, keys.deletions, deletion_keys],
                    list_keys,
                )
            )
            exact_costs = np.maximum(lengths[exact_idx] - keys.indexed, 0)
            neighbor_costs = lengths[larger_idx] + np.bincount(
                deletion_segments, lengths[smaller_idx], len(row_idx)
            )
            levels = keys.partitions.allocate(exact_costs, neighbor_costs)
            lookups = (
                (exact_idx, subset_segments, 1),
                (larger_idx, subset_segments, 2),
                (smaller_idx, deletion_segments, 2),
            )
            for list_idx, segments, level in lookups:
                is_probed = (list_idx >= 0) & (levels[segments] >= level)
                probes.append((row_idx[segments[is_probed]], list_idx[is_probed]))
            if keys.indexed:
                for list_idx, segments in (
                    (exact_idx, subset_segments),
                    (deletion_idx, deletion_segments),
                ):
                    postings.append(
                        (row_idx[segments[list_idx >= 0]], list_idx[list_idx >= 0])
                    )

        def pack_keys_by_row(pairs: list) -> pa.BinaryArray:
            row_idx, list_idx = np.concatenate(pairs, axis=1)
            order = np.argsort(row_idx, kind="stable")
            return packed(
                list_keys[list_idx[order]], np.bincount(row_idx, minlength=len(rows))
            )

        row_idx, list_idx = np.concatenate(probes, axis=1)
        return pa.table(
            {
                **{
                    name: rows[name]
                    for name in ("shard", "node", "text", "size", "copies")
                },
                "hub": _most_frequent_neighbor(
                    nodes, row_idx, posting_lists["hub"][list_idx]
                ),
                "sketch": packed(*sets.sketches()),
                "probes": pack_keys_by_row(probes),
                "postings": pack_keys_by_row(postings),
            }
        )

    def send_champions(self, shard: int, plans: pa.Table) -> pa.Table:
        representatives = _extract_list_accesses(plans)[0].champions()
        return _LIST_ACCESSES.send(
            shard, representatives.key >> 32, **representatives.records()
        )

    def name_rivals(self, bucket: int, packets: pa.Table) -> pa.Table:
        """Send each shard its candidates and the partition in which to verify them.

        Each posting list uses the verification partition of its smallest member.
        """
        records, shards = _LIST_ACCESSES.read(packets)
        accesses = _ListAccesses.of(records["check"], records)
        representatives = accesses.champions()
        access_idx, candidate_idx = accesses.rivalries(representatives)
        shards, candidate_idx = arrays.distinct_rows(shards[access_idx], candidate_idx)
        smallest_member = arrays.lookup_indices(
            representatives.key[candidate_idx], representatives.key
        )
        candidates = representatives.at(candidate_idx)._replace(
            venue=representatives.venue[smallest_member]
        )
        return _COMPETING_ACCESSES.send(bucket, shards, **candidates.records())

    def visit_venues(self, shard: int, plans: pa.Table, packets: pa.Table) -> pa.Table:
        """Route each set to every partition where it has a candidate, at most once per role."""
        (candidates, keys), (accesses, row_idx) = _COMPETING_ACCESSES.read_keyed(
            packets
        ), _extract_list_accesses(plans)
        access_idx, candidate_idx = accesses.rivalries(
            _ListAccesses.of(keys, candidates)
        )
        row_idx, probing, partition_ids, keys = arrays.distinct_rows(
            row_idx[access_idx],
            accesses.probing[access_idx],
            candidates["venue"][candidate_idx].astype(np.int64),
            accesses.key[access_idx],
        )
        starts = arrays.run_starts(row_idx, probing, partition_ids)
        passthrough_columns = "node", "label", "size", "sketch"
        return pa.table(
            {
                "venue": partition_ids[starts],
                "probing": probing[starts] == 1,
                **{
                    name: plans[name].take(row_idx[starts])
                    for name in passthrough_columns
                },
                "keys": packed(keys, np.diff(starts, append=len(row_idx))),
            }
        )

    def _subset_packets(self, sender: int, rows: pa.Table) -> pa.Table:
        """Send each non-empty subset once with its slot, or twice with no slot if duplicated."""
        sets = build_shingle_sets(rows["text"], self.shingle_words)
        keys = []
        slots = []
        max_differences = np.full((len(rows), 2), -1)
        for slot_offset, below in enumerate((False, True)):
            partitions = SegmentedSets(sets, self.similarity, below)
            non_empty = np.flatnonzero(partitions.subset_sizes > 0)
            keys.append(
                short_keys(partitions.subsets().hashes[non_empty], self.buckets)
            )
            slots.append(
                (2 * partitions.rows + slot_offset).astype(np.uint16)[
                    partitions.owner[non_empty]
                ]
            )
            max_differences[partitions.rows, slot_offset] = partitions.most_differences

        keys = np.concatenate(keys)
        slots = np.concatenate(slots)
        order = np.argsort(keys)
        keys, slots, send_mask = keys[order], slots[order], np.ones(len(keys), bool)
        duplicate_idx = np.flatnonzero(keys[1:] == keys[:-1])
        slots[duplicate_idx] = slots[duplicate_idx + 1] = _NO_SLOT
        send_mask[2:] = keys[2:] != keys[:-2]
        keys, slots = keys[send_mask], slots[send_mask]
        fields = {
            "doc_id": rows["doc_id"].fill_null(0).to_numpy(),
            "unnamed": rows["doc_id"].is_null().to_numpy(),
            "text_hash": rows["text_hash"].to_numpy(),
            "size": sets.sizes,
            "set_hash": np.c_[
                sets.sums(sets.hashes), sets.sums(arrays.mix64(sets.hashes))
            ],
            "private": np.bincount(slots, minlength=_NO_SLOT)[: 2 * len(rows)].reshape(
                -1, 2
            ),
            "most_differences": max_differences,
        }
        set_packets = _SETS.send(
            sender, np.full(len(rows), sender % self.buckets), **fields
        )
        return pa.concat_tables(
            [set_packets, _SUBSETS.send(sender, keys >> 32, check=keys, slot=slots)]
        )

    def _keys(self, sets: ShingleSets) -> Iterator[_IndexKeys]:
        """Yield keys for each set's own band (indexed and probed) and the one below (probed)."""
        for below in (False, True):
            partitions = SegmentedSets(sets, self.similarity, below)
            subsets, deletions = partitions.subsets(), partitions.deletions()
            even_keys = [
                short_keys(signatures.hashes, self.buckets) & ~1
                for signatures in (subsets, deletions)
            ]
            yield _IndexKeys(partitions, not below, *even_keys, deletions.segments)


def _most_frequent_neighbor(
    nodes: np.ndarray, row_idx: np.ndarray, neighbors: np.ndarray
) -> np.ndarray:
    """Return each node's most frequent neighbor, ignoring self-loops, or itself if it has none."""
    not_self = neighbors != nodes[row_idx]
    neighbor_ids, codes = np.unique(neighbors[not_self], return_inverse=True)
    pairs, counts = np.unique(
        row_idx[not_self] * len(neighbor_ids) + codes, return_counts=True
    )
    row_idx, codes = np.divmod(pairs, max(len(neighbor_ids), 1))
    order = np.lexsort([-counts, row_idx])
    best = order[arrays.run_starts(row_idx[order])]
    result = nodes.copy()
    result[row_idx[best]] = neighbor_ids[codes[best]]
    return result


def _extract_list_accesses(plans: pa.Table) -> tuple[_ListAccesses, np.ndarray]:
    """Return every posting list access in ``plans`` and the row index of each."""
    (postings, posting_counts), (probes, probe_counts) = unpack_lists(
        plans["postings"]
    ), unpack_lists(plans["probes"])
    row_idx = np.concatenate(
        [
            arrays.lengths_to_parent_indices(posting_counts),
            arrays.lengths_to_parent_indices(probe_counts),
        ]
    )
    probing = np.repeat([0, 1], [len(postings), len(probes)])
    set_columns = (
        plans[name].to_numpy()[row_idx] for name in ("label", "size", "venue")
    )
    return (
        _ListAccesses(np.concatenate([postings, probes]), probing, *set_columns),
        row_idx,
    )
