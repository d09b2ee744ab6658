"""Best-fit bin packing of documents into training sequences, keeping related documents apart.

Open bins are indexed by remaining capacity, and each tracks its sources and duplicate clusters in
two bitmasks. Each piece goes into the fullest bin that has enough capacity and contains neither
its source nor its cluster.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quayside.frames import column
from quayside.llm.corpus import materialize

_PLACEMENTS_SCHEMA = (
    "doc_id bigint, piece bigint, token_start bigint, n_tokens bigint, source string,"
    " cluster string, bin_id bigint, bin_offset bigint"
)


def pack_best_fit(
    documents: DataFrame,
    capacity: int = 2048,
    *,
    length: Column | str = "n_tokens",
    source: Column | str | None = "source",
    cluster: Column | str | None = None,
    id_column: str = "doc_id",
    pool_pieces: int = 10_000,
) -> DataFrame:
    """Pack documents into bins of ``capacity`` tokens; no bin repeats a ``source`` or ``cluster``.

    Only documents longer than a bin are split, into full-size pieces and a remainder. Pieces are
    hash-partitioned into pools of about ``pool_pieces``, which spreads large sources and clusters
    evenly, and each pool is packed independently. The result doesn't depend on the order or
    partitioning of the input.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``token_start`` in the document,
    ``n_tokens``, ``source``, ``cluster``, ``bin_id`` (unique, not consecutive) and ``bin_offset``.

    A document with a null or non-positive length gets one row with zero tokens and a null bin. A
    null source or cluster never conflicts. Rows with null or duplicate ids are packed normally.
    Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("capacity and pool_pieces must be positive")
    lengths_df = documents.select(
        column(id_column).cast("bigint").alias("doc_id"),
        greatest(_as_column(length).cast("bigint"), lit(0)).alias("length"),
        _as_column(source).cast("string").alias("source"),
        _as_column(cluster).cast("string").alias("cluster"),
    )
    lengths_df = materialize(
        lengths_df.groupBy(*lengths_df.columns).agg(count("*").alias("copies"))
    )
    piece_count = greatest(ceil(col("length") / capacity), lit(1))
    total_pieces = lengths_df.agg(F.sum(piece_count * col("copies"))).first()[0] or 1

    token_start = col("piece") * capacity
    pieces_df = (
        lengths_df.withColumn("copy", explode(sequence(lit(1), "copies")))
        .withColumn("piece", explode(sequence(lit(0), piece_count - 1)))
        .withColumn(
            "draw", xxhash64("doc_id", "length", "source", "cluster", "copy", "piece")
        )
        .withColumn("token_start", token_start)
        .withColumn("n_tokens", least(col("length") - token_start, lit(capacity)))
        .withColumn("pool", pmod("draw", math.ceil(total_pieces / pool_pieces)))
        .drop("length", "copies", "copy")
    )

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        return _pack_pool(key[0].as_py(), pool, capacity)

    return pieces_df.groupBy("pool").applyInArrow(pack_pool, _PLACEMENTS_SCHEMA)


@dataclass
class _Bin:
    number: int
    room: int
    sources: int = 0
    clusters: int = 0


class _OpenBins:
    """Open bins grouped into levels by remaining capacity, with a bitmask of non-empty levels."""

    def __init__(self):
        self._levels: dict[int, list[_Bin]] = defaultdict(list)
        self._occupied = 0
        # Sources common to all bins in a level, so the search can skip the level on a conflict.
        self._sources_in_all: dict[int, int] = {}

    def add(self, bin_: _Bin) -> None:
        level = self._levels[bin_.room]
        common_sources = self._sources_in_all[bin_.room] if level else bin_.sources
        self._sources_in_all[bin_.room] = common_sources & bin_.sources
        self._occupied |= 1 << bin_.room
        level.append(bin_)

    def take_tightest(
        self, size: int, source_bit: int, cluster_bit: int
    ) -> _Bin | None:
        remaining = size - 1
        while higher_levels := self._occupied >> (remaining + 1):
            remaining += (higher_levels & -higher_levels).bit_length()
            if self._sources_in_all[remaining] & source_bit:
                continue
            level = self._levels[remaining]
            for i, bin_ in enumerate(level):
                if not (bin_.sources & source_bit or bin_.clusters & cluster_bit):
                    if len(level) == 1:
                        self._occupied ^= 1 << remaining
                    return level.pop(i)
        return None


def best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each (size, source bit, cluster bit), in input order."""
    open_bins, num_bins = _OpenBins(), 0
    for size, source_bit, cluster_bit in pieces:
        bin_ = open_bins.take_tightest(size, source_bit, cluster_bit)
        if bin_ is None:
            bin_ = _Bin(num_bins, capacity)
            num_bins = num_bins + 1
        yield bin_.number, capacity - bin_.room
        bin_.room -= size
        bin_.sources |= source_bit
        bin_.clusters |= cluster_bit
        if bin_.room:
            open_bins.add(bin_)


def _pack_pool(pool_id: int, pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
    sizes = pool["n_tokens"].to_numpy()
    can_share_bin = (sizes > 0) & (sizes < capacity)
    source_bits, is_largest_source = _conflict_bits(pool["source"], can_share_bin)
    cluster_bits, _ = _conflict_bits(pool["cluster"], can_share_bin)

    # The largest source needs one bin per piece anyway, so place it first and fill in around it.
    order = np.argsort(~is_largest_source, kind="stable")
    order = order[sizes[order] > 0]
    pieces = ((int(sizes[i]), source_bits[i], cluster_bits[i]) for i in order)
    placements = np.zeros((len(pool), 2), np.int64)
    placements[order] = np.reshape(list(best_fit(pieces, capacity)), (-1, 2))

    return (
        pool.select(["doc_id", "piece", "token_start", "n_tokens", "source", "cluster"])
        .append_column(
            "bin_id", pa.array((pool_id << 32) + placements[:, 0], mask=sizes == 0)
        )
        .append_column("bin_offset", pa.array(placements[:, 1].copy(), mask=sizes == 0))
    )


def _conflict_bits(
    labels: pa.ChunkedArray, can_share_bin: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return each piece's conflict bit and a mask of the pieces with the most frequent label.

    Only repeated labels need a bit; all others get 0.
    """
    codes = (
        labels.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    counts = np.bincount(codes, can_share_bin)
    counts[0] = 0
    bit_by_code = {
        code: 1 << i for i, code in enumerate(np.flatnonzero(counts > 1).tolist())
    }
    return [
        bit_by_code.get(code, 0) for code in codes.tolist()
    ], codes == counts.argmax()


def _as_column(value: Column | str | None) -> Column:
    return column(value) if isinstance(value, str) else lit(value)
