"""Distributed per-word key lookups across a corpus, without exploding to one Spark row per word.

Documents are hash-partitioned into shards of bounded size, and keys into the same number of
buckets. Each shard pre-aggregates its keys and sends each bucket one packet, a row holding an array
of records. Buckets respond in the same format, and a cogroup joins the responses to the shard's
documents. Even for a hot key, the bucket receives only about one record per shard.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from quayside.llm.arrays import lengths_to_offsets, run_starts
from quayside.llm.words import binary_array, text_bytes

SHARD_BYTES_SETTING = "spark.quayside.llm.shardBytes"
PACKETS_SCHEMA = "to bigint, sender bigint, topic string, records binary"

_DEFAULT_SHARD_BYTES = 3 << 20
_ROW_BYTES = 32


class RecordType:
    """A named record schema, defined by the NumPy dtypes of its fields."""

    def __init__(self, name: str, **fields: str | tuple):
        self.name = name
        self._type = np.dtype(list(fields.items()))

    def send(self, sender: int, to: np.ndarray, **fields: np.ndarray) -> pa.Table:
        """Serialize records into one packet per destination in ``to``, preserving their order."""
        records = np.empty(len(to), self._type)
        for name, values in fields.items():
            records[name] = values
        if (to[1:] < to[:-1]).any():
            order = np.argsort(to.astype(np.min_scalar_type(to.max())), kind="stable")
            to, records = to[order], records.take(order)
        packet_starts = run_starts(to)
        offsets = np.append(packet_starts, len(to)) * records.itemsize
        return pa.table(
            {
                "to": to[packet_starts].astype(np.int64),
                "sender": np.full(len(packet_starts), sender, np.int64),
                "topic": pa.repeat(self.name, len(packet_starts)),
                "records": binary_array(records.view(np.uint8), offsets).cast(
                    pa.binary()
                ),
            }
        )

    def read(self, packets: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return this topic's records, sorted by sender, and the sender of each record."""
        topic_packets = packets.filter(pc.equal(packets["topic"], self.name)).sort_by(
            "sender"
        )
        data, offsets = text_bytes(topic_packets["records"])
        senders = np.repeat(
            topic_packets["sender"].to_numpy(), np.diff(offsets) // self._type.itemsize
        )
        return np.frombuffer(data, self._type), senders

    def read_keyed(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return bucket responses and their :func:`short_keys`, rebuilt from sender and ``check``."""
        records, buckets = self.read(packets)
        return records, buckets << 32 | records["check"]

    def rows(self, packets_df: DataFrame) -> DataFrame:
        """Deserialize this topic's records into a DataFrame of bigint columns."""
        field_names = self._type.names

        def unpack_batches(batches):
            for records, _ in map(self.read, batches):
                yield pa.record_batch(
                    {name: records[name].astype(np.int64) for name in field_names}
                )

        topic_df = packets_df.where(col("topic") == self.name)
        return topic_df.mapInArrow(
            unpack_batches, ", ".join(f"{name} bigint" for name in field_names)
        )


def packed(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each list of 64-bit integers into a binary value that Spark treats as opaque bytes."""
    return binary_array(values.view(np.uint8), 8 * lengths_to_offsets(lengths)).cast(
        pa.binary()
    )


def unpack_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened integers and the list lengths of a column of :func:`packed` lists."""
    data, offsets = text_bytes(lists)
    return np.frombuffer(data, np.int64), np.diff(offsets) // 8


def get_shard_bytes(df: DataFrame) -> int:
    """Return the target bytes of text per shard. A task needs up to 100 times as much memory.

    The default suits small executors. Records per packet grow quadratically with this size, so for
    multi-terabyte inputs it pays to raise it as far as memory allows. It does not affect results.
    """
    return int(df.sparkSession.conf.get(SHARD_BYTES_SETTING, str(_DEFAULT_SHARD_BYTES)))


def estimate_shard_count(df: DataFrame, weight: int = 1) -> int:
    """Estimate the shard count from the ``text`` size times ``weight``, at least two per core."""
    total_bytes = df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(weight * total_bytes / get_shard_bytes(df)), 2 * num_cores)


def with_shard_id(
    df: DataFrame, num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Add a ``shard`` column. It is a deterministic hash, stable across passes and task retries."""
    return df.withColumn("shard", pmod(xxhash64(key_column, "text"), num_shards))


def map_shards(
    df: DataFrame,
    func: Callable[..., pa.Table],
    packets_df: DataFrame | None = None,
    schema: str = PACKETS_SCHEMA,
) -> DataFrame:
    """Call ``func`` with each shard's id, its rows and, if given, its packets in ``packets_df``."""

    def apply_to_group(key: tuple, table: pa.Table) -> pa.Table:
        return func(key[0].as_py(), table)

    def apply_to_cogroup(key: tuple, table: pa.Table, packets: pa.Table) -> pa.Table:
        return func(key[0].as_py(), table, packets)

    if packets_df is None:
        return df.groupBy("shard").applyInArrow(apply_to_group, schema)
    return (
        df.groupBy("shard")
        .cogroup(packets_df.groupBy("to"))
        .applyInArrow(apply_to_cogroup, schema)
    )


def map_buckets(
    packets_df: DataFrame,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str = PACKETS_SCHEMA,
) -> DataFrame:
    """Call ``func`` with each bucket's id and the packets sent to it."""

    def apply_to_group(key: tuple, table: pa.Table) -> pa.Table:
        return func(key[0].as_py(), table)

    return packets_df.groupBy("to").applyInArrow(apply_to_group, schema)


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket id. The mapping preserves sort order."""
    return ((hashes >> 32) * buckets >> 32).view(np.int64)


def short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Build keys from a bucket id (high bits) and 32 check bits. Only the latter need shuffling.

    Bucket size does not grow with the corpus, so the collision rate stays small and constant at any
    scale. Use these keys for searches that verify their candidate matches.
    """
    return hash_to_bucket(hashes, buckets) << 32 | hashes.astype(np.uint32)
