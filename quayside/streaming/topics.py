"""Read and write message topics as rows of ``partition_id, msg_offset, payload``."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

MESSAGE_KEY = ("partition_id", "msg_offset")
MESSAGES_SCHEMA = "partition_id bigint, msg_offset bigint, payload binary"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The Spark session requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages starting from the earliest offset."""
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        return from_kafka(
            reader.options(**self._connection()).load(subscribe=self.name)
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish each payload at least once; consumers can deduplicate by message key."""
        writer = to_kafka(messages).write.format("kafka").options(**self._connection())
        writer.save(topic=self.name)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("value").alias("payload"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records keyed by the source row's partition and offset."""
    key = concat_ws(":", *MESSAGE_KEY).cast("binary")
    return messages.select(key.alias("key"), col("payload").alias("value"))
