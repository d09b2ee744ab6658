"""Parquet inputs with a declared schema, for batch or streaming reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quayside import filesystem
from quayside.session import apply_job_conf


@dataclass(frozen=True)
class ParquetInput:
    """A file or folder named ``<name>.parquet`` within an input folder.

    ``rename`` maps stored column names to those that jobs expect. Streaming reads process a
    backlog in micro-batches of about ``batch_bytes``.
    """

    name: str
    schema: str
    rename: Mapping[str, str] = field(default_factory=dict)
    batch_bytes: int = 64 << 30

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        path = filesystem.literal_path(self.path(folder))
        return self._prepared(spark.read.schema(self.schema).parquet(path))

    def stream(self, spark: SparkSession, folder: str) -> DataFrame:
        # The file stream source rejects a single file path, but accepts a glob that matches one.
        pattern = f"{filesystem.literal_path(str(folder))}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        return self._prepared(reader.parquet(pattern))

    def _prepared(self, df: DataFrame) -> DataFrame:
        apply_job_conf(df.sparkSession)
        return df.withColumnsRenamed(dict(self.rename))
