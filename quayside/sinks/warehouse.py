"""The root directory for the tables, exports and streaming checkpoints of a set of jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import Schema
from quayside.session import apply_job_conf, new_scratch_path
from quayside.sinks.landing import LandingTable
from quayside.sinks.table import KeyedTable, Table
from quayside.sinks.versions import VersionedFolder


@dataclass(frozen=True)
class Warehouse:
    """A factory for named outputs. A job rerun with the same ``root`` resumes where it left off."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        apply_job_conf(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse under the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: Schema | None = None, days_of: str = ""
    ) -> Table:
        return Table(self.spark, self.path(name), schema, days_of)

    def save(self, name: str, df: DataFrame) -> Table:
        """Create or replace the table ``name`` with ``df``."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table

    def landing(self, name: str, schema: Schema) -> LandingTable:
        return LandingTable(self.spark, self.path(name), schema)

    def keyed(
        self, name: str, schema: Schema, keys: Sequence[str], order: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, keys, order)

    def output(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path(name))

    def checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")
