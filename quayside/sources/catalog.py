"""Register datasets in the Spark catalog and profile them by table name."""

from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType

from quayside import filesystem
from quayside.frames import quoted, union_all
from quayside.session import get_checkpoint_dir

_TYPE_CATEGORIES = {StringType: "text", IntegralType: "integer", ArrayType: "list"}
_registration_lock = Lock()


@dataclass(frozen=True)
class Catalog:
    """A catalog database of external tables, which reference files in place."""

    spark: SparkSession
    database: str

    @classmethod
    def create(cls, spark: SparkSession, database: str) -> Self:
        """Open ``database``, creating it if it does not exist."""
        location = f"{get_checkpoint_dir(spark)}/{database}.db".replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION '{location}'"
        )
        return cls(spark, database)

    def register(
        self, name: str, path: str, file_format: str = "parquet", **options: str
    ) -> None:
        """Register ``path`` as the external table ``name``, replacing any previous registration.

        The schema is read or inferred from the files.
        """
        full_name = self._full_name(name)
        catalog = self.spark.catalog
        if catalog.tableExists(full_name):
            if catalog.getTable(full_name).tableType != "EXTERNAL":
                raise ValueError(f"{full_name} owns its data and is not replaced")
            self.spark.sql(f"DROP TABLE {full_name}")
        location = filesystem.qualified_path(self.spark, path)
        catalog.createTable(full_name, location, file_format, **options)

    def ensure(self, name: str, path: str) -> None:
        """Register Parquet files as ``name``, or refresh the table if it already exists."""
        with _registration_lock:
            if self.spark.catalog.tableExists(self._full_name(name)):
                self.spark.catalog.refreshTable(self._full_name(name))
            else:
                self.register(name, path)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._full_name(name))

    def describe(self, names: Sequence[str]) -> DataFrame:
        """Return ``table_name, column_name, kind, row_count, null_count`` in one scan per table."""
        return union_all(map(self._describe, names))

    def _describe(self, name: str) -> DataFrame:
        df = self.table(name)
        column_stats = [
            struct(
                lit(name).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(_kind(field.dataType)).alias("kind"),
                count("*").alias("row_count"),
                (count("*") - count(quoted(field.name))).alias("null_count"),
            )
            for field in df.schema
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    def _full_name(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"


def _kind(data_type: DataType) -> str:
    categories = (
        kind for base, kind in _TYPE_CATEGORIES.items() if isinstance(data_type, base)
    )
    return next(categories, data_type.typeName())
