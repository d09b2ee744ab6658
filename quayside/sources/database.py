"""Read and write relational database tables in parallel over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from quayside.frames import Schema, to_nullable_schema, create_empty_df
from quayside.session import cached

# SQLSTATE values, or (SQLSTATE, vendor error code) pairs, that indicate a missing table or schema.
_TABLE_NOT_FOUND_CODES = {
    "3F000",
    "42704",
    "42P01",
    "42S02",
    "42X05",
    "42Y07",
    "S0002",
    ("42000", 942),
}
# Records the idempotency tags of committed writes.
_WRITE_LOG_TABLE = "quayside_writes"
_MAX_BOUND = 1 << 62
_JDBC_REGISTRY = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds the user, password and other Spark JDBC options."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def table(self, name: str, schema: Schema | None = None) -> "DatabaseTable":
        """Return the table ``name``, given as an identifier in the database's SQL dialect."""
        return DatabaseTable(self, name, schema)

    @property
    def dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def quoted(self, name: str) -> str:
        return self.dialect.quoteIdentifier(name)

    def renaming(self, old_name: str, new_name: str) -> str:
        """Build the SQL statement that renames a table."""
        is_derby = self.url.startswith("jdbc:derby")
        return (
            f"RENAME TABLE {old_name} TO {new_name}"
            if is_derby
            else self.dialect.renameTable(old_name, new_name)
        )

    def reader(self) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": "10000", "preferTimestampNTZ": "true"}
        return self.spark.read.format("jdbc").options(**{**options, **self.properties})

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        options = {
            "url": self.url,
            "batchsize": "10000",
            "numPartitions": self.connections,
        }
        return rows.write.format("jdbc").options(**{**options, **self.properties})

    def execute(self, *statements: str) -> None:
        """Run ``statements`` in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    def has_table(self, name: str) -> bool:
        with self._transaction() as connection:
            try:
                connection.createStatement().execute(
                    f"SELECT 1 FROM {name} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                sql_state = error.java_exception.getSQLState()
                if not _TABLE_NOT_FOUND_CODES & {
                    sql_state,
                    (sql_state, error.java_exception.getErrorCode()),
                }:
                    raise
                return False
        return True

    @contextmanager
    def _transaction(self) -> Iterator:
        jvm = self.spark._jvm
        if driver_class := self.properties.get("driver"):
            # A driver from --jars or --packages can't be found until Spark has registered it.
            getattr(jvm, _JDBC_REGISTRY).register(driver_class)
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table that jobs can use in place of a :class:`quayside.sinks.table.Table`.

    Spark's JDBC writer commits per task, so a failed job leaves a partial write and a retried
    task can insert duplicates. Writes therefore load a staging table, validate its row count, and
    then move its rows in one transaction. That transaction also records the write's tag, if any,
    to make retries idempotent.
    """

    database: Database
    name: str
    schema: Schema | None = None

    def exists(self) -> bool:
        return self.database.has_table(self.name)

    def count(self) -> int:
        return int(self._ask("COUNT(*) AS total")[0]) if self.exists() else 0

    def read(self, partition_col: str | None = None) -> DataFrame:
        """Read all rows, range-partitioned on ``partition_col``.

        Defaults to the first integer column, falling back to the first numeric column.
        """
        if self.schema is not None and not self.exists():
            return create_empty_df(self.database.spark, self.schema)
        reader = self.database.reader().option("dbtable", self.name)
        df = reader.load()
        integer_cols = (
            col.name for col in df.schema if isinstance(col.dataType, IntegralType)
        )
        numeric_cols = (
            col.name for col in df.schema if isinstance(col.dataType, NumericType)
        )
        partition_col = partition_col or next(chain(integer_cols, numeric_cols), None)
        if partition_col is None:
            return self._declared(df)
        quoted_col = self.database.quoted(partition_col)
        lower, upper = self._ask(
            f"MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest"
        )
        if lower is None:
            return self._declared(df)
        # The bounds only set the partition stride: the first and last ranges are open-ended.
        lower, upper = (
            int(max(-_MAX_BOUND, min(_MAX_BOUND, bound))) for bound in (lower, upper)
        )
        options = {
            "partitionColumn": quoted_col,
            "lowerBound": lower,
            "upperBound": upper,
        }
        return self._declared(
            reader.load(numPartitions=self.database.connections, **options)
        )

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Insert ``rows`` with an explicit column list, creating the table if it does not exist."""
        if tag and tag in self.tags():
            return
        with self._staged(rows) as staging:
            self._create_like(rows)
            self.database.execute(self._insert_from(staging), *self._recording(tag))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, preserving grants and indexes if the schemas match."""
        with self._staged(rows) as staging:
            self._create_like(rows)
            if staging._columns() == self._columns():
                self.database.execute(
                    f"DELETE FROM {self.name}", self._insert_from(staging)
                )
            else:
                rename_sql = self.database.renaming(staging.name, self.name)
                self.database.execute(f"DROP TABLE {self.name}", rename_sql)

    def tags(self) -> list[str]:
        if not self.database.has_table(_WRITE_LOG_TABLE):
            return []
        query = f"SELECT tag FROM {_WRITE_LOG_TABLE} WHERE table_name = {_quote_sql_literal(self.name)}"
        return [tag for (tag,) in self.database.reader().load(query=query).collect()]

    def note(self, tag: str) -> None:
        """Record ``tag`` without changing the table."""
        self.database.execute(*self._recording(tag))

    def _recording(self, tag: str) -> list[str]:
        if not tag:
            return []
        if not self.database.has_table(_WRITE_LOG_TABLE):
            columns = "table_name VARCHAR(255), tag VARCHAR(255)"
            self.database.execute(f"CREATE TABLE {_WRITE_LOG_TABLE} ({columns})")
        return [
            f"INSERT INTO {_WRITE_LOG_TABLE} VALUES ({_quote_sql_literal(self.name)}, {_quote_sql_literal(tag)})"
        ]

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator["DatabaseTable"]:
        database = self.database
        staging = database.table(f"staging_{uuid.uuid4().hex[:16]}")
        with cached(self._declared(rows)) as rows:
            database.writer(rows.limit(0)).save(dbtable=staging.name)
            try:
                database.writer(rows).mode("append").save(dbtable=staging.name)
                if staging.count() != rows.count():
                    raise RuntimeError(
                        f"A task wrote its rows twice; {self.name} is unchanged"
                    )
                yield staging
            finally:
                if staging.exists():
                    database.execute(f"DROP TABLE {staging.name}")

    def _create_like(self, rows: DataFrame) -> None:
        self.database.writer(self._declared(rows).limit(0)).mode("ignore").save(
            dbtable=self.name
        )

    def _fields(self) -> StructType:
        return self.database.reader().load(dbtable=self.name).schema

    def _columns(self) -> dict[str, DataType]:
        return {col.name.lower(): col.dataType for col in self._fields()}

    def _insert_from(self, source: "DatabaseTable") -> str:
        """Build an ``INSERT ... SELECT``, allowing extra or differently cased target columns."""
        source_names = source._fields().names
        target_names = {name.lower(): name for name in self._fields().names}
        insert_list = ", ".join(
            self.database.quoted(target_names.get(name.lower(), name))
            for name in source_names
        )
        select_list = ", ".join(map(self.database.quoted, source_names))
        return f"INSERT INTO {self.name} ({insert_list}) SELECT {select_list} FROM {source.name}"

    def _declared(self, rows: DataFrame) -> DataFrame:
        return rows if self.schema is None else rows.to(to_nullable_schema(self.schema))

    def _ask(self, aggregates: str) -> tuple:
        return (
            self.database.reader()
            .load(query=f"SELECT {aggregates} FROM {self.name}")
            .first()
        )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
