"""File exports for downstream systems: CSV, text, JSON, partitioned Parquet and table snapshots.

An export supersedes the previous one by committing a new version of its output. Each versioned
export function returns the directory it wrote.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    regexp_count,
    regexp_replace,
    when,
)

from quayside import filesystem
from quayside.frames import Schema, to_nullable_schema, column
from quayside.functions.csv import format_quoted_header, format_quoted_record
from quayside.functions.text import matches
from quayside.operators.numbering import row_index_in_partition
from quayside.sinks.versions import VersionedFolder
from quayside.sources.files import STANDARD_CSV_OPTIONS

_CSV_EXPORT_OPTIONS = {**STANDARD_CSV_OPTIONS, "lineSep": "\n"}

_MAX_FOLDER_NAME_LENGTH = 255
# Characters that Spark percent-encodes (e.g. %2F) in partition directory names.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ORIGINAL_VALUE_COLUMN = "_true_value"


def export_csv(
    output: VersionedFolder,
    df: DataFrame,
    delimiter: str = ",",
    compression: str = "none",
) -> str:
    """Write delimited files without a header, quoting values only where needed."""
    with output.writing() as folder:
        writer = df.write.options(**_CSV_EXPORT_OPTIONS)
        writer.csv(folder, sep=delimiter, compression=compression)
    return folder


def read_exported_csv(
    spark: SparkSession, folder: str, schema: Schema, delimiter: str = ","
) -> DataFrame:
    """Read the output of :func:`export_csv` losslessly, failing on malformed records."""
    # A unique null sentinel makes unquoted empty fields null and quoted ones empty strings.
    reader = spark.read.schema(schema).options(
        **_CSV_EXPORT_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(folder, sep=delimiter, mode="FAILFAST", multiLine=True)


def export_text(
    output: VersionedFolder, lines: DataFrame, compression: str = "none"
) -> str:
    """Write a single-column DataFrame as UTF-8 text files."""
    with output.writing() as folder:
        lines.write.text(folder, compression=compression, lineSep="\n")
    return folder


def export_json(output: VersionedFolder, df: DataFrame) -> str:
    """Write JSON Lines files, omitting null fields."""
    with output.writing() as folder:
        df.write.json(folder, ignoreNullFields=True)
    return folder


def export_partitioned(
    output: VersionedFolder, df: DataFrame, partition_col: str
) -> str:
    """Write Parquet partitioned by a string column. Null and empty values share a partition.

    Rebalancing writes one file per small partition and splits skewed partitions across tasks.
    Values that are invalid in directory names get a surrogate, and :func:`read_partitioned`
    restores them from an extra column that is added only when such values exist.
    """
    value = column(partition_col)
    dir_name = concat(lit(partition_col), value)
    escaped_bytes = octet_length(dir_name) + 2 * regexp_count(
        dir_name, lit(_PARTITION_ESCAPE_PATTERN)
    )
    is_valid = (escaped_bytes < _MAX_FOLDER_NAME_LENGTH) & (
        value != _HIVE_DEFAULT_PARTITION
    )
    is_valid &= ~value.contains("\0")
    if not filesystem.supports_non_ascii_paths(df.sparkSession, output.path):
        is_valid &= matches(value, r"\p{ASCII}*")
    if not df.select(value).distinct().where(~is_valid).isEmpty():
        sanitized_prefix = regexp_replace(value.substr(1, 40), r"\W", "_")
        surrogate = when(~is_valid, concat_ws("-", sanitized_prefix, md5(value)))
        df = df.withColumns(
            {
                partition_col: surrogate.otherwise(value),
                _ORIGINAL_VALUE_COLUMN: when(~is_valid, value),
            }
        )
    with output.writing() as folder:
        df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
            folder
        )
    return folder


def read_partitioned(
    spark: SparkSession, folder: str, schema: Schema, partition_col: str
) -> DataFrame:
    """Read :func:`export_partitioned` output. The explicit schema keeps values like 007 strings."""
    stored_df = spark.read.schema(
        to_nullable_schema(schema).add(_ORIGINAL_VALUE_COLUMN, "string")
    ).parquet(folder)
    restored_df = stored_df.withColumn(
        partition_col, coalesce(_ORIGINAL_VALUE_COLUMN, column(partition_col))
    )
    return restored_df.to(to_nullable_schema(schema))


def export_compacted(output: VersionedFolder, df: DataFrame, file_count: int) -> str:
    """Write ``file_count`` Parquet files of roughly equal size.

    Each file is written by one task. For a single file, that task streams ``df`` from its source
    to avoid a full shuffle and sort, so materialize expensive DataFrames first.
    """
    repartitioned_df = df.coalesce(1) if file_count == 1 else df.repartition(file_count)
    with output.writing() as folder:
        repartitioned_df.write.option("maxRecordsPerFile", 0).parquet(folder)
    return folder


def export_snapshot(
    df: DataFrame, root: str, name: str, snapshot_time: datetime
) -> DataFrame:
    """Write ``df`` as gzip CSV files to ``<root>/yyyy/MM/dd/HH/mm/ss/<name>.csv``.

    Non-numeric values are quoted, and every file has a header. Nothing is written for an empty
    DataFrame, and an existing snapshot is never overwritten. Returns each serialized ``record``
    with its ``folder`` relative to ``root``.
    """
    folder = snapshot_time.strftime("%Y/%m/%d/%H/%M/%S")
    records = df.select(
        lit(folder).alias("folder"), format_quoted_record(df.schema).alias("record")
    )
    if not df.isEmpty():
        header = when(row_index_in_partition() == 0, format_quoted_header(df.schema))
        lines = records.hint("rebalance").select(
            concat_ws("\n", header, column("record"))
        )
        writer = lines.write.option("maxRecordsPerFile", 0)
        writer.text(f"{root}/{folder}/{name}.csv", compression="gzip", lineSep="\n")
    return records
