"""Readers for the ``text_lines`` input, which holds the plain text files of several datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from quayside.sources.inputs import ParquetInput

TEXT_LINES = ParquetInput(
    "text_lines", "folder string, file_name string, line_no bigint, line string"
)

# DuckDB SQL equivalent; adds ``text``, the line with any trailing carriage return stripped.
TEXT_LINES_SQL = r"(SELECT *, regexp_replace(line, '\r$', '') AS text FROM text_lines)"


def read_text_files(spark: SparkSession, folder: str, *base_names: str) -> DataFrame:
    """Read lines from files matching ``base_names`` (default: all) in the stage line schema."""
    return _as_stage_lines(TEXT_LINES.read(spark, folder), base_names)


def stream_text_files(spark: SparkSession, folder: str, *base_names: str) -> DataFrame:
    return _as_stage_lines(TEXT_LINES.stream(spark, folder), base_names)


def _as_stage_lines(df: DataFrame, base_names: tuple[str, ...]) -> DataFrame:
    if base_names:
        df = df.where(col("file_name").isin(*base_names))
    path = concat_ws("/", "folder", "file_name").alias("file_name")
    null_arrived_at = lit(None).cast("timestamp_ntz").alias("arrived_at")
    return df.select(path, "line_no", null_arrived_at, "line")
