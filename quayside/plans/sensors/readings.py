"""Parse and aggregate sensor readings, stored one per line in a log in each sensor's folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, struct

from quayside.frames import with_column_evaluated_once
from quayside.functions.numbers import parse_decimal
from quayside.functions.text import drop_carriage_return, parent_folder
from quayside.operators.windows import top_n_per_key, with_rolling_aggregates

LOG_FILE = "temperature.log"
WINDOW_SIZE = 60


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse lines into ``sensor, line_no, reading``, dropping any that are not a plain decimal."""
    parsed = with_column_evaluated_once(
        lines, "reading", parse_decimal(drop_carriage_return(col("line")))
    )
    sensor = parent_folder(col("file_name")).alias("sensor")
    return parsed.where(col("reading").isNotNull()).select(sensor, "line_no", "reading")


def rolling_stats(readings: DataFrame, window_size: int = WINDOW_SIZE) -> DataFrame:
    """Add per-sensor statistics over the ``window_size`` readings ending at the current row."""
    return with_rolling_aggregates(
        readings, ["sensor"], "line_no", window_size, _reading_aggregates()
    ).withColumn("readings", col("readings").cast("int"))


def latest_readings(readings: DataFrame, window_size: int = WINDOW_SIZE) -> DataFrame:
    return top_n_per_key(readings, ["sensor"], ["line_no"], window_size)


def summarize_windows(readings: DataFrame) -> DataFrame:
    """Aggregate :func:`latest_readings` output per sensor, collecting the readings in ``kept``."""
    return readings.groupBy("sensor").agg(
        F.max("line_no").alias("last_line_no"),
        *[agg_expr.alias(name) for name, agg_expr in _reading_aggregates().items()],
        collect_list(struct("line_no", "reading")).alias("kept"),
    )


def _reading_aggregates() -> dict[str, Column]:
    return {
        "readings": count("reading"),
        "min_reading": F.min("reading"),
        "max_reading": F.max("reading"),
        "avg_reading": avg("reading"),
    }
