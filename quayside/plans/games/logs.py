"""Parse raw game logs and enrich them with geolocation and local time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dayname, when

from quayside.frames import create_literal_df, with_column_evaluated_once
from quayside.functions.addresses import ip_to_int
from quayside.functions.times import is_known_zone, to_local_time, parse_iso
from quayside.operators.documents import NOT_AN_OBJECT, with_texts
from quayside.operators.ranges import join_ranges

LOG_KEYS = ("agent", "ip_address", "user_event", "user_login", "datetime_iso8601")
EVENT_KEY = ("gamer_name", "game_event_utc", "game_event_name")
ENRICHED_SCHEMA = """
    ip_address string, gamer_name string, game_event_name string, game_event_utc timestamp_ntz,
    city string, region string, country string, timezone string, gamer_ltz_name timestamp_ntz,
    dow_name string, tod_name string
"""

# Time-of-day labels, keyed by local start hour.
TIMES_OF_DAY = {
    0: "Late at night",
    3: "Toward morning",
    6: "Early morning",
    9: "Mid-morning",
    11: "Late morning",
    13: "Early afternoon",
    15: "Mid-afternoon",
    17: "Late afternoon",
    19: "Early evening",
    21: "Late evening",
}

_LOCATION_COLUMNS = ("city", "region", "country", "timezone")


def with_log_fields(lines_df: DataFrame) -> DataFrame:
    """Add typed columns for both feeds' fields, and set ``error`` if a line isn't a JSON object."""
    doc = col("doc")
    return with_texts(lines_df, "line", LOG_KEYS).withColumns(
        {
            **{key: doc[key] for key in LOG_KEYS},
            "datetime_iso8601": parse_iso(doc["datetime_iso8601"]),
            "error": when(doc.isNull(), NOT_AN_OBJECT),
        }
    )


def parse_logs(lines_df: DataFrame) -> DataFrame:
    """Parse log lines into typed columns, dropping lines that aren't JSON objects.

    The first feed version provides ``agent``; the second provides ``ip_address``.
    """
    return select_log_columns(with_log_fields(lines_df).where(col("doc").isNotNull()))


def select_log_columns(logs_df: DataFrame) -> DataFrame:
    """Select the output columns of :func:`parse_logs` from already parsed rows."""
    return logs_df.select(
        "file_name", col("line_no").alias("row_no"), "arrived_at", *LOG_KEYS
    )


def feed_version() -> Column:
    """Classify a log by its non-null feed-specific fields: agent, address, both or neither."""
    has_agent = col("agent").isNotNull()
    has_address = col("ip_address").isNotNull()
    return (
        when(has_agent & has_address, "both")
        .when(has_agent, "agent")
        .when(has_address, "address")
        .otherwise("neither")
    )


def time_of_day_lookup(spark: SparkSession) -> DataFrame:
    """Build a lookup table that maps each ``hour`` (0-23) to its ``tod_name``."""
    start_hours = [
        max(start for start in TIMES_OF_DAY if start <= hour) for hour in range(24)
    ]
    rows = [(hour, TIMES_OF_DAY[start]) for hour, start in enumerate(start_hours)]
    return create_literal_df(spark, rows, "hour int, tod_name string")


def enrich(
    logs_df: DataFrame, ip_locations_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Add geolocation and local time, returning one row per parsed log and matching IP range.

    The output has ``passthrough_columns`` plus the ``ENRICHED_SCHEMA`` columns. Logs are dropped
    if they have no timestamp, no valid IP address, or no matching range with a known time zone.
    """
    spark = logs_df.sparkSession
    ranges_df = ip_locations_df.select("start_ip_int", "end_ip_int", *_LOCATION_COLUMNS)
    ranges_df = ranges_df.where(is_known_zone(spark, "timezone"))

    ip_int = when(col("datetime_iso8601").isNotNull(), ip_to_int("ip_address"))
    events_df = with_column_evaluated_once(logs_df, "address", ip_int).where(
        col("address").isNotNull()
    )
    events_df = events_df.select(
        *passthrough_columns,
        "address",
        "ip_address",
        col("user_login").alias("gamer_name"),
        col("user_event").alias("game_event_name"),
        col("datetime_iso8601").alias("game_event_utc"),
    )

    geolocated_df = join_ranges(
        events_df, "address", ranges_df, "start_ip_int", "end_ip_int"
    )
    local_time = to_local_time(col("game_event_utc"), col("timezone"))
    local_time_df = with_column_evaluated_once(
        geolocated_df, "gamer_ltz_name", local_time
    )
    time_of_day_df = broadcast(time_of_day_lookup(spark))
    return local_time_df.join(
        time_of_day_df, F.hour("gamer_ltz_name") == col("hour")
    ).select(
        *events_df.drop("address").columns,
        *_LOCATION_COLUMNS,
        "gamer_ltz_name",
        dayname("gamer_ltz_name").alias("dow_name"),
        "tod_name",
    )
