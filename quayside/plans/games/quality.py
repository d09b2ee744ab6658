"""Data quality reports for the log feed: volume, late arrivals and dropped records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    to_date,
    when,
)

from quayside.functions.addresses import ip_join_key, ip_to_int
from quayside.operators.checks import Expectation, any_row, check, count_rows_by_layer
from quayside.operators.ranges import anti_join_ranges
from quayside.plans.games.logs import EVENT_KEY, enrich, feed_version
from quayside.session import checkpoint_dataframe


def layer_counts(
    lines_df: DataFrame, logs_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Count each file's staged lines and its rows in each downstream layer."""
    layers = {
        "staged_lines": lines_df,
        "raw_rows": logs_df,
        "view_rows": logs_df.where(col("ip_address").isNotNull()),
        "filtered_rows": logs_df.where(col("ip_address").isNull()),
        "enriched_rows": events_df,
    }
    return count_rows_by_layer(layers, "file_name")


def run_quality_checks(
    logs_df: DataFrame, ip_locations_df: DataFrame, gamer_suffix: str = "guest"
) -> DataFrame:
    """Evaluate four data quality expectations on the raw and enriched logs.

    ``gamer_suffix`` is the name suffix of a gamer known to play early on Saturday evening.
    """
    logs_df = checkpoint_dataframe(logs_df.drop("file_name", "row_no", "arrived_at"))
    raw_expectations = [
        Expectation(
            "typed_times",
            count("datetime_iso8601"),
            count("*"),
            "Every raw row has a readable time",
        ),
        Expectation(
            "view_filtered",
            count("*") - count("ip_address"),
            count("agent"),
            "The rows without an address are those of the first feed",
        ),
    ]

    is_expected_play = (
        (col("dow_name") == "Sat")
        & (col("tod_name") == "Early evening")
        & col("gamer_name").endswith(gamer_suffix)
    )
    key_counts_df = (
        enrich(logs_df, ip_locations_df)
        .groupBy(*EVENT_KEY)
        .agg(
            count("*").alias("copies"), bool_or(is_expected_play).alias("expected_play")
        )
    )
    enriched_expectations = [
        Expectation(
            "saturday_evening",
            any_row(col("expected_play")),
            lit(1),
            "A known gamer played early on a Saturday evening, local time",
        ),
        Expectation(
            "unique_keys",
            coalesce(F.sum(col("copies") - 1), lit(0)),
            lit(0),
            "No gamer, time and event occurs twice",
        ),
    ]
    return check(logs_df, raw_expectations).unionByName(
        check(key_counts_df, enriched_expectations)
    )


def feed_versions(logs_df: DataFrame) -> DataFrame:
    """Count rows and distinct gamers per day and feed version."""
    event_day = to_date("datetime_iso8601").alias("event_day")
    return logs_df.groupBy(event_day, feed_version().alias("feed")).agg(
        count("*").alias("row_count"), count_distinct("user_login").alias("gamers")
    )


def late_arrivals(logs_df: DataFrame) -> DataFrame:
    """Report late-arriving event counts and the oldest event time per arrival day."""
    event_time = col("datetime_iso8601")
    delay = col("arrived_at") - event_time
    daily_stats_df = logs_df.groupBy(to_date("arrived_at").alias("arrival_day")).agg(
        count(event_time).alias("event_count"),
        count_if(delay > expr("INTERVAL 1 DAY")).alias("late_over_day"),
        count_if(delay > expr("INTERVAL 7 DAYS")).alias("late_over_week"),
        F.min(event_time).alias("oldest_event"),
        count_distinct(to_date(event_time)).alias("event_days"),
    )
    return daily_stats_df.where(col("event_count") > 0)


def unmatched_addresses(logs_df: DataFrame, ip_locations_df: DataFrame) -> DataFrame:
    """Return IP addresses that are invalid or match no range, with their dropped event counts."""
    address_counts_df = checkpoint_dataframe(
        logs_df.where(col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(count("*").alias("event_count"))
        .withColumn("ip_int", ip_to_int("ip_address"))
    )
    return anti_join_ranges(
        address_counts_df, "ip_int", ip_locations_df, "start_ip_int", "end_ip_int"
    ).select(
        "ip_address",
        when(col("ip_int").isNull(), "invalid").otherwise("no_range").alias("reason"),
        "ip_int",
        ip_join_key(col("ip_int")).alias("join_key"),
        "event_count",
    )
