"""Reports on gamers and their sessions, from typed or enriched logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
    when,
    xxhash64,
)

from quayside.frames import with_column_evaluated_once
from quayside.functions.addresses import ip_to_int
from quayside.functions.numbers import bucket_label
from quayside.functions.times import count_minute_boundaries, seconds_between
from quayside.operators.components import find_connected_components
from quayside.operators.windows import repeat_rows, with_lead
from quayside.session import checkpoint_dataframe

# Bucket labels keyed by exclusive upper bound in minutes. Other sessions use the overflow bucket.
SESSION_LENGTH_BUCKETS = {
    10: "< 10 mins",
    20: "10 to 19 mins",
    30: "20 to 29 mins",
    40: "30 to 39 mins",
}
SESSION_OVERFLOW_BUCKET = "> 40 mins"

# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def cities(enriched: DataFrame) -> DataFrame:
    return enriched.select("gamer_name", "city").distinct()


def rank_times_of_day(enriched: DataFrame) -> DataFrame:
    """Rank times of day by descending event count. At most ten rows are sorted."""
    event_counts = enriched.groupBy("tod_name").count()
    sort_key = struct(-col("count"), col("tod_name").alias("time_of_day"), "count")
    ranking = event_counts.agg(sort_array(collect_list(sort_key)).alias("ranking"))
    return ranking.select(posexplode("ranking")).selectExpr(
        "col.time_of_day", "col.count AS tally", "pos + 1 AS place"
    )


def session_lengths(enriched: DataFrame) -> DataFrame:
    """Return the local-time gap from each event to the gamer's next, regardless of event type."""
    gaps, ties = _split_gaps_and_ties(enriched)
    return _with_session_length(
        gaps.drop("sessions").unionByName(repeat_rows(ties, "sessions"))
    ).select(
        "gamer_name",
        "login",
        "logout",
        "game_session_length",
        "session_length",
        "tod_name",
    )


def session_lengths_by_time_of_day(enriched: DataFrame) -> DataFrame:
    """Return the session count, mean length and share per length bucket within each time of day."""
    gaps, ties = _split_gaps_and_ties(enriched)
    session_count = col("sessions")
    totals = (
        _with_session_length(gaps.unionByName(ties))
        .groupBy("tod_name", "session_length")
        .agg(
            F.sum(session_count).alias("sessions"),
            (
                F.sum(session_count * col("game_session_length")) / F.sum(session_count)
            ).alias("avg_minutes"),
        )
    )
    total_sessions = F.sum(session_count).over(Window.partitionBy("tod_name"))
    return totals.withColumn("share", session_count / total_sessions)


def play_time(logs: DataFrame) -> DataFrame:
    """Aggregate play time per gamer, where a session is a login directly followed by a logoff."""
    is_session_event = (
        col("user_event").isin("login", "logoff") & col("user_login").isNotNull()
    )
    logs_with_time = with_column_evaluated_once(
        logs, "time", when(is_session_event, col("datetime_iso8601"))
    )
    events = checkpoint_dataframe(
        logs_with_time.where(col("time").isNotNull())
        .selectExpr(
            "user_login AS gamer_name", "time", "user_event = 'logoff' AS is_logoff"
        )
        .distinct()
    )
    lead_columns = {"next_time": "time", "next_is_logoff": "is_logoff"}
    event_pairs = with_lead(
        events, ["gamer_name"], "time", lead_columns, tiebreak=["is_logoff"]
    )
    starts_session = ~col("is_logoff") & col("next_is_logoff")
    session_seconds = when(
        starts_session, seconds_between(col("time"), col("next_time"))
    )
    return event_pairs.groupBy("gamer_name").agg(
        count(session_seconds).alias("sessions"),
        (count("*") - 2 * count(session_seconds)).alias("unpaired_events"),
        coalesce(F.sum(session_seconds).cast("double"), lit(0.0)).alias(
            "played_seconds"
        ),
        coalesce(F.max(session_seconds).cast("double"), lit(0.0)).alias(
            "longest_seconds"
        ),
    )


def address_groups(logs: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by shared IP addresses."""
    edges = with_column_evaluated_once(logs, "address", ip_to_int("ip_address"))
    edges = edges.withColumnRenamed("user_login", "gamer_name")
    return find_connected_components(edges, "gamer_name", "address")


def daily_gamers(enriched: DataFrame) -> DataFrame:
    """Count events and estimate distinct gamers per country and local day."""
    # Hash the names because HyperLogLog sketches skip empty strings.
    gamer_hash = when(col("gamer_name").isNotNull(), xxhash64("gamer_name"))
    return enriched.groupBy(
        "country", to_date("gamer_ltz_name").alias("local_day")
    ).agg(
        count("*").alias("event_count"),
        hll_sketch_estimate(hll_sketch_agg(gamer_hash, _SKETCH_BITS)).alias(
            "approx_gamers"
        ),
    )


def _split_gaps_and_ties(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return sessions between a gamer's distinct timestamps, and zero-length sessions for ties.

    Each row represents ``sessions`` identical sessions, so duplicate events are aggregated before
    the first shuffle and never sorted.
    """
    login = col("gamer_ltz_name").alias("login")
    event_counts = checkpoint_dataframe(
        enriched.groupBy("gamer_name", login, "tod_name").count()
    )
    gaps = with_lead(
        event_counts.drop("count"), ["gamer_name"], "login", {"logout": "login"}
    )
    ties = event_counts.where(col("count") > 1).withColumn("logout", col("login"))
    return (
        gaps.where(col("logout").isNotNull()).withColumn("sessions", lit(1)),
        ties.withColumn("sessions", col("count") - 1).drop("count"),
    )


def _with_session_length(sessions: DataFrame) -> DataFrame:
    minutes = count_minute_boundaries(col("login"), col("logout"))
    label = bucket_label(
        col("game_session_length"), SESSION_LENGTH_BUCKETS, SESSION_OVERFLOW_BUCKET
    )
    return sessions.withColumn("game_session_length", minutes).withColumn(
        "session_length", label
    )
