"""Parsing, arithmetic and formatting for ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` through the session
time zone, which shifts values that fall in a daylight saving time (DST) gap. These helpers avoid
that conversion, so their results are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    convert_timezone,
    date_from_unix_date,
    dayname,
    dayofmonth,
    expr,
    lit,
    lpad,
    monthname,
    regexp_replace,
    rpad,
    substring,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    when,
)

from quayside.frames import quoted
from quayside.functions.text import null_unless_matches

DATE = r"(?!0000)\d{4}-\d\d-\d\d"
TIME = r"\d\d:\d\d:\d\d"
SQL_TIMESTAMP = f"{DATE} {TIME}"
ISO_TIMESTAMP = rf"{DATE}[ T]{TIME}(?:\.\d{{1,9}})?Z?"

# The English abbreviations that C's ctime() prints.
WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
CTIME = rf"(?:{WEEKDAYS}) +(?:{MONTHS}) +\d\d? +{TIME} +(?!0000)\d{{4}}"
DAY_FIRST = r"\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d"

MINUTE = 60
HOUR = 3600

_YEAR_ZERO = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"
_YEAR_ZERO_TO_1970_SECONDS = 62_167_219_200
_END_OF_YEAR_9999_MILLIS = 253_402_300_799_999
_DAY_MILLIS = 86_400_000

# IANA names that are missing from Java's available zone IDs, although Spark resolves them.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    if dt.tzinfo is not None:
        raise ValueError(f"Expected a time without a zone, got {dt}")
    return lit(dt.isoformat()).cast("timestamp_ntz")


def parse_iso(text: Column, pattern: str = ISO_TIMESTAMP) -> Column:
    """Parse an ISO timestamp matching ``pattern``, truncated to microseconds, or null if invalid."""
    return null_unless_matches(text, pattern).try_cast("timestamp_ntz")


def parse_day_first(text: Column) -> Column:
    """Parse a day-first timestamp (``5/3/2024 7:04``, ``05/03/2024 07:04``), or null if invalid."""
    year_first = regexp_replace(
        null_unless_matches(text, DAY_FIRST), r"\A(\d+)/(\d+)/(\d+)", "$3-$2-$1"
    )
    return year_first.try_cast("timestamp_ntz")


def parse_ctime(text: Column) -> Column:
    """Parse text like ``Tue Mar  5 07:04:09 2024``, ignoring the weekday, or null if invalid."""
    parts_pattern = r"\A\w+ +(\w+) +(\d+) +(\S+) +(\d+)"
    with_offset = regexp_replace(
        null_unless_matches(text, CTIME), parts_pattern, "$1 $2 $4 $3Z"
    )
    return to_utc_ntz(try_to_timestamp(with_offset, lit("MMM d yyyy HH:mm:ssX")))


def time_bucket_index(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from year zero."""
    elapsed = (time - expr(_YEAR_ZERO)).cast("bigint")
    return call_function("div", elapsed, lit(bucket_seconds))


def truncate(time: Column, bucket_seconds: int) -> Column:
    """Truncate ``time`` to the start of its bucket, such as the second, minute or hour."""
    elapsed = (time_bucket_index(time, bucket_seconds) * bucket_seconds).cast(
        "interval second"
    )
    return expr(_YEAR_ZERO) + elapsed


def count_minute_boundaries(start: Column, end: Column) -> Column:
    """Count the minute boundaries between two timestamps: 10:00:59 to 10:01:00 crosses one."""
    return time_bucket_index(end, MINUTE) - time_bucket_index(start, MINUTE)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with scale 6."""
    return (end - start).cast("decimal(20,6)")


def utc_ntz_to_timestamp_seconds(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``, truncated to whole seconds."""
    return timestamp_seconds(time_bucket_index(time, 1) - _YEAR_ZERO_TO_1970_SECONDS)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    seconds = unix_micros(timestamp).cast("decimal(19,0)") * expr("0.000001")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds.cast("interval second")


def epoch_millis_to_utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1970 to 9999."""
    days = call_function("div", millis.cast("bigint"), lit(_DAY_MILLIS)).cast("int")
    return when(millis.between(0, _END_OF_YEAR_9999_MILLIS), date_from_unix_date(days))


def to_local_time(utc_time: Column, zone: Column) -> Column:
    """Convert UTC to local time in ``zone``. Unknown zones raise; see :func:`is_known_zone`."""
    return convert_timezone(lit("UTC"), zone, utc_time)


def is_known_zone(spark: SparkSession, column_name: str) -> Column:
    """Check for an exact IANA zone name that Spark supports. Offsets and ``PST`` are rejected."""
    java = spark._jvm.java
    jvm_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    zones = {zone for zone in jvm_ids if not zone.startswith("SystemV/")}.union(
        _FIXED_OFFSET_ZONES
    )
    return expr(f"{quoted(column_name)} IN ({', '.join(map(repr, sorted(zones)))})")


def format_timestamp_seconds(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring(time.cast("string"), 1, 19)


def format_millis(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    return rpad(
        time.cast("string"), 23, when(time == truncate(time, 1), ".000").otherwise("0")
    )


def format_ctime(time: Column) -> Column:
    """Format a timestamp like ``Tue Mar  5 07:04:09 2024``, with a space-padded day."""
    text = format_timestamp_seconds(time)
    day = lpad(dayofmonth(time).cast("string"), 2, " ")
    parts = [dayname(time), monthname(time), day, text.substr(12, 8), text.substr(1, 4)]
    return when(time.isNotNull(), concat_ws(" ", *parts))
