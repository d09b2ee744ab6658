"""Toll messages: UTF-8 text such as ``Tue Mar  5 07:04:09 2024,4018966,car,4007``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    length,
    size,
    try_validate_utf8,
    when,
)

from quayside.functions.numbers import DIGITS, parse_number
from quayside.functions.text import get_field, split_fields
from quayside.functions.times import HOUR, format_ctime, parse_ctime, truncate
from quayside.streaming.topics import MESSAGE_KEY

PASSAGES_SCHEMA = """
    partition_id bigint, msg_offset bigint, timestamp timestamp_ntz, vehicle_id int,
    vehicle_type string, toll_plaza_id smallint
"""
HOURLY_KEY = ("toll_plaza_id", "vehicle_type", "hour_start")
HOURLY_COUNTS_SCHEMA = """
    toll_plaza_id smallint, vehicle_type string, hour_start timestamp_ntz, vehicles bigint
"""
MAX_VEHICLE_TYPE_LENGTH = 15


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message's payload, adding four typed fields and an ``error`` (null if valid)."""
    text = try_validate_utf8(col("payload").cast("string"))
    fields = col("fields")
    parsed = messages.withColumn("fields", split_fields(text, ",")).withColumns(
        {
            "timestamp": parse_ctime(get_field(fields, 1)),
            "vehicle_id": parse_number(get_field(fields, 2), DIGITS, "int"),
            "vehicle_type": get_field(fields, 3),
            "toll_plaza_id": parse_number(get_field(fields, 4), DIGITS, "smallint"),
        }
    )
    error = (
        when(fields.isNull(), "encoding")
        .when(size(fields) != 4, "field_count")
        .when(col("timestamp").isNull(), "timestamp")
        .when(col("vehicle_id").isNull(), "vehicle_id")
        .when(length("vehicle_type") > MAX_VEHICLE_TYPE_LENGTH, "vehicle_type")
        .when(col("toll_plaza_id").isNull(), "toll_plaza_id")
    )
    return parsed.withColumn("error", error).drop("fields")


def encode(passages: DataFrame) -> DataFrame:
    """Serialize each toll table row as a message; the inverse of :func:`decode`."""
    formatted_time = format_ctime(col("timestamp"))
    text = concat_ws(",", formatted_time, "vehicle_id", "vehicle_type", "toll_plaza_id")
    return passages.select(*MESSAGE_KEY, text.cast("binary").alias("payload"))


def count_hourly(passages: DataFrame) -> DataFrame:
    hourly = passages.withColumn("hour_start", truncate(col("timestamp"), HOUR))
    return hourly.groupBy(*HOURLY_KEY).agg(count("*").alias("vehicles"))
