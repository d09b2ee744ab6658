"""Telemetry transformations: extract JSON paths, flatten events and build typed event rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    map_keys,
    try_divide,
    try_parse_json,
    try_sum,
)

from quayside.frames import with_column_evaluated_once
from quayside.functions import variants
from quayside.functions.text import split_fields
from quayside.functions.times import epoch_millis_to_utc_date
from quayside.operators.documents import to_lossless_document, exact_json, flatten

# Gauge field names in each event's "v" object.
GAUGES = ("ACHZ", "ACV", "DCA", "DCV", "ENJR", "ERRS", "MXEC", "TMPI")

_EVENTS_PATH = "$.events"
_INTEGER_TYPE = "decimal(38,0)"


def flatten_events(docs_df: DataFrame) -> DataFrame:
    """Flatten each event into a 15-column row. Numbers are rounded, and ``rv`` stays a variant."""
    docs_df = _with_exact_doc(docs_df)
    event = col("event")
    exact_events = variants.elements_at(col("exact_doc"), _EVENTS_PATH)
    zipped_events = arrays_zip(_events().alias("plain"), exact_events.alias("exact"))

    def extract_number(path: str, column_name: str) -> Column:
        return variants.number_at(event["exact"], path, _INTEGER_TYPE).alias(
            column_name
        )

    # Plain decimal notation (no exponent) preserves full precision for numbers of up to 38 digits.
    exact_rv = try_parse_json(variants.marked_decimal_at(event["exact"], "$.rv"))
    return flatten(
        docs_df, zipped_events, "event_index", "event", *_device_columns()
    ).select(
        "device_type",
        "version",
        extract_number("$.f", "f"),
        coalesce(exact_rv, variants.value_at(event["plain"], "$.rv")).alias("rv"),
        extract_number("$.t", "t"),
        *[extract_number(f"$.v.{gauge}", gauge.lower()) for gauge in GAUGES],
        extract_number("$.vd", "vd"),
        extract_number("$.z", "z"),
    )


def daily_health(events_df: DataFrame) -> DataFrame:
    """Aggregate event, error and temperature metrics per device type, version and UTC day."""
    event_day = epoch_millis_to_utc_date(col("t")).alias("event_day")
    # Use the exact decimal sum, falling back to a sum of doubles if it overflows 38 digits.
    temperature_sum = coalesce(
        try_sum("tmpi").cast("double"), F.sum(col("tmpi").cast("double"))
    )
    return events_df.groupBy("device_type", "version", event_day).agg(
        count("*").alias("event_count"),
        count_if(col("errs") > 0).alias("error_events"),
        F.max("tmpi").alias("max_tmpi"),
        try_divide(temperature_sum, count("tmpi")).alias("avg_tmpi"),
    )


def explode_events_as_json(docs_df: DataFrame) -> DataFrame:
    """Return one row per event as JSON text, preserving unknown keys and numeric precision."""
    docs_df = _with_exact_doc(docs_df)
    events = variants.elements_at(col("exact_doc"), _EVENTS_PATH)
    event_fields = variants.members_at(col("event"))
    return flatten(
        docs_df, events, "event_index", "event", *_source_columns(), *_device_columns()
    ).select(
        "file_name",
        "doc_no",
        "event_index",
        "device_type",
        "version",
        exact_json(col("event")).alias("value"),
        array_size(map_keys(event_fields)).alias("key_count"),
    )


def explode_raw_values(docs_df: DataFrame) -> DataFrame:
    """Return one row per comma-separated sample for events whose ``rv`` is a string."""
    events_df = flatten(docs_df, _events(), "event_index", "event", *_source_columns())
    tokens = split_fields(variants.string_at(col("event"), "$.rv"), ",")
    return flatten(
        events_df, tokens, "token_index", "value", "file_name", "doc_no", "event_index"
    )


def event_counts(docs_df: DataFrame) -> DataFrame:
    """Return each document's device type and event count (null if it has no events array)."""
    return docs_df.select(
        *_source_columns(), _device_type(), array_size(_events()).alias("event_count")
    )


def extract_integer(docs_df: DataFrame, path: str, column_name: str) -> DataFrame:
    """Return the JSON type at ``path`` in each document, and its integer value if numeric."""
    return _with_exact_doc(docs_df).select(
        *_source_columns(),
        _device_type(),
        variants.kind_at(col("doc"), path).alias(f"{column_name}_kind"),
        variants.number_at(col("exact_doc"), path, _INTEGER_TYPE).alias(column_name),
    )


def _with_exact_doc(docs_df: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        docs_df, "exact_doc", to_lossless_document(col("line"), col("doc"))
    )


def _events() -> Column:
    return variants.elements_at(col("doc"), _EVENTS_PATH)


def _source_columns() -> list[Column]:
    return [col("file_name"), col("line_no").alias("doc_no")]


def _device_columns() -> list[Column]:
    def extract_text(path: str) -> Column:
        exact_decimal = variants.marked_decimal_at(col("exact_doc"), path)
        return coalesce(exact_decimal, variants.plain_text_at(col("doc"), path))

    return [extract_text(f"$.{key}").alias(key) for key in ("device_type", "version")]


def _device_type() -> Column:
    return variants.string_at(col("doc"), "$.device_type").alias("device_type")
