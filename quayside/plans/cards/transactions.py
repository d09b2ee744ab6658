"""Parse landed card transactions into typed columns and build reports from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc_nulls_last,
    lit,
    percentile_approx,
    struct,
    to_date,
    when,
)

from quayside.functions import variants
from quayside.functions.times import DATE, TIME, parse_iso

TRANSACTIONS_SCHEMA = """
    card_id string, merchant_id string, transaction_id string, amount double, currency string,
    approved boolean, type string, timestamp timestamp_ntz
"""

_TIMESTAMP_PATTERN = rf"{DATE}T{TIME}(?:\.\d+)?Z?"
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def typed_transactions(landed: DataFrame, *keep: str) -> DataFrame:
    """Select ``keep``, then the ``TRANSACTIONS_SCHEMA`` columns. Malformed fields become null."""
    doc = col("doc")
    exact_doc = coalesce("exact", "doc")
    return landed.select(
        *keep,
        variants.identifier_at(exact_doc, "$.card.number").alias("card_id"),
        variants.identifier_at(exact_doc, "$.merchant.id").alias("merchant_id"),
        variants.identifier_at(exact_doc, "$.transaction.id").alias("transaction_id"),
        variants.number_at(doc, "$.transaction.amount", "double").alias("amount"),
        variants.string_at(doc, "$.transaction.currency").alias("currency"),
        variants.boolean_at(doc, "$.transaction.approved").alias("approved"),
        variants.string_at(doc, "$.transaction.type").alias("type"),
        parse_iso(
            variants.text_at(doc, "$.transaction.timestamp"), _TIMESTAMP_PATTERN
        ).alias("timestamp"),
    )


def filter_below_amount(landed: DataFrame, threshold: float) -> DataFrame:
    """Return transactions below ``threshold``. Only the amount is read for excluded rows."""
    return typed_transactions(landed).where(col("amount") < threshold)


def latest(landed: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest transactions, breaking ties by ascending file name, then position."""
    typed_df = typed_transactions(landed, "file_name", "line_no")
    latest_df = typed_df.orderBy(
        desc_nulls_last("timestamp"), "file_name", "line_no"
    ).limit(count)
    return latest_df.where(col("timestamp").isNotNull()).drop("file_name", "line_no")


def find_duplicates(landed: DataFrame) -> DataFrame:
    """Find duplicates by transaction ID and card ID, and flag those with conflicting values."""
    non_key_values = struct(
        "merchant_id", "amount", "currency", "approved", "type", "timestamp"
    )
    has_complete_key = col("transaction_id").isNotNull() & col("card_id").isNotNull()
    typed_df = typed_transactions(landed, "file_name")
    key_counts_df = typed_df.groupBy("transaction_id", "card_id").agg(
        count_if(has_complete_key).alias("copies"),
        count_distinct("file_name").alias("files"),
        (F.min(non_key_values) != F.max(non_key_values)).alias("conflicting"),
    )
    return key_counts_df.where(col("copies") > 1)


def amount_quantiles(transactions_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per currency and type using mergeable sketches."""
    quantiles = percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles_df = transactions_df.groupBy("currency", "type").agg(
        F.count("amount").alias("transactions"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )
    return quantiles_df.where(col("transactions") > 0)


def merchant_daily_totals(transactions_df: DataFrame) -> DataFrame:
    """Sum approved purchases and refunds, and count declines, per merchant, day and currency."""

    def sum_approved_amounts(transaction_type: str) -> Column:
        amount = when(
            col("approved") & (col("type") == transaction_type), col("amount")
        )
        return coalesce(F.sum(amount), lit(0.0))

    transaction_day = to_date("timestamp").alias("transaction_day")
    return transactions_df.groupBy("merchant_id", transaction_day, "currency").agg(
        F.count("*").alias("transactions"),
        count_if(~col("approved")).alias("declined"),
        sum_approved_amounts("PURCHASE").alias("purchase_amount"),
        sum_approved_amounts("REFUND").alias("refund_amount"),
    )
