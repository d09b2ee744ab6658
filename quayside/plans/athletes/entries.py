"""Clean athlete entries, whose age, height and weight are stored as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exists,
    get,
    isnull,
    lit,
    when,
)

from quayside.frames import with_column_evaluated_once
from quayside.functions.numbers import parse_decimal
from quayside.operators.cleaning import any_null, any_token, lowercase_column_names
from quayside.operators.inference import MISSING_TOKENS
from quayside.operators.regression import fit_linear

MEASURES = ("age", "height", "weight")


def clean(entries_df: DataFrame) -> DataFrame:
    """Parse the measures as numbers and drop rows with any null column or unparseable measure."""
    return _with_numeric_measures(entries_df).dropna()


def compute_means(cleaned_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the mean of each measure, overall or per group."""
    return cleaned_df.groupBy(*group_cols).agg(
        *[avg(name).alias(f"avg_{name}") for name in MEASURES]
    )


def summarize_dropped_entries(entries_df: DataFrame) -> DataFrame:
    """Count the entries :func:`clean` keeps and drops per year, by first matching drop reason."""
    entries_df = lowercase_column_names(entries_df)
    has_parse_error = exists(_parsed_measures(), isnull)
    status = (
        when(any_null(entries_df.columns), "null")
        .when(any_token(MEASURES, MISSING_TOKENS), "sentinel")
        .when(has_parse_error, "unreadable")
        .otherwise("kept")
    )
    counts = [
        count_if(col("fate") == name).alias(f"{name}_rows")
        for name in ("null", "sentinel", "unreadable", "kept")
    ]
    status_df = entries_df.select("year", status.alias("fate"))
    return status_df.groupBy("year").agg(count("*").alias("total_rows"), *counts)


def estimate_weights(entries_df: DataFrame) -> DataFrame:
    """Predict missing weights using a linear regression on height, age and sex."""
    feature_cols = ["height", "age", "is_male"]
    is_male = when(col("sex") == "M", 1.0).when(col("sex") == "F", 0.0)
    features_df = (
        _with_numeric_measures(entries_df)
        .withColumn("is_male", is_male)
        .dropna(subset=feature_cols)
    )
    model = fit_linear(features_df, feature_cols, "weight")
    estimate = model.estimate() if model else lit(None).cast("double")
    return features_df.where(col("weight").isNull()).select(
        "athlete_id",
        "year",
        "event",
        "sex",
        "age",
        "height",
        estimate.alias("estimated_weight"),
    )


def _parsed_measures() -> Column:
    return array(*[parse_decimal(col(name)) for name in MEASURES])


def _with_numeric_measures(entries_df: DataFrame) -> DataFrame:
    parsed_df = with_column_evaluated_once(
        lowercase_column_names(entries_df), "_measures", _parsed_measures()
    )
    numeric_cols = {
        name: get("_measures", index) for index, name in enumerate(MEASURES)
    }
    return parsed_df.withColumns(numeric_cols).drop("_measures")
