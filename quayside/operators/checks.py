"""Data quality checks that report their results instead of failing the job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from quayside.frames import union_all


@dataclass(frozen=True)
class Expectation:
    """An equality check between two integers, each an aggregate over a table or a literal."""

    step: str
    actual: Column
    expected: Column
    description: str


def check(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Evaluate all expectations in one pass: ``step, passed, actual, expected, description``."""
    outcomes = [
        struct(
            lit(expectation.step).alias("step"),
            expectation.actual.eqNullSafe(expectation.expected).alias("passed"),
            expectation.actual.cast("bigint").alias("actual"),
            expectation.expected.cast("bigint").alias("expected"),
            lit(expectation.description).alias("description"),
        )
        for expectation in expectations
    ]
    return (
        df.groupBy().agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))
    )


def any_row(condition: Column) -> Column:
    """Return an aggregate that is 1 if any row satisfies ``condition`` and 0 otherwise."""
    return (count_if(condition) > 0).cast("int")


def count_rows_by_layer(
    layers: Mapping[str, DataFrame], group_column: str
) -> DataFrame:
    """Count each layer's rows by ``group_column`` in a single shuffle, one column per layer."""
    tagged = union_all(
        layer.select(group_column, lit(i).alias("_layer"))
        for i, layer in enumerate(layers.values())
    )
    counts = [count_if(col("_layer") == i).alias(name) for i, name in enumerate(layers)]
    return tagged.groupBy(group_column).agg(*counts)
