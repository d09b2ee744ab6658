"""Column name normalization and missing value detection."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from quayside.frames import column


def lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.lower() for name in df.columns])


def any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, (column(name).isNull() for name in columns))


def any_token(columns: Iterable[str], tokens: Sequence[str]) -> Column:
    """Return whether any of ``columns`` exactly matches one of ``tokens``; never null."""
    has_token = reduce(
        or_, (column(name).cast("string").isin(*tokens) for name in columns)
    )
    return coalesce(has_token, lit(False))
