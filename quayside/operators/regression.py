"""Ordinary least squares from a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, covar_pop, lit


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    slopes: dict[str, float]

    def estimate(self) -> Column:
        """Return an expression that predicts the target from the feature columns."""
        terms = (col(name) * slope for name, slope in self.slopes.items())
        return sum(terms, lit(self.intercept))


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearModel | None:
    """Fit a linear model with an intercept on the complete rows, or return None if there are none.

    Only the means and covariances are collected to the driver. If the solution isn't unique
    because features are constant or collinear, the minimum-norm solution is used.
    """
    columns = [*feature_cols, target_col]
    means, covariances = (
        df.dropna(subset=columns)
        .agg(
            array(*map(avg, columns)),
            array(*[array(*[covar_pop(x, y) for y in columns]) for x in feature_cols]),
        )
        .first()
    )
    if means[-1] is None:
        return None
    cov_matrix = np.array(covariances)
    if not np.isfinite(cov_matrix).all():
        raise ValueError(
            f"Cannot fit {target_col}: one of {columns} holds a number that isn't finite"
        )
    # Standardize the features so that one with a large scale doesn't dominate the others.
    stddev = np.sqrt(cov_matrix.diagonal())
    stddev = np.where(stddev > 0, stddev, 1.0)
    correlations = cov_matrix[:, :-1] / np.outer(stddev, stddev)
    slopes = (
        np.linalg.lstsq(correlations, cov_matrix[:, -1] / stddev, rcond=1e-12)[0]
        / stddev
    )
    intercept = means[-1] - slopes @ np.array(means[:-1])
    return LinearModel(float(intercept), dict(zip(feature_cols, slopes.tolist())))
