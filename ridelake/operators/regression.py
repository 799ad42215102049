"""Least-squares linear regression computed from a single aggregation."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

# Singular value cutoff for the correlation matrix, below which features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-11


class LinearFit(NamedTuple):
    """A least-squares solution. If it is not ``unique``, it is the minimum-norm solution."""

    intercept: float
    slopes: dict[str, float]
    observations: int
    unique: bool


def fit_least_squares(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    weight: str = "1",
    ridge: float = 0,
) -> LinearFit:
    """Regress ``label_col`` on the non-null ``features`` and an intercept.

    Rows are weighted by the SQL expression ``weight``. The objective is the weighted mean squared
    error plus an L2 penalty of ``ridge`` times the sum of the squared slopes.

    Means and covariances are aggregated on the cluster; only the solve runs on the driver.
    """
    columns = [*features, label_col]
    column_pairs = list(combinations_with_replacement(columns, 2))
    first_row = df.selectExpr(*(f"double({name})" for name in columns)).first()
    if first_row is None:
        return LinearFit(0.0, dict.fromkeys(features, 0.0), 0, unique=False)
    # Shift by the first row so large values keep their precision and constant columns become zero.
    shifted_exprs = {
        name: f"({name} - double('{value!r}'))"
        for name, value in zip(columns, first_row)
    }

    def weighted_means_sql(terms: Iterable[str]) -> str:
        return f"array({', '.join(f'sum(({weight}) * {t}) / sum({weight})' for t in terms)})"

    observations, shifted_means, product_means = df.selectExpr(
        "count(*)",
        weighted_means_sql(shifted_exprs.values()),
        weighted_means_sql(
            f"{shifted_exprs[a]} * {shifted_exprs[b]}" for a, b in column_pairs
        ),
    ).first()
    means = np.add(first_row, shifted_means)
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = product_means
    covariance = (
        upper
        + np.triu(upper, 1).T
        - np.outer(shifted_means, shifted_means)
        + ridge * np.eye(len(columns))
    )
    stddev = np.sqrt(covariance.diagonal()[:-1])
    scale = np.where(stddev > 0, stddev, 1.0)
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    scaled_slopes, _, rank, _ = np.linalg.lstsq(
        correlation, covariance[:-1, -1] / scale, _COLLINEARITY_TOLERANCE
    )
    slopes = scaled_slopes / scale
    intercept = float(means[-1] - slopes @ means[:-1])
    is_unique = bool(rank == len(features))
    return LinearFit(
        intercept, dict(zip(features, slopes.tolist())), observations, is_unique
    )
