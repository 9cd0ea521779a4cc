"""Ordinary least squares regression using a single Spark aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model.

    Coefficients are zero for empty input. ``r_squared`` is None for empty input or a constant
    target.
    """

    intercept: float
    slopes: dict[str, float]
    examples: int
    r_squared: float | None


def fit_linear(
    examples: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearFit:
    """Regress ``target_col`` on ``feature_cols``, using only rows where all of them are finite.

    Spark computes the means and covariances, and only the normal equations are solved on the
    driver. Collinear features yield the minimum-norm solution.
    """
    columns = [*feature_cols, target_col]
    pairs = combinations_with_replacement(columns, 2)
    moments = (
        examples.filter(
            " AND ".join(f"abs({name}) < double('infinity')" for name in columns)
        )
        .selectExpr(
            "count(*) AS examples",
            f"array({', '.join(f'avg({name})' for name in columns)}) AS means",
            f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)}) AS covariances",
        )
        .first()
    )
    if not moments.examples:
        return LinearFit(0.0, dict.fromkeys(feature_cols, 0.0), 0, None)

    upper = np.triu_indices(len(columns))
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper] = covariance.T[upper] = moments.covariances
    target_cov = covariance[:-1, -1]
    target_var = covariance[-1, -1]
    slopes = np.linalg.lstsq(covariance[:-1, :-1], target_cov)[0]
    return LinearFit(
        intercept=float(moments.means[-1] - slopes @ moments.means[:-1]),
        slopes=dict(zip(feature_cols, slopes.tolist())),
        examples=moments.examples,
        r_squared=float(slopes @ target_cov / target_var) if target_var else None,
    )
