"""Ordinary least squares from a single Spark aggregation pass.

Spark reduces the rows to means and covariances, and only that small matrix is solved on the driver.
Unlike an iterative fit, this is exact with constant or collinear features, and one pass covers all
cross-fitting folds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from armsize.functions.frames import exprs

# Combinations of features with less than this fraction of the variance are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-11
# Fitted parameters are rounded to this many decimals so they don't depend on task completion order.
_DECIMALS = 9


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model that predicts ``mean + sum(slope * (feature - centre))``."""

    mean: float
    centres: dict[str, float]
    slopes: dict[str, float]

    def deviation(self) -> Column:
        """Return the prediction minus the mean."""
        terms = [
            f"{s!r}D * ({name} - {self.centres[name]!r}D)"
            for name, s in self.slopes.items()
        ]
        return expr(" + ".join(["0D", *terms]))

    def steadied(self) -> LinearFit:
        def round_values(values: dict[str, float]) -> dict[str, float]:
            return {name: round(value, _DECIMALS) for name, value in values.items()}

        return LinearFit(
            round(self.mean, _DECIMALS),
            round_values(self.centres),
            round_values(self.slopes),
        )


class _Moments(NamedTuple):
    rows: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Regress ``target`` on non-null ``features``, with an intercept and no regularization."""
    return _solve_normal_equations(
        list(_compute_fold_moments(df, [*features, target], lit(0)).values()), features
    )


def predict_out_of_fold(
    df: DataFrame, features: Sequence[str], target: str, fold: str
) -> Column:
    """Predict each row from a model fitted on all other folds. The fold count must be small."""
    moments = _compute_fold_moments(df, [*features, target], col(fold))
    predictions = []
    for held_out in moments:
        training_moments = [
            m for fold_id, m in sorted(moments.items()) if fold_id != held_out
        ]
        fit = _solve_normal_equations(training_moments, features).steadied()
        predictions.append(when(col(fold) == held_out, fit.deviation() + fit.mean))
    return coalesce(*predictions, lit(0.0))


def _compute_fold_moments(
    df: DataFrame, columns: Sequence[str], fold: Column
) -> dict[int, _Moments]:
    upper_indices = np.triu_indices(len(columns))
    aggregates = [
        [f"double({f}({name}))" for name in columns] for f in ("min", "max", "avg")
    ]
    aggregates.append(
        [f"covar_pop({columns[i]}, {columns[j]})" for i, j in zip(*upper_indices)]
    )
    array_exprs = [f"array({', '.join(items)})" for items in aggregates]
    fold_rows = (
        df.groupBy(fold.alias("fold")).agg(*exprs("count(*)", *array_exprs)).collect()
    )
    moments = {}
    for fold_id, count, minimum, maximum, mean, upper_values in fold_rows:
        covariance = np.zeros((len(columns), len(columns)))
        covariance[upper_indices] = covariance.T[upper_indices] = upper_values
        moments[fold_id] = _Moments(
            count, *map(np.array, (minimum, maximum, mean)), covariance
        )
    return moments


def _solve_normal_equations(
    moments: Sequence[_Moments], features: Sequence[str]
) -> LinearFit:
    if not moments:
        return LinearFit(0.0, {}, {})
    weights = [m.rows for m in moments]
    mean = np.average([m.mean for m in moments], axis=0, weights=weights)
    recentered_covariances = [
        m.covariance + np.outer(m.mean - mean, m.mean - mean) for m in moments
    ]
    covariance = np.average(recentered_covariances, axis=0, weights=weights)
    has_variance = np.min([m.low for m in moments], axis=0) < np.max(
        [m.high for m in moments], axis=0
    )
    feature_idx = np.flatnonzero(has_variance[:-1])
    scale = np.sqrt(covariance[feature_idx, feature_idx])
    correlation = covariance[np.ix_(feature_idx, feature_idx)] / np.outer(scale, scale)
    slopes = (
        np.linalg.pinv(correlation, _COLLINEARITY_TOLERANCE)
        @ (covariance[feature_idx, -1] / scale)
        / scale
    )
    names = [features[i] for i in feature_idx]
    return LinearFit(
        float(mean[-1]),
        dict(zip(names, mean[feature_idx].tolist())),
        dict(zip(names, slopes.tolist())),
    )
