"""Power analysis for the pooled two-sample t-test, implemented as pandas UDFs.

Spark has no noncentral t distribution. These functions run on data already aggregated to one row
per segment and design, and return null if any input is null.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, struct

# Pickle this module by value so that executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_ARM_SIZE = 2

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(48)
_NORMAL_TAIL_CUTOFF = 8.5
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 200


def first_arm_size(
    effect_size: Column, alpha: Column, power: Column, ratio: Column, sides: Column
) -> Column:
    """Return the minimum unrounded first-arm size to reach ``power``, with both arms at least 2."""
    return _apply_solver_udf(
        _solve_first_arm_size, effect_size, alpha, power, ratio, sides
    )


def achieved_power(
    effect_size: Column, first_arm: Column, alpha: Column, ratio: Column, sides: Column
) -> Column:
    """Return the statistical power for the standardized ``effect_size``."""
    return _apply_solver_udf(
        _compute_power, effect_size, first_arm, alpha, ratio, sides
    )


def detectable_effect_size(
    first_arm: Column, alpha: Column, power: Column, ratio: Column, sides: Column
) -> Column:
    """Return the minimum detectable standardized effect for the given arm sizes and ``power``."""
    return _apply_solver_udf(_solve_effect_size, first_arm, alpha, power, ratio, sides)


def two_sided_p_value(t: Column, freedom: Column) -> Column:
    """Return the two-sided p-value of a t-statistic with ``freedom`` degrees of freedom."""
    return _apply_solver_udf(
        lambda t, freedom: 2 * _noncentral_t_sf(np.abs(t), freedom, np.zeros_like(t)),
        t,
        freedom,
    )


def critical_value(level: Column, freedom: Column) -> Column:
    """Return the critical t-value with upper-tail probability ``level`` under the null."""
    return _apply_solver_udf(_solve_critical_value, level, freedom)


def chi_square_p_value(statistic: Column, freedom: int) -> Column:
    """Return the chi-square upper-tail probability, a finite sum for integer degrees of freedom."""

    def chi_square_sf(statistic: np.ndarray) -> np.ndarray:
        half_stat = np.maximum(statistic / 2, sys.float_info.min)
        exponents = np.arange(freedom / 2 - 1, -0.25, -1)
        series_sum = sum(
            np.exp(k * np.log(half_stat) - half_stat - math.lgamma(k + 1))
            for k in exponents
        )
        return np.minimum(
            series_sum + freedom % 2 * np.vectorize(math.erfc)(np.sqrt(half_stat)), 1
        )

    return _apply_solver_udf(chi_square_sf, statistic)


def _apply_solver_udf(solver: Callable[..., np.ndarray], *columns: Column) -> Column:
    def solve_batch(inputs: pd.DataFrame) -> pd.Series:
        values = inputs.to_numpy(dtype=float)
        is_finite = np.isfinite(values).all(axis=1)
        results = np.full(len(values), np.nan)
        if is_finite.any():
            with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
                results[is_finite] = solver(*values[is_finite].T)
        return pd.Series(results)

    inputs = [
        column.cast("double").alias(f"input_{i}") for i, column in enumerate(columns)
    ]
    return pandas_udf(solve_batch, "double")(struct(*inputs))


def _solve_first_arm_size(effect_size, alpha, power, ratio, sides):
    def residual(size, effect_size, alpha, power, ratio, sides):
        return _compute_power(effect_size, size, alpha, ratio, sides) - power

    z = -_normal_quantile(alpha / sides)
    normal_approx_size = (1 + 1 / ratio) * (
        (z + _normal_quantile(power)) / effect_size
    ) ** 2
    min_size = MIN_ARM_SIZE / np.minimum(ratio, 1)
    guess = normal_approx_size + z**2 / (2 + 2 * ratio)
    return _find_root(
        residual, guess, min_size, effect_size, alpha, power, ratio, sides
    )


def _solve_effect_size(first_arm, alpha, power, ratio, sides):
    def residual(effect_size, first_arm, alpha, power, ratio, sides):
        return _compute_power(effect_size, first_arm, alpha, ratio, sides) - power

    noncentrality = _normal_quantile(power) - _normal_quantile(alpha / sides)
    guess = noncentrality * np.sqrt((1 + 1 / ratio) / first_arm)
    return _find_root(
        residual, guess, np.zeros_like(guess), first_arm, alpha, power, ratio, sides
    )


def _compute_power(effect_size, first_arm, alpha, ratio, sides):
    dof = first_arm * (1 + ratio) - 2
    noncentrality = effect_size * np.sqrt(first_arm * ratio / (1 + ratio))
    t_crit = _solve_critical_value(alpha / sides, dof)
    return _noncentral_t_sf(t_crit, dof, noncentrality) + (
        sides - 1
    ) * _noncentral_t_sf(t_crit, dof, -noncentrality)


def _solve_critical_value(level, freedom):
    def residual(t, level, freedom):
        return np.log(level / _noncentral_t_sf(t, freedom, np.zeros_like(t)))

    tail_prob = np.minimum(level, 1 - level)
    z = np.abs(_normal_quantile(tail_prob))
    guess = z + (z**3 + z) / (4 * freedom)
    return np.sign(0.5 - level) * _find_root(residual, guess, z, tail_prob, freedom)


def _noncentral_t_sf(t, freedom, noncentrality):
    """Compute the noncentral t survival function, P(T > t) = E[Phi(noncentrality - t * S)].

    S is the ratio of the estimated to the true standard deviation. Gauss-Legendre quadrature
    integrates over sqrt(S) in three intervals. Phi varies only in the middle interval, which keeps
    the sum accurate even when a very small sample makes the transition steep.
    """
    t = t[:, None]
    freedom = np.minimum(freedom, 1e13)[:, None]
    noncentrality = noncentrality[:, None]
    half_width = _NORMAL_TAIL_CUTOFF / np.sqrt(2 * freedom)
    low = np.maximum(1 - half_width, 1e-12)
    high = 1 + half_width
    transition_bounds = np.sort(
        (noncentrality + [-_NORMAL_TAIL_CUTOFF, _NORMAL_TAIL_CUTOFF]) / t
    ).clip(low, high)
    edges = np.sqrt(np.hstack([low, transition_bounds, high]))
    width = np.diff(edges)[:, :, None]
    sqrt_s = edges[:, :3, None] + width * (_NODES + 1) / 2
    s = sqrt_s**2
    density = np.exp(freedom[:, :, None] * (np.log(s) - (s - 1) * (s + 1) / 2)) / sqrt_s
    mass = width * _WEIGHTS * density
    z_score = noncentrality[:, :, None] - t[:, :, None] * s
    phi = (z_score > 0).astype(float)
    phi[:, 1] = np.vectorize(math.erfc)(-z_score[:, 1] / math.sqrt(2)) / 2
    return (mass * phi).sum(axis=(1, 2)) / mass.sum(axis=(1, 2))


def _find_root(residual, guess, min_x, *args):
    """Find the smallest x >= ``min_x`` per row where the increasing ``residual`` is non-negative.

    Uses the secant method from a close initial guess, falling back to bisection when a step leaves
    the bracket.
    """
    roots = np.maximum(guess, min_x)
    active_rows = np.arange(len(roots))
    x = roots.copy()
    low, high, prev_x, prev_f = (
        np.full_like(x, v) for v in (-np.inf, np.inf, np.nan, np.nan)
    )
    for iteration in range(_MAX_ITERATIONS):
        f = residual(x, *(arg[active_rows] for arg in args))
        roots[active_rows] = x
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        lower_bound = np.maximum(low, min_x[active_rows])
        unconverged = (np.abs(f) > _TOLERANCE) & (high - lower_bound > _TOLERANCE * x)
        if not unconverged.any():
            return roots
        next_x = (
            x - f * (x - prev_x) / (f - prev_f)
            if iteration
            else x * (1 - 1e-5 * np.sign(f))
        )
        next_x = np.clip(next_x, min_x[active_rows], 8 * x)
        use_secant = (low < next_x) & (next_x < high) & (iteration % 8 != 7)
        next_x = np.where(
            use_secant, next_x, np.minimum((lower_bound + high) / 2, 8 * x)
        )
        active_rows, x, low, high, prev_x, prev_f = (
            v[unconverged] for v in (active_rows, next_x, low, high, x, f)
        )
    raise ArithmeticError("the power equation did not converge")


def _normal_quantile(p):
    return np.vectorize(NormalDist().inv_cdf)(p)
