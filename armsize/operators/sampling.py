"""Deterministic device-level sampling and bootstrap resampling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, percentile

from armsize.functions.calendar import after_exposure, in_lookback
from armsize.functions.frames import exprs, explode_trials, explode_matching_labels
from armsize.functions.statistics import deterministic_uniform
from armsize.operators.cuped import compute_cuped_statistics, scale_observations
from armsize.operators.segments import explode_segments
from armsize.operators.sizing import compute_required_sample, with_design
from armsize.operators.viewing import device_days, compute_device_outcomes
from armsize.settings import AnalysisWindow, Design, InvalidSettings


def in_device_sample(one_in: int) -> Column:
    """Return a filter sampling 1 in ``one_in`` device IDs. Larger samples contain smaller ones."""
    if one_in < 1:
        raise InvalidSettings("a sample keeps one device in at least 1")
    return col("device_id").isNotNull() & (
        deterministic_uniform("sample", "device_id") < 1 / one_in
    )


def sample_devices(df: DataFrame, rates: Sequence[int]) -> DataFrame:
    """Return all rows of the sampled devices, once for each ``one_in`` rate that includes them."""
    return explode_matching_labels(
        df, "one_in", {one_in: in_device_sample(one_in) for one_in in rates}
    )


def compute_sampled_statistics(
    daily: DataFrame, window: AnalysisWindow, one_in: int
) -> DataFrame:
    """Compute CUPED statistics for capped viewing hours on a sample, scaling the count back up."""
    sampled = daily.where(in_lookback("ds", window) & in_device_sample(one_in))
    statistics = compute_cuped_statistics(
        compute_device_outcomes(device_days(sampled), window), by=[]
    )
    return scale_observations(statistics, one_in).select(
        "observations", "avg_cuped_result", "std_cuped_result"
    )


def bootstrap_sample_sizes(
    daily: DataFrame,
    window: AnalysisWindow,
    design: Design = Design(),
    resamples: int = 500,
    confidence: float = 0.95,
    min_devices: int = 30,
) -> DataFrame:
    """Estimate a confidence interval for the required arm size, overall and per platform type.

    Applies the Poisson bootstrap (Chamandy et al., "Estimating Uncertainty for Massive Data
    Streams", 2012) to capped viewing hours. Each device gets an independent weight per resample,
    so all resamples are aggregated in one pass and only their moments are shuffled.
    """
    exposed = daily.where(after_exposure("ds", window))
    segment_devices = (
        explode_segments(exposed, platforms=())
        .select("segment", "device_id")
        .distinct()
    )
    outcomes = segment_devices.join(
        compute_device_outcomes(device_days(exposed), window), "device_id"
    )
    moments = _compute_resample_moments(outcomes, resamples).where(
        col("devices") >= min_devices
    )
    # Sample size rises with the coefficient of variation (CV), so solve only at two CV percentiles.
    tail_prob = (1 - confidence) / 2
    cv = expr("nullif(try_divide(deviation, mean), 0)")
    cv_bounds = (
        moments.groupBy("segment", "devices")
        .agg(percentile(cv, [tail_prob, 1 - tail_prob]).alias("noise"))
        .selectExpr("segment AS platform", "devices", "explode_outer(noise) AS noise")
    )
    sample_sizes = compute_required_sample(
        with_design(cv_bounds, design), mean="1", deviation="noise"
    )
    return sample_sizes.groupBy("platform", "devices").agg(
        *exprs("min(first_arm) AS sample_low", "max(first_arm) AS sample_high")
    )


def _compute_resample_moments(outcomes: DataFrame, resamples: int) -> DataFrame:
    units = outcomes.selectExpr("segment", "device_id", "metric_result AS y")
    weighted_units = (
        explode_trials(units, "resample", resamples)
        .withColumn("draw", deterministic_uniform("bootstrap", "device_id", "resample"))
        .withColumn("times", _uniform_to_poisson("draw"))
    )
    weighted_sums = weighted_units.groupBy("segment", "resample").agg(
        *exprs(
            "count(*) AS devices",
            "sum(times) AS n",
            "sum(times * y) AS total",
            "sum(times * y * y) AS squares",
            "min(if(times > 0, y, NULL)) < max(if(times > 0, y, NULL)) AS varies",
        )
    )
    return weighted_sums.selectExpr(
        "segment",
        "devices",
        "try_divide(total, n) AS mean",
        "if(varies, sqrt(greatest(squares - total * mean, 0) / (n - 1)), 0) AS deviation",
    )


def _uniform_to_poisson(column: str) -> Column:
    """Convert a uniform draw to a Poisson(1) count using the inverse CDF."""
    cdf = list(accumulate(1 / (math.e * math.factorial(count)) for count in range(16)))
    cases = " ".join(
        f"WHEN {column} < {bound!r}D THEN {count}" for count, bound in enumerate(cdf)
    )
    return expr(f"CASE {cases} ELSE {len(cdf)} END")
