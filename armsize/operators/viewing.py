"""Viewing time per device across all platforms, and the distribution of daily viewing time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
)

from armsize.functions.calendar import in_lookback
from armsize.functions.frames import exprs
from armsize.operators.metrics import DAILY_CAP_HOURS, SECONDS_PER_HOUR
from armsize.settings import AnalysisWindow

# The rank error of an approximate quantile is at most the number of values divided by this.
QUANTILE_ACCURACY = 5000

_TOTAL_SECONDS_SQL = "sum(coalesce(tvt_sec, 0) + coalesce(linear_tvt_sec, 0))"


def device_days(daily: DataFrame, cap_hours: int = DAILY_CAP_HOURS) -> DataFrame:
    """Aggregate by device and day, treating nulls as 0 and clamping ``viewed_sec`` to [0, cap]."""
    return daily.groupBy("device_id", "ds").agg(
        *exprs(
            f"least(greatest({_TOTAL_SECONDS_SQL}, 0), {cap_hours * SECONDS_PER_HOUR}) AS viewed_sec",
            "sum(coalesce(linear_tvt_sec, 0)) AS linear_sec",
            "sum(coalesce(visit_total_count, 0)) AS visits",
            "min(device_first_seen_ts) AS device_first_seen_ts",
        )
    )


def sum_hours_where(condition: str, seconds_col: str = "viewed_sec") -> str:
    """Return SQL for the total hours of device-days matching ``condition``, or 0 if none match."""
    return f"sum(if({condition}, {seconds_col}, 0)) / {SECONDS_PER_HOUR}"


def compute_device_outcomes(
    daily_viewing: DataFrame, window: AnalysisWindow, *feature_exprs: str
) -> DataFrame:
    """Compute each device's capped hours post-exposure (result) and pre-exposure (covariate).

    ``feature_exprs`` are additional SQL aggregates. They can reference ``days_ago``, which is 1 on
    the day before exposure and zero or negative from exposure onward.
    """
    with_days_ago = daily_viewing.where(col("ds") < window.end).withColumn(
        "days_ago", datediff(lit(window.exposure), "ds")
    )
    return with_days_ago.groupBy("device_id").agg(
        *exprs(
            f"{sum_hours_where('days_ago < 1')} AS metric_result",
            f"{sum_hours_where(f'days_ago BETWEEN 1 AND {window.before_days}')} AS metric_covariate",
            *feature_exprs,
        )
    )


def estimate_daily_hours_quantiles(
    daily: DataFrame,
    window: AnalysisWindow,
    percentiles: Sequence[int],
    cap_hours: float = DAILY_CAP_HOURS,
) -> DataFrame:
    """Estimate quantiles of hours on viewing days and count the days over the cap, per platform."""
    viewing_days = (
        daily.where(in_lookback("ds", window))
        .groupBy("device_id", "ds", "platform")
        .agg(expr(f"{_TOTAL_SECONDS_SQL} / {SECONDS_PER_HOUR} AS hours"))
        .where("hours > 0")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    platform_stats = viewing_days.groupBy("platform").agg(
        count("*").alias("device_days"),
        count_if(col("hours") > cap_hours).alias("over_cap"),
        percentile_approx("hours", probabilities, QUANTILE_ACCURACY).alias("quantiles"),
    )
    hours_by_percentile = map_from_arrays(lit(list(percentiles)), "quantiles")
    return platform_stats.select(
        "*", explode(hours_by_percentile).alias("percent", "hours")
    ).select("platform", "percent", "device_days", "over_cap", "hours")
