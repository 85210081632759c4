"""Analyze a completed experiment: each treatment's CUPED-adjusted effect on viewing hours."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    date_sub,
    expr,
    greatest,
    lit,
    pmod,
    try_divide,
)

from armsize.functions.calendar import in_date_range
from armsize.functions.frames import exprs, explode_values
from armsize.functions.statistics import sample_variance
from armsize.functions.ttest import (
    chi_square_p_value,
    critical_value,
    two_sided_p_value,
)
from armsize.operators.joins import MaterializedLookup, adaptive_skew_join
from armsize.operators.segments import explode_segments
from armsize.settings import PERIOD_DAYS, InvalidSettings
from armsize.storage import snapshot


def analyze_experiment(
    daily: DataFrame,
    assignments: DataFrame,
    first_day: date,
    last_day: date,
    treatments: int = 1,
    alpha: float = 0.05,
    pre_period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Compute each treatment arm's ``difference`` from control (arm 0) per segment (``platform``).

    ``assignments`` has ``device_id``, ``arm`` and ``exposure_ds``. A device is included from its
    first exposure, in the segments where it has been active since. Devices with no valid arm or
    with multiple arms are excluded. The covariate is the device's viewing in the same segment
    during the ``pre_period_days`` before exposure.

    ``p_value`` comes from a pooled two-sided t-test. The confidence interval and ``significant``
    use the Bonferroni-corrected level ``alpha / treatments``. All are null unless both arms have at
    least two devices and the pooled variance is positive. A small ``split_p_value`` indicates a
    sample ratio mismatch (SRM), so the results may be unreliable.
    """
    if treatments < 1 or not 0 < alpha < 1 or last_day < first_day:
        raise InvalidSettings(
            "a test needs a treatment, a day, and an alpha between 0 and 1"
        )
    units = _build_units(
        daily, assignments, first_day, last_day, treatments, pre_period_days
    )
    arm_stats = (
        _add_cuped_outcome(snapshot(units, "test-units"))
        .groupBy("segment", "arm")
        .agg(
            *exprs("count(*) AS n", "avg(z) AS mean"),
            sample_variance("z").alias("variance"),
        )
    )
    expected_arm_size = f"sum(n) / {treatments + 1}"
    segment_stats = arm_stats.groupBy("segment").agg(
        expr(
            "map_from_entries(collect_list(struct(arm, struct(n, mean, variance)))) AS arms"
        ),
        expr(f"sum(double(n) * n) / ({expected_arm_size}) - sum(n) AS unevenness"),
    )
    srm_p_value = chi_square_p_value(col("unevenness"), treatments)
    comparisons = explode_values(
        segment_stats.withColumn("split_p_value", srm_p_value),
        "arm",
        range(1, treatments + 1),
    )
    arm_exprs = (
        "try_element_at(arms, 0) AS control",
        "try_element_at(arms, arm) AS treated",
    )
    return _run_t_tests(comparisons.selectExpr("*", *arm_exprs), alpha / treatments)


def simulate_assignments(
    daily: DataFrame, first_day: date, last_day: date, treatments: int
) -> DataFrame:
    """Simulate assignments by device ID modulo arm count, with exposure on the first active day."""
    active_devices = daily.where(
        in_date_range("ds", first_day, last_day + timedelta(1))
    ).groupBy("device_id")
    arm = pmod("device_id", lit(treatments + 1)).cast("int")
    return active_devices.agg(F.min("ds").alias("exposure_ds")).withColumn("arm", arm)


def _build_units(
    daily: DataFrame,
    assignments: DataFrame,
    first_day: date,
    last_day: date,
    treatments: int,
    pre_period_days: int,
) -> DataFrame:
    """Return ``arm`` and pre- (``x``) and post-exposure (``y``) hours per segment and device."""
    exposure = greatest(F.min("exposure_ds"), lit(first_day)).alias("exposure_ds")
    enrolled = (
        assignments.groupBy("device_id")
        .agg(expr("if(min(arm) = max(arm), int(min(arm)), NULL) AS arm"), exposure)
        .where(col("arm").between(0, treatments))
    )
    daily_viewing = (
        daily.where(
            in_date_range(
                "ds", first_day - timedelta(pre_period_days), last_day + timedelta(1)
            )
        )
        .groupBy("device_id", "ds", "platform", "platform_type")
        .agg(expr("sum(coalesce(tvt_sec, 0) + coalesce(linear_tvt_sec, 0)) AS seconds"))
    )
    enrolled_viewing = adaptive_skew_join(daily_viewing, enrolled, ["device_id"]).where(
        col("ds") >= date_sub("exposure_ds", pre_period_days)
    )
    hour_totals = exprs(
        "sum(if(ds >= exposure_ds, seconds, NULL)) / 3600 AS y",
        "sum(if(ds < exposure_ds, seconds, 0)) / 3600 AS x",
    )
    units = (
        explode_segments(enrolled_viewing)
        .groupBy("segment", "device_id", "arm")
        .agg(*hour_totals)
    )
    return units.where("y IS NOT NULL")


def _add_cuped_outcome(units: DataFrame) -> DataFrame:
    """Add the CUPED-adjusted outcome ``z``, pooling theta over a segment's arms as in planning."""
    theta = coalesce(try_divide(covar_pop("x", "y"), sample_variance("x")), lit(0.0))
    cuped_params = units.groupBy("segment").agg(
        theta.alias("theta"), avg("x").alias("usual_x")
    )
    joined = MaterializedLookup.of(cuped_params, "test-fits").join_to(
        units, ["segment"], spread_by=["device_id"]
    )
    return joined.withColumn("z", expr("y - theta * (x - usual_x)"))


def _run_t_tests(comparisons: DataFrame, alpha: float) -> DataFrame:
    sum_of_squares = (
        "(control.n - 1) * control.variance + (treated.n - 1) * treated.variance"
    )
    test_stats = comparisons.selectExpr(
        "*",
        f"if({sum_of_squares} > 0, control.n + treated.n - 2, NULL) AS freedom",
        f"sqrt(({sum_of_squares}) / freedom * (1 / control.n + 1 / treated.n)) AS error",
        "if(freedom IS NULL, NULL, treated.mean - control.mean) AS difference",
    )
    difference = col("difference")
    std_error = col("error")
    dof = col("freedom")
    result_columns = {
        "p_value": two_sided_p_value(difference / std_error, dof),
        "margin": critical_value(lit(alpha / 2), dof) * std_error,
    }
    return test_stats.withColumns(result_columns).selectExpr(
        "segment AS platform",
        "arm",
        "coalesce(control.n, 0) AS control_devices",
        "coalesce(treated.n, 0) AS arm_devices",
        "difference",
        "p_value",
        "difference - margin AS difference_low",
        "difference + margin AS difference_high",
        f"p_value < {alpha!r}D AS significant",
        "split_p_value",
    )
