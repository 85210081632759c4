"""Sample size and power queries for alternative designs, test durations and metric caps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, sqrt

from armsize.functions.calendar import after_exposure
from armsize.functions.statistics import sample_variance
from armsize.operators.metrics import viewing_hours_metric
from armsize.operators.sampling import bootstrap_sample_sizes
from armsize.operators.sizing import (
    SIZE_COLUMNS,
    compute_required_sample,
    cross_join_designs,
)
from armsize.operators.viewing import estimate_daily_hours_quantiles
from armsize.plans.experiment import (
    compute_detectable_effect_curve,
    plan_experiment,
    compute_power_curve,
    compute_segment_statistics,
    size_design_grid,
)
from armsize.queries.defaults import WINDOW
from armsize.settings import Design
from armsize.sources import Sources

_log = logging.getLogger(__name__)


def plan_design_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Size a two-sided, equal-arm test of viewing hours for each saved design.

    Designs that violate a limit are excluded and logged as warnings.
    """
    sources = Sources.from_folder(spark, folder)
    designs = sources.designs.drop("ratio", "alternative")
    grid = size_design_grid(compute_segment_statistics(sources, WINDOW, "tvt"), designs)
    for design in grid.rejected.select("design_id", "problem").toLocalIterator():
        _log.warning("design %s is rejected: %s", design.design_id, design.problem)
    return grid.sizes.select(
        "design_id", "platform", "sample_required", "weeks_required"
    )


def required_sample_any_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact first-arm size of a visits test, including one-sided or unequal designs."""
    sources = Sources.from_folder(spark, folder)
    platform_stats = (
        sources.daily.where(after_exposure("ds", WINDOW))
        .groupBy("device_id", "platform")
        .agg(expr("sum(coalesce(visit_total_count, 0)) AS visits"))
        .groupBy("platform")
        .agg(
            avg("visits").alias("mean"),
            sqrt(sample_variance("visits")).alias("deviation"),
        )
    )
    sized = compute_required_sample(
        cross_join_designs(platform_stats, sources.designs), "mean", "deviation"
    )
    return sized.select("design_id", "platform", "effect_size", "first_arm")


def minimum_detectable_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum detectable effect on viewing hours for 1-, 2-, 4- and 8-week tests."""
    statistics = compute_segment_statistics(
        Sources.from_folder(spark, folder), WINDOW, "tvt"
    )
    return compute_detectable_effect_curve(statistics, [1, 2, 4, 8], Design()).drop(
        "metric_name"
    )


def power_by_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the power to detect a 5% change in viewing hours for tests of 1 to 12 weeks."""
    statistics = compute_segment_statistics(
        Sources.from_folder(spark, folder), WINDOW, "tvt"
    )
    return compute_power_curve(statistics, range(1, 13), Design(effect=0.05)).drop(
        "metric_name"
    )


def viewing_cap_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute required sample sizes with daily viewing capped at 1, 2, 4, 8 and 24 hours."""
    metrics = [
        viewing_hours_metric(str(cap), daily_cap=cap) for cap in (1, 2, 4, 8, 24)
    ]
    report = plan_experiment(Sources.from_folder(spark, folder), WINDOW, metrics)
    return report.selectExpr("int(metric_name) AS cap_hours", "platform", *SIZE_COLUMNS)


def approx_daily_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of daily viewing hours per platform to evaluate the four-hour cap."""
    return estimate_daily_hours_quantiles(
        Sources.from_folder(spark, folder).daily, WINDOW, [50, 90, 95, 99]
    )


def bootstrap_sample_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for required sample size from 500 device resamples."""
    return bootstrap_sample_sizes(Sources.from_folder(spark, folder).daily, WINDOW)
