"""Queries for the device-day panel, daily metric values and per-device aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armsize.operators.cohorts import attribute_cohort
from armsize.operators.daily_values import compute_metric_values
from armsize.operators.metrics import METRICS, Metrics, viewing_hours_metric
from armsize.operators.panel import (
    attach_revenue,
    build_cohort_panel,
    build_daily_panel,
)
from armsize.plans.experiment import compute_audience_units, build_metric_panel
from armsize.queries.defaults import UNCAPPED_TOTALS, WINDOW
from armsize.settings import Condition
from armsize.sources import Sources


def device_day_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return four weeks of daily measures for devices active in country XA."""
    sources = Sources.from_folder(spark, folder)
    hourly = sources.lookback("activity_hourly", WINDOW)
    cohort = attribute_cohort(hourly, WINDOW, Condition("country", "=", "XA"))
    return build_cohort_panel(sources.lookback("device_daily", WINDOW), WINDOW, cohort)


def panel_with_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return ad impressions and revenue for each device's active days."""
    sources = Sources.from_folder(spark, folder)
    panel = build_daily_panel(sources.lookback("device_daily", WINDOW), WINDOW)
    return attach_revenue(panel, sources.lookback("revenue_daily", WINDOW), WINDOW)


def daily_metric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily values of all built-in metrics in long format."""
    metrics = list(METRICS)
    return compute_metric_values(
        build_metric_panel(Sources.from_folder(spark, folder), metrics, WINDOW), metrics
    )


def unit_viewing_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's total viewing hours and visits, before and after exposure."""
    return _compute_units(spark, folder, [*UNCAPPED_TOTALS, "tvt-capped"])


def unit_conversion_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each device converted, signed up or registered, before and after exposure."""
    registration_metrics = ["registration-did_signup", "registration-did_activate"]
    return _compute_units(
        spark, folder, ["conversion", "conversion-5min", *registration_metrics]
    )


def unit_first_week_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for each device's first week as a new visitor or new viewer."""
    return _compute_units(
        spark, folder, [metric for metric in METRICS.values() if metric.first_week_of]
    )


def unit_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each viewing device watched on more than one day, before and after exposure."""
    return _compute_units(spark, folder, "retention").drop("metric_name")


def unit_mean_daily_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's mean viewing hours per active day, before and after exposure."""
    return _compute_units(
        spark, folder, viewing_hours_metric("daily_hours", collect="AVG")
    ).drop("metric_name")


def _compute_units(spark: SparkSession, folder: str, metrics: Metrics) -> DataFrame:
    units = compute_audience_units(Sources.from_folder(spark, folder), WINDOW, metrics)
    return units.drop("first_exposure_ds")
