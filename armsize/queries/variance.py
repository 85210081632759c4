"""Variance reduction queries: CUPED, covariate selection, stratification and linked devices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from armsize.functions.calendar import in_lookback
from armsize.operators import covariates, cuped
from armsize.operators.calibration import estimate_false_positive_rates
from armsize.operators.forecast import forecast_returns
from armsize.operators.linkage import compute_design_effects, linked_groups
from armsize.operators.panel import build_daily_panel
from armsize.operators.readout import analyze_experiment, simulate_assignments
from armsize.operators.sampling import compute_sampled_statistics
from armsize.operators.sizing import size_experiments, with_design
from armsize.operators.strata import (
    assign_behaviour_strata,
    compute_stratified_statistics,
)
from armsize.operators.viewing import device_days, compute_device_outcomes
from armsize.plans.experiment import compute_audience_units
from armsize.queries.defaults import UNCAPPED_TOTALS, WINDOW
from armsize.settings import Design
from armsize.sources import Sources


def cuped_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the CUPED coefficient for viewing hours in each segment."""
    units = compute_audience_units(Sources.from_folder(spark, folder), WINDOW, "tvt")
    return cuped.fit_cuped(units).drop("metric_name")


def cuped_adjusted_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return CUPED-adjusted viewing hours per device at each segment level."""
    units = compute_audience_units(Sources.from_folder(spark, folder), WINDOW, "tvt")
    return cuped.apply_cuped(units).drop("segment", "metric_name", "first_exposure_ds")


def cuped_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the raw and CUPED-adjusted mean and standard deviation of four metrics."""
    units = compute_audience_units(
        Sources.from_folder(spark, folder), WINDOW, UNCAPPED_TOTALS
    )
    return cuped.summarize_cuped(units)


def cuped_covariate_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare variance reduction across all metric-covariate pairs of four metrics."""
    panel = build_daily_panel(_load_daily(spark, folder), WINDOW)
    return covariates.compare_covariates(panel, UNCAPPED_TOTALS)


def cuped_history_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the residual variance of visits after CUPED with one to eight weeks of history."""
    daily = _load_daily(spark, folder)
    return covariates.compare_history_lengths(
        daily, WINDOW, "visit_total_count", [7, 14, 28, 56]
    )


def cuped_from_device_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the sizing statistics from a 10% device sample."""
    return compute_sampled_statistics(_load_daily(spark, folder), WINDOW, one_in=10)


def cuped_multi_covariate(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust capped viewing hours by linear regression on four pre-exposure covariates."""
    return covariates.adjust_by_several_covariates(_load_daily(spark, folder), WINDOW)


def cuped_predicted_covariate(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each device's viewing with cross-fitting, for use as a stronger covariate."""
    return covariates.predict_viewing(_load_daily(spark, folder), WINDOW)


def device_return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the probability that each known device is active during a two-week test."""
    return forecast_returns(_load_daily(spark, folder), cutoff=WINDOW.exposure)


def viewing_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Assign devices to six strata by pre-exposure viewing and visits."""
    return assign_behaviour_strata(_load_daily(spark, folder), WINDOW, strata=6)


def stratified_sample_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare required sample sizes for capped viewing hours with and without stratification."""
    daily = _load_daily(spark, folder).where(in_lookback("ds", WINDOW))
    outcomes = compute_device_outcomes(device_days(daily), WINDOW)
    stats = compute_stratified_statistics(
        outcomes, assign_behaviour_strata(daily, WINDOW, strata=6)
    )
    return size_experiments(with_design(stats, Design()), "mean", "deviation").select(
        "method",
        "observations",
        "mean",
        "deviation",
        "sample_required",
        "weeks_required",
    )


def aa_test_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the false positive rate for adjusted viewing hours from 200 A/A splits."""
    units = compute_audience_units(Sources.from_folder(spark, folder), WINDOW, "tvt")
    return estimate_false_positive_rates(cuped.apply_cuped(units), splits=200)


def linked_device_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of devices linked by shared accounts."""
    return linked_groups(Sources.from_folder(spark, folder).hourly)


def linked_group_design_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the design effect of assigning devices that share accounts to the same arm."""
    sources = Sources.from_folder(spark, folder)
    measures = ["tvt_sec", "linear_tvt_sec", "visit_total_count"]
    return compute_design_effects(sources.daily, sources.hourly, WINDOW, measures)


def _load_daily(spark: SparkSession, folder: str) -> DataFrame:
    return Sources.from_folder(spark, folder).daily


def experiment_readout(spark: SparkSession, folder: str) -> DataFrame:
    """Compare two simulated treatments with control on viewing hours over the last two weeks."""
    daily = Sources.from_folder(spark, folder).lookback("device_daily", WINDOW)
    date_range = (WINDOW.exposure, WINDOW.end - timedelta(days=1))
    return analyze_experiment(
        daily,
        simulate_assignments(daily, *date_range, treatments=2),
        *date_range,
        treatments=2,
    )
