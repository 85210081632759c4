"""End-to-end experiment sizing, from audience selection to the sample size and duration report."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from armsize.functions.frames import explode_values
from armsize.operators.cuped import (
    compute_cuped_statistics,
    summarize_cuped,
    scale_observations,
)
from armsize.operators.membership import build_cohort_filter
from armsize.operators.metrics import Metric, Metrics, needs_revenue, resolve_metrics
from armsize.operators.panel import build_daily_panel, allocate_revenue, with_revenue
from armsize.operators.ratios import compute_ratio_statistics
from armsize.operators.reach import unpivot_attributes
from armsize.operators.sizing import (
    SIZE_COLUMNS,
    validate_designs,
    compute_detectable_effect,
    compute_power,
    size_experiments,
    with_design,
    cross_join_designs,
)
from armsize.operators.units import compute_unit_metrics
from armsize.plans.audiences import eligible_devices
from armsize.settings import AnalysisWindow, Audience, Design
from armsize.sources import Sources

REPORT_COLUMNS = ("metric_name", "platform", *SIZE_COLUMNS)


class DesignGrid(NamedTuple):
    """Sample sizes for the valid designs, and the rejected designs with their ``problem``."""

    sizes: DataFrame
    rejected: DataFrame


def plan_experiment(
    sources: Sources,
    window: AnalysisWindow,
    metrics: Metrics,
    audience: Audience = Audience(),
    design: Design = Design(),
) -> DataFrame:
    """Compute devices per arm and weeks for each metric: overall, by platform type and by platform.

    A filtered audience is selected and counted eagerly because its size determines the join
    strategy. Everything else is evaluated lazily.
    """
    return build_size_report(
        compute_segment_statistics(sources, window, metrics, audience), design
    )


def build_metric_panel(
    sources: Sources, metrics: Metrics, *windows: AnalysisWindow
) -> DataFrame:
    """Build the daily panel for ``metrics``, reading revenue only if a metric requires it."""
    panel = build_daily_panel(sources.lookback("device_daily", *windows), *windows)
    if not needs_revenue(metrics):
        return panel
    return with_revenue(panel, sources.lookback("revenue_daily", *windows), *windows)


def compute_audience_units(
    sources: Sources,
    window: AnalysisWindow,
    metrics: Metrics,
    audience: Audience = Audience(),
) -> DataFrame:
    """Compute each metric's result and covariate for every device and platform in the audience."""
    metrics = resolve_metrics(metrics)
    audience_sources = sources.filtered(
        build_cohort_filter(eligible_devices(sources, audience, window))
    )
    return compute_unit_metrics(
        build_metric_panel(audience_sources, metrics, window),
        metrics,
        window.before_days,
    )


def compute_segment_statistics(
    sources: Sources,
    window: AnalysisWindow,
    metrics: Metrics,
    audience: Audience = Audience(),
) -> DataFrame:
    """Compute observation counts and CUPED statistics per metric and segment.

    An event-based audience contains only sampled devices, so its counts are scaled up.
    """
    summary = summarize_cuped(
        compute_audience_units(sources, window, metrics, audience)
    )
    return scale_observations(summary, get_sample_factor(sources, audience))


def get_sample_factor(sources: Sources, audience: Audience) -> float:
    return sources.event_sample_factor if audience.uses_event_log else 1


def build_size_report(statistics: DataFrame, design: Design = Design()) -> DataFrame:
    """Build the sample size report from segment statistics, sorted by platform and metric."""
    sized = size_experiments(with_design(statistics, design))
    return sized.select(*REPORT_COLUMNS).orderBy("platform", "metric_name")


def size_design_grid(statistics: DataFrame, designs: DataFrame) -> DesignGrid:
    """Compute sample sizes from the same statistics for every valid row of ``designs``."""
    rejected = validate_designs(designs).where("problem IS NOT NULL")
    return DesignGrid(
        size_experiments(cross_join_designs(statistics, designs)), rejected
    )


def compute_power_curve(
    statistics: DataFrame, weeks: Iterable[int], design: Design
) -> DataFrame:
    """Compute the power to detect the design's effect for each duration in ``weeks``."""
    curve = compute_power(
        explode_values(with_design(statistics, design), "weeks", weeks)
    )
    return curve.select("metric_name", "weeks", "platform", "arm_size", "power")


def compute_detectable_effect_curve(
    statistics: DataFrame, weeks: Iterable[int], design: Design
) -> DataFrame:
    """Compute the relative minimum detectable effect at the design's power for each duration."""
    curve = compute_detectable_effect(
        explode_values(with_design(statistics, design), "weeks", weeks)
    )
    return curve.select(
        "metric_name", "weeks", "platform", "arm_size", "detectable_effect"
    )


def plan_attribute_values(
    sources: Sources,
    window: AnalysisWindow,
    metrics: Metrics,
    attributes: Sequence[str],
    design: Design = Design(),
) -> DataFrame:
    """Size an experiment for the audience defined by each attribute value, across all platforms.

    Unit metrics do not depend on the audience, so they are computed once for all audiences.
    """
    recent_activity = sources.lookback("activity_hourly", window)
    members = (
        unpivot_attributes(recent_activity, attributes, keep=["device_id"])
        .dropna()
        .distinct()
    )
    units = compute_audience_units(sources, window, metrics).join(members, "device_id")
    group_cols = ["metric_name", "attribute", "attribute_value"]
    statistics = scale_observations(compute_cuped_statistics(units, group_cols))
    return size_experiments(with_design(statistics, design)).select(
        *group_cols, *SIZE_COLUMNS
    )


def plan_ratios(
    sources: Sources,
    window: AnalysisWindow,
    ratios: Mapping[str, tuple[Metric | str, Metric | str]],
    design: Design = Design(),
) -> DataFrame:
    """Size an experiment on ratio metrics for all devices.

    ``ratios`` maps each label to its numerator and denominator metrics. Ad revenue is counted once
    per active device-day and allocated across its platforms by viewing time.
    """
    component_metrics = [metric for pair in ratios.values() for metric in pair]
    panel = build_metric_panel(sources, component_metrics, window)
    panel = allocate_revenue(panel) if needs_revenue(component_metrics) else panel
    scenarios = with_design(
        scale_observations(compute_ratio_statistics(panel, ratios)), design
    )
    output_cols = (
        "observations",
        "ratio_of_totals",
        "unit_std",
        "sample_required",
        "weeks_required",
    )
    sized = size_experiments(scenarios, "ratio_of_totals", "unit_std")
    return sized.select("metric_name", "platform", *output_cols).orderBy(
        "platform", "metric_name"
    )
