"""Resolve an audience's filters to its eligible devices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from armsize.functions.calendar import after_exposure
from armsize.operators.cohorts import (
    attribute_cohort,
    build_event_cohort,
    build_threshold_cohort,
)
from armsize.operators.funnels import funnel_cohort
from armsize.operators.lifetime import validate_measures
from armsize.operators.membership import compute_attrition, intersect_cohorts
from armsize.settings import AnalysisWindow, Audience
from armsize.sources import Sources


def eligible_devices(
    sources: Sources, audience: Audience, window: AnalysisWindow
) -> DataFrame | None:
    """Return the audience's devices, or None if it has no filters and needs no join.

    Thresholds are applied last because they scan the full history and the other filters reduce that
    work. A threshold-only audience is still limited to devices with recent hourly activity.
    """
    if audience.is_everyone:
        return None
    if audience.thresholds:
        validate_measures(
            sources.daily, [threshold.field for threshold in audience.thresholds]
        )
    candidates = intersect_cohorts(_build_recent_cohorts(sources, audience, window))
    if not audience.thresholds:
        return candidates
    return build_threshold_cohort(
        sources.daily, window, audience.thresholds, candidates
    )


def compute_attrition_by_stage(
    sources: Sources, audience: Audience, window: AnalysisWindow
) -> DataFrame:
    """Count the devices remaining at each of five stages, from all devices to measurable ones.

    The stages are: (1) has recent hourly activity, (2) passes the attribute and event filters,
    (3) passes the thresholds, (4) has daily activity in the lookback window, and (5) has daily
    activity after exposure.
    """
    active = attribute_cohort(sources.lookback("activity_hourly", window), window)
    filtered = intersect_cohorts(_build_recent_cohorts(sources, audience, window))
    eligible = (
        eligible_devices(sources, audience, window) if audience.thresholds else filtered
    )
    in_panel = sources.lookback("device_daily", window)
    exposed = in_panel.where(after_exposure("ds", window))
    return compute_attrition([active, filtered, eligible, in_panel, exposed])


def _build_recent_cohorts(
    sources: Sources, audience: Audience, window: AnalysisWindow
) -> list[DataFrame]:
    cohorts = []
    if audience.funnel:
        events = sources.lookback("event_log", window)
        cohorts.append(
            funnel_cohort(events, window, audience.funnel, audience.attributes)
        )
    elif audience.attributes or not audience.events:
        hourly = sources.lookback("activity_hourly", window)
        cohorts.append(attribute_cohort(hourly, window, audience.attributes))
    if audience.events:
        cohorts.append(
            build_event_cohort(
                sources.lookback("event_log", window), window, audience.events
            )
        )
    return cohorts
