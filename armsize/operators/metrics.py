"""Metric definitions for sample size calculations."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column

from armsize.settings import InvalidSettings, as_tuple

COLLECTION_METHODS = ("SUM", "MAX", "AVG", "SUMGREATERTHAN")
SECONDS_PER_HOUR = 3600
DAILY_CAP_HOURS = 4
NAME_SEPARATOR_PATTERN = "--?"


@dataclass(frozen=True, eq=False)
class Metric:
    """Defines how a daily value is computed from a panel row and aggregated per device.

    Attributes:
        label: The name shown in reports.
        value: A column or SQL expression evaluated on the panel.
        collect: ``SUM``, ``MAX`` or ``AVG`` of the daily values, or ``SUMGREATERTHAN``, which is 1
            if their sum exceeds 1.
        row_filter: Predicate on panel rows. Devices with no matching rows are excluded from the
            metric.
        first_week_of: Keep only the week that starts at this timestamp column.
        divisor: Converts ``value`` to the reported unit. It is applied last so that sums of whole
            seconds are exact and order-independent.
        daily_cap: Replace each row's value with the total for its device, day and platform, capped
            at this limit.
        merge_first_views: Merge rows that differ only in their first view, by ``SUM`` or ``MAX``.
        needs_revenue: Whether ``ad_impression_total_count`` or ``gross_revenue`` is used.
    """

    label: str
    value: Column | str
    collect: str = "SUM"
    row_filter: Column | str | None = None
    first_week_of: str | None = None
    divisor: float = 1
    daily_cap: float | None = None
    merge_first_views: str | None = None
    needs_revenue: bool = False

    def __post_init__(self) -> None:
        if self.collect not in COLLECTION_METHODS:
            raise InvalidSettings(
                f"unknown collection method {self.collect!r}; choose from {COLLECTION_METHODS}"
            )
        if self.merge_first_views not in (None, "SUM", "MAX"):
            raise InvalidSettings("first views can be merged only by SUM or MAX")
        if self.merge_first_views and self.daily_cap is not None:
            raise InvalidSettings(
                "a metric can merge first views or have a daily cap, not both"
            )
        if not self.divisor > 0:
            raise InvalidSettings("the divisor must be positive")


Metrics = Iterable[Metric | str] | Metric | str


def viewing_hours_metric(label: str, **options: object) -> Metric:
    """Build a metric of on-demand plus live viewing hours. The value is null if either part is."""
    return Metric(label, _VIEWED_SECONDS, divisor=SECONDS_PER_HOUR, **options)


def binary_metric(label: str, predicate: str, **options: object) -> Metric:
    """Build a 0/1 metric for whether ``predicate`` is true on any day. Null counts as false."""
    return Metric(label, f"if({predicate}, 1, 0)", "MAX", **options)


_VIEWED_SECONDS = "tvt_sec + linear_tvt_sec"
_CONVERTED = f"{_VIEWED_SECONDS} > 10"
_CONVERTED_5_MIN = f"{_VIEWED_SECONDS} > 300"
_RETURNED = f"{_CONVERTED} AND ds > device_first_view_ts + INTERVAL 24 HOURS"
_NEW_VISITORS = {"first_week_of": "device_first_seen_ts"}
_NEW_VIEWERS = {"first_week_of": "device_first_view_ts"}

# Built-in metrics, keyed by the name used to request them. Two have a slightly different label.
METRICS = {
    "tvt": viewing_hours_metric("tvt"),
    "tvt-capped": viewing_hours_metric("tvt-capped", daily_cap=DAILY_CAP_HOURS),
    "tvt-capped_new_visitors": viewing_hours_metric(
        "tvt-capped-new_visitors", daily_cap=DAILY_CAP_HOURS, **_NEW_VISITORS
    ),
    "tvt-vod_series": Metric(
        "tvt-vod_series", "series_tvt_sec", divisor=SECONDS_PER_HOUR
    ),
    "tvt-vod_movie": Metric("tvt-vod_movie", "movie_tvt_sec", divisor=SECONDS_PER_HOUR),
    "visits": Metric("visit", "visit_total_count"),
    "ad_impressions": Metric(
        "ad_impressions",
        "ad_impression_total_count",
        merge_first_views="SUM",
        needs_revenue=True,
    ),
    "retention": Metric(
        "retention", "1", "SUMGREATERTHAN", _CONVERTED, merge_first_views="MAX"
    ),
    "retention--new_viewers": binary_metric(
        "retention--new_viewers", _RETURNED, **_NEW_VIEWERS
    ),
    "conversion": binary_metric("conversion", _CONVERTED),
    "conversion--new_visitors": binary_metric(
        "conversion--new_visitors", _CONVERTED, **_NEW_VISITORS
    ),
    "conversion-5min": binary_metric("conversion-5min", _CONVERTED_5_MIN),
    "conversion-5min-new_visitors": binary_metric(
        "conversion-5min-new_visitors", _CONVERTED_5_MIN, **_NEW_VISITORS
    ),
    "registration-did_signup": binary_metric(
        "registration-did_signup", "user_signup_count > 0"
    ),
    "registration-did_activate": binary_metric(
        "registration-did_activate", "device_registration_count > 0"
    ),
}


def name_key(name: str) -> str:
    """Normalize a metric name for comparison, treating ``--``, ``-`` and ``_`` as equivalent."""
    return re.sub(NAME_SEPARATOR_PATTERN, "_", name)


def resolve_metrics(metrics: Metrics) -> list[Metric]:
    """Look up built-in names, pass custom metrics through, and deduplicate the result."""
    built_in = {name_key(name): metric for name, metric in METRICS.items()}
    by_label: dict[str, Metric] = {}
    for requested in as_tuple(metrics):
        metric = (
            requested
            if isinstance(requested, Metric)
            else built_in.get(name_key(str(requested)))
        )
        if metric is None:
            raise InvalidSettings(
                f"unknown metric {requested!r}; choose from {tuple(METRICS)}"
            )
        if by_label.setdefault(metric.label, metric) is not metric:
            raise InvalidSettings(
                f"two different metrics are labelled {metric.label!r}"
            )
    if not by_label:
        raise InvalidSettings("at least one metric is needed")
    return list(by_label.values())


def needs_revenue(metrics: Metrics) -> bool:
    return any(metric.needs_revenue for metric in resolve_metrics(metrics))
