"""Build the device-day panel used to evaluate metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date

from armsize.functions.calendar import in_lookback
from armsize.functions.events import platform_type
from armsize.functions.frames import exprs, explode_matching_labels
from armsize.functions.predicates import any_of
from armsize.operators.membership import build_cohort_filter
from armsize.settings import AnalysisWindow
from armsize.vocabulary import MEASURES

DEVICE_DAY_KEY = ("device_id", "ds")
VISITOR_DAY_KEY = (*DEVICE_DAY_KEY, "platform", "platform_type", "device_first_seen_ts")
PANEL_KEY = (*VISITOR_DAY_KEY, "device_first_view_ts")
AD_COLUMNS = ("ad_impression_total_count", "gross_revenue")


def sum_measures(daily: DataFrame, *more: str) -> DataFrame:
    """Sum the measures by panel key. ``more`` holds additional SQL aggregate expressions."""
    sum_exprs = [f"sum({measure}) AS {measure}" for measure in MEASURES]
    return daily.groupBy(*PANEL_KEY).agg(*exprs(*sum_exprs, *more))


def build_daily_panel(daily: DataFrame, *windows: AnalysisWindow) -> DataFrame:
    """Aggregate measures per active device-day in the lookback and add the simulated exposure date.

    Inactive days have no row. Multiple windows share one scan and one aggregation; a day then
    appears once for each window that covers it, identified by ``first_exposure_ds``.
    """
    lookback_filters = {
        window.exposure: in_lookback("ds", window) for window in windows
    }
    daily_totals = sum_measures(daily.where(any_of(lookback_filters.values())))
    exposed = explode_matching_labels(
        daily_totals, "first_exposure_ds", lookback_filters
    )
    return exposed.select(*PANEL_KEY, "first_exposure_ds", *MEASURES)


def build_cohort_panel(
    daily: DataFrame, window: AnalysisWindow, cohort: DataFrame | None
) -> DataFrame:
    """Build the daily panel for the devices in the cohort."""
    return build_daily_panel(build_cohort_filter(cohort)(daily), window)


def build_event_panel(
    events: DataFrame, window: AnalysisWindow, *measures: str
) -> DataFrame:
    """Build a panel for metrics that need raw events. ``measures`` are SQL aggregates."""
    lookback_events = events.where(
        col("device_id").isNotNull() & in_lookback("ts", window)
    )
    enriched = lookback_events.withColumns(
        {"ds": to_date("ts"), "platform_type": platform_type()}
    )
    daily_measures = enriched.groupBy(*VISITOR_DAY_KEY).agg(*exprs(*measures))
    return daily_measures.withColumn("first_exposure_ds", lit(window.exposure))


def aggregate_daily_revenue(revenue: DataFrame, *windows: AnalysisWindow) -> DataFrame:
    """Sum impressions and revenue per device-day across all platforms, treating nulls as 0."""
    lookback_revenue = revenue.where(
        any_of(in_lookback("ds", window) for window in windows)
    )
    return lookback_revenue.groupBy("device_id", "ds").agg(
        expr(
            "sum(coalesce(ad_impression_total_count, 0)) AS ad_impression_total_count"
        ),
        expr("sum(coalesce(gross_revenue, 0)) AS gross_revenue"),
    )


def with_revenue(
    panel: DataFrame, revenue: DataFrame, *windows: AnalysisWindow
) -> DataFrame:
    """Left-join the device-day impression and revenue totals onto every panel row.

    Platform is not part of the join key, so a device on two platforms gets the daily total on both.
    Unmatched rows get 0 impressions and null revenue. Revenue on inactive days is dropped.
    The result is partitioned by device and day, which downstream per-day steps reuse.
    """
    joined = panel.repartition(*DEVICE_DAY_KEY).join(
        aggregate_daily_revenue(revenue, *windows), [*DEVICE_DAY_KEY], "left"
    )
    impressions = expr("double(coalesce(ad_impression_total_count, 0))")
    return joined.withColumn("ad_impression_total_count", impressions)


def attach_revenue(
    panel: DataFrame, revenue: DataFrame, window: AnalysisWindow
) -> DataFrame:
    """Return ad totals for active days, summing panel rows that differ only in first view time."""
    return (
        with_revenue(panel, revenue, window)
        .groupBy(*VISITOR_DAY_KEY)
        .agg(*[F.sum(name).alias(name) for name in AD_COLUMNS])
    )


def allocate_revenue(panel: DataFrame) -> DataFrame:
    """Allocate :func:`with_revenue` totals across a device-day's rows to avoid double counting.

    Shares are proportional to seconds viewed, ignoring null and negative values. Totals are split
    equally if there is no viewing time.
    """
    view_seconds = "greatest(tvt_sec, 0) + greatest(linear_tvt_sec, 0)"
    day_window = f"OVER (PARTITION BY {', '.join(DEVICE_DAY_KEY)}, first_exposure_ds)"
    share = expr(
        f"coalesce(try_divide({view_seconds}, sum({view_seconds}) {day_window}), 1 / count(*) {day_window})"
    )
    allocated_columns = {name: col(name) * col("share") for name in AD_COLUMNS}
    return panel.withColumn("share", share).withColumns(allocated_columns).drop("share")
