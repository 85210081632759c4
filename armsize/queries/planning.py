"""Sample size reports: how many devices and weeks a test needs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from armsize.operators.cuped import summarize_cuped, scale_observations
from armsize.operators.metrics import METRICS, SECONDS_PER_HOUR, Metric, binary_metric
from armsize.operators.panel import build_event_panel
from armsize.operators.units import compute_unit_metrics
from armsize.plans.backfill import backfill_reports, list_mondays
from armsize.plans.backtest import backtest_viewing_plans
from armsize.plans.experiment import (
    plan_attribute_values,
    plan_experiment,
    plan_ratios,
    build_size_report,
)
from armsize.queries.defaults import (
    VIEWED_AT_LEAST_ONE_HOUR,
    ON_ROKU_OR_AMAZON,
    OTT_VIEWERS_FROM_HOME,
    SEARCH_THEN_PLAY,
    WINDOW,
)
from armsize.settings import Audience, Condition
from armsize.sources import Sources
from armsize.storage import scratch_folder


def plan_all_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Size a test on viewing hours for all devices."""
    return plan_experiment(Sources.from_folder(spark, folder), WINDOW, "tvt")


def plan_attribute_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Size a test on capped viewing hours for devices recently active on ROKU or AMAZON."""
    audience = Audience(attributes=ON_ROKU_OR_AMAZON)
    return plan_experiment(
        Sources.from_folder(spark, folder), WINDOW, "tvt-capped", audience
    )


def plan_threshold_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Size a retention test for recently active devices with an hour of lifetime viewing."""
    audience = Audience(thresholds=VIEWED_AT_LEAST_ONE_HOUR)
    return plan_experiment(
        Sources.from_folder(spark, folder), WINDOW, "retention", audience
    )


def plan_funnel_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Size a test on visits for devices that start a video within five minutes of searching."""
    audience = Audience(funnel=SEARCH_THEN_PLAY)
    return plan_experiment(
        Sources.from_folder(spark, folder), WINDOW, "visits", audience
    )


def plan_funnel_threshold_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Size a test on series viewing for established OTT viewers who play from the home page."""
    sources = Sources.from_folder(spark, folder)
    return plan_experiment(sources, WINDOW, "tvt-vod_series", OTT_VIEWERS_FROM_HOME)


def plan_ad_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Size a test on ad impressions, counting only each device's active days."""
    return plan_experiment(Sources.from_folder(spark, folder), WINDOW, "ad_impressions")


def plan_new_viewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Size a test on whether new viewers watch again in the week after their first view."""
    return plan_experiment(
        Sources.from_folder(spark, folder), WINDOW, "retention--new_viewers"
    )


def plan_all_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Size a test for every built-in metric in one pass, to help choose the primary metric."""
    return plan_experiment(Sources.from_folder(spark, folder), WINDOW, list(METRICS))


def plan_custom_revenue_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Size a test on a custom metric: mean ad revenue per active day."""
    metric = Metric(
        "daily_revenue", "coalesce(gross_revenue, 0)", "AVG", needs_revenue=True
    )
    return plan_experiment(Sources.from_folder(spark, folder), WINDOW, metric)


def plan_ratio_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Size tests on two ratios of totals: viewing hours per visit, and ads per viewing hour."""
    seconds = "coalesce(tvt_sec, 0) + coalesce(linear_tvt_sec, 0)"
    hours = Metric("hours", seconds, divisor=SECONDS_PER_HOUR)
    ratios = {
        "hours_per_visit": (hours, "visits"),
        "ads_per_hour": ("ad_impressions", hours),
    }
    return plan_ratios(Sources.from_folder(spark, folder), WINDOW, ratios)


def plan_verification_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Size a test on account verification, which only the sampled event log records."""
    sources = Sources.from_folder(spark, folder)
    account_events = sources.lookback("event_log", WINDOW).where(
        "event_name = 'AccountEvent'"
    )
    panel = build_event_panel(
        account_events, WINDOW, "bool_or(is_confirmed) AS confirmed"
    )
    summary = summarize_cuped(
        compute_unit_metrics(panel, binary_metric("verification", "confirmed"))
    )
    return build_size_report(scale_observations(summary, sources.event_sample_factor))


def plan_free_form_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Size a test on viewing hours for an audience whose filter values are SQL expressions.

    Eligible devices were first seen over three weeks ago, have at least 30 minutes of lifetime
    viewing, and recently opened a title bookmarked by any user.
    """
    sources = Sources.from_folder(spark, folder)

    def build_sql_condition(field: str, op: str, value_sql: str) -> Condition:
        return Condition(field, op, sources.expression(value_sql, WINDOW.as_of))

    bookmarked_ids_sql = (
        "(SELECT content_id FROM $event_log WHERE event_name = 'BookmarkEvent')"
    )
    audience = Audience(
        attributes=[
            build_sql_condition(
                "device_first_seen_ts", "<", "$as_of - INTERVAL 21 DAYS"
            ),
            build_sql_condition("content_id", "IN", bookmarked_ids_sql),
        ],
        thresholds=build_sql_condition("tvt_sec", ">=", "30 * 60"),
    )
    return plan_experiment(sources, WINDOW, "tvt", audience)


def plan_every_attribute_value(spark: SparkSession, folder: str) -> DataFrame:
    """Size a test on viewing hours for each country, city, app mode, manufacturer and language."""
    attributes = ["country", "city", "app_mode", "manufacturer", "device_language"]
    sample_sizes = plan_attribute_values(
        Sources.from_folder(spark, folder), WINDOW, "tvt", attributes
    )
    return sample_sizes.drop("metric_name")


def plan_weekly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill nine weeks of the viewing-hours report to show how stable the sample sizes are."""
    weeks = list_mondays(date(2023, 12, 4), WINDOW.today)
    output = scratch_folder(spark, "weekly-reports")
    history = backfill_reports(Sources.from_folder(spark, folder), output, weeks, "tvt")
    return history.drop("metric_name")


def plan_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest seven weekly plans against the devices and weeks their tests would have needed."""
    weeks = list_mondays(date(2023, 12, 4), WINDOW.exposure)
    return backtest_viewing_plans(Sources.from_folder(spark, folder), weeks)
