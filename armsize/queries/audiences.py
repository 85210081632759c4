"""Queries that select audiences by attribute, lifetime total or title, and measure their reach."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from armsize.operators.choices import get_filter_options, step_choices
from armsize.operators.cohorts import (
    attribute_cohort,
    build_attribute_cohorts,
    build_threshold_cohorts,
)
from armsize.operators.lifetime import compute_running_totals
from armsize.operators.reach import compute_accrual, audience_sizes, rolling_reach
from armsize.operators.titles import find_movie_finishers, build_title_audiences
from armsize.plans.audiences import compute_attrition_by_stage, eligible_devices
from armsize.queries.defaults import (
    VIEWED_AT_LEAST_ONE_HOUR,
    KIDS_MODE,
    ON_OTT,
    ON_ROKU_OR_AMAZON,
    WINDOW,
)
from armsize.settings import Audience, Condition, Step
from armsize.sources import Sources
from armsize.vocabulary import DEVICE_ATTRIBUTES


def form_choices(spark: SparkSession, folder: str) -> DataFrame:
    """List the event names and measures currently available as filter options."""
    sources = Sources.from_folder(spark, folder)
    return get_filter_options(sources.events, sources.hourly, WINDOW.as_of)


def step_filter_choices(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct step field values for each selectable event, with device counts."""
    sources = Sources.from_folder(spark, folder)
    return step_choices(
        sources.events, sources.lookback("event_log", WINDOW), WINDOW.as_of
    )


def cohorts_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Build ten attribute cohorts, one per comparator, in a single scan."""
    conditions = [
        KIDS_MODE,
        Condition("country", "<>", "XA"),
        ON_ROKU_OR_AMAZON,
        Condition("dma", "IS", None),
        Condition("user_id", "IS NOT", None),
        Condition("tvt_sec", ">", 3000),
        Condition("app_version", "<", "4.12.0"),
        Condition("device_first_seen_ts", ">=", datetime(2024, 1, 15)),
        Condition("device_first_view_ts", "<=", datetime(2023, 12, 1)),
        Condition("tvt_sec", "BETWEEN", [10, 300]),
    ]
    hourly = Sources.from_folder(spark, folder).lookback("activity_hourly", WINDOW)
    cohorts = build_attribute_cohorts(
        hourly, WINDOW, {cond.op: cond for cond in conditions}
    )
    return cohorts.withColumnRenamed("cohort", "comparator")


def lifetime_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running totals of viewing time over each recently active device's full history."""
    sources = Sources.from_folder(spark, folder)
    active_devices = attribute_cohort(
        sources.lookback("activity_hourly", WINDOW), WINDOW
    )
    return compute_running_totals(
        sources.daily, "tvt_sec", WINDOW.today, active_devices
    )


def cohorts_by_lifetime_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Assign recently active devices to heavy viewer, light viewer and regular visitor cohorts."""
    sources = Sources.from_folder(spark, folder)
    thresholds = {
        "heavy": VIEWED_AT_LEAST_ONE_HOUR,
        "light": Condition("tvt_sec", "<", 3600),
        "regular": Condition("visit_total_count", "BETWEEN", [5, 20]),
    }
    active_devices = attribute_cohort(
        sources.lookback("activity_hourly", WINDOW), WINDOW
    )
    return build_threshold_cohorts(sources.daily, WINDOW, thresholds, active_devices)


def cohort_several_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that match two attribute filters, two thresholds and two required events."""
    audience = Audience(
        attributes=[
            Condition("app_mode", "=", "DEFAULT"),
            Condition("content_type", "=", "EPISODE"),
        ],
        thresholds=[VIEWED_AT_LEAST_ONE_HOUR, Condition("visit_total_count", "<", 60)],
        events=[
            Step("StartVideoEvent"),
            Step("PageLoadEvent", Condition("page_type", "=", "DETAILS")),
        ],
    )
    return eligible_devices(Sources.from_folder(spark, folder), audience, WINDOW)


def cohort_half_watched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """For each title, find the devices that watched at least half of it."""
    sources = Sources.from_folder(spark, folder)
    hourly = sources.lookback("activity_hourly", WINDOW)
    return build_title_audiences(hourly, sources.events, WINDOW, least_share=0.5)


def cohort_movie_finishers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's completed movie count and the timestamp of its third completion."""
    return find_movie_finishers(
        Sources.from_folder(spark, folder).events, movies_needed=3
    )


def audience_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the devices left after each filter, for OTT devices with at least an hour viewed."""
    audience = Audience(attributes=ON_OTT, thresholds=VIEWED_AT_LEAST_ONE_HOUR)
    return compute_attrition_by_stage(
        Sources.from_folder(spark, folder), audience, WINDOW
    )


def audience_accrual(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual daily device accrual with the rate assumed by the test duration estimate."""
    return compute_accrual(
        Sources.from_folder(spark, folder).lookback("device_daily", WINDOW), WINDOW
    )


def approx_audience_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the audience size for each value of each string attribute."""
    attributes = ["platform", *DEVICE_ATTRIBUTES, "content_type"]
    hourly = Sources.from_folder(spark, folder).lookback("activity_hourly", WINDOW)
    return audience_sizes(hourly, WINDOW, attributes)


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active device counts over trailing 7-, 14- and 28-day windows for each day."""
    return rolling_reach(
        Sources.from_folder(spark, folder).daily, window_days=[7, 14, 28]
    )
