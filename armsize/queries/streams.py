"""Queries that run each streaming job over all currently available files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armsize import streaming
from armsize.operators.history import is_valid_before
from armsize.queries.defaults import KIDS_MODE, SEARCH_THEN_PLAY, WINDOW
from armsize.storage import scratch_folder


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize events per device, merging sessions connected by a late event."""
    return streaming.SessionsJob(spark, scratch_folder(spark, "sessions")).catch_up(
        folder
    )


def event_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up events into visits, searches, starts and seconds played per device, day and platform."""
    return streaming.DailyRollupJob(
        spark, scratch_folder(spark, "daily-rollup")
    ).catch_up(folder)


def stream_funnel_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices that start a video within five minutes of searching."""
    output = scratch_folder(spark, "funnel-cohort")
    return streaming.FunnelCohortJob(spark, output, SEARCH_THEN_PLAY).catch_up(folder)


def stream_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct events and devices per hour and event name."""
    return streaming.EventVolumeJob(
        spark, scratch_folder(spark, "event-volume")
    ).catch_up(folder)


def stream_attribute_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the devices active in kids mode each week."""
    output = scratch_folder(spark, "attribute-cohort")
    return streaming.AttributeCohortJob(spark, output, KIDS_MODE).catch_up(folder)


def device_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return SCD Type 2 device attribute history, flagging values valid just before exposure."""
    job = streaming.AttributeHistoryJob(
        spark, scratch_folder(spark, "attribute-history")
    )
    return job.catch_up(folder).withColumn(
        "at_exposure", is_valid_before(WINDOW.exposure)
    )


def stream_lifetime_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date each device reached one hour of lifetime viewing."""
    output = scratch_folder(spark, "lifetime-threshold")
    return streaming.LifetimeThresholdJob(
        spark, output, "tvt_sec", least=3600
    ).catch_up(folder)


def stream_panel_with_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the activity and ad revenue streams by device and day."""
    output = scratch_folder(spark, "panel-with-revenue")
    return streaming.PanelWithRevenueJob(spark, output).catch_up(folder)


def stream_plan_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the sample size report for five-minute conversion with each batch of daily rows."""
    output = scratch_folder(spark, "plan-refresh")
    return streaming.PlanRefreshJob(spark, output, WINDOW, "conversion-5min").catch_up(
        folder
    )
