"""Data quality checks and load jobs for the warehouse tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from armsize.operators.audits import (
    audit_event_coverage,
    reconcile_daily_hourly,
    audit_revenue_join,
)
from armsize.plans.health import audit_source_quality
from armsize.plans.loads import clean_event_log, merge_daily_loads, write_device_samples
from armsize.queries.defaults import WINDOW
from armsize.sources import Sources
from armsize.storage import scratch_folder


def source_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness and validity of each source for every day of the lookback."""
    return audit_source_quality(Sources.from_folder(spark, folder), WINDOW)


def daily_hourly_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile devices and viewing time between the daily and hourly tables."""
    daily, hourly = _load_lookbacks(spark, folder, "device_daily", "activity_hourly")
    return reconcile_daily_hourly(daily, hourly, WINDOW)


def event_hourly_device_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekly device coverage between the sampled event log and the hourly table."""
    return audit_event_coverage(
        *_load_lookbacks(spark, folder, "event_log", "activity_hourly"), WINDOW
    )


def revenue_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ad impressions dropped or duplicated by the join to active days."""
    return audit_revenue_join(
        *_load_lookbacks(spark, folder, "device_daily", "revenue_daily"), WINDOW
    )


def source_arrival_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index event times by arrival date and report which dates the lookback needs."""
    index = Sources.from_folder(spark, folder).index_arrivals(
        scratch_folder(spark, "arrivals")
    )
    return index.summary(WINDOW)


def event_log_clean_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid, deduplicated events to daily partitions and count rows by outcome."""
    output_path = scratch_folder(spark, "clean-events")
    return clean_event_log(Sources.from_folder(spark, folder).events, output_path)


def panel_late_row_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the panel as of the end of the lookback, then merge each subsequent daily load."""
    files, daily = Sources.from_folder(spark, folder).listed("device_daily")
    output_path = scratch_folder(spark, "panel")
    return merge_daily_loads(
        daily, output_path, WINDOW.end - timedelta(days=1), files=files
    )


def event_device_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Write all events for nested 10%, 1% and 0.1% device samples."""
    output_path = scratch_folder(spark, "event-samples")
    return write_device_samples(
        Sources.from_folder(spark, folder).events, output_path, [10, 100, 1000]
    )


def _load_lookbacks(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    sources = Sources.from_folder(spark, folder)
    return [sources.lookback(table, WINDOW) for table in tables]
