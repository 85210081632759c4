"""Data quality checks and reconciliation for the source tables.

Tables are compared with a union and group-by instead of a join. This needs a single shuffle with
partial aggregation, and treats null keys as equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from armsize.functions.calendar import in_lookback, lookback_dates, week_start
from armsize.functions.events import is_activity
from armsize.functions.frames import exprs, union_all
from armsize.operators.events import get_measure_columns
from armsize.operators.panel import PANEL_KEY, aggregate_daily_revenue
from armsize.operators.sessions import session_events
from armsize.settings import AnalysisWindow


def audit_table_quality(
    df: DataFrame, time_column: str, window: AnalysisWindow
) -> DataFrame:
    """Report daily quality of an activity or revenue table, flagging null or negative amounts."""
    amount_columns = get_measure_columns(df) + [
        name for name in df.columns if name == "gross_revenue"
    ]
    invalid_condition = " OR ".join(
        f"coalesce({name} < 0, true)" for name in amount_columns
    )
    return _compute_daily_quality(
        df, window, time_column, "load_ds", invalid_condition, df.columns
    )


def audit_event_quality(events: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Report daily quality of the event log. Duplicates are detected by id, not by full row."""
    invalid_condition = "device_id IS NULL OR event_name IS NULL"
    return _compute_daily_quality(
        events, window, "ts", "date", invalid_condition, ["device_id", "event_id"]
    )


def reconcile_daily_hourly(
    daily: DataFrame, hourly: DataFrame, window: AnalysisWindow
) -> DataFrame:
    """Compare devices and viewing time in the daily and hourly tables, per day and platform."""
    source_dfs = [
        df.where(in_lookback(time_column, window)).selectExpr(
            "device_id",
            f"to_date({time_column}) AS ds",
            "platform",
            f"coalesce(tvt_sec, 0) AS {source}",
        )
        for source, df, time_column in (
            ("daily", daily, "ds"),
            ("hourly", hourly, "hs"),
        )
    ]
    device_totals = (
        union_all(source_dfs)
        .groupBy("ds", "platform", "device_id")
        .agg(*exprs("sum(daily) AS daily", "sum(hourly) AS hourly"))
    )
    return device_totals.groupBy("ds", "platform").agg(
        *exprs(
            "count(daily, hourly) AS devices_both",
            "count_if(hourly IS NULL) AS devices_daily_only",
            "count_if(daily IS NULL) AS devices_hourly_only",
            "count_if(daily <> hourly) AS devices_differing",
            "coalesce(sum(daily), 0) AS daily_tvt_sec",
            "coalesce(sum(hourly), 0) AS hourly_tvt_sec",
        )
    )


def audit_event_coverage(
    events: DataFrame, hourly: DataFrame, window: AnalysisWindow
) -> DataFrame:
    """Compare weekly device coverage between the event log and the hourly table.

    The ``any`` rule counts all events, and the ``activity`` rule counts only activity events.
    """
    event_devices = session_events(events, window).select(
        week_start("ts").alias("week_start"), "device_id", is_activity().alias("active")
    )
    hourly_devices = hourly.where(in_lookback("hs", window)).select(
        week_start("hs").alias("week_start"), "device_id", lit(True).alias("listed")
    )
    week_spine = _build_date_spine(events, window).select(
        week_start("day").alias("week_start")
    )
    weekly_counts = (
        union_all([event_devices, hourly_devices, week_spine])
        .groupBy("week_start", "device_id")
        .agg(*exprs("bool_or(active) AS active", "bool_or(listed) AS listed"))
        .groupBy("week_start")
        .agg(
            *exprs(
                "count(listed) AS hourly_devices",
                "count(active) AS logged",
                "count(active, listed) AS logged_and_listed",
                "count_if(active) AS active",
                "count_if(active AND listed) AS active_and_listed",
            )
        )
    )
    stack_args = (
        "'any', logged, logged_and_listed, 'activity', active, active_and_listed"
    )
    return weekly_counts.selectExpr(
        "*", f"stack(2, {stack_args}) AS (rule, event_devices, shared_devices)"
    ).selectExpr(
        "week_start",
        "rule",
        "event_devices",
        "hourly_devices",
        "shared_devices",
        "1 - try_divide(shared_devices, event_devices) AS unmatched_share",
        "try_divide(hourly_devices, event_devices) AS implied_sample_factor",
    )


def audit_revenue_join(
    daily: DataFrame, revenue: DataFrame, window: AnalysisWindow
) -> DataFrame:
    """Count the daily impressions dropped or duplicated by a join on device and day."""
    panel_counts = (
        daily.where(in_lookback("ds", window))
        .select(*PANEL_KEY)
        .distinct()
        .groupBy("device_id", "ds")
        .agg(expr("count(*) AS matches"))
    )
    booked = (
        aggregate_daily_revenue(revenue, window)
        .join(panel_counts, ["device_id", "ds"], "left")
        .selectExpr(
            "ds",
            "ad_impression_total_count AS booked",
            "coalesce(matches, 0) AS matches",
        )
    )
    return booked.groupBy("ds").agg(
        *exprs(
            "count(*) AS devices",
            "count_if(matches = 0) AS unmatched_devices",
            "sum(booked) AS booked_impressions",
            "sum(if(matches = 0, booked, 0)) AS dropped_impressions",
            "sum(booked * greatest(matches - 1, 0)) AS extra_impressions",
            "sum(booked * matches) AS credited_impressions",
        )
    )


def _compute_daily_quality(
    df: DataFrame,
    window: AnalysisWindow,
    time_column: str,
    arrival_column: str,
    invalid_condition: str,
    dedup_columns: list[str],
) -> DataFrame:
    flagged = df.where(in_lookback(time_column, window)).select(
        *dedup_columns,
        *exprs(
            f"to_date({time_column}) AS day",
            f"datediff({arrival_column}, to_date({time_column})) > 1 AS late",
            f"{invalid_condition} AS flawed",
        ),
    )
    distinct_rows = flagged.groupBy(*flagged.columns).agg(expr("count(*) AS copies"))
    return (
        union_all([distinct_rows, _build_date_spine(df, window)])
        .groupBy("day")
        .agg(
            *exprs(
                "sum(coalesce(copies, 0)) AS row_count",
                "count(DISTINCT device_id) AS devices",
                "sum(coalesce(copies - 1, 0)) AS repeated_rows",
                "sum(if(late, copies, 0)) AS late_rows",
                "sum(if(flawed, copies, 0)) AS flawed_rows",
            )
        )
    )


def _build_date_spine(df: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Return one row per lookback day, so that days without data are also reported."""
    one_row = df.sparkSession.range(1, numPartitions=1)
    return one_row.select(explode(lookback_dates(window)).alias("day"))
