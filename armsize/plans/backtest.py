"""Backtest historical experiment plans against actual data from the following weeks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from armsize.functions.calendar import after_exposure
from armsize.functions.frames import exprs, explode_matching_labels
from armsize.operators.cuped import compute_cuped_statistics
from armsize.operators.metrics import SECONDS_PER_HOUR
from armsize.operators.segments import explode_segments
from armsize.operators.sizing import WEEKLY_REACH, compute_required_sample, with_design
from armsize.plans.backfill import weekly_reports
from armsize.settings import PERIOD_DAYS, AnalysisWindow, Design
from armsize.sources import Sources


def backtest_viewing_plans(
    sources: Sources, weeks: Sequence[date], design: Design = Design()
) -> DataFrame:
    """Compare each Monday's viewing-hours plan with what a two-week experiment would have needed.

    The experiment starts on that Monday. As in a real experiment, a device enrolls on its first
    active day, and its covariate is its viewing time in the two weeks before that day. Null seconds
    are treated as 0.
    """
    planned = weekly_reports(sources, weeks, "tvt", design).selectExpr(
        "week_start",
        "platform",
        "observations AS planned_devices",
        "sample_required AS planned_sample",
        "weeks_required AS planned_weeks",
    )
    outcomes = _compute_entrant_outcomes(
        sources, [AnalysisWindow(week + timedelta(PERIOD_DAYS)) for week in weeks]
    )
    statistics = compute_cuped_statistics(
        outcomes, ["week_start", "segment"], size="count(*)"
    )
    actual = compute_required_sample(with_design(statistics, design)).selectExpr(
        "week_start",
        "segment AS platform",
        "size AS enrolled_devices",
        "first_arm AS needed_sample",
        f"first_arm / (size * {WEEKLY_REACH}D * allocation) AS needed_weeks",
    )
    return planned.join(actual, ["week_start", "platform"], "left").fillna(
        {"enrolled_devices": 0}
    )


def _compute_entrant_outcomes(
    sources: Sources, windows: Sequence[AnalysisWindow]
) -> DataFrame:
    """Compute the result and covariate per experiment, segment and device in a single scan."""
    daily_viewing = (
        explode_segments(sources.lookback("device_daily", *windows))
        .groupBy("segment", "device_id", "ds")
        .agg(expr("sum(coalesce(tvt_sec, 0) + coalesce(linear_tvt_sec, 0)) AS seconds"))
    )
    trailing_frame = (
        f"ORDER BY unix_date(ds) RANGE BETWEEN {PERIOD_DAYS} PRECEDING AND 1 PRECEDING"
    )
    trailing_seconds = expr(
        f"coalesce(sum(seconds) OVER (PARTITION BY segment, device_id {trailing_frame}), 0)"
    )
    conditions_by_week = {
        window.exposure: after_exposure("ds", window) for window in windows
    }
    return (
        explode_matching_labels(
            daily_viewing.withColumn("earlier", trailing_seconds),
            "week_start",
            conditions_by_week,
        )
        .groupBy("week_start", "segment", "device_id")
        .agg(
            *exprs(
                f"sum(seconds) / {SECONDS_PER_HOUR} AS metric_result",
                f"min_by(earlier, ds) / {SECONDS_PER_HOUR} AS metric_covariate",
            )
        )
    )
