"""Daily measures that require raw events: visits, searches, starts and seconds played."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, to_date, when

from armsize.functions.calendar import to_microseconds
from armsize.functions.events import event_sort_key, is_activity
from armsize.functions.frames import exprs, union_all
from armsize.operators.ordering import with_previous_row
from armsize.operators.sessions import sessionize
from armsize.settings import SESSION_GAP
from armsize.storage import snapshot

# Columns the rollup requires in addition to the event ID, device ID and timestamp.
ROLLUP_FIELDS = ("event_name", "platform", "content_id", "position")

_EVENTS_BY_COUNT_COLUMN = {
    "search_count": "SearchEvent",
    "video_start_count": "StartVideoEvent",
    "ad_start_count": "StartAdEvent",
}
_DAY_KEY = ("device_id", "ds", "platform")
_PLAYBACK_KEY = ("device_id", "session_num", "platform", "content_id")


def daily_rollup(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate ``events`` by device, day and platform. The input must already be deduplicated.

    A visit is a session with an activity event, attributed to the day and platform of the first one.
    """
    sessionized = sessionize(
        events.select("event_id", "device_id", "ts", *ROLLUP_FIELDS), gap
    )
    sessionized = sessionized.drop("next_time", "session_counter").withColumn(
        "ds", to_date("ts")
    )
    sessionized = snapshot(sessionized, "session-events")
    count_exprs = [f"sum({column}) AS {column}" for column in _EVENTS_BY_COUNT_COLUMN]
    return (
        union_all(
            [
                _aggregate_session_days(sessionized),
                _compute_playback_seconds(sessionized),
            ]
        )
        .groupBy(*_DAY_KEY)
        .agg(
            *exprs(
                "count_if(visit) visit_count",
                *count_exprs,
                "coalesce(sum(played), 0) played_sec",
            )
        )
    )


def _aggregate_session_days(events: DataFrame) -> DataFrame:
    """Count events per session, day and platform, and flag the row credited with the ``visit``."""
    count_exprs = [
        f"count_if(event_name = '{name}') AS {column}"
        for column, name in _EVENTS_BY_COUNT_COLUMN.items()
    ]
    first_activity = F.min(when(is_activity(), event_sort_key())).alias(
        "first_activity"
    )
    session_days = events.groupBy(*_DAY_KEY, "session_num").agg(
        first_activity, *exprs(*count_exprs)
    )
    activity_window = (
        "OVER (PARTITION BY device_id, session_num ORDER BY first_activity NULLS LAST)"
    )
    visit_expr = (
        f"first_activity IS NOT NULL AND row_number() {activity_window} = 1 AS visit"
    )
    return session_days.selectExpr(*_DAY_KEY, *_EVENTS_BY_COUNT_COLUMN, visit_expr)


def _compute_playback_seconds(events: DataFrame) -> DataFrame:
    """For each progress event, compute seconds played since the same content's previous event.

    Backward seeks count as 0, and forward seeks are capped at the elapsed time.
    """
    playback = events.where(
        "event_name IN ('StartVideoEvent', 'PlayProgressEvent')"
        " AND content_id IS NOT NULL AND position >= 0"
    )
    same_playback_key = " AND ".join(
        f"{name} <=> previous.{name}" for name in _PLAYBACK_KEY
    )
    elapsed_sec = (to_microseconds("ts") - to_microseconds("previous.ts")) / 1e6
    position_delta_sec = expr("greatest(position - previous.position, 0) / 1000")
    return (
        with_previous_row(
            playback,
            [*_PLAYBACK_KEY, "ts", "event_id"],
            [*_PLAYBACK_KEY, "ts", "position"],
        )
        .where(f"event_name = 'PlayProgressEvent' AND {same_playback_key}")
        .select(*_DAY_KEY, least(position_delta_sec, elapsed_sec).alias("played"))
    )
