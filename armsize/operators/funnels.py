"""Two-step funnels within sessions. A is the earlier step and B the primary one.

Funnel completion depends on only three events in a session: the first A, the first B and the last
B. These *markers* are min/max aggregates, so they can be merged along with the spans of
:mod:`armsize.operators.sessions` without sorting events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, when

from armsize.functions.calendar import in_lookback, to_seconds
from armsize.functions.events import event_sort_key, is_activity
from armsize.functions.frames import exprs
from armsize.functions.predicates import event_match, matches_all_conditions
from armsize.operators.events import enrich_events
from armsize.operators.joins import adaptive_skew_join
from armsize.operators.listed_values import resolve_steps
from armsize.operators.sessions import (
    SLICE_KEY,
    Aggregations,
    events_to_spans,
    merge_into_sessions,
    assign_session_numbers,
    session_events,
    merge_spans_by_slice,
    time_slice,
)
from armsize.settings import AnalysisWindow, Conditions, Funnel
from armsize.storage import snapshot

FUNNEL_AGGREGATIONS: Aggregations = {
    "first_a": "min",
    "first_b": "min",
    "last_b": "max",
    "first_a_ts": "min",
    "first_b_ts": "min",
    "has_activity_event": "max",
}

EVENT_KEY = ("event_id", "device_id", "ts")
_SESSION_KEY = ("device_id", "session_num")
_FLAG_COLUMNS = ("is_a", "is_b", "active")


def prepare_funnel_events(events: DataFrame, attributes: Conditions = ()) -> DataFrame:
    """Enrich and filter events for sessionization. Filtering on ``attributes`` can split sessions."""
    enriched = enrich_events(session_events(events))
    return enriched.where(matches_all_conditions(enriched, attributes))


def mark_steps(
    events: DataFrame, is_a: Column, is_b: Column, is_active: Column
) -> DataFrame:
    """Convert each event to a span with the marker columns in :data:`FUNNEL_AGGREGATIONS`.

    A single event can match both steps.
    """
    sort_key, ts = event_sort_key(), col("ts")
    return events_to_spans(events).withColumns(
        {
            "first_a": when(is_a, sort_key),
            "first_b": when(is_b, sort_key),
            "last_b": when(is_b, sort_key),
            "first_a_ts": when(is_a, ts),
            "first_b_ts": when(is_b, ts),
            "has_activity_event": is_active,
        }
    )


def mark_funnel(events: DataFrame, funnel: Funnel) -> DataFrame:
    return mark_steps(_flag_steps(events, funnel), *map(col, _FLAG_COLUMNS))


def completes_in_time(limit_seconds: int | Column) -> Column:
    """Check that a session has a B at or after its first A, and its first B is within the limit."""
    return expr("last_b >= first_a") & _within_time_limit(limit_seconds)


def find_completing_devices(
    marked_spans: DataFrame,
    gap: timedelta,
    limit_seconds: int | Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return devices that complete the funnel in some session and have an activity event in any."""
    return (
        merge_into_sessions(marked_spans, gap, FUNNEL_AGGREGATIONS, by)
        .groupBy(*by, "device_id")
        .agg(
            bool_or(completes_in_time(limit_seconds)).alias("completes"),
            bool_or("has_activity_event").alias("active"),
        )
        .where("completes AND active")
        .select(*by, "device_id")
    )


def funnel_cohort(
    events: DataFrame,
    window: AnalysisWindow,
    funnel: Funnel,
    attributes: Conditions = (),
) -> DataFrame:
    """Return active devices that complete ``funnel`` in the lookback period.

    Only events matching ``attributes`` are considered.
    """
    marked_spans = mark_funnel(
        prepare_funnel_events(events.where(in_lookback("ts", window)), attributes),
        funnel,
    )
    return find_completing_devices(marked_spans, funnel.gap, funnel.limit_seconds)


def add_funnel_flags(
    events: DataFrame, funnel: Funnel, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Flag each event with its session's funnel progress, up to and including that event.

    Returns :data:`EVENT_KEY` and ``extra_cols``; ``session_num``; ``has_condition1``,
    ``has_condition2`` and ``has_condition1_condition2`` for an A, a B, and a B at or after the
    first A; and the timestamps of the first A and first B so far. The event log is scanned once,
    reading only the required columns.
    """
    flagged = _flag_steps(prepare_funnel_events(events), funnel).select(
        *EVENT_KEY, *extra_cols, *_FLAG_COLUMNS
    )
    return _add_session_markers(flagged, funnel.gap).select(
        *EVENT_KEY,
        *extra_cols,
        "session_num",
        *exprs(
            "coalesce(place >= first_a, false) AS has_condition1",
            "coalesce(place >= first_b, false) AS has_condition2",
            "coalesce(place >= completing_b, false) AS has_condition1_condition2",
            "if(place >= first_a, first_a_ts, NULL) AS ts_condition1",
            "if(place >= first_b, first_b_ts, NULL) AS ts_condition2",
        ),
    )


def summarize_sessions(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Return one row per session with its funnel completion, time limit check and step counts.

    The three ``sum_`` columns count rows from the first A, the first B and the completing B to the
    end of the session, so ``condition_difference`` is the number of steps from A to completion.
    Duplicate events are included in the counts.
    """
    flagged = _flag_steps(prepare_funnel_events(events), funnel)
    distinct_events = flagged.groupBy(*EVENT_KEY, *_FLAG_COLUMNS).agg(
        count("*").alias("copies")
    )
    sessions = (
        _add_session_markers(distinct_events, funnel.gap)
        .groupBy(*_SESSION_KEY)
        .agg(
            *exprs(
                "bool_or(active) AS has_activity_event",
                "sum(if(place >= first_a, copies, 0)) AS from_a",
                "sum(if(place >= first_b, copies, 0)) AS from_b",
                "sum(if(place >= completing_b, copies, 0)) AS from_completion",
                "min(first_a_ts) AS first_a_ts",
                "min(first_b_ts) AS first_b_ts",
            )
        )
    )
    within_limit = _within_time_limit(funnel.limit_seconds)
    return sessions.withColumn(
        "time_condition", coalesce(within_limit, lit(False))
    ).selectExpr(
        *_SESSION_KEY,
        "has_activity_event",
        "from_completion > 0 AS has_condition1_condition2",
        "time_condition",
        "nullif(from_a, 0) AS sum_condition1",
        "nullif(from_b, 0) AS sum_condition2",
        "from_completion AS sum_both_conditions",
        "nullif(from_completion > 0, false) AS condition1_before_condition2",
        "from_a - from_completion AS condition_difference",
        "nullif(from_a > 0, false) AS has_condition1",
        "nullif(from_b > 0, false) AS has_condition2",
        "from_completion > 0 AS has_both_conditions",
        "from_completion > 0 AND time_condition AS has_both_conditions_time",
    )


def find_completers_within_steps(summary: DataFrame, max_steps: int) -> DataFrame:
    """Return devices that get from A to B within ``max_steps`` events.

    Each row has the device's number of qualifying sessions and its minimum step count.
    """
    qualifying_sessions = summary.where("has_both_conditions").where(
        col("condition_difference") <= max_steps
    )
    return qualifying_sessions.groupBy("device_id").agg(
        *exprs("count(*) AS sessions", "min(condition_difference) AS fewest_steps")
    )


def _within_time_limit(limit_seconds: int | Column) -> Column:
    return to_seconds("first_b_ts") - to_seconds("first_a_ts") <= limit_seconds


def _flag_steps(events: DataFrame, funnel: Funnel) -> DataFrame:
    events, steps = resolve_steps(events, [funnel.earlier, funnel.primary])
    predicates = [*map(event_match, steps), is_activity(funnel.activity_events)]
    return events.withColumns(dict(zip(_FLAG_COLUMNS, predicates)))


def _add_session_markers(flagged: DataFrame, gap: timedelta) -> DataFrame:
    """Join each event to its session's first A, first B, and first B at or after that A."""
    events = snapshot(flagged, "flagged-events")
    session_window = Window.partitionBy(*_SESSION_KEY)
    numbered_slices = assign_session_numbers(
        merge_spans_by_slice(
            mark_steps(events, *map(col, _FLAG_COLUMNS)), gap, FUNNEL_AGGREGATIONS
        ),
        gap,
    )
    first_markers = [
        F.min(name).over(session_window).alias(name)
        for name in FUNNEL_AGGREGATIONS
        if name.startswith("first")
    ]
    slices = snapshot(
        numbered_slices.select(*SLICE_KEY, "session_num", *first_markers),
        "session-slices",
    )
    keyed_events = events.withColumns(
        {"slice": time_slice("ts", gap), "place": event_sort_key()}
    )
    primary_events = keyed_events.where("is_b").select(*SLICE_KEY, "place").distinct()
    completions = (
        adaptive_skew_join(primary_events, slices, SLICE_KEY)
        .where("place >= first_a")
        .groupBy(*_SESSION_KEY)
        .agg(F.min("place").alias("completing_b"))
    )
    return adaptive_skew_join(
        keyed_events, slices.join(completions, list(_SESSION_KEY), "left"), SLICE_KEY
    )
