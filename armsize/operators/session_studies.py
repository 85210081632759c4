"""Session analyses for choosing a funnel and a session gap."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit

from armsize.functions.calendar import to_microseconds
from armsize.functions.events import event_sort_key
from armsize.functions.frames import exprs
from armsize.operators.funnels import (
    FUNNEL_AGGREGATIONS,
    prepare_funnel_events,
    mark_funnel,
)
from armsize.operators.sessions import (
    events_to_spans,
    merge_spans,
    assign_session_numbers,
    session_events,
    merge_spans_by_slice,
)
from armsize.settings import SESSION_GAP, Funnel
from armsize.storage import is_planning

PAIRED_EVENTS_PER_TASK = 200_000

_IN_ORDER = "PARTITION BY device_id ORDER BY slice"
_SO_FAR = f"{_IN_ORDER} ROWS UNBOUNDED PRECEDING"
_EARLIER = f"{_IN_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def compute_gap_sensitivity(
    events: DataFrame, funnel: Funnel, gap_minutes: Sequence[int]
) -> DataFrame:
    """Compute session counts, session sizes and devices completing ``funnel`` for each gap.

    Funnel completion has no time limit within a session. Slices built for the smallest gap are
    valid for all larger gaps, which differ only in which slices start a new session, so all gaps
    are evaluated in one ordered pass.
    """
    spans = _build_spans_with_gaps(events, funnel, timedelta(minutes=min(gap_minutes)))
    start_exprs = []
    device_aggs = []
    summary_exprs = []
    for gap in gap_minutes:
        within_gap = f"<= {gap * 60_000_000}"
        starts_session, ends_session = (
            f"({column} {within_gap}) IS NOT TRUE" for column in ("pause", "next_pause")
        )
        start_exprs.append(
            f"max(if({starts_session}, rows_before, NULL)) OVER ({_SO_FAR}) AS start_{gap}"
        )
        device_aggs += [
            f"count_if({starts_session}) AS sessions_{gap}",
            f"count_if({starts_session} AND {ends_session} AND span_rows = 1) AS single_{gap}",
            f"max(rows_before + span_rows - start_{gap}) AS largest_{gap}",
            f"sum(ends - begins + if({starts_session}, 0, pause)) / 1e6 AS seconds_{gap}",
            f"bool_or(completes_alone OR latest_a >= start_{gap}) AS completes_{gap}",
        ]
        summary_exprs.append(f"""struct({gap} AS gap_minutes,
                       coalesce(sum(sessions_{gap}), 0) AS sessions,
                       coalesce(sum(single_{gap}), 0) AS single_row_sessions,
                       coalesce(max(largest_{gap}), 0) AS largest_session_rows,
                       sum(seconds_{gap}) / sum(sessions_{gap}) AS mean_seconds,
                       count_if(completes_{gap}) AS funnel_devices)""")
    device_stats = (
        spans.selectExpr("*", *start_exprs)
        .groupBy("device_id")
        .agg(*exprs(*device_aggs))
    )
    return device_stats.agg(array(*exprs(*summary_exprs)).alias("gaps")).select(
        inline("gaps")
    )


def compute_event_pair_reach(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """For each ordered pair of event names, count the sessions and devices with both in that order.

    Each session is first reduced to the first and last occurrence of each event name, so its cost
    depends on the number of distinct names rather than the number of events.

    A task holds the pairs for all its devices, which need far more memory than the spans Spark
    would use to size partitions. The partition count is therefore scaled to the event count.
    """
    events = session_events(events)
    num_partitions = max(
        0 if is_planning() else math.ceil(events.count() / PAIRED_EVENTS_PER_TASK),
        events.sparkSession.sparkContext.defaultParallelism,
    )
    aggregations = {"first_place": "min", "last_place": "max"}
    spans = events_to_spans(events).withColumns(
        dict.fromkeys(aggregations, event_sort_key())
    )
    slices = merge_spans_by_slice(spans, gap, aggregations, by=["event_name"])
    sessionized = assign_session_numbers(
        slices.repartition(num_partitions, "device_id"), gap
    )
    event_name_spans = merge_spans(
        sessionized.where("event_name IS NOT NULL"),
        ["device_id", "session_num", "event_name"],
        aggregations,
    )
    # Each event name also pairs with itself, which counts the sessions containing that event.
    subsequent_events = (
        "filter(names, later -> later.last_place >= earlier.first_place).event_name"
    )
    reach = (
        event_name_spans.groupBy("device_id", "session_num")
        .agg(expr("collect_list(struct(event_name, first_place, last_place)) AS names"))
        .selectExpr("device_id", "names", "explode(names) AS earlier")
        .selectExpr(
            "device_id",
            "earlier.event_name AS pre_event",
            f"explode({subsequent_events}) AS primary_event",
        )
        .groupBy("pre_event", "primary_event")
        .agg(*exprs("count(*) AS sessions", "count(DISTINCT device_id) AS devices"))
    )
    return (
        reach.withColumn(
            "pre_sessions", expr("max(sessions) OVER (PARTITION BY pre_event)")
        )
        .where("pre_event <> primary_event")
        .withColumn("completion_rate", expr("sessions / pre_sessions"))
    )


def _build_spans_with_gaps(
    events: DataFrame, funnel: Funnel, gap: timedelta
) -> DataFrame:
    """Return each slice with its adjacent gaps in microseconds and its device's prior row count.

    For a slice with a primary step, ``latest_a`` is the ``rows_before`` of the most recent prior
    slice with a preceding funnel step. The two complete the funnel if they share a session.
    """
    marked = mark_funnel(prepare_funnel_events(events), funnel)
    aggregations = {**FUNNEL_AGGREGATIONS, "span_rows": "sum"}
    spans = merge_spans_by_slice(
        marked.withColumn("span_rows", lit(1)), gap, aggregations
    )
    spans_with_bounds = spans.withColumns(
        {"begins": to_microseconds("first_ts"), "ends": to_microseconds("last_ts")}
    )
    spans_with_gaps = spans_with_bounds.selectExpr(
        "device_id",
        "slice",
        "begins",
        "ends",
        "span_rows",
        "first_a IS NOT NULL AS has_a",
        "last_b IS NOT NULL AS has_b",
        "last_b >= first_a AS completes_alone",
    ).selectExpr(
        "*",
        f"begins - lag(ends) OVER ({_IN_ORDER}) AS pause",
        f"lead(begins) OVER ({_IN_ORDER}) - ends AS next_pause",
        f"sum(span_rows) OVER ({_SO_FAR}) - span_rows AS rows_before",
    )
    latest_a = f"if(has_b, max(if(has_a, rows_before, NULL)) OVER ({_EARLIER}), NULL)"
    return spans_with_gaps.withColumn("latest_a", expr(latest_a))
