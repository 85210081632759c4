"""Sessionize events without requiring a single task to sort all of a device's events.

Time is bucketed into *slices* no longer than the session gap. A device's events within a slice
belong to the same session, so a regular aggregation can reduce them to one *span*: a row with
``first_ts``, ``last_ts`` and any additional aggregates. Only spans are then sorted per device, and
their count is bounded by the time range (1,344 in four weeks) regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    inline,
    lead,
    lit,
    when,
)

from armsize.functions.calendar import in_lookback, to_seconds
from armsize.functions.frames import exprs, repeat_rows
from armsize.operators.cuts import RangePartitioner
from armsize.settings import SESSION_GAP, AnalysisWindow, InvalidSettings
from armsize.storage import snapshot

SLICE_KEY = ("device_id", "slice")
_EVENT_ORDER = ("device_id", "ts", "event_id")
_CHUNK_KEY = ["device_id", "chunk"]

# Maps each span column to the aggregate function used to merge it.
Aggregations = Mapping[str, str]
_BOUND_AGGREGATIONS: Aggregations = {"first_ts": "min", "last_ts": "max"}


def session_events(
    events: DataFrame, window: AnalysisWindow | None = None
) -> DataFrame:
    """Filter to events with a device ID and timestamp, within the ``window`` lookback if given."""
    valid_events = events.where("device_id IS NOT NULL AND ts IS NOT NULL")
    return valid_events.where(in_lookback("ts", window)) if window else valid_events


def time_slice(column: str, gap: timedelta) -> Column:
    """Return the index of the slice containing the timestamp."""
    if gap < timedelta(seconds=1):
        raise InvalidSettings("the session gap must be at least a second")
    return call_function("div", to_seconds(column), lit(int(gap.total_seconds())))


def events_to_spans(events: DataFrame) -> DataFrame:
    """Convert each event to a zero-length span."""
    return events.withColumns({"first_ts": col("ts"), "last_ts": col("ts")})


def merge_spans(
    spans: DataFrame, keys: Sequence[str], aggregations: Aggregations
) -> DataFrame:
    """Merge the spans that share ``keys``."""
    agg_exprs = [
        f"{func}({name}) AS {name}"
        for name, func in {**_BOUND_AGGREGATIONS, **aggregations}.items()
    ]
    return spans.groupBy(*keys).agg(*exprs(*agg_exprs))


def merge_spans_by_slice(
    spans: DataFrame, gap: timedelta, aggregations: Aggregations, by: Sequence[str] = ()
) -> DataFrame:
    """Merge the spans of a device that start in the same slice."""
    sliced = spans.withColumn("slice", time_slice("first_ts", gap))
    return merge_spans(sliced, [*by, *SLICE_KEY], aggregations)


def assign_session_numbers(
    spans: DataFrame, gap: timedelta, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``session_num`` that increments after inactivity longer than ``gap``."""
    device_window = Window.partitionBy("device_id", *by).orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = when(col("first_ts") <= max_previous_end + lit(gap), 0).otherwise(
        1
    )
    return spans.withColumn("session_num", starts_session).withColumn(
        "session_num", F.sum("session_num").over(device_window)
    )


def merge_into_sessions(
    spans: DataFrame, gap: timedelta, aggregations: Aggregations, by: Sequence[str] = ()
) -> DataFrame:
    """Return one span per session. Spans may overlap, so new events can extend stored sessions."""
    sessionized = assign_session_numbers(
        merge_spans_by_slice(spans, gap, aggregations, by), gap, by
    )
    return merge_spans(sessionized, [*by, "device_id", "session_num"], aggregations)


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``next_time``, ``session_counter`` and ``session_num`` to every event.

    A device's events are ordered by ``ts`` and ``event_id``, across platforms. ``session_counter``
    is 1 where the next event starts a new session. Duplicates are kept and ordered consecutively.

    This requires a full ordering, so events are sorted in evenly sized chunks; a burst or a stuck
    clock can span several. Chunk boundaries, and the sessions that cross them, are computed first
    from the three key columns, so full rows are shuffled only once. The keys are scanned
    separately, so materialize ``events`` first if it is expensive to compute.
    """
    events = session_events(events)
    partitioner = RangePartitioner.of(events, _EVENT_ORDER)
    boundaries = broadcast(
        _compute_chunk_boundaries(events.select(*_EVENT_ORDER), partitioner, gap)
    )
    if partitioner.floods is None:
        return _assign_event_sessions(events, partitioner, boundaries, gap)

    # Range partitioning cannot split duplicate events. For hot keys, count them and sort only one.
    is_hot_key = array_contains(partitioner.floods, partitioner.key)
    hot_events = (
        events.where(is_hot_key)
        .groupBy(*events.columns)
        .agg(expr("count(*) - 1 AS copies"))
    )
    hot_events = snapshot(hot_events, "floods")
    events_to_sort = events.where(~is_hot_key).unionByName(hot_events.drop("copies"))
    # Each remaining duplicate precedes an identical event and belongs to its chunk's first session.
    session_exprs = (
        "ts AS next_time",
        "0L AS session_counter",
        "first_session AS session_num",
    )
    duplicates = (
        partitioner.assign(hot_events)
        .join(boundaries, _CHUNK_KEY)
        .selectExpr(*hot_events.columns, *session_exprs)
    )
    return _assign_event_sessions(
        events_to_sort, partitioner, boundaries, gap
    ).unionByName(repeat_rows(duplicates, "copies"))


def _assign_event_sessions(
    events: DataFrame,
    partitioner: RangePartitioner,
    boundaries: DataFrame,
    gap: timedelta,
) -> DataFrame:
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("ts", "event_id")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    exceeds_gap = (
        when(col("next_time") > col("ts") + lit(gap), 1).otherwise(0).cast("long")
    )
    session_offset = coalesce(F.sum(exceeds_gap).over(preceding_window), lit(0))
    session_num = coalesce("first_session", lit(1)) + session_offset
    return (
        partitioner.deal(events)
        .join(boundaries, _CHUNK_KEY, "left")
        .withColumn(
            "next_time", coalesce(lead("ts").over(chunk_window), "next_chunk_ts")
        )
        .withColumns({"session_counter": exceeds_gap, "session_num": session_num})
        .select(*events.columns, "next_time", "session_counter", "session_num")
    )


def _compute_chunk_boundaries(
    keys: DataFrame, partitioner: RangePartitioner, gap: timedelta
) -> DataFrame:
    """Return each chunk's first session number and the next chunk's start time, per device.

    Only devices at a range boundary can span chunks, so only those are included, giving at most
    two rows per chunk.
    """
    boundary_devices = (
        keys.sparkSession.range(1)
        .select(inline(partitioner.starts))
        .select("device_id")
    )
    boundary_device_keys = partitioner.assign(
        keys.join(broadcast(boundary_devices), "device_id", "left_semi")
    )
    next_chunk_expr = (
        "lead(first_ts) OVER (PARTITION BY device_id ORDER BY chunk) AS next_chunk_ts"
    )
    boundaries = (
        assign_session_numbers(
            merge_spans_by_slice(
                events_to_spans(boundary_device_keys), gap, {}, by=["chunk"]
            ),
            gap,
        )
        .groupBy(*_CHUNK_KEY)
        .agg(*exprs("min(first_ts) AS first_ts", "min(session_num) AS first_session"))
        .selectExpr(*_CHUNK_KEY, "first_session", next_chunk_expr)
    )
    return boundaries if partitioner.chunks > 1 else boundaries.limit(0)
