"""Streaming jobs over the event log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, least, lit, sequence, to_date

from armsize.functions.events import is_activity
from armsize.functions.frames import exprs, union_all
from armsize.operators.funnels import (
    EVENT_KEY,
    FUNNEL_AGGREGATIONS,
    completes_in_time,
    prepare_funnel_events,
    mark_funnel,
)
from armsize.operators.joins import MaterializedLookup, adaptive_skew_join
from armsize.operators.rollup import ROLLUP_FIELDS, daily_rollup
from armsize.operators.sessions import (
    Aggregations,
    events_to_spans,
    merge_into_sessions,
    session_events,
    time_slice,
)
from armsize.settings import SESSION_GAP, Conditions, Funnel, as_tuple
from armsize.storage import StoredTable, snapshot
from armsize.streaming.job import StreamJob


class SessionsJob(StreamJob):
    """Maintains sessions per device, deduplicating events that are delivered more than once.

    Stored sessions are treated as ordinary spans, so a late event that extends a session or bridges
    two of them is handled by the same merge that builds sessions in a batch job.
    """

    inputs = ("event_log",)
    folds: Aggregations = {"events": "sum", "has_activity_event": "max"}
    kept_fields: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, output: str, gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(spark, output, gap)
        self.gap = gap
        self.seen = self.table("seen", partition_by="day")
        self.sessions = self.table("sessions", partition_by="end_day")

    def prepare(self, events: DataFrame) -> DataFrame:
        has_activity = is_activity().alias("has_activity_event")
        day = to_date("ts").alias("day")
        return session_events(events).select(
            *EVENT_KEY, *self.kept_fields, has_activity, day
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._merge_sessions(batch, batch_id)

    def result(self) -> DataFrame:
        bounds = ("first_ts AS session_start", "last_ts AS session_end")
        return self.sessions.read().selectExpr("device_id", *bounds, *self.folds)

    def _merge_sessions(
        self, batch: DataFrame, batch_id: int, **extra_aggs: str
    ) -> DataFrame:
        """Upsert and return the sessions that the batch may affect.

        ``extra_aggs`` are computed over a session's new events only, and are not stored.
        """
        new_spans = events_to_spans(_deduplicate_events(self.seen, batch, batch_id))
        spans = new_spans.withColumn("events", lit(1))
        aggs = {**self.folds, **extra_aggs}
        merged, replaced_keys = _extend_sessions(self.sessions, spans, self.gap, aggs)
        self.sessions.upsert(merged.drop(*extra_aggs), replaced_keys, batch_id)
        return merged


class DailyRollupJob(SessionsJob):
    """Maintains visits, searches, starts and seconds played per device, day and platform.

    An event can change how any later event in its session is counted, so each batch recomputes the
    days covered by the affected sessions, for the affected devices only.
    """

    kept_fields = ROLLUP_FIELDS

    def __init__(
        self, spark: SparkSession, output: str, gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(spark, output, gap)
        self.days = self.table("device_days", partition_by="ds")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        stale_ranges = self._stale_days(
            self._merge_sessions(batch, batch_id, day="min")
        )
        bounds = stale_ranges.table.selectExpr(
            "string(date(min(since)))", "string(max(last_day))"
        )
        start_day, end_day = bounds.first()
        days = [
            day
            for day in self.seen.stamps()
            if start_day and start_day <= day <= end_day
        ]
        events = self.seen.read(days)
        # In the first batch all events are stale. Later batches filter to the stale events and
        # materialize them, since the rollup scans its input several times.
        if self.days.exists():
            stale_events = stale_ranges.join_scan(events, ["device_id"]).where(
                "ts >= since AND day <= last_day"
            )
            events = snapshot(
                stale_events.select(*EVENT_KEY, *ROLLUP_FIELDS), "stale-events"
            )
        rollup = daily_rollup(events, self.gap)
        complete_days = stale_ranges.join_scan(rollup, ["device_id"]).where(
            "ds >= first_day"
        )
        complete_days = snapshot(complete_days.select(*rollup.columns), "device-days")
        self.days.upsert(
            complete_days, complete_days.select("device_id", "ds"), batch_id
        )

    def result(self) -> DataFrame:
        return self.days.read()

    def _stale_days(self, merged: DataFrame) -> MaterializedLookup:
        """Return each device's date range to recompute and its earliest session start, ``since``.

        ``merged`` holds the batch's sessions with the first ``day`` of their new events, if any.
        """
        range_aggs = exprs("min(day) AS first_day", "max(last_ts) AS latest")
        device_ranges = (
            merged.where("day IS NOT NULL").groupBy("device_id").agg(*range_aggs)
        )
        affected_devices = MaterializedLookup.of(device_ranges, "touched")
        first_day = (
            affected_devices.table.agg(F.min("first_day")).first()[0] or date.max
        )
        recent_sessions = self.sessions.read(self.sessions.partitions_from(first_day))
        overlapping = affected_devices.join_scan(recent_sessions, ["device_id"]).where(
            "end_day >= first_day AND first_ts <= latest"
        )
        bounds = exprs("min(first_ts) AS since", "max(end_day) AS last_day")
        return MaterializedLookup.of(
            overlapping.groupBy("device_id", "first_day").agg(*bounds), "stale-days"
        )


class FunnelCohortJob(StreamJob):
    """Maintains the active devices that completed a funnel, with completion count and first time.

    A late event can move a session's first step or merge two sessions, which can remove a device.
    The audience is stored as daily aggregates per device, and only changed days are recomputed.
    """

    inputs = ("event_log",)
    folds: Aggregations = {**FUNNEL_AGGREGATIONS, "completed_ts": "min"}

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        funnel: Funnel,
        attributes: Conditions = (),
    ) -> None:
        self.funnel = funnel
        self.attributes = as_tuple(attributes)
        super().__init__(spark, output, funnel, self.attributes)
        self.primary_steps = self.table("primary_steps", partition_by="day")
        self.sessions = self.table("sessions", partition_by="end_day")
        self.audience = self.table("audience", partition_by="end_day")

    def prepare(self, events: DataFrame) -> DataFrame:
        marked = mark_funnel(
            prepare_funnel_events(events, self.attributes), self.funnel
        )
        null_completed_ts = "CAST(NULL AS TIMESTAMP_NTZ) AS completed_ts"
        return marked.selectExpr(
            "device_id", "first_ts", "last_ts", *FUNNEL_AGGREGATIONS, null_completed_ts
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        steps = batch.where("first_b IS NOT NULL").selectExpr(
            "device_id",
            "first_ts AS ts",
            "first_b AS place",
            "to_date(first_ts) AS day",
        )
        self.primary_steps.append(steps.distinct(), position=batch_id)
        merged, replaced_keys = _extend_sessions(
            self.sessions, batch, self.funnel.gap, self.folds
        )
        self.sessions.upsert(
            self._with_completions(merged, batch), replaced_keys, batch_id
        )
        self._update_audience(batch, batch_id)

    def result(self) -> DataFrame:
        devices = (
            self.audience.read()
            .groupBy("device_id")
            .agg(
                *exprs(
                    "sum(sessions) sessions",
                    "min(qualified_ts) qualified_ts",
                    "bool_or(active) active",
                )
            )
        )
        return devices.where("sessions > 0 AND active").drop("active")

    def _with_completions(self, sessions: DataFrame, batch: DataFrame) -> DataFrame:
        """Set ``completed_ts`` to the time of the first primary step at or after the prior step.

        If that primary step precedes the whole batch, a stored session already has its timestamp,
        so only steps from the batch's first day onward are scanned.
        """
        gap = self.funnel.gap
        session_key = ["device_id", "first_ts"]
        first_day = batch.agg(to_date(F.min("first_ts"))).first()[0]
        partitions = self.primary_steps.partitions_from(first_day or date.max)
        steps = self.primary_steps.read(partitions).withColumn(
            "slice", time_slice("ts", gap)
        )
        slices = sequence(time_slice("first_a_ts", gap), time_slice("last_ts", gap))
        candidates = sessions.where("last_b >= first_a").withColumn(
            "slice", explode(slices)
        )
        completions = (
            adaptive_skew_join(steps, candidates, ["device_id", "slice"])
            .where("place >= first_a")
            .groupBy(*session_key)
            .agg(F.min("ts").alias("found_ts"))
        )
        joined = sessions.join(completions, session_key, "left")
        earliest_ts = least("completed_ts", "found_ts")
        return snapshot(
            joined.withColumn("completed_ts", earliest_ts).drop("found_ts"), "completed"
        )

    def _update_audience(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute the audience for each day on which an affected session may have ended."""
        first_day = to_date(F.min("first_ts") - lit(self.funnel.gap))
        partitions = self.sessions.partitions_from(
            batch.agg(first_day).first()[0] or date.max
        )
        qualifies = completes_in_time(self.funnel.limit_seconds)
        sessions = self.sessions.read(partitions).withColumn("qualifies", qualifies)
        device_days = sessions.groupBy("device_id", "end_day").agg(
            *exprs(
                "count_if(qualifies) AS sessions",
                "min(if(qualifies, completed_ts, NULL)) AS qualified_ts",
                "bool_or(has_activity_event) AS active",
            )
        )
        predicate = (
            "sessions > 0" if self.funnel.implies_activity else "sessions > 0 OR active"
        )
        self.audience.replace(device_days.where(predicate), partitions, batch_id)


class EventVolumeJob(StreamJob):
    """Maintains exact counts of distinct events and devices per hour and event name."""

    inputs = ("event_log",)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.seen = self.table("seen", partition_by="day")
        self.counts = self.table("counts", partition_by="day")

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.where("ts IS NOT NULL").selectExpr(
            "event_id",
            "device_id",
            "event_name",
            "to_date(ts) AS day",
            "CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(ts)) AS hour_start",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = self.seen.partitions_of(_deduplicate_events(self.seen, batch, batch_id))
        counts = (
            self.seen.read(days)
            .groupBy("day", "hour_start", "event_name")
            .agg(*exprs("count(*) AS events", "count(DISTINCT device_id) AS devices"))
        )
        self.counts.replace(counts, position=batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().drop("day")


def _deduplicate_events(
    seen: StoredTable, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate the batch against ``seen``, then append and return the new events.

    Duplicates are identical in every column, so only the batch's date partitions need scanning.
    """
    new_events = batch.distinct()
    if seen.exists():
        # A small batch is broadcast in this semi join, which avoids shuffling the stored ids.
        duplicates = seen.read(seen.partitions_of(batch)).join(
            new_events, "event_id", "left_semi"
        )
        new_events = new_events.join(duplicates, "event_id", "left_anti")
    seen.append(new_events, position=batch_id)
    return seen.last_change()


def _extend_sessions(
    sessions: StoredTable, spans: DataFrame, gap: timedelta, aggs: Aggregations
) -> tuple[DataFrame, DataFrame | None]:
    """Merge new spans with the stored sessions that may lie within ``gap`` of them.

    Returns the merged sessions and the keys of the stored sessions that they replace.
    """
    spans = spans.select("device_id", "first_ts", "last_ts", *aggs)
    replaced_keys = None
    if sessions.exists():
        overlapping = snapshot(
            _find_overlapping_sessions(sessions, spans, gap), "reopened-sessions"
        )
        spans = union_all([spans, overlapping]).select(*spans.columns)
        replaced_keys = overlapping.select("device_id", "end_day", "first_ts")
    merged = merge_into_sessions(spans, gap, aggs).drop("session_num")
    return (
        snapshot(merged.withColumn("end_day", to_date("last_ts")), "sessions"),
        replaced_keys,
    )


def _find_overlapping_sessions(
    sessions: StoredTable, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored sessions that overlap their device's range of spans, padded by ``gap``."""
    device_ranges = spans.groupBy("device_id").agg(
        (F.min("first_ts") - lit(gap)).alias("since"),
        (F.max("last_ts") + lit(gap)).alias("until"),
    )
    affected_devices = MaterializedLookup.of(device_ranges, "touched")
    first_day = (
        affected_devices.table.agg(to_date(F.min("since"))).first()[0] or date.max
    )
    recent_sessions = sessions.read(sessions.partitions_from(first_day))
    return affected_devices.join_scan(recent_sessions, ["device_id"]).where(
        "last_ts >= since AND first_ts <= until"
    )
