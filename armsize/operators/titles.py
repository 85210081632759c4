"""Audiences defined by how much of a title a device watched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from armsize.functions.calendar import in_lookback
from armsize.operators.joins import MaterializedLookup
from armsize.operators.sessions import session_events
from armsize.settings import AnalysisWindow


def title_durations(events: DataFrame) -> DataFrame:
    """Return the maximum positive duration reported by any client for each title."""
    valid_events = events.where("content_id IS NOT NULL AND duration > 0")
    return valid_events.groupBy("content_id").agg(
        F.max("duration").alias("duration_sec")
    )


def build_title_audiences(
    hourly: DataFrame,
    events: DataFrame,
    window: AnalysisWindow,
    least_share: float = 0.5,
) -> DataFrame:
    """Return, per title, devices with lookback watch time of at least ``least_share`` of its length."""
    watch_time = (
        hourly.where(in_lookback("hs", window) & col("content_id").isNotNull())
        .groupBy("content_id", "device_id")
        .agg(F.sum("tvt_sec").alias("watched_sec"))
    )
    durations = MaterializedLookup.of(title_durations(events), "title-durations")
    return (
        durations.join_to(watch_time, ["content_id"], spread_by=["device_id"])
        .where(col("watched_sec") >= col("duration_sec") * float(least_share))
        .withColumn("watched_share", expr("watched_sec / duration_sec"))
    )


def find_movie_finishers(
    events: DataFrame, movies_needed: int = 3, completion_percent: int = 90
) -> DataFrame:
    """Count the distinct movies each device played to ``completion_percent``.

    ``qualified_ts`` is when the device reached ``movies_needed``, or null if it never did.
    """
    completions = (
        session_events(events)
        .where("event_name = 'PlayProgressEvent' AND content_type = 'MOVIE'")
        .where("content_id IS NOT NULL AND duration > 0")
        .where(expr("position DIV nullif(duration, 0)") >= 10 * completion_percent)
        .groupBy("device_id", "content_id")
        .agg(F.min("ts").alias("finished_ts"))
    )
    movie_counts = completions.groupBy("device_id").agg(
        count("finished_ts").alias("movies")
    )
    # Filtering on the rank lets each task shuffle only the first few movies per device.
    rank = expr("row_number() OVER (PARTITION BY device_id ORDER BY finished_ts)")
    qualified_devices = (
        completions.withColumn("rank", rank)
        .where(col("rank") == movies_needed)
        .selectExpr("device_id", "finished_ts AS qualified_ts")
    )
    return movie_counts.join(qualified_devices, "device_id", "left")
