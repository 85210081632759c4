"""Derive event columns and list the available event names and measures."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from armsize.functions.events import completion_ratio, platform_type
from armsize.functions.predicates import literal
from armsize.vocabulary import MEASURE_SUFFIXES


def enrich_events(events: DataFrame) -> DataFrame:
    """Add derived columns that filters use but the event log does not store.

    ``program_id`` is the series ID for episodes, even when null, and the content ID otherwise.
    ``start_video_content_id`` is the series ID, falling back to the content ID when null.
    """
    return events.withColumns(
        {
            "platform_type": platform_type(),
            "content_completion_pct": completion_ratio(),
            "program_id": expr(
                "if(content_type = 'EPISODE', content_series_id, content_id)"
            ),
            "start_video_content_id": coalesce("content_series_id", "content_id"),
        }
    )


def get_recent_event_names(
    events: DataFrame, as_of: datetime, days: int = 2
) -> DataFrame:
    """Return distinct event names whose ingestion date began at most ``days`` before ``as_of``."""
    recent_events = events.where(col("date") >= literal(as_of - timedelta(days=days)))
    return recent_events.select("event_name").distinct()


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the column names that end in a measure suffix, in schema order."""
    return [name for name in df.columns if name.endswith(MEASURE_SUFFIXES)]
