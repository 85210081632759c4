"""Row-level column expressions for events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, upper, when

from armsize.functions.calendar import to_microseconds
from armsize.vocabulary import ACTIVITY_EVENTS, MOBILE_PLATFORMS


def platform_type(
    column: str = "platform", mobile_platforms: Sequence[str] = MOBILE_PLATFORMS
) -> Column:
    """Classify a platform as MOBILE, WEB or OTT, ignoring case. Unknown or null maps to OTT."""
    platform = upper(column)
    return (
        when(platform.isin(*mobile_platforms), "MOBILE")
        .when(platform == "WEB", "WEB")
        .otherwise("OTT")
    )


def completion_percent() -> Column:
    """Return playback position as a percentage of title duration, rounded half away from zero.

    Dividing milliseconds by seconds gives thousandths. Integer arithmetic prevents floating-point
    error from pushing a value such as 0.695 below a filter threshold.
    """
    thousandths = "(position DIV nullif(duration, 0))"
    return expr(f"{thousandths} DIV 10 + ({thousandths} % 10) DIV 5")


def completion_ratio() -> Column:
    """Return playback position as a fraction of title duration, rounded to two decimal places."""
    return completion_percent() / 100.0


def is_activity(event_names: Sequence[str] = ACTIVITY_EVENTS) -> Column:
    """Check whether an event counts as user activity. Never null."""
    return coalesce(col("event_name").isin(*event_names), lit(False))


def event_sort_key() -> Column:
    """Return a numeric sort key that orders events by ``ts``, then ``event_id``.

    A struct would give the same order, but ``min`` over a struct requires a sort-based aggregate,
    whereas a numeric key lets Spark use a hash aggregate.
    """
    return to_microseconds("ts") * expr(f"{2**64}BD") + col("event_id")
