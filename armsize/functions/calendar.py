"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from armsize.settings import AnalysisWindow

# This epoch keeps elapsed time positive, so truncation always rounds down.
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def in_date_range(column: str, start: date, end: date) -> Column:
    """Match dates in ``[start, end)``. The column is not cast, which allows predicate pushdown."""
    return expr(f"{column} >= DATE '{start}' AND {column} < DATE '{end}'")


def in_lookback(column: str, window: AnalysisWindow) -> Column:
    """Match dates within the complete weeks of the lookback window."""
    return in_date_range(column, window.start, window.end)


def after_exposure(column: str, window: AnalysisWindow) -> Column:
    return in_date_range(column, window.exposure, window.end)


def in_first_week(anchor_column: str, days: int = 7) -> Column:
    """Match rows where ``ds`` is on or after the anchor date and before the anchor plus ``days``.

    This covers ``days + 1`` dates unless the anchor is exactly midnight.
    """
    return expr(
        f"ds >= to_date({anchor_column}) AND ds < {anchor_column} + INTERVAL {days} DAYS"
    )


def lookback_dates(window: AnalysisWindow, step_days: int = 1) -> Column:
    """Return the dates in the lookback window as an array."""
    last_date = f"date_sub(DATE '{window.end}', 1)"
    return expr(
        f"sequence(DATE '{window.start}', {last_date}, INTERVAL {step_days} DAYS)"
    )


def week_start(column: str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return expr(f"date_sub(to_date({column}), weekday(to_date({column})))")


def to_seconds(column: str) -> Column:
    """Convert a timestamp to seconds since 0001-01-01, truncating fractional seconds."""
    return expr(f"CAST({column} - {_EPOCH_SQL} AS BIGINT)")


def to_microseconds(column: str) -> Column:
    return expr(
        f"CAST(CAST({column} - {_EPOCH_SQL} AS DECIMAL(19, 6)) * 1000000 AS BIGINT)"
    )
