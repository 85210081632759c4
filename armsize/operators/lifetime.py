"""Running totals of daily measures over a device's whole history.

Totals are computed separately for each platform and platform type. Rows are aggregated by day
before window functions are applied, so a window partition holds at most one row per day.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from armsize.functions.predicates import any_of
from armsize.operators.bloom import BloomFilter
from armsize.operators.events import get_measure_columns
from armsize.operators.membership import build_cohort_filter
from armsize.settings import InvalidSettings
from armsize.storage import snapshot

HISTORY_KEY = ("device_id", "platform_type", "platform")


def validate_measures(daily: DataFrame, measures: Iterable[str]) -> None:
    valid_measures = get_measure_columns(daily)
    for measure in measures:
        if measure not in valid_measures:
            raise InvalidSettings(
                f"{measure!r} is not a daily measure; choose from {valid_measures}"
            )


def running_total(column: str) -> Column:
    """Return the cumulative sum of a daily total, null until its first non-null value."""
    history_window = (
        f"PARTITION BY {', '.join(HISTORY_KEY)} ORDER BY ds ROWS UNBOUNDED PRECEDING"
    )
    return expr(f"sum({column}) OVER ({history_window})")


def compute_running_totals(
    daily: DataFrame, measure: str, end_date: date, cohort: DataFrame | None = None
) -> DataFrame:
    """Return ``daily_total`` and ``running_total`` for each active day through ``end_date``."""
    daily_totals = _aggregate_daily_totals(
        daily, {"daily_total": (measure, end_date)}, cohort
    )
    return daily_totals.withColumn("running_total", running_total("daily_total"))


def compute_lifetime_peaks(
    daily: DataFrame,
    peak_specs: Mapping[str, tuple[str, date]],
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Return each device's maximum running total on any one platform, for several measures.

    ``peak_specs`` maps each output column to a measure and an inclusive end date. Corrections are
    negative, so the peak can exceed the final total. ``first_ds`` is the device's earliest date.
    """
    daily_totals = _aggregate_daily_totals(daily, peak_specs, cohort).repartition(
        "device_id"
    )
    running_totals = daily_totals.withColumns(
        {name: running_total(name) for name in peak_specs}
    )
    peak_cols = [F.max(name).alias(name) for name in peak_specs]
    return running_totals.groupBy("device_id").agg(
        F.min("ds").alias("first_ds"), *peak_cols
    )


def compact_monotonic_history(
    daily: DataFrame, peak_specs: Mapping[str, tuple[str, date]]
) -> DataFrame:
    """Compact the history to fewer dates, preserving the peaks from :func:`compute_lifetime_peaks`.

    A non-decreasing total peaks on its end date. Rows of devices with no negative values are
    therefore moved to the next end date, so they can be pre-aggregated before the shuffle. This
    also shifts ``first_ds``. Finding devices with negative values takes one extra scan, of the
    measures only.
    """
    end_dates = sorted({end_date for _, end_date in peak_specs.values()})
    history = daily.where(col("ds") <= end_dates[-1])
    corrections = history.where(
        any_of(col(measure) < 0 for measure, _ in peak_specs.values())
    )
    corrected_devices = snapshot(
        corrections.select("device_id").distinct(), "corrected-devices"
    )
    if not (bloom_filter := BloomFilter.of(corrected_devices, "device_id")):
        return history
    next_end_date = coalesce(*[when(col("ds") <= day, lit(day)) for day in end_dates])
    original_date = when(bloom_filter.may_hold(history), col("ds"))
    return history.withColumn("ds", original_date.otherwise(next_end_date))


def _aggregate_daily_totals(
    daily: DataFrame,
    total_specs: Mapping[str, tuple[str, date]],
    cohort: DataFrame | None,
) -> DataFrame:
    validate_measures(daily, [measure for measure, _ in total_specs.values()])
    sum_cols = [
        expr(f"sum(if(ds <= DATE '{end_date}', {measure}, NULL))").alias(name)
        for name, (measure, end_date) in total_specs.items()
    ]
    history = daily.where(
        col("ds") <= max(end_date for _, end_date in total_specs.values())
    )
    return (
        build_cohort_filter(cohort)(history).groupBy(*HISTORY_KEY, "ds").agg(*sum_cols)
    )
