"""Device attribute history (SCD Type 2) and point-in-time audiences.

A test can change attributes such as the app's version or mode. Selecting an audience on
pre-exposure values avoids post-treatment selection bias.

Rows are first aggregated to one per device and hour, so the length of the history bounds the size
of every window partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    row_number,
    to_date,
    when,
)

from armsize.functions.frames import exprs, union_all
from armsize.functions.predicates import literal, matches_all_conditions
from armsize.settings import Conditions
from armsize.vocabulary import DEVICE_ATTRIBUTES

TRACKED_ATTRIBUTES = ("platform", "platform_type", *DEVICE_ATTRIBUTES)

_SERIES_KEY = ("device_id", "attribute")


def hourly_values(hourly: DataFrame) -> DataFrame:
    """Return one row per device and ``hs``, with its ``day`` and the maximum of each attribute."""
    grouped = hourly.groupBy("device_id", "hs", to_date("hs").alias("day"))
    return grouped.agg(*[F.max(name).alias(name) for name in TRACKED_ATTRIBUTES])


def build_attribute_periods(device_hours: DataFrame) -> DataFrame:
    """Collapse :func:`hourly_values` output to one row per run of the same ``attribute_value``.

    ``valid_from`` is the period's first hour, and ``valid_to`` is the start of the next period, or
    null for the latest. Inactivity and null values do not end a period, and only hours with a
    non-null value count as ``observed_hours``.
    """
    return _merge_consecutive_values(_build_observations(device_hours))


def rebuild_reopened_periods(
    reopened: DataFrame, existing_hours: DataFrame, new_hours: DataFrame
) -> DataFrame:
    """Recompute the ``reopened`` periods to incorporate ``new_hours``.

    ``reopened`` holds each device's periods that last at least until its first new hour, and
    ``existing_hours`` holds its previously ingested rows from that hour on. Both store that hour
    in ``since``. Older rows are not needed: the period that spans ``since`` summarizes them, once
    the reprocessed hours are subtracted.
    """
    before_since_sql = "since - INTERVAL 1 MICROSECOND"
    carried_forward = reopened.selectExpr(
        *_SERIES_KEY,
        f"least(valid_from, {before_since_sql}) AS hs",
        "if(valid_from < since, attribute_value, NULL) AS value",
        "observed_hours AS hours",
    )
    retractions = _build_observations(existing_hours).selectExpr(
        *_SERIES_KEY, f"{before_since_sql} AS hs", "-hours hours"
    )
    reprocessed = _build_observations(
        hourly_values(union_all([existing_hours, new_hours]))
    )
    return _merge_consecutive_values(
        union_all([carried_forward, retractions, reprocessed])
    )


def is_valid_before(as_of: date) -> Column:
    """Check whether a period is its attribute's latest to start before a date or timestamp."""
    has_ended = col("valid_to") < literal(as_of)
    return (col("valid_from") < literal(as_of)) & ~coalesce(has_ended, lit(False))


def get_audience_as_of(
    periods: DataFrame, conditions: Conditions, as_of: date
) -> DataFrame:
    """Return the devices whose last known values before ``as_of`` meet all conditions."""
    attribute_cols = [
        F.max(when(col("attribute") == name, col("attribute_value"))).alias(name)
        for name in TRACKED_ATTRIBUTES
    ]
    devices = (
        periods.where(is_valid_before(as_of)).groupBy("device_id").agg(*attribute_cols)
    )
    return devices.where(matches_all_conditions(devices, conditions)).select(
        "device_id"
    )


def _build_observations(device_hours: DataFrame) -> DataFrame:
    """Run-length encode each device ``attribute`` as a ``value`` lasting ``hours`` from ``hs``.

    Each hour is shuffled as one wide row, then unpivoted to keep only the attributes that changed
    since the previous hour. Downstream windows reuse that partitioning by device.
    """
    keys = device_hours.drop("day", *TRACKED_ATTRIBUTES).columns
    device_window = Window.partitionBy("device_id").orderBy("hs")
    unbounded_window = device_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lag_cols = {
        f"previous_{name}": lag(name).over(device_window)
        for name in ("hs", *TRACKED_ATTRIBUTES)
    }
    hours_left = (
        count("*").over(unbounded_window) - row_number().over(device_window) + 1
    )
    stack_args = ", ".join(
        f"'{name}', {name}, previous_{name}" for name in TRACKED_ATTRIBUTES
    )
    unpivoted = device_hours.withColumns(
        {**lag_cols, "hours_left": hours_left}
    ).selectExpr(
        *keys,
        "previous_hs",
        "hours_left",
        f"stack({len(TRACKED_ATTRIBUTES)}, {stack_args}) AS (attribute, value, previous_value)",
    )
    # Start a new run after a null timestamp, or the following hours' period would have no start.
    changes = unpivoted.where("previous_hs IS NULL OR NOT value <=> previous_value")
    run_length = col("hours_left") - lead("hours_left", default=0).over(
        _series_window()
    )
    observations = changes.select(
        *keys, "attribute", "value", run_length.alias("hours")
    )
    return observations.where("value IS NOT NULL")


def _series_window() -> WindowSpec:
    return Window.partitionBy(*_SERIES_KEY).orderBy("hs", asc_nulls_last("value"))


def _merge_consecutive_values(observations: DataFrame) -> DataFrame:
    """Merge consecutive equal values into periods. Null values contribute only their ``hours``."""
    series_window = _series_window()
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    has_changed = col("value") != last("value", ignorenulls=True).over(preceding_window)
    runs = (
        observations.withColumn("changed", has_changed)
        .withColumn("run", count_if("changed").over(series_window))
        .groupBy(*_SERIES_KEY, "run")
        .agg(
            *exprs(
                "max(value) AS attribute_value",
                "min(if(value IS NULL, NULL, hs)) AS valid_from",
                "sum(hours) AS observed_hours",
            )
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy(*_SERIES_KEY).orderBy("valid_from")
    )
    return runs.select(
        *_SERIES_KEY,
        "attribute_value",
        "valid_from",
        valid_to.alias("valid_to"),
        "observed_hours",
    )
