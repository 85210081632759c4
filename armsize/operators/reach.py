"""Audience reach: distinct device counts and their growth over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, hll_sketch_agg, hll_union_agg

from armsize.functions.calendar import in_lookback, lookback_dates
from armsize.functions.frames import exprs
from armsize.operators.segments import explode_segments
from armsize.operators.sizing import WEEKLY_REACH
from armsize.settings import AnalysisWindow

# A HyperLogLog sketch of 2^14 registers takes 16 KB at most and has a standard error of 0.8%.
SKETCH_BITS = 14


def unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot string columns into ``attribute`` and ``attribute_value`` rows, keeping nulls."""
    return df.unpivot(list(keep), list(attributes), "attribute", "attribute_value")


def audience_sizes(
    hourly: DataFrame, window: AnalysisWindow, attributes: Sequence[str]
) -> DataFrame:
    """Estimate distinct devices for each attribute value, overall and per platform type.

    Device attributes repeat across hourly rows, so they are deduplicated before the unpivot.
    Sketches are built per platform type only; the overall estimate comes from their union.
    """
    id_columns = ["device_id", "platform_type"]
    profiles = (
        hourly.where(in_lookback("hs", window))
        .select(*id_columns, *attributes)
        .distinct()
    )
    sketches = (
        unpivot_attributes(profiles, attributes, id_columns)
        .groupBy("attribute", "attribute_value", "platform_type")
        .agg(hll_sketch_agg("device_id", SKETCH_BITS).alias("sketch"))
    )
    return (
        explode_segments(sketches, platforms=())
        .groupBy("attribute", "attribute_value", "segment")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS devices"))
    )


def rolling_reach(daily: DataFrame, window_days: Sequence[int]) -> DataFrame:
    """Estimate distinct devices over trailing windows for each segment and day with data.

    Sketches are built once per day and platform, then unioned across segments and windows.
    """
    platform_sketches = daily.groupBy("ds", "platform", "platform_type").agg(
        hll_sketch_agg("device_id", SKETCH_BITS).alias("sketch")
    )
    sketch_union = hll_union_agg("sketch").alias("sketch")
    segment_sketches = (
        explode_segments(platform_sketches).groupBy("segment", "ds").agg(sketch_union)
    )
    trailing_window = "PARTITION BY segment ORDER BY unix_date(ds) RANGE {} PRECEDING"
    estimate_exprs = [
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({trailing_window.format(n - 1)})) AS `{n}`"
        for n in window_days
    ]
    return (
        segment_sketches.selectExpr("segment AS platform", "ds", *estimate_exprs)
        .unpivot(["platform", "ds"], None, "window_days", "devices")
        .withColumn("window_days", col("window_days").cast("int"))
    )


def compute_accrual(daily: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Compute daily new and cumulative devices per segment, plus the assumed linear accrual."""
    new_devices = (
        explode_segments(daily.where(in_lookback("ds", window)))
        .groupBy("segment", "device_id")
        .agg(F.min("ds").alias("ds"))
        .groupBy("segment", "ds")
        .count()
    )
    segment_counts = new_devices.groupBy("segment").agg(
        *exprs(
            "map_from_entries(collect_list(struct(ds, count))) AS by_day",
            "sum(count) AS total",
        )
    )
    day_number = f"(datediff(ds, DATE '{window.start}') + 1)"
    return (
        segment_counts.withColumn("ds", explode(lookback_dates(window)))
        .withColumn("new_devices", expr("coalesce(by_day[ds], 0)"))
        .selectExpr(
            "segment AS platform",
            "ds",
            "new_devices",
            "sum(new_devices) OVER (PARTITION BY segment ORDER BY ds) AS cumulative_devices",
            f"total * {WEEKLY_REACH}D * {day_number} / 7 AS assumed_devices",
        )
    )
