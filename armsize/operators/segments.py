"""Assign rows to reporting segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from armsize.vocabulary import REPORTED_PLATFORMS


def explode_segments(
    df: DataFrame, platforms: Sequence[str] = REPORTED_PLATFORMS
) -> DataFrame:
    """Explode each row into one row per ``level`` and ``segment`` it belongs to.

    A row belongs to ``ALL``, its platform type if non-null, and its platform if in ``platforms``.
    """
    listed_platform = (
        when(col("platform").isin(*platforms), col("platform")) if platforms else None
    )
    stack_args = (
        "'overall', 'ALL', 'platform_type', platform_type, 'platform', listed_platform"
    )
    return (
        df.withColumn("listed_platform", lit(listed_platform).cast("string"))
        .selectExpr(*df.columns, f"stack(3, {stack_args}) AS (level, segment)")
        .where("segment IS NOT NULL")
    )


def explode_unit_segments(
    units: DataFrame, by: Sequence[str], platforms: Sequence[str] = REPORTED_PLATFORMS
) -> DataFrame:
    """Apply :func:`explode_segments` and set ``counts_device`` on one unit per device and segment.

    Counting that flag gives the distinct devices at a fraction of the cost of a distinct aggregate,
    which would carry every other aggregate through a hash table with a row per device.
    """
    device_key = ", ".join(["device_id", *by])
    ranked = units.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {device_key} ORDER BY platform) AS in_device",
        f"rank() OVER (PARTITION BY {device_key} ORDER BY platform) AS platform_from",
        f"row_number() OVER (PARTITION BY {device_key}, platform_type ORDER BY platform) AS in_type",
    )
    counts_device = """CASE level WHEN 'overall' THEN in_device = 1
                                  WHEN 'platform' THEN in_device = platform_from
                                  ELSE in_type = 1 END AS counts_device"""
    segmented = explode_segments(ranked, platforms)
    return segmented.selectExpr(*units.columns, "level", "segment", counts_device)
