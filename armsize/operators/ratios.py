"""Metrics that are the ratio of two totals, such as viewing hours per visit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from armsize.functions.frames import exprs
from armsize.operators.daily_values import add_partial_aggregates
from armsize.operators.metrics import Metric, resolve_metrics
from armsize.operators.segments import explode_segments
from armsize.settings import InvalidSettings

# A variance below this fraction of the terms it is computed from is floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def compute_ratio_statistics(
    panel: DataFrame, ratios: Mapping[str, tuple[Metric | str, Metric | str]]
) -> DataFrame:
    """Compute device count, post-exposure ``ratio_of_totals`` and ``unit_std`` by label and segment.

    The randomization unit is the device, so visit-level variance would underestimate the sample
    size. By the delta method (Deng, Knoblich and Lu, KDD 2018), the ratio varies like the mean of
    ``(numerator - ratio * denominator) / mean(denominator)`` over devices; ``unit_std`` is the
    standard deviation of that per-device value.

    Each device is one unit in each of its segments, with its rows in that segment summed across
    platforms. Nulls count as 0. The numerator and denominator must be uncapped sums.
    """
    metrics = resolve_metrics([operand for pair in ratios.values() for operand in pair])
    if any(
        metric.collect != "SUM" or metric.daily_cap is not None for metric in metrics
    ):
        raise InvalidSettings("the parts of a ratio must be sums without a daily cap")
    total_exprs = [
        f"coalesce(sum(if(ds >= first_exposure_ds, value_{i}, 0)), 0) / {m.divisor} AS total_{i}"
        for i, m in enumerate(metrics)
    ]
    ratio_structs = []
    for label, operands in ratios.items():
        numerator_idx, denominator_idx = (
            metrics.index(*resolve_metrics(operand)) for operand in operands
        )
        operand_columns = exprs(
            f"total_{numerator_idx} AS top", f"total_{denominator_idx} AS bottom"
        )
        ratio_structs.append(struct(lit(label).alias("metric_name"), *operand_columns))
    device_totals = (
        explode_segments(add_partial_aggregates(panel, metrics))
        .groupBy("segment", "device_id")
        .agg(*exprs(*total_exprs))
        .select("segment", inline(array(*ratio_structs)))
    )
    moments = device_totals.groupBy("metric_name", "segment").agg(
        *exprs(
            "count(*) AS size",
            "try_divide(sum(top), sum(bottom)) AS r",
            "abs(avg(bottom)) AS scale",
            "var_samp(top) AS top_variance",
            "var_samp(bottom) AS bottom_variance",
            "covar_samp(top, bottom) AS covariance",
        )
    )
    return moments.selectExpr(
        "*",
        "top_variance + r * r * bottom_variance AS terms",
        "terms - 2 * r * covariance AS rest",
    ).selectExpr(
        "metric_name",
        "segment AS platform",
        "size",
        "r AS ratio_of_totals",
        f"try_divide(sqrt(if(rest <= {_ROUNDING_TOLERANCE} * terms, 0, rest)), scale) AS unit_std",
    )
