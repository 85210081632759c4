"""Aggregate daily values into analysis units: one result and covariate per device and platform."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from armsize.functions.frames import exprs
from armsize.operators.daily_values import (
    DAILY_CAP_KEY,
    merge_partial_aggregates,
    capped,
    merge_first_views,
    add_partial_aggregates,
)
from armsize.operators.metrics import Metric, Metrics, resolve_metrics
from armsize.settings import PERIOD_DAYS

UNIT_KEY = ("first_exposure_ds", "device_id", "platform", "platform_type")

_IS_POST_EXPOSURE = "ds >= first_exposure_ds"
_OVER_DEVICE_PLATFORM = "OVER (PARTITION BY device_id, platform, first_exposure_ds)"


def compute_unit_metrics(
    panel: DataFrame, metrics: Metrics, before_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return one row per unit and metric, with ``metric_result`` and ``metric_covariate``.

    The result aggregates the days on or after exposure; a device active only before exposure gets
    0, or null for an average. The covariate aggregates the pre-exposure period. A device first seen
    before that period could have been active during it, so each of its post-exposure rows
    contributes a 0, while a new device's covariate stays null.

    If a device's platform has multiple platform types, it gets one row per type, all with the same
    values.
    """
    metrics = resolve_metrics(metrics)
    metric_structs = [
        struct(
            lit(metric.label).alias("metric_name"),
            *exprs(
                f"result_{i} AS metric_result", f"covariate_{i} AS metric_covariate"
            ),
            expr(f"kept_{i} AS kept"),
        )
        for i, metric in enumerate(metrics)
    ]
    wide_metrics = compute_wide_unit_metrics(panel, metrics, before_days)
    return (
        wide_metrics.select(*UNIT_KEY, inline(array(*metric_structs)))
        .where("kept")
        .drop("kept")
    )


def compute_wide_unit_metrics(
    panel: DataFrame, metrics: Sequence[Metric], before_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return one row per unit, with ``kept_<i>``, ``result_<i>`` and ``covariate_<i>`` per metric.

    Rows are pre-aggregated, so even the most active device reaches the final shuffle as one row per
    platform and platform type (and per day, if any metric is capped). That shuffle partitions by
    device, so downstream joins and windows on the device can reuse the partitioning.
    """
    partials = add_partial_aggregates(panel, metrics)
    # Merging first views is a no-op if the days are then aggregated with the same function.
    if any(
        metric.merge_first_views not in (None, metric.collect) for metric in metrics
    ):
        partials = merge_first_views(partials, metrics)
    metrics = [replace(metric, merge_first_views=None) for metric in metrics]
    is_tenured = f"device_first_seen_ts < date_sub(first_exposure_ds, {before_days})"
    partials = partials.withColumn("tenured", expr(is_tenured))

    partial_exprs = exprs(
        *[
            sql
            for i, metric in enumerate(metrics)
            for sql in _partial_aggregate_exprs(i, metric)
        ]
    )
    if any(metric.daily_cap is not None for metric in metrics):
        daily_partials = merge_partial_aggregates(
            partials, [*UNIT_KEY, "ds", "tenured"], metrics
        ).repartition("device_id")
        unit_partials = (
            _apply_caps(daily_partials, metrics).groupBy(*UNIT_KEY).agg(*partial_exprs)
        )
    else:
        unit_partials = (
            partials.groupBy(*UNIT_KEY).agg(*partial_exprs).repartition("device_id")
        )

    final_exprs = [
        f"{_final_aggregate_expr(col_name, metric)} AS {col_name}"
        for i, metric in enumerate(metrics)
        for col_name in (f"result_{i}", f"covariate_{i}")
    ]
    return unit_partials.selectExpr(
        *UNIT_KEY, *[f"kept_{i}" for i in range(len(metrics))], *final_exprs
    )


def _apply_caps(daily_partials: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Recompute partial aggregates as if each input row's value were its capped daily total."""
    total_cols, capped_cols = {}, {}
    for i, metric in enumerate(metrics):
        if metric.daily_cap is not None:
            total_col = f"total_{i}"
            multiplier = "1" if metric.collect == "MAX" else f"rows_{i}"
            total_cols[total_col] = expr(
                f"sum(value_{i}) OVER (PARTITION BY {', '.join(DAILY_CAP_KEY)})"
            )
            capped_cols[f"value_{i}"] = expr(
                f"{capped(total_col, metric)} * {multiplier}"
            )
            capped_cols[f"known_{i}"] = expr(f"if({total_col} IS NULL, 0, rows_{i})")
    return daily_partials.withColumns(total_cols).withColumns(capped_cols)


def _partial_aggregate_exprs(i: int, metric: Metric) -> list[str]:
    """Return SQL that merges a metric's partial aggregates by device, platform and platform type."""
    agg_func = "max" if metric.collect == "MAX" else "sum"
    default_result = "NULL" if metric.collect == "AVG" else "0D"
    has_rows = f"rows_{i} > 0"
    value_col = f"value_{i}"
    partial_exprs = [
        f"bool_or({has_rows}) AS kept_{i}",
        f"{agg_func}(if({has_rows}, if({_IS_POST_EXPOSURE}, {value_col}, {default_result}), NULL)) AS result_{i}",
        f"{agg_func}(if({has_rows}, if({_IS_POST_EXPOSURE}, if(tenured, 0D, NULL), {value_col}), NULL)) AS covariate_{i}",
    ]
    count_exprs = [
        f"sum(if({_IS_POST_EXPOSURE}, known_{i}, 0)) AS result_{i}_days",
        f"sum(if({_IS_POST_EXPOSURE}, if(tenured, rows_{i}, 0), known_{i})) AS covariate_{i}_days",
    ]
    return partial_exprs + count_exprs if metric.collect == "AVG" else partial_exprs


def _final_aggregate_expr(col_name: str, metric: Metric) -> str:
    total = f"sum({col_name}) {_OVER_DEVICE_PLATFORM} / {metric.divisor}"
    return {
        "SUM": total,
        "MAX": f"max({col_name}) {_OVER_DEVICE_PLATFORM} / {metric.divisor}",
        "AVG": f"try_divide({total}, sum({col_name}_days) {_OVER_DEVICE_PLATFORM})",
        "SUMGREATERTHAN": f"if({total} > 1, 1D, 0D)",
    }[metric.collect]
