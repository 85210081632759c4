"""Evaluate metrics on the panel.

Metrics are computed in wide format, so any number of them takes a single pass. Each has a *partial
aggregate* of three columns: the number of panel rows that pass its filter (``rows_<i>``), their
non-null value count (``known_<i>``), and their sum or maximum (``value_<i>``, before the divisor is
applied). Partial aggregates can be merged to roll up to the unit level. Window partitions contain
only the panel rows of one device and day, never raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct, when

from armsize.functions.calendar import in_first_week
from armsize.functions.frames import exprs
from armsize.functions.predicates import all_of
from armsize.operators.metrics import Metric, Metrics, resolve_metrics
from armsize.operators.panel import DEVICE_DAY_KEY, VISITOR_DAY_KEY

DAILY_CAP_KEY = ("device_id", "platform", "first_exposure_ds", "ds")


def compute_metric_values(panel: DataFrame, metrics: Metrics) -> DataFrame:
    """Return daily metric values in long format, one row per metric and matching panel row."""
    metrics = resolve_metrics(metrics)
    cap_window = f"PARTITION BY {', '.join(DAILY_CAP_KEY)}"
    visitor_day_window = f"PARTITION BY {', '.join(VISITOR_DAY_KEY)}, first_exposure_ds"
    is_first = (
        f"row_number() OVER ({visitor_day_window} ORDER BY device_first_view_ts) = 1"
    )
    window_exprs = {}
    for i, metric in enumerate(metrics):
        if metric.daily_cap is not None:
            window_exprs[f"value_{i}"] = capped(
                f"sum(value_{i}) OVER ({cap_window})", metric
            )
        elif metric.merge_first_views:
            window_exprs[f"value_{i}"] = (
                f"{metric.merge_first_views}(value_{i}) OVER ({visitor_day_window})"
            )
            window_exprs[f"rows_{i}"] = (
                f"if({is_first}, max(rows_{i}) OVER ({visitor_day_window}), 0)"
            )
    partials = add_partial_aggregates(
        panel.repartition(*DEVICE_DAY_KEY) if window_exprs else panel, metrics
    )
    return _unpivot_metrics(
        partials.withColumns({name: expr(sql) for name, sql in window_exprs.items()}),
        metrics,
    )


def add_partial_aggregates(panel: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Initialize each metric's partial aggregate columns on every panel row."""
    partial_cols = {}
    for i, metric in enumerate(metrics):
        row_filter = _build_metric_filter(metric)
        partial_cols[f"rows_{i}"] = when(row_filter, 1).otherwise(0)
        partial_cols[f"value_{i}"] = when(
            row_filter, _to_column(metric.value).cast("double")
        )
    non_null_counts = [
        f"int(value_{i} IS NOT NULL) AS known_{i}" for i in range(len(metrics))
    ]
    return panel.withColumns(partial_cols).selectExpr("*", *non_null_counts)


def merge_partial_aggregates(
    partials: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Group by ``keys`` and merge each metric's partial aggregates."""
    agg_exprs = []
    for i, metric in enumerate(metrics):
        use_max = metric.collect == "MAX" and metric.daily_cap is None
        value_agg = metric.merge_first_views or ("MAX" if use_max else "SUM")
        count_agg = "MAX" if metric.merge_first_views else "SUM"
        agg_exprs += [
            f"{count_agg}({name}_{i}) AS {name}_{i}" for name in ("rows", "known")
        ]
        agg_exprs.append(f"{value_agg}(value_{i}) AS value_{i}")
    return partials.groupBy(*keys).agg(*exprs(*agg_exprs))


def merge_first_views(partials: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Merge rows that differ only in their first view.

    They count as a single row for metrics that set ``merge_first_views``.
    """
    return merge_partial_aggregates(
        partials, [*VISITOR_DAY_KEY, "first_exposure_ds"], metrics
    )


def capped(total_sql: str, metric: Metric) -> str:
    """Return SQL that applies the metric's daily cap. Unlike ``least``, it preserves nulls."""
    cap = f"{float(metric.daily_cap * metric.divisor)}D"
    return f"if({total_sql} > {cap}, {cap}, {total_sql})"


def _unpivot_metrics(partials: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    metric_structs = [
        struct(
            lit(metric.label).alias("metric_name"),
            expr(f"'{metric.collect}' AS metric_collection_method"),
            *exprs(
                f"value_{i} / {metric.divisor} AS metric_value", f"rows_{i} > 0 AS kept"
            ),
        )
        for i, metric in enumerate(metrics)
    ]
    return (
        partials.select(*VISITOR_DAY_KEY, inline(array(*metric_structs)))
        .where("kept")
        .select(
            "metric_name", "metric_collection_method", *VISITOR_DAY_KEY, "metric_value"
        )
    )


def _to_column(expression: Column | str) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def _build_metric_filter(metric: Metric) -> Column:
    predicates = [] if metric.row_filter is None else [_to_column(metric.row_filter)]
    if metric.first_week_of:
        predicates.append(in_first_week(metric.first_week_of))
    return all_of(predicates)
