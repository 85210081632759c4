"""Evaluate alternative CUPED covariates: other metrics, longer histories and regression models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, floor, inline, lit, struct

from armsize.functions.calendar import in_lookback
from armsize.functions.frames import exprs
from armsize.functions.statistics import deterministic_uniform
from armsize.operators.cuped import compute_cuped_statistics
from armsize.operators.metrics import Metrics, resolve_metrics
from armsize.operators.regression import predict_out_of_fold, fit_least_squares
from armsize.operators.units import compute_wide_unit_metrics
from armsize.operators.viewing import (
    device_days,
    compute_device_outcomes,
    sum_hours_where,
)
from armsize.settings import AnalysisWindow
from armsize.storage import snapshot

_PRE_EXPOSURE_MEASURES = {
    "linear_hours": sum_hours_where("days_ago > 0", "linear_sec"),
    "visits": "sum(if(days_ago > 0, visits, 0))",
    "active_days": "count_if(days_ago > 0)",
}

# Per-device features for the prediction model. All use only pre-exposure data.
_HISTORY_FEATURES = {
    "last_days_hours": sum_hours_where("days_ago BETWEEN 1 AND 3"),
    "last_week_hours": sum_hours_where("days_ago BETWEEN 1 AND 7"),
    "last_month_hours": sum_hours_where("days_ago BETWEEN 1 AND 28"),
    "hours_per_day_known": f"{sum_hours_where('days_ago > 0')} / (greatest(max(days_ago), 0) + 3)",
    "last_week_days": "count_if(days_ago BETWEEN 1 AND 7)",
    "freshness": "1 / min(if(days_ago > 0, days_ago, NULL))",
}


def compare_covariates(panel: DataFrame, metrics: Metrics) -> DataFrame:
    """Compute each metric's variance ratio with each metric's pre-exposure value as covariate."""
    metrics = resolve_metrics(metrics)
    metric_pairs = [
        struct(
            lit(metric.label).alias("metric_name"),
            lit(covariate.label).alias("covariate_name"),
            *exprs(
                f"result_{i} AS metric_result", f"covariate_{j} AS metric_covariate"
            ),
            expr(f"kept_{i} AS kept"),
        )
        for i, metric in enumerate(metrics)
        for j, covariate in enumerate(metrics)
    ]
    units = (
        compute_wide_unit_metrics(panel, metrics)
        .select("device_id", inline(array(*metric_pairs)))
        .where("kept")
    )
    keys = ["metric_name", "covariate_name"]
    return compute_cuped_statistics(units, keys).select(
        *keys, "theta", "variance_ratio"
    )


def compare_history_lengths(
    daily: DataFrame, window: AnalysisWindow, measure: str, history_days: Sequence[int]
) -> DataFrame:
    """Compute the CUPED variance ratio for each pre-exposure period length in ``history_days``.

    Units are the device and platform pairs active after exposure, the same for every length.
    """
    exposure_date = f"DATE '{window.exposure}'"
    covariates = [
        f"coalesce(sum(if(datediff({exposure_date}, ds) BETWEEN 1 AND {days}, amount, NULL)),"
        f" max(if(ds >= {exposure_date} AND device_first_seen_ts < date_sub({exposure_date}, {days}), 0, NULL)))"
        f" AS `{days}`"
        for days in history_days
    ]
    units = (
        daily.where(
            f"ds >= date_sub({exposure_date}, {max(history_days)}) AND ds < DATE '{window.end}'"
        )
        .withColumn("amount", expr(f"double(coalesce({measure}, 0))"))
        .groupBy("device_id", "platform")
        .agg(
            *exprs(
                f"sum(if(ds >= {exposure_date}, amount, NULL)) AS metric_result",
                *covariates,
            )
        )
        .where("metric_result IS NOT NULL")
        .unpivot(
            ["device_id", "platform", "metric_result"], None, "days", "metric_covariate"
        )
    )
    return compute_cuped_statistics(units, ["days"]).selectExpr(
        "int(days) AS history_days",
        "units",
        "covariate_units",
        "theta",
        "variance_ratio",
    )


def adjust_by_several_covariates(daily: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Adjust each device's capped viewing hours by regression on four pre-exposure measures.

    The least-squares adjustment preserves the mean and never increases the variance.
    """
    daily_activity = device_days(daily.where(in_lookback("ds", window)))
    devices = snapshot(
        compute_device_outcomes(
            daily_activity, window, *_alias_features(_PRE_EXPOSURE_MEASURES)
        ),
        "covariates",
    )
    fit = fit_least_squares(
        devices, ["metric_covariate", *_PRE_EXPOSURE_MEASURES], "metric_result"
    )
    adjusted = col("metric_result") - fit.deviation()
    return devices.select("device_id", "metric_result", adjusted.alias("cuped_result"))


def predict_viewing(
    daily: DataFrame, window: AnalysisWindow, num_folds: int = 5
) -> DataFrame:
    """Predict capped post-exposure hours from each previously seen device's full prior history.

    Each device is scored by a model fitted on the other folds. Its own outcome therefore cannot
    leak into the prediction, which makes the prediction a valid covariate.
    """
    devices = snapshot(
        compute_device_outcomes(
            device_days(daily), window, *_alias_features(_HISTORY_FEATURES)
        )
        .where("freshness IS NOT NULL")
        .withColumn("fresh_rate", expr("hours_per_day_known * freshness"))
        .withColumn(
            "fold", floor(deterministic_uniform("fold", "device_id") * num_folds)
        ),
        "histories",
    )
    features = ["metric_covariate", "fresh_rate", *_HISTORY_FEATURES]
    predicted = predict_out_of_fold(devices, features, "metric_result", "fold")
    return devices.select(
        "device_id", "metric_result", "metric_covariate", predicted.alias("predicted")
    )


def _alias_features(features: dict[str, str]) -> list[str]:
    return [f"{aggregate} AS {name}" for name, aggregate in features.items()]
