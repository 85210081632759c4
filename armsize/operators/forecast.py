"""Forecast which known devices will be active during a test."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from armsize.functions.calendar import in_date_range
from armsize.functions.frames import exprs, explode_matching_labels
from armsize.operators.viewing import device_days, sum_hours_where
from armsize.storage import snapshot

# Per-device model features. To avoid target leakage, they use only days before the cutoff.
_FEATURES = {
    "activity": "ln(count_if(days_ago > 0))",
    "last_week_activity": "log1p(count_if(days_ago BETWEEN 1 AND 7))",
    "last_fortnight_activity": "log1p(count_if(days_ago BETWEEN 1 AND 14))",
    "absence": "ln(min(if(days_ago > 0, days_ago, NULL)))",
    "time_known": "ln(max(days_ago))",
    "viewing": f"log1p({sum_hours_where('days_ago > 0')})",
    "is_new": "max(if(days_ago > 0 AND to_date(device_first_seen_ts) >= ds, 1, 0))",
}

# Light regularization keeps coefficients finite when a feature separates the classes perfectly.
_REG_PARAM = 1e-3
# Round coefficients to this many decimals so results do not depend on task completion order.
_DECIMALS = 4


def forecast_returns(
    daily: DataFrame, cutoff: date, history_days: int = 28, test_days: int = 14
) -> DataFrame:
    """Predict the probability that each device active before ``cutoff`` returns during the test.

    A logistic regression is trained on a cutoff ``test_days`` earlier, so all its labels are known
    by ``cutoff``. ``returned`` is the actual outcome, included for evaluating the forecast.
    """
    training_cutoff = cutoff - timedelta(days=test_days)
    date_filters = {
        day: in_date_range(
            "ds", day - timedelta(days=history_days), day + timedelta(days=test_days)
        )
        for day in (training_cutoff, cutoff)
    }
    features = [
        f"double({aggregate}) AS {name}" for name, aggregate in _FEATURES.items()
    ]
    outcomes = [
        "count_if(days_ago > 0) AS active_days",
        "bool_or(days_ago < 1) AS returned",
    ]
    candidates = snapshot(
        explode_matching_labels(device_days(daily), "cutoff", date_filters)
        .withColumn("days_ago", datediff("cutoff", "ds"))
        .groupBy("cutoff", "device_id")
        .agg(*exprs(*outcomes, *features))
        .where("active_days > 0"),
        "return-candidates",
    )
    probability = _fit_return_probability(
        candidates.where(col("cutoff") == training_cutoff)
    )
    return candidates.where(col("cutoff") == cutoff).select(
        "device_id", "active_days", "returned", probability.alias("probability")
    )


def _fit_return_probability(training: DataFrame) -> Column:
    device_count, returned_count = training.agg(
        *exprs("count(*)", "count_if(returned)")
    ).first()
    if returned_count in (0, device_count):
        return lit((returned_count + 1) / (device_count + 2))
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(training)
    examples = assembled.selectExpr("features", "double(returned) AS label")
    model = LogisticRegression(regParam=_REG_PARAM, maxIter=25).fit(examples)
    weights = zip(["1", *_FEATURES], [model.intercept, *model.coefficients.toArray()])
    logit_sql = " + ".join(
        f"{weight:.{_DECIMALS}f}D * {name}" for name, weight in weights
    )
    return expr(f"1 / (1 + exp(-({logit_sql})))")
