"""A/A tests on real devices, to check that the sizing t-test has its nominal Type I error rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from armsize.functions import ttest
from armsize.functions.frames import exprs, explode_trials
from armsize.functions.statistics import sample_variance, deterministic_uniform


def estimate_false_positive_rates(
    adjusted: DataFrame, splits: int = 200, alpha: float = 0.05
) -> DataFrame:
    """Run t-tests on repeated 50/50 splits of untreated devices, per metric and segment.

    ``adjusted`` comes from :func:`armsize.operators.cuped.apply_cuped`. Sizing assumes independent
    units and an approximately normal mean. If both hold, ``false_positive_rate`` is near ``alpha``
    and ``error_ratio``, the observed standard error of the difference over the predicted one, is
    near 1. If the ratio exceeds 1, multiply the reported sample size by its square.
    """
    keys = ["metric_name", "segment"]
    units = explode_trials(
        adjusted.select(*keys, "device_id", "cuped_result"), "split", splits
    )
    arms = units.withColumn(
        "treated", deterministic_uniform("arm", "device_id", "split") < 0.5
    ).selectExpr(
        *keys,
        "split",
        "if(treated, cuped_result, NULL) AS a",
        "if(treated, NULL, cuped_result) AS b",
    )
    split_stats = (
        arms.groupBy(*keys, "split")
        .agg(
            *exprs(
                "count(a) AS a_units",
                "count(b) AS b_units",
                "avg(a) - avg(b) AS difference",
            ),
            *[sample_variance(arm).alias(f"{arm}_variance") for arm in "ab"],
        )
        .selectExpr(
            *keys,
            "difference",
            "a_units + b_units - 2 AS freedom",
            "((a_units - 1) * a_variance + (b_units - 1) * b_variance) AS squares",
            "try_divide(squares * (freedom + 2), double(freedom) * a_units * b_units) AS predicted",
        )
        .where("predicted > 0")
    )
    p_value = ttest.two_sided_p_value(
        expr("difference / sqrt(predicted)"), col("freedom")
    )
    return (
        split_stats.withColumn("rejects", p_value < alpha)
        .groupBy("metric_name", col("segment").alias("platform"))
        .agg(
            *exprs(
                "count(*) AS splits",
                "avg(int(rejects)) AS false_positive_rate",
                "sqrt(avg(difference * difference) / avg(predicted)) AS error_ratio",
            )
        )
    )
