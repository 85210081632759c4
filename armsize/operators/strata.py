"""Cluster devices by pre-exposure behaviour for stratified randomization."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, expr, struct

from armsize.functions.calendar import in_date_range
from armsize.functions.frames import exprs
from armsize.functions.statistics import sample_variance
from armsize.operators.metrics import SECONDS_PER_HOUR
from armsize.settings import AnalysisWindow
from armsize.storage import snapshot

_STRATIFICATION_FEATURES = {
    "demand_level": ("tvt_sec", SECONDS_PER_HOUR),
    "linear_level": ("linear_tvt_sec", SECONDS_PER_HOUR),
    "visit_level": ("visit_total_count", 1),
}

# Centroids are rounded to this many decimals so results do not depend on task completion order.
_DECIMALS = 7


def assign_behaviour_strata(
    daily: DataFrame, window: AnalysisWindow, strata: int = 6
) -> DataFrame:
    """Return each device's log-scaled viewing, live viewing and visits, and its ``stratum``."""
    feature_exprs = [
        f"log1p(greatest(sum({measure}), 0) / {divisor}) AS {feature}"
        for feature, (measure, divisor) in _STRATIFICATION_FEATURES.items()
    ]
    pre_exposure = daily.where(in_date_range("ds", window.start, window.exposure))
    device_features = snapshot(
        pre_exposure.groupBy("device_id").agg(*exprs(*feature_exprs)), "behaviour"
    )
    return k_means(
        device_features, list(_STRATIFICATION_FEATURES), strata
    ).withColumnRenamed("cluster", "stratum")


def compute_stratified_statistics(outcomes: DataFrame, strata: DataFrame) -> DataFrame:
    """Return the mean and standard deviation of ``metric_result`` per randomization ``method``.

    ``at_random`` uses the total variance, while ``within_strata`` uses only the pooled
    within-stratum variance. Devices with no pre-exposure activity form an additional stratum.
    """
    stratum_stats = (
        outcomes.join(strata.select("device_id", "stratum"), "device_id", "left")
        .groupBy("stratum")
        .agg(
            *exprs("count(*) AS n", "avg(metric_result) AS y"),
            sample_variance("metric_result"),
        )
        .toDF("stratum", "n", "y", "variance")
    )
    pooled = stratum_stats.agg(
        *exprs(
            "double(sum(n)) AS observations",
            "sum(n * y) / sum(n) AS mean",
            "coalesce(sum((n - 1) * variance), 0) AS inside",
            "sum(n * y * y) - pow(sum(n * y), 2) / sum(n) AS across",
            "min(y) < max(y) AS differ",
            "count(*) AS strata",
        )
    )
    total_sum_squares = "inside + if(differ, greatest(across, 0), 0)"
    stack_expr = f"""stack(2,
        'at_random', sqrt(try_divide({total_sum_squares}, observations - 1)),
        'within_strata', sqrt(try_divide(inside, observations - strata))) AS (method, deviation)"""
    return pooled.where("strata > 0").selectExpr("observations", "mean", stack_expr)


def k_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    num_clusters: int,
    tolerance: float = 0.01,
    max_iterations: int = 1000,
) -> DataFrame:
    """Add ``cluster``, numbered from 1 along the first feature. Scans ``points`` once per iteration.

    Lloyd's algorithm is initialized with roughly equal-sized buckets of the first feature and can
    only improve on them. Unlike random initialization, this gives the same clusters regardless of
    partitioning. It converges when the fraction of reassigned points is at most ``tolerance``, and
    raises ``ArithmeticError`` if it does not converge within ``max_iterations``.
    """
    assignment = _assign_quantile_buckets(points, feature_cols[0], num_clusters)
    centroids, _ = _update_centroids(points, feature_cols, assignment, assignment)
    for _ in range(max_iterations):
        while 0 < len(centroids) < num_clusters and (
            outlier := _find_farthest_point(points, feature_cols, centroids)
        ):
            centroids.append(outlier)
        prev_assignment = assignment
        assignment = _nearest_centroid(feature_cols, centroids)
        num_centroids = len(centroids)
        new_centroids, reassigned_fraction = _update_centroids(
            points, feature_cols, assignment, prev_assignment
        )
        if reassigned_fraction <= tolerance and len(new_centroids) == num_centroids:
            return points.withColumn(
                "cluster", _nearest_centroid(feature_cols, sorted(centroids))
            )
        centroids = new_centroids
    raise ArithmeticError(f"the clusters did not settle in {max_iterations} passes")


def _assign_quantile_buckets(
    points: DataFrame, feature_col: str, num_buckets: int
) -> Column:
    """Assign quantile buckets from a histogram of 0.001-wide bins (under 44,000 for a log total)."""
    bin_expr = f"floor({feature_col} * 1000)"
    histogram = np.array(
        sorted(points.groupBy(expr(bin_expr)).count().collect()) or [(0, 0)]
    )
    cumulative_counts = histogram[:, 1].cumsum()
    splits = histogram[
        np.searchsorted(
            cumulative_counts,
            cumulative_counts[-1] * np.arange(1, num_buckets) / num_buckets,
        ),
        0,
    ]
    return expr(
        " + ".join(
            ["1", *[f"int({bin_expr} > {split})" for split in np.unique(splits)]]
        )
    )


def _update_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    assignment: Column,
    prev_assignment: Column,
) -> tuple[list[list[float]], float]:
    """Return the centroid of each non-empty cluster and the fraction of points reassigned."""
    cluster_stats = (
        points.withColumns({"cluster": assignment, "before": prev_assignment})
        .groupBy("cluster")
        .agg(
            *exprs(
                "count(*)",
                "count_if(cluster <> before)",
                *[f"avg({c})" for c in feature_cols],
            )
        )
        .collect()
    )
    centroids = [
        [round(value, _DECIMALS) for value in row[3:]] for row in sorted(cluster_stats)
    ]
    return centroids, sum(row[2] for row in cluster_stats) / max(
        sum(row[1] for row in cluster_stats), 1
    )


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: list
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if all lie on a centroid."""
    with_distance = points.select(
        array_min(_distances(feature_cols, centroids)).alias("distance"), *feature_cols
    )
    distance, *point = with_distance.agg(F.max(struct("*"))).first()[0]
    return point if distance > len(feature_cols) * 10 ** (-2 * _DECIMALS) else None


def _nearest_centroid(feature_cols: Sequence[str], centroids: list) -> Column:
    distances = _distances(feature_cols, centroids or [[0.0] * len(feature_cols)])
    return array_position(distances, array_min(distances)).cast("int")


def _distances(feature_cols: Sequence[str], centroids: list) -> Column:
    squared_distances = [
        " + ".join(
            f"({c} - {coord!r}D) * ({c} - {coord!r}D)"
            for c, coord in zip(feature_cols, centroid)
        )
        for centroid in centroids
    ]
    return expr(f"array({', '.join(squared_distances)})")
