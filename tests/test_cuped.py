"""Tests for CUPED on synthetic units, including A/A tests of the adjusted metric."""

import numpy as np
import pandas as pd
import pytest

from armsize.operators.calibration import estimate_false_positive_rates
from armsize.operators.cuped import (
    apply_cuped,
    fit_cuped,
    summarize_cuped,
    scale_observations,
)
from armsize.queries.variance import aa_test_calibration
from tests.compare import assert_rows

LINE = [(1, 2), (2, 4), (3, 6), (4, 8)]


def units(spark, **metrics):
    """Build a DataFrame of units with null platforms from (covariate, result) pairs per metric."""
    rows = [
        f"('{name}', {device}, {x}, {y})".replace("None", "NULL")
        for name, pairs in metrics.items()
        for device, (x, y) in enumerate(pairs)
    ]
    return spark.sql(
        f"""SELECT metric_name, device_id, string(NULL) AS platform, string(NULL) AS platform_type,
                   double(x) AS metric_covariate, double(y) AS metric_result
            FROM VALUES {", ".join(rows)} t(metric_name, device_id, x, y)"""
    )


def test_theta_includes_units_with_null_covariate(spark):
    units_df = units(
        spark, line=LINE, newcomer=[*LINE, (None, 10)], flat=[(3, 1), (3, 5)]
    )
    assert_rows(
        fit_cuped(units_df).select("metric_name", "segment", "theta"),
        [("line", "ALL", 1.5), ("newcomer", "ALL", 1.2), ("flat", "ALL", None)],
    )
    expected = {
        "line": [4.25, 4.75, 5.25, 5.75],
        "newcomer": [3.8, 4.6, 5.4, 6.2, 10],
        "flat": [1, 5],
    }
    assert_rows(
        apply_cuped(units_df).select("metric_name", "cuped_result"),
        [(name, value) for name, values in expected.items() for value in values],
    )
    assert_rows(
        summarize_cuped(units_df).select(
            "metric_name", "avg_cuped_result", "std_cuped_result"
        ),
        [
            (name, np.mean(values), np.std(values, ddof=1))
            for name, values in expected.items()
        ],
    )


def test_summary_from_moments_matches_per_unit_adjustment(spark):
    rng = np.random.default_rng(3)
    values = [None, None, 0, 0, 1, 2.5, -4, 100]
    cases = {
        f"m{i}": rng.choice(values, (rng.integers(1, 8), 2)).tolist() for i in range(80)
    }
    units_df = units(spark, **cases)
    adjusted = apply_cuped(units_df).toPandas().groupby("metric_name").cuped_result
    summary = summarize_cuped(units_df).toPandas().set_index("metric_name").sort_index()
    np.testing.assert_allclose(summary.avg_cuped_result, adjusted.mean(), atol=1e-6)
    np.testing.assert_allclose(summary.std_cuped_result, adjusted.std(), atol=1e-6)


def test_constant_values_have_exactly_zero_variance_across_partitions(spark):
    units_df = units(spark, same=[(0.1, 0.7)] * 343).repartition(7, "device_id")
    assert fit_cuped(units_df).first().theta is None
    assert summarize_cuped(units_df).first().std_cuped_result == 0


def test_summary_counts_distinct_devices_but_averages_over_units(spark):
    units_df = spark.sql(
        """SELECT 'm' AS metric_name, 1 AS device_id, 'OTT' AS platform_type, *,
                  double(NULL) AS metric_covariate
           FROM VALUES ('ROKU', 2D), ('roku', 4D) t(platform, metric_result)"""
    )
    summary = scale_observations(summarize_cuped(units_df), 1000)
    assert_rows(
        summary.select("platform", "observations", "avg_cuped_result"),
        [("ALL", 1000, 3), ("OTT", 1000, 3), ("ROKU", 1000, 2)],
    )


def test_aa_false_positive_rate_matches_alpha_only_for_independent_units(spark):
    values = np.random.default_rng(5).normal(size=400)
    base_pdf = pd.DataFrame(
        {"device_id": range(400), "cuped_result": values, "metric_name": "m"}
    )
    segments = [
        base_pdf.assign(segment="independent"),
        *[base_pdf.assign(segment="four alike")] * 4,
    ]
    segments.append(base_pdf.assign(segment="constant", cuped_result=0.3))
    segments.append(base_pdf[:1].assign(segment="one device"))
    rates = estimate_false_positive_rates(
        spark.createDataFrame(pd.concat(segments)), splits=1000
    )
    rates_by_segment = {row.platform: row for row in rates.collect()}
    assert rates_by_segment.keys() == {"independent", "four alike"}
    assert rates_by_segment["independent"].false_positive_rate == pytest.approx(
        0.05, abs=0.025
    )
    assert rates_by_segment["independent"].error_ratio == pytest.approx(1, abs=0.08)
    assert rates_by_segment["four alike"].false_positive_rate == pytest.approx(
        0.327, abs=0.05
    )
    assert rates_by_segment["four alike"].error_ratio == pytest.approx(2, abs=0.16)


def test_viewing_hours_pass_aa_calibration(spark, large):
    overall = aa_test_calibration(spark, large).where("platform = 'ALL'").first()
    assert overall.splits == 200
    assert overall.false_positive_rate < 0.12 and 0.8 < overall.error_ratio < 1.25
