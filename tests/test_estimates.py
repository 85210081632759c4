"""Tests that sketch, sampling and bootstrap estimates stay within their error bounds."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from armsize import Sources
from armsize.operators.sampling import bootstrap_sample_sizes, sample_devices
from armsize.plans.loads import write_device_samples
from armsize.queries import (
    audiences,
    audiences_sql,
    designs,
    variance,
    variance_sql,
    warehouse,
)
from armsize.storage import StoredTable
from tests import t_distribution
from tests.compare import assert_rows, run_sql, sql_records
from tests.tables import WINDOW, make_daily_row, make_df


@pytest.mark.parametrize("tables", ["large", "messy", "empty"])
@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (audiences.approx_audience_sizes, audiences_sql.EXACT_AUDIENCE_SIZES),
        (audiences.approx_rolling_reach, audiences_sql.EXACT_ROLLING_REACH),
    ],
    ids=["audience_sizes", "rolling_reach"],
)
def test_approx_device_counts_are_within_five_percent(
    spark, request, query, exact, tables
):
    folder = request.getfixturevalue(tables)
    exact_counts = {row[:3]: row[3] for row in run_sql(folder, exact)[1]}
    estimates = query(spark, folder).collect()
    assert_rows([row[:3] for row in estimates], exact_counts)
    for *key, approx_count in estimates:
        assert abs(approx_count - exact_counts[tuple(key)]) <= max(
            3, 0.05 * exact_counts[tuple(key)]
        )


@pytest.mark.parametrize("tables", ["large", "messy", "empty"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    folder = request.getfixturevalue(tables)
    daily_hours_sql = """
        SELECT platform, list(hours ORDER BY hours)
        FROM (SELECT platform,
                     sum(coalesce(tvt_sec, 0) + coalesce(linear_tvt_sec, 0)) / 3600 AS hours
              FROM device_daily WHERE ds BETWEEN '2024-01-01' AND '2024-01-28'
              GROUP BY platform, device_id, ds)
        WHERE hours > 0 GROUP BY platform"""
    hours = {
        platform: np.array(values)
        for platform, values in run_sql(folder, daily_hours_sql)[1]
    }
    rows = designs.approx_daily_hours_quantiles(spark, folder).collect()
    assert_rows(
        [row[:2] for row in rows], [(p, q) for p in hours for q in (50, 90, 95, 99)]
    )
    for row in rows:
        values = hours[row.platform]
        assert (row.device_days, row.over_cap) == (len(values), (values > 4).sum())
        ranks = np.flatnonzero(values == row.hours) + 1
        assert np.abs(ranks - row.percent / 100 * len(values)).min() <= 1 + 0.001 * len(
            values
        )


def test_device_samples_are_complete_nested_and_correctly_sized(spark, large):
    counts_sql = "SELECT device_id, count(*) FROM event_log WHERE device_id IS NOT NULL GROUP BY 1"
    event_counts = dict(run_sql(large, counts_sql)[1])
    sampled_ids = defaultdict(set)
    for row in warehouse.event_device_sample(spark, large).collect():
        assert row.event_rows == event_counts[row.device_id]
        sampled_ids[row.one_in].add(row.device_id)
    assert sampled_ids[1000] <= sampled_ids[100] <= sampled_ids[10]
    for sample_factor in (10, 100, 1000):
        expected = len(event_counts) / sample_factor
        assert abs(len(sampled_ids[sample_factor]) - expected) <= 3 + 5 * math.sqrt(
            expected
        )


def test_sampling_preserves_events_and_depends_only_on_device_id(
    spark, messy, tmp_path
):
    events = Sources.from_folder(spark, messy).events
    sampled_ids = {
        row.device_id
        for row in write_device_samples(events, str(tmp_path), [2]).collect()
    }
    stored_df = StoredTable(spark, str(tmp_path)).read().drop("one_in")
    assert_rows(
        stored_df, [row for row in events.collect() if row.device_id in sampled_ids]
    )

    subset_sample_df = sample_devices(
        events.where("device_id > 30").repartition(5), [2]
    )
    assert {row.device_id for row in subset_sample_df.collect()} == {
        device for device in sampled_ids if device > 30
    }


def test_ten_percent_sample_approximates_population_statistics(spark, large, empty):
    outcomes = pd.DataFrame(sql_records(large, variance_sql.DEVICE_OUTCOMES))
    outcomes = outcomes[outcomes.earlier_days + outcomes.later_days > 0]
    x = outcomes.metric_covariate
    y = outcomes.metric_result
    n = len(outcomes)
    adjusted = y - x.cov(y) * (n - 1) / (x.var() * n) * (x - x.mean())

    (estimate,) = variance.cuped_from_device_sample(spark, large).collect()
    assert estimate.observations == pytest.approx(n, abs=15 * math.sqrt(n))
    assert estimate.avg_cuped_result == pytest.approx(
        adjusted.mean(), abs=15 * y.std() / math.sqrt(n)
    )
    assert estimate.std_cuped_result == pytest.approx(
        adjusted.std(), rel=30 / math.sqrt(n)
    )
    assert_rows(variance.cuped_from_device_sample(spark, empty), [(0, None, None)])


def test_bootstrap_interval_matches_numpy_resampling(spark, folder):
    segment_results_sql = f"""
        SELECT segment, list(metric_result)
        FROM (SELECT DISTINCT device_id, unnest(['ALL', platform_type]) AS segment FROM device_daily
              WHERE ds BETWEEN '2024-01-15' AND '2024-01-28')
        JOIN ({variance_sql.DEVICE_OUTCOMES}) USING (device_id)
        WHERE segment IS NOT NULL GROUP BY segment HAVING count(*) >= 30"""
    results = dict(run_sql(folder, segment_results_sql)[1])
    intervals = designs.bootstrap_sample_interval(spark, folder).collect()
    assert_rows(
        [row[:2] for row in intervals], [(name, len(y)) for name, y in results.items()]
    )
    for row in intervals:
        values = sorted(results[row.platform])
        resamples = np.random.default_rng(0).choice(values, (20000, row.devices))
        cv_percentiles = np.percentile(
            resamples.std(1, ddof=1) / resamples.mean(1), [0.3, 7, 93, 99.7]
        )
        bounds = [
            t_distribution.first_arm(0.01 / cv, 0.05, 0.8) for cv in cv_percentiles
        ]
        assert bounds[0] <= row.sample_low <= bounds[1]
        assert bounds[2] <= row.sample_high <= bounds[3]


def test_bootstrap_skips_small_segments_and_zero_variance_resamples(spark):
    rows = [make_daily_row(device, 20, tvt_sec=700) for device in range(30)]
    rows += [
        make_daily_row(device, 21, platform_type="WEB", tvt_sec=None)
        for device in range(29)
    ]
    intervals = bootstrap_sample_sizes(make_df(spark, "device_daily", rows), WINDOW)
    assert_rows(intervals, [("ALL", 30, None, None), ("OTT", 30, None, None)])
