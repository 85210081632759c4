"""Test that arm assignment is random, independent and stable, and verify experiment readouts."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from armsize import InvalidSettings, Sources
from armsize.functions.ttest import chi_square_p_value
from armsize.operators.readout import analyze_experiment
from armsize.plans.assignments import assign_arms, assign_saved_requests
from armsize.queries import variance
from armsize.storage import StoredTable
from armsize.vocabulary import REPORTED_PLATFORMS
from tests.compare import QUERIES, assert_matches_sql, assert_rows, get_reference_sql
from tests.tables import (
    make_daily_row,
    make_df,
    jan,
    generate_edge_case_tables,
    request_row,
)


def test_arms_are_balanced_independent_and_stable_when_allocation_increases(spark):
    def get_arms(request_id, treatments, allocation):
        settings = {
            "request_id": request_id,
            "treatments": treatments,
            "allocation": allocation,
        }
        devices = spark.range(0, 30_000 * 6, 6).toDF("device_id")
        members = devices.withColumns(
            {name: lit(value) for name, value in settings.items()}
        )
        return [row.arm for row in assign_arms(members).collect()]

    initial = get_arms(1, 2, 0.1)
    expanded = get_arms(1, 2, 0.25)
    other = get_arms(2, 2, 0.9)
    shares = {0: 0.1, 1: 0.1, 2: 0.1, None: 0.7}
    pair_counts = Counter(zip(initial, other))
    assert len(pair_counts) == 12 and None not in other
    for (arm, _), count in pair_counts.items():
        assert abs(count - 10_000 * shares[arm]) < 4 * math.sqrt(10_000 * shares[arm])
    assert all(before in (None, after) for before, after in zip(initial, expanded))
    assert expanded.count(None) == pytest.approx(7500, abs=300)


def test_assignments_include_all_eligible_devices_for_valid_requests(spark, messy):
    assignments = QUERIES["request_arm_assignment"](spark, messy)
    assert_matches_sql(
        assignments.select("request_id", "device_id"),
        messy,
        get_reference_sql("request_audiences"),
    )


def test_incremental_runs_add_devices_and_handle_edited_and_invalid_requests(
    spark, tmp_path
):
    def run_assignment(device_ids, *requests):
        daily = make_df(
            spark, "device_daily", [make_daily_row(device, 5) for device in device_ids]
        )
        requests_df = make_df(spark, "plan_requests", requests)
        empty_tables = {
            name: make_df(spark, name, []) for name in ("activity_hourly", "event_log")
        }
        sources = Sources.from_frames(
            spark, device_daily=daily, plan_requests=requests_df, **empty_tables
        )
        return {
            row[:2]: row[2:]
            for row in assign_saved_requests(sources, str(tmp_path)).collect()
        }

    first_run = run_assignment(range(6), *map(request_row, (1, 2, 3)))
    edited = request_row(2, effect=0.5)
    invalid = request_row(3, metric="minutes")
    second_run = run_assignment(range(2, 9), request_row(1), edited, invalid)
    assert sorted(second_run) == [(1, d) for d in range(9)] + [
        (2, d) for d in range(2, 9)
    ]
    assert all(
        second_run[key] == first_run[key]
        for key in first_run.keys() & second_run.keys()
    )
    rejected = StoredTable(spark, f"{tmp_path}/rejected").read()
    assert_rows(rejected.select("request_id", "problem"), [(3, "metric")])


def t_tail(t, dof):
    """Return the two-sided p-value by integrating the t density over atan(t / sqrt(dof))."""
    nodes, weights = np.polynomial.legendre.leggauss(100)

    def integrate_to(angle):
        return angle * weights @ np.cos(angle * (nodes + 1) / 2) ** (dof - 1)

    return 1 - integrate_to(math.atan(abs(t) / math.sqrt(dof))) / integrate_to(
        math.pi / 2
    )


def reference_unit_metrics(rows):
    """Yield each segment with (arm, pre-exposure hours, post-exposure hours) per device.

    Devices with no test-period rows in the segment are excluded.
    """
    exposure_dates = {}
    segments = defaultdict(lambda: defaultdict(lambda: [0, None]))
    for row in sorted(rows, key=lambda row: row["ds"]):
        if jan(15) <= row["ds"] <= jan(28):
            exposure_dates.setdefault(row["device_id"], row["ds"])
    for row in rows:
        exposure_ds = exposure_dates.get(row["device_id"])
        if exposure_ds and exposure_ds - timedelta(14) <= row["ds"] <= jan(28):
            reported_platform = (
                row["platform"] if row["platform"] in REPORTED_PLATFORMS else None
            )
            for segment in filter(
                None, ("ALL", row["platform_type"], reported_platform)
            ):
                unit = segments[segment][row["device_id"]]
                is_exposed = row["ds"] >= exposure_ds
                hours = ((row["tvt_sec"] or 0) + (row["linear_tvt_sec"] or 0)) / 3600
                unit[is_exposed] = (unit[is_exposed] or 0) + hours
    for segment, units in segments.items():
        yield segment, [
            (device % 3, x, y) for device, (x, y) in units.items() if y is not None
        ]


def test_readout_matches_per_device_reference_calculation(spark, messy):
    results = {
        row[:2]: row for row in variance.experiment_readout(spark, messy).collect()
    }
    segments = dict(
        reference_unit_metrics(generate_edge_case_tables(seed=1)["device_daily"])
    )
    assert len(results) == 2 * len(segments) > 10
    for (segment, arm), row in results.items():
        arms, x, y = np.array(segments[segment]).T
        adjusted = y - np.cov(x, y, bias=True)[0, 1] / x.var(ddof=1) * (x - x.mean())
        control = adjusted[arms == 0]
        treated = adjusted[arms == arm]
        dof = len(control) + len(treated) - 2
        pooled_var = (control.var() * len(control) + treated.var() * len(treated)) / dof
        std_error = math.sqrt(pooled_var / len(control) + pooled_var / len(treated))
        difference = treated.mean() - control.mean()
        counts = np.bincount(arms.astype(int))
        p_value = t_tail(difference / std_error, dof)
        assert row[2:6] == pytest.approx(
            (len(control), len(treated), difference, p_value)
        )
        for margin in (
            row.difference_high - difference,
            difference - row.difference_low,
        ):
            assert margin > 0 and t_tail(margin / std_error, dof) == pytest.approx(
                0.025
            )
        assert row.significant == (p_value < 0.025)
        assert row.split_p_value == pytest.approx(
            math.exp(-1.5 * counts.var() / counts.mean())
        )


def test_readout_detects_effect_and_excludes_missing_or_conflicting_assignments(spark):
    hours = {1: 1, 2: 2, 3: 3, 4: 11, 5: 12, 6: 13, 7: 99, 8: 99, 9: 99, 10: 5}
    rows = [
        make_daily_row(d, 20, tvt_sec=3600 * h, platform=None) for d, h in hours.items()
    ]
    daily = make_df(spark, "device_daily", [*rows, make_daily_row(1, 23, tvt_sec=9000)])
    arms = [*enumerate([0, 0, 0, 1, 1, 1, 0, None], 1), (1, 0), (7, 1), (10, 2)]
    assignments = spark.createDataFrame(arms, "device_id long, arm long")
    assignments = assignments.withColumn("exposure_ds", lit(jan(19)))
    result = analyze_experiment(
        daily, assignments, jan(18), jan(22), treatments=3
    ).where("platform = 'ALL'")
    actual = result.select(
        "arm", "control_devices", "arm_devices", "difference", "significant"
    )
    assert_rows(
        actual, [(1, 3, 3, 10.0, True), (2, 3, 1, None, None), (3, 3, 0, None, None)]
    )
    assert (
        analyze_experiment(daily.limit(0), assignments, jan(18), jan(22)).collect()
        == []
    )
    with pytest.raises(InvalidSettings):
        analyze_experiment(daily, assignments, jan(18), jan(22), treatments=0)


def test_chi_square_p_value_matches_published_critical_values(spark):
    critical_values = {1: 3.841459, 2: 5.991465, 3: 7.814728, 4: 9.487729, 9: 16.918978}
    p_values = [
        chi_square_p_value(col("id") * x, dof) for dof, x in critical_values.items()
    ]
    assert_rows(
        spark.range(2).select(*p_values), [[1.0] * 5, [0.05] * 5], tolerance=1e-6
    )
