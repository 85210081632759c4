"""Test sample sizes, power and detectable effects against reference code and textbook values."""

from dataclasses import asdict
from itertools import product

import pandas as pd
import pytest

from armsize import Design, Sources
from armsize.operators.sizing import (
    validate_designs,
    compute_required_sample,
    size_experiments,
    with_design,
    cross_join_designs,
)
from armsize.queries import designs
from armsize.queries.planning_sql import PLAN_ALL_DEVICES
from tests import t_distribution
from tests.compare import assert_rows, sql_records

VALID_DESIGNS = """
    SELECT * REPLACE (coalesce(ratio, 1) AS ratio,
                      coalesce(alternative, 'two-sided') AS alternative)
    FROM test_designs
    WHERE effect > 0 AND effect <= 1 AND allocation > 0 AND allocation <= 1
      AND treatments BETWEEN 1 AND 8 AND 0 < alpha AND alpha < power AND power < 1"""


def compute_first_arm_sizes(spark, cases):
    """Return the first arm's size for each (effect size, design) pair, assuming ``effect=1``."""
    rows = [
        {"case": i, "mean": size, **asdict(design)}
        for i, (size, design) in enumerate(cases)
    ]
    sized_df = compute_required_sample(
        spark.createDataFrame(pd.DataFrame(rows)), "mean", "1"
    )
    return [row.first_arm for row in sized_df.orderBy("case").collect()]


def count_tails(alternative):
    return 1 if alternative == "larger" else 2


def segment_viewing_stats(folder):
    """Map each segment to its device count and abs(mean) / stddev (None if untestable)."""
    segments = {}
    for row in sql_records(folder, PLAN_ALL_DEVICES):
        mean = row["avg_cuped_result"]
        stddev = row["std_cuped_result"]
        snr = abs(mean) / stddev if mean and stddev else None
        segments[row["platform"]] = (row["observations"], snr)
    return segments


def test_sample_sizes_match_textbook_values(spark):
    # Cohen's sizes per arm for small, medium and large effects ("A Power Primer", 1992).
    sizes = compute_first_arm_sizes(
        spark, [(d, Design(effect=1.0)) for d in (0.2, 0.5, 0.8)]
    )
    assert [round(size) for size in sizes] == [393, 64, 26]


def test_sample_sizes_are_exact_from_two_devices_to_millions(spark):
    cases = [
        (
            d,
            Design(
                effect=1.0,
                alpha=alpha,
                power=power,
                ratio=ratio,
                alternative=alternative,
            ),
        )
        for d, (alpha, power), ratio, alternative in product(
            (0.002, 0.3, 2.0, 9.0),
            ((0.05, 0.8), (0.001, 0.99), (0.2, 0.21), (0.6, 0.9)),
            (0.25, 1.0, 3.0),
            ("two-sided", "larger"),
        )
    ]
    for (d, design), size in zip(
        cases, compute_first_arm_sizes(spark, cases), strict=True
    ):
        tails = count_tails(design.alternative)
        achieved_power = t_distribution.power(
            d, size, design.alpha, design.ratio, tails
        )
        if size == pytest.approx(2 / min(design.ratio, 1)):
            assert achieved_power >= design.power
        else:
            assert achieved_power == pytest.approx(design.power, abs=1e-8), (d, design)


def test_untestable_segments_have_null_sample_size(spark):
    statistics = spark.sql("""SELECT *, 2000D AS observations
           FROM VALUES (0D, 1D), (1D, 0D), (1D, NULL), (1e-30, 1D), (-50D, 1D)
           t(avg_cuped_result, std_cuped_result)""")
    sized_df = size_experiments(with_design(statistics, Design()))
    sizes = sized_df.select("sample_required", "weeks_required")
    assert_rows(sizes, [(None, None)] * 4 + [(64, 0.128)])


def test_cross_join_in_blocks_includes_every_valid_design(spark, usual):
    designs_df = Sources.from_folder(spark, usual).designs
    valid_designs = validate_designs(designs_df).where("problem IS NULL").collect()
    grid = cross_join_designs(spark.range(2), designs_df, block_rows=10).select(
        "id", "design_id"
    )
    assert_rows(
        grid, [(i, design.design_id) for i in range(2) for design in valid_designs]
    )


def test_design_grid(spark, folder, caplog):
    valid_designs = {
        row["design_id"]: row for row in sql_records(folder, VALID_DESIGNS)
    }
    segments = segment_viewing_stats(folder)
    grid = designs.plan_design_grid(spark, folder).collect()
    assert sorted(row[:2] for row in grid) == sorted(product(valid_designs, segments))
    for row in grid:
        design, (device_count, snr) = (
            valid_designs[row.design_id],
            segments[row.platform],
        )
        effect_size = design["effect"] * snr
        alpha = design["alpha"] / design["treatments"]
        size = row.sample_required
        assert t_distribution.is_nearest_size(size, effect_size, alpha, design["power"])
        weekly_devices = device_count * 0.5 * design["allocation"]
        assert row.weeks_required == pytest.approx(row.sample_required / weekly_devices)

    saved_ids = {row["design_id"] for row in sql_records(folder, "FROM test_designs")}
    rejected_ids = {
        record.args[0] for record in caplog.records if "rejected" in record.message
    }
    assert rejected_ids == saved_ids - valid_designs.keys()


def test_required_sample_for_any_test(spark, folder):
    designs_sql = f"""FROM ({VALID_DESIGNS})
        WHERE ratio > 0 AND isfinite(ratio) AND alternative IN ('two-sided', 'larger')"""
    valid_designs = {row["design_id"]: row for row in sql_records(folder, designs_sql)}
    visits_sql = """
        SELECT platform, nullif(abs(avg(visits)), 0) / nullif(stddev_samp(visits), 0) AS signal
        FROM (SELECT platform, sum(coalesce(visit_total_count, 0)) AS visits FROM device_daily
              WHERE ds BETWEEN '2024-01-15' AND '2024-01-28' GROUP BY platform, device_id)
        GROUP BY platform"""
    snr_by_platform = {
        row["platform"]: row["signal"] for row in sql_records(folder, visits_sql)
    }
    rows = designs.required_sample_any_test(spark, folder).collect()
    assert_rows([row[:2] for row in rows], product(valid_designs, snr_by_platform))
    for row in rows:
        design = valid_designs[row.design_id]
        snr = snr_by_platform[row.platform]
        if snr is None:
            assert row.effect_size is None and row.first_arm is None
            continue
        assert row.effect_size == pytest.approx(design["effect"] * snr)
        alpha = design["alpha"] / design["treatments"]
        ratio = design["ratio"]
        tails = count_tails(design["alternative"])
        power = t_distribution.power(
            row.effect_size, row.first_arm, alpha, ratio, tails
        )
        at_min_size = (
            row.first_arm == pytest.approx(2 / min(ratio, 1))
            and power > design["power"]
        )
        assert at_min_size or power == pytest.approx(design["power"], abs=1e-8)


def test_power_by_weeks(spark, folder):
    segments = segment_viewing_stats(folder)
    rows = designs.power_by_weeks(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(product(range(1, 13), segments))
    for row in rows:
        device_count, snr = segments[row.platform]
        assert row.arm_size == device_count * 0.25 * row.weeks
        if row.arm_size < 2 or snr is None:
            assert row.power is None
        else:
            expected = t_distribution.power(0.05 * snr, row.arm_size, 0.05)
            assert row.power == pytest.approx(expected, abs=1e-8)


def test_minimum_detectable_effect(spark, folder):
    segments = segment_viewing_stats(folder)
    rows = designs.minimum_detectable_effect(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(product((1, 2, 4, 8), segments))
    for row in rows:
        _, snr = segments[row.platform]
        if row.arm_size < 2 or snr is None:
            assert row.detectable_effect is None
        else:
            achieved_power = t_distribution.power(
                row.detectable_effect * snr, row.arm_size, 0.05
            )
            assert achieved_power == pytest.approx(0.8, abs=1e-8)
