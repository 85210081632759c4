"""Test the panel, metrics, units and lifetime thresholds on hand-built rows. Exposure is day 15."""

from datetime import datetime

import pytest

from armsize import METRICS, AnalysisWindow, Condition, InvalidSettings, Metric, Sources
from armsize.operators.cohorts import build_threshold_cohort
from armsize.operators.daily_values import compute_metric_values
from armsize.operators.lifetime import compute_running_totals
from armsize.operators.metrics import COLLECTION_METHODS, viewing_hours_metric
from armsize.operators.panel import attach_revenue, build_daily_panel
from armsize.operators.units import compute_unit_metrics
from armsize.plans.experiment import compute_audience_units
from armsize.queries import sql_parts as sql
from tests.compare import assert_matches_sql, assert_rows, devices
from tests.tables import WINDOW, make_daily_row, make_df, jan

HOUR = 3600
EXISTING_DEVICE = {"device_first_seen_ts": datetime(2023, 12, 31, 23, 59)}
NEW_DEVICE = {"device_first_seen_ts": datetime(2024, 1, 1)}


@pytest.fixture
def panel(spark):
    return lambda *rows: build_daily_panel(make_df(spark, "device_daily", rows), WINDOW)


def get_metric_results(panel_df, metric):
    return compute_unit_metrics(panel_df, metric).select(
        "device_id", "metric_result", "metric_covariate"
    )


def test_lookback_covers_four_complete_weeks(panel):
    panel_df = panel(*[make_daily_row(1, day) for day in (0, 1, 28, 29)])
    assert_rows(
        panel_df.select("ds", "first_exposure_ds"),
        [(jan(1), jan(15)), (jan(28), jan(15))],
    )


def test_missing_period_defaults_to_zero_unless_device_is_new(panel):
    panel_df = panel(
        make_daily_row(1, 15, tvt_sec=3 * HOUR, **EXISTING_DEVICE),
        make_daily_row(2, 15, tvt_sec=3 * HOUR, **NEW_DEVICE),
        make_daily_row(3, 14, tvt_sec=3 * HOUR, **NEW_DEVICE),
        make_daily_row(4, 15, tvt_sec=3 * HOUR, linear_tvt_sec=None),
    )
    assert_rows(
        get_metric_results(panel_df, "tvt"),
        [(1, 3, 0), (2, 3, None), (3, 0, 3), (4, None, None)],
    )


def test_longer_pre_period_shifts_tenure_cutoff(spark):
    daily = make_df(
        spark,
        "device_daily",
        [
            make_daily_row(1, 15, **EXISTING_DEVICE),
            make_daily_row(2, -10, tvt_sec=HOUR),
        ],
    )
    sources = Sources.from_frames(spark, device_daily=daily)
    units = compute_audience_units(
        sources, AnalysisWindow(WINDOW.as_of, before_days=28), "tvt"
    )
    assert_rows(units.select("device_id", "metric_covariate"), [(1, None), (2, 1)])


def test_average_covariate_counts_post_exposure_days_as_zero_for_existing_device(panel):
    panel_df = panel(
        *[
            make_daily_row(1, d, tvt_sec=h * HOUR, **EXISTING_DEVICE)
            for d, h in ((2, 6), (16, 2), (17, 4))
        ]
    )
    assert_rows(
        get_metric_results(panel_df, viewing_hours_metric("hours", collect="AVG")),
        [(1, 3, 2)],
    )


def test_each_platform_type_gets_platform_level_totals(panel):
    panel_df = panel(
        make_daily_row(1, 16, tvt_sec=HOUR),
        make_daily_row(1, 17, tvt_sec=2 * HOUR, platform_type=None),
    )
    assert_rows(get_metric_results(panel_df, "tvt"), [(1, 3, None), (1, 3, None)])


def test_capped_daily_total_repeats_per_row_and_preserves_nulls(panel):
    panel_df = panel(
        make_daily_row(1, 16, tvt_sec=5 * HOUR),
        make_daily_row(2, 16, tvt_sec=5 * HOUR, linear_tvt_sec=None),
        make_daily_row(3, 16, tvt_sec=HOUR),
        make_daily_row(3, 16, tvt_sec=HOUR, device_first_view_ts=datetime(2024, 1, 2)),
    )
    assert_rows(
        get_metric_results(panel_df, "tvt-capped"),
        [(1, 4, None), (2, None, None), (3, 4, None)],
    )


def test_retention_requires_two_viewing_days(panel):
    panel_df = panel(
        make_daily_row(1, 16, tvt_sec=11),
        make_daily_row(1, 16, tvt_sec=11, device_first_view_ts=datetime(2024, 1, 2)),
        make_daily_row(2, 16, tvt_sec=11),
        make_daily_row(2, 17, tvt_sec=11),
        make_daily_row(3, 16, tvt_sec=10),
    )
    assert_rows(get_metric_results(panel_df, "retention"), [(1, 0, 0), (2, 1, 0)])


def test_first_week_spans_eight_dates_and_retention_starts_on_day_three(panel):
    viewer = {"tvt_sec": 60, "device_first_view_ts": datetime(2024, 1, 15, 6)}
    panel_df = panel(*[make_daily_row(1, day, **viewer) for day in range(13, 26)])
    values = compute_metric_values(panel_df, "retention--new_viewers").select(
        "ds", "metric_value"
    )
    assert_rows(values, [(jan(day), float(day >= 17)) for day in range(15, 23)])


def test_revenue_join_repeats_daily_ad_totals_for_each_platform(spark, panel):
    panel_df = panel(
        make_daily_row(1, 5), make_daily_row(1, 5, platform="WEB"), make_daily_row(1, 6)
    )
    ads = [
        {"device_id": 1, "ds": jan(day), "ad_impression_total_count": 5}
        for day in (5, 7)
    ]
    joined = attach_revenue(panel_df, make_df(spark, "revenue_daily", ads), WINDOW)
    amounts = joined.select("ds", "ad_impression_total_count", "gross_revenue")
    assert_rows(amounts, [(jan(5), 5, 0), (jan(5), 5, 0), (jan(6), 0, None)])


def test_all_custom_metric_types_can_be_computed_together(spark, messy):
    row_filter = "visit_total_count > 0"
    metrics = [METRICS["retention"]]
    metric_queries = [sql.metric_values("retention")]
    merged_sql = f"""SELECT {sql.DEVICE_DAY_KEY}, sum(tvt_sec) AS t
                 FROM ({sql.panel()}) WHERE {row_filter} GROUP BY ALL"""
    for method in COLLECTION_METHODS:
        metrics += [
            Metric(f"plain {method}", "tvt_sec", method, row_filter),
            Metric(
                f"merged {method}",
                "tvt_sec",
                method,
                row_filter,
                merge_first_views="SUM",
            ),
            viewing_hours_metric(
                f"capped {method}", collect=method, row_filter=row_filter, daily_cap=1.5
            ),
        ]
        metric_queries += [
            sql.daily_values(
                f"plain {method}", method, "tvt_sec", sql.panel(), row_filter
            ),
            sql.daily_values(f"merged {method}", method, "t", merged_sql),
            sql.daily_values(
                f"capped {method}",
                method,
                sql.capped_hours(1.5),
                sql.panel(),
                row_filter,
            ),
        ]
    units = compute_audience_units(Sources.from_folder(spark, messy), WINDOW, metrics)
    assert_matches_sql(
        units.drop("first_exposure_ds"), messy, sql.units(sql.union_all(metric_queries))
    )


def test_threshold_uses_max_running_total_per_platform_through_run_date(spark):
    rows = [
        *[
            make_daily_row(1, 5, tvt_sec=2000, platform=platform)
            for platform in ("ROKU", "SONY")
        ],
        *[make_daily_row(2, day, tvt_sec=1800) for day in (-400, 30)],
        *[make_daily_row(3, day, tvt_sec=1800) for day in (5, 31)],
        *[
            make_daily_row(4, day, tvt_sec=seconds)
            for day, seconds in ((5, 4000), (6, -1000))
        ],
        *[make_daily_row(5, 5, tvt_sec=seconds) for seconds in (4000, -1000)],
        make_daily_row(6, 5, tvt_sec=None),
    ]
    daily = make_df(spark, "device_daily", rows)
    assert devices(
        build_threshold_cohort(daily, WINDOW, Condition("tvt_sec", ">=", HOUR))
    ) == [2, 4]
    assert devices(
        build_threshold_cohort(daily, WINDOW, Condition("tvt_sec", "<", HOUR))
    ) == [1, 3, 5]
    with pytest.raises(InvalidSettings, match="not a daily measure"):
        compute_running_totals(daily, "device_id", WINDOW.today)
