"""Test the built-in queries on small tables against hand-calculated values."""

from datetime import date, datetime, timedelta
from math import sqrt
from statistics import stdev
from unittest.mock import patch

import pytest

from armsize.plans.dry_run import describe_request_stages
from armsize.sources import Sources
from tests import t_distribution
from tests.compare import QUERIES, assert_rows, recording_writes
from tests.tables import (
    START,
    make_daily_row,
    event_rows,
    jan,
    request_row,
    saved_filter,
    write_tables,
)

SEARCH = "SearchEvent"
PLAY = "StartVideoEvent"
PAGE = "PageLoadEvent"
OTHER = "HeartbeatEvent"
PHONE = {"platform": "IPHONE", "platform_type": "MOBILE"}


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def hour_row(device, day=10, **values):
    return {
        "device_id": device,
        "hs": START + timedelta(day - 10),
        "load_ds": jan(day + 1),
        **values,
    }


def ads_row(device, day, impressions):
    return {
        "device_id": device,
        "ds": jan(day),
        "load_ds": jan(day),
        "ad_impression_total_count": impressions,
    }


def at(seconds):
    return START + timedelta(seconds=seconds)


def test_form_choices(query):
    arrivals = [("b", 29), ("B", 30), (None, 29), ("", 400), ("b", 30), ("too old", 28)]
    events = event_rows(1, *[(0, name, {"date": jan(day)}) for name, day in arrivals])
    choices = query("form_choices", event_log=events).where(
        "kind = 'event' OR list_position IN (1, 9)"
    )
    event_choices = [
        ("event", i, name) for i, name in enumerate(["", "B", "b", None], 1)
    ]
    assert_rows(
        choices,
        [*event_choices, ("measure", 1, "tvt_sec"), ("measure", 9, "search_count")],
    )


def test_step_filter_choices(query):
    watched = {"content_id": 7, "position": 695_000, "duration": 1000}
    negative_position = {"position": -4, "duration": 1, "query": ""}
    events = [
        *event_rows(1, (0, PLAY, watched), (1, PLAY, negative_position)) * 2,
        *event_rows(2, (0, PLAY, watched), (1, OTHER)),
        *event_rows(
            3, *[(0, name, {"ts": None, "date": jan(30)}) for name in (PLAY, SEARCH)]
        ),
    ]
    expected = [
        (SEARCH, None, None, 0, 0),
        (PLAY, None, None, 3, 2),
        (PLAY, "content_id", "7", 2, 2),
        (PLAY, "program_id", "7", 2, 2),
        (PLAY, "content_completion_pct", "0.70", 2, 2),
        (PLAY, "content_completion_pct", "0.00", 1, 1),
        (PLAY, "query", "", 1, 1),
    ]
    assert_rows(query("step_filter_choices", event_log=events), expected)


def test_comparison_operators_handle_boundary_values(query):
    epsilon = timedelta(microseconds=1)
    operator_cases = {
        "=": ("app_mode", "KIDS", "kids"),
        "<>": ("country", "xa", "XA"),
        "IN": ("platform", "AMAZON", "roku"),
        "IS": ("dma", None, ""),
        "IS NOT": ("user_id", 0, None),
        ">": ("tvt_sec", 3001, 3000),
        "<": ("app_version", "4.11", "4.9"),
        ">=": (
            "device_first_seen_ts",
            datetime(2024, 1, 15),
            datetime(2024, 1, 15) - epsilon,
        ),
        "<=": (
            "device_first_view_ts",
            datetime(2023, 12, 1),
            datetime(2023, 12, 1) + epsilon,
        ),
        "BETWEEN": ("tvt_sec", 300, 9),
    }
    rows = [hour_row(99, day=29, app_mode="KIDS")] + [
        hour_row(device + 50 * is_excluded, **{"dma": "x", field: value})
        for device, (field, *values) in enumerate(operator_cases.values())
        for is_excluded, value in enumerate(values)
    ]
    assert_rows(
        query("cohorts_by_attribute", activity_hourly=rows),
        zip(operator_cases, range(10)),
    )


def test_funnel_event_flags(query):
    details = {"page_type": "DETAILS"}
    steps = [(0, "NavigateEvent", details), (5, PAGE), (5, "NavigateEvent", details)]
    events = event_rows(1, *steps, (1806, OTHER), (1807, PAGE, details))
    expected = [
        (1000, 1, False, True, False, None, at(0)),
        (1001, 1, True, True, False, at(5), at(0)),
        (1002, 1, True, True, True, at(5), at(0)),
        (1003, 2, False, False, False, None, None),
        *[(1004, 2, True, True, True, at(1807), at(1807))] * 2,
    ]
    flags = query("funnel_event_flags", event_log=events + events[-1:])
    assert_rows(flags.drop("device_id", "ts"), expected)


def test_funnel_pair_reach(query):
    events = event_rows(
        1, (0, SEARCH), (1, PLAY), (2, SEARCH), (9000, SEARCH), (9001, PLAY)
    )
    events += event_rows(2, (0, SEARCH), (1, None))
    expected = [(SEARCH, PLAY, 2, 1, 3, 2 / 3), (PLAY, SEARCH, 1, 1, 2, 1 / 2)]
    assert_rows(query("funnel_pair_reach", event_log=events), expected)


def test_session_gap_sensitivity(query):
    events = event_rows(1, (0, OTHER), (300, SEARCH), (1200, PLAY), (4800, OTHER))
    expected = [
        (5, 3, 2, 2, 100.0, 0),
        (15, 2, 1, 3, 600.0, 1),
        (30, 2, 1, 3, 600.0, 1),
    ]
    expected += [(60, 1, 0, 4, 4800.0, 1), (120, 1, 0, 4, 4800.0, 1)]
    assert_rows(query("session_gap_sensitivity", event_log=events), expected)


def test_half_watched_titles(query):
    play_events = [
        (0, PLAY, {"content_id": title, "duration": s})
        for title, s in [(7, 80), (7, 100), (8, 0)]
    ]
    viewing = [
        (1, 7, 25),
        (1, 7, 25),
        (2, 7, 49),
        (3, 8, 900),
        (4, 7, 160),
        (4, 7, -10),
    ]
    hourly = [
        hour_row(device, content_id=title, tvt_sec=s) for device, title, s in viewing
    ]
    result = query(
        "cohort_half_watched_titles",
        activity_hourly=hourly,
        event_log=event_rows(9, *play_events),
    )
    assert_rows(result, [(7, 1, 50, 100, 0.5), (7, 4, 150, 100, 1.5)])


def test_movie_finishers(query):
    def progress_event(seconds, content_id, position=90_000, content_type="MOVIE"):
        values = {
            "content_id": content_id,
            "content_type": content_type,
            "position": position,
            "duration": 100,
        }
        return seconds, "PlayProgressEvent", values

    events = event_rows(1, *map(progress_event, (0, 1, 2, 3, 4), (7, 7, 8, 9, 10)))
    events += event_rows(
        2,
        progress_event(0, 7),
        progress_event(1, 8, 89_999),
        progress_event(2, 9, content_type="EPISODE"),
    )
    assert_rows(
        query("cohort_movie_finishers", event_log=events), [(1, 4, at(3)), (2, 1, None)]
    )


def test_audience_attrition(query):
    hourly = [hour_row(d, platform_type="OTT" if d > 1 else "WEB") for d in range(1, 6)]
    viewing = [
        (1, 20, 9000),
        (2, 20, 3599),
        (3, -9, 3600),
        (4, 14, 3600),
        (5, 15, 3600),
        (6, 20, 9000),
    ]
    daily = [
        make_daily_row(device, day, tvt_sec=seconds) for device, day, seconds in viewing
    ]
    expected = [
        (1, 5, None),
        (2, 4, 4 / 5),
        (3, 3, 3 / 4),
        (4, 2, 2 / 3),
        (5, 1, 1 / 2),
    ]
    assert_rows(
        query("audience_attrition", activity_hourly=hourly, device_daily=daily),
        expected,
    )


def test_audience_accrual(query):
    daily = [
        make_daily_row(1, 0),
        make_daily_row(1, 7),
        make_daily_row(1, 14, **PHONE),
        make_daily_row(2, 14),
        make_daily_row(3, 29),
    ]
    result = query("audience_accrual", device_daily=daily)
    expected = [("ALL", jan(7), 1, 1, 1.0), ("ALL", jan(14), 1, 2, 2.0)]
    expected += [("IPHONE", jan(7), 0, 0, 0.5), ("IPHONE", jan(14), 1, 1, 1.0)]
    assert_rows(
        result.where("platform IN ('ALL', 'IPHONE') AND day(ds) IN (7, 14)"), expected
    )


def test_audience_overlap(query):
    def make_request(request_id, *device_ids, **values):
        device_filter = saved_filter("device_id", "IN", *map(str, device_ids))
        return request_row(request_id, attribute_filter=device_filter, **values)

    requests = [
        make_request(1, 1, 2, 3),
        make_request(2, 3, 4),
        make_request(3, 5),
        make_request(4, 1, as_of=at(864_000)),
    ]
    result = query(
        "audience_overlap",
        plan_requests=requests,
        activity_hourly=map(hour_row, range(6)),
    )
    assert_rows(
        result, [(1, 2, 3, 2, 1, 0.25), (1, 3, 3, 1, 0, 0.0), (2, 3, 2, 1, 0, 0.0)]
    )


def test_source_daily_health(query):
    daily = [
        *[make_daily_row(1, 10)] * 3,
        make_daily_row(1, 10, load_ds=jan(12)),
        make_daily_row(2, 10, tvt_sec=-1),
    ]
    events = event_rows(
        1, (0, PLAY), (1, None, {"date": jan(12)}), (2, PLAY, {"device_id": None})
    )
    events.append(events[0])
    health = query(
        "source_daily_health", device_daily=daily, event_log=events
    ).collect()
    assert len(health) == 4 * 28
    expected = [
        ("device_daily", jan(10), 5, 2, 2, 1, 1),
        ("event_log", jan(10), 4, 1, 1, 1, 2),
    ]
    assert_rows([row for row in health if any(row[2:])], expected)


def test_daily_hourly_reconciliation(query):
    daily = [
        make_daily_row(device, 10, tvt_sec=s)
        for device, s in [(1, 60), (2, 50), (3, None)]
    ]
    hourly = [
        hour_row(d, platform="ROKU", tvt_sec=s)
        for d, s in [(1, 20), (1, 40), (2, 5), (4, 1)]
    ]
    result = query(
        "daily_hourly_reconciliation", device_daily=daily, activity_hourly=hourly
    )
    assert_rows(result, [(jan(10), "ROKU", 2, 1, 1, 1, 110, 66)])


def test_event_hourly_device_coverage(query):
    events = [
        *event_rows(1, (0, PLAY)),
        *event_rows(2, (0, OTHER)),
        *event_rows(9, (0, PLAY)),
    ]
    hourly = map(hour_row, range(6))
    result = query(
        "event_hourly_device_coverage", event_log=events, activity_hourly=hourly
    )
    expected = [
        (jan(8), "any", 3, 6, 2, 1 / 3, 2.0),
        (jan(8), "activity", 2, 6, 1, 1 / 2, 3.0),
    ]
    expected += [
        (jan(d), r, 0, 0, 0, None, None)
        for d in (1, 15, 22)
        for r in ("any", "activity")
    ]
    assert_rows(result, expected)


def test_revenue_match_audit(query):
    daily = [
        make_daily_row(1, 10),
        make_daily_row(1, 10),
        make_daily_row(2, 10),
        make_daily_row(2, 10, **PHONE),
    ]
    ads = [ads_row(1, 10, 1), ads_row(2, 10, 4), ads_row(2, 10, 6), ads_row(3, 10, 100)]
    result = query("revenue_match_audit", device_daily=daily, revenue_daily=ads)
    assert_rows(result, [(jan(10), 3, 1, 111, 100, 10, 21)])


def test_cuped_history_length(query):
    """Outcomes are twice the pre-exposure visits, so theta is 2 * (n - 1) / n."""
    daily = [
        make_daily_row(d, day, visit_total_count=d * k)
        for d in (1, 2, 3)
        for day, k in [(5, 1), (20, 2)]
    ]
    result = query("cuped_history_length", device_daily=daily).where(
        "history_days IN (7, 14)"
    )
    assert_rows(result, [(7, 3, 0, None, 1.0), (14, 3, 3, 4 / 3, 1 / 9)])


def test_cuped_covariate_comparison(query):
    """Outcome hours (2, 4, 6) are twice the prior visits and uncorrelated with prior hours."""
    daily = [
        make_daily_row(d, 5, visit_total_count=d, tvt_sec=3600 * (d == 2))
        for d in (1, 2, 3)
    ]
    daily += [make_daily_row(d, 20, tvt_sec=7200 * d) for d in (1, 2, 3)]
    result = query("cuped_covariate_comparison", device_daily=daily)
    result = result.where("metric_name = 'tvt' AND covariate_name IN ('tvt', 'visit')")
    assert_rows(result, [("tvt", "tvt", 0.0, 1.0), ("tvt", "visit", 4 / 3, 1 / 9)])


def test_linked_group_design_effect(query):
    """Within linked pairs, equal viewing doubles the variance; anticorrelated visits cancel it."""
    daily = [
        make_daily_row(d, 20, tvt_sec=100 * (d // 2), visit_total_count=d % 2)
        for d in range(4)
    ]
    hourly = [hour_row(d, user_id=d // 2) for d in range(4)]
    result = query(
        "linked_group_design_effect", device_daily=daily, activity_hourly=hourly
    )
    result = result.where("measure IN ('tvt_sec', 'visit_total_count')")
    assert_rows(result, [("tvt_sec", 4, 2, 2.0), ("visit_total_count", 4, 2, 0.0)])


def test_plan_verification_rate(query):
    outcomes = {1: [False, True], 2: [False], 3: [None], 4: [False]}
    events = [
        row
        for d, statuses in outcomes.items()
        for row in event_rows(
            d, *[(864_000, "AccountEvent", {"is_confirmed": c}) for c in statuses]
        )
    ]
    row = query(
        "plan_verification_rate", event_log=events + event_rows(5, (0, PLAY))
    ).first()
    assert_rows([row[1:5]], [("ALL", 4000, 0.25, 0.5)])
    assert t_distribution.is_nearest_size(row.sample_required, 0.005, 0.05, 0.8)


def test_plan_every_attribute_value(query):
    daily = [
        make_daily_row(device, 20, tvt_sec=3600 * hours)
        for device, hours in [(1, 1), (2, 3), (3, 8)]
    ]
    hourly = [
        hour_row(d, country=c)
        for d, c in [(1, "XA"), (1, "XA"), (2, "XA"), (2, "XB"), (3, None)]
    ]
    result = query(
        "plan_every_attribute_value", device_daily=daily, activity_hourly=hourly
    ).collect()
    expected = [("country", "XA", 2, 2.0, sqrt(2)), ("country", "XB", 1, 3.0, None)]
    assert_rows([row[:5] for row in result], expected)


def test_ratio_metrics_do_not_double_count_devices_or_impressions(query):
    daily = [
        make_daily_row(1, 20, tvt_sec=3600),
        make_daily_row(1, 20, tvt_sec=10_800, **PHONE),
        make_daily_row(2, 20, tvt_sec=3600),
        make_daily_row(2, 20, tvt_sec=3600, platform_type="WEB"),
        make_daily_row(3, 20, tvt_sec=None, linear_tvt_sec=14_400),
        make_daily_row(3, 14, tvt_sec=50_000),
    ]
    ads = [ads_row(1, 20, 40), ads_row(2, 20, 6), ads_row(3, 20, 4), ads_row(3, 14, 99)]
    report = query(
        "plan_ratio_metrics", device_daily=daily, revenue_daily=ads
    ).collect()
    stats = {
        row.platform: row[2:5] for row in report if row.metric_name == "ads_per_hour"
    }
    assert stats["ALL"] == pytest.approx(
        (3, 50 / 10, stdev([40 - 20, 6 - 10, 4 - 20]) / (10 / 3))
    )
    assert stats["ROKU"][:2] == pytest.approx((3, (10 + 6 + 4) / 7))
    assert stats["OTT"][:2] == pytest.approx((3, (10 + 3 + 4) / 6))
    assert stats["IPHONE"] == (1, 10, None)


def test_backtest_computes_covariates_from_pre_enrollment_days(query):
    viewing = [
        (1, 1, 1),
        (1, 15, 2),
        (2, 5, 50),
        (2, 6, 2),
        (2, 20, 4),
        (3, 14, 3),
        (3, 28, 6),
        (4, 9, 1),
    ]
    daily = [
        make_daily_row(d, day, tvt_sec=3600 * hours, linear_tvt_sec=None)
        for d, day, hours in viewing
    ]
    overall = query("plan_backtest", device_daily=daily).where("platform = 'ALL'")
    rows_by_week = {row.week_start: row for row in overall.collect()}
    latest = rows_by_week[jan(15)]
    assert sorted(rows_by_week) == [jan(8), jan(15)]
    assert (latest.planned_devices, latest.enrolled_devices) == (4, 3)
    # Theta is 4/3, giving an adjusted mean of 4 and a standard deviation of 2/3.
    assert t_distribution.is_nearest_size(
        round(latest.needed_sample), 0.01 * 6, 0.05, 0.8
    )
    assert latest.needed_weeks == pytest.approx(latest.needed_sample / 0.75)


def test_dry_run_lists_stages_and_query_plan_without_executing(query):
    threshold = {"threshold_filter": saved_filter("tvt_sec", ">", "7")}
    requests = [
        request_row(1, **threshold),
        request_row(2, metric="ad-impressions", primary_events=[PLAY]),
        request_row(3, metric="minutes"),
    ]
    with recording_writes() as writes:
        rows = query("request_dry_run", plan_requests=requests).collect()
    date_range = (jan(1), jan(28))
    common_stages = [
        (s, None, None, None) for s in ("metric", "units", "cuped", "sizing")
    ]
    threshold_stage = ("threshold", "device_daily", None, date(2024, 1, 30))
    panel_stage = ("panel", "device_daily", *date_range)
    stages = {
        1: [
            ("attribute", "activity_hourly", *date_range),
            threshold_stage,
            panel_stage,
            *common_stages,
        ],
        2: [
            ("funnel", "event_log", *date_range),
            panel_stage,
            ("revenue", "revenue_daily", *date_range),
            *common_stages,
        ],
    }
    expected = [
        (key, n, *stage) for key in stages for n, stage in enumerate(stages[key], 1)
    ]
    assert_rows([row[:6] for row in rows], expected)
    assert all((row.source or "") in row.description for row in rows)
    assert "FileScan" in rows[-1].description and PLAY in rows[-1].description
    assert not writes


def test_dry_run_processes_requests_in_batches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, plan_requests=[request_row(key) for key in range(5)]
    )
    sources = Sources.from_folder(spark, data_dir)
    with patch.object(
        spark, "createDataFrame", wraps=spark.createDataFrame
    ) as create_df_spy:
        rows = describe_request_stages(sources, requests_per_pass=2).collect()
    stages = list(enumerate(("panel", "metric", "units", "cuped", "sizing"), 1))
    assert [row[:3] for row in rows] == [
        (key, *stage) for key in range(5) for stage in stages
    ]
    assert all("FileScan" in row.description for row in rows if row.stage == "sizing")
    assert max(len(call.args[0]) for call in create_df_spy.call_args_list) == 2
