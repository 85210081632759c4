"""Tests for SQL expressions as audience filter values, and other filter edge cases."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from armsize import (
    Audience,
    Condition,
    Funnel,
    Sources,
    Step,
    eligible_devices,
    plan_experiment,
)
from armsize.operators.cohorts import attribute_cohort
from armsize.plans.requests import build_saved_audiences
from armsize.queries import sql_parts as sql
from tests.compare import assert_matches_sql, assert_rows, devices
from tests.tables import (
    START,
    WINDOW,
    make_daily_row,
    make_df,
    request_row,
    saved_filter,
    write_tables,
)

CONTENT_ID_SUBQUERY = (
    "(SELECT content_id FROM $event_log WHERE content_id < 2 OR content_id IS NULL)"
)


@pytest.fixture
def sources(spark, messy):
    return Sources.from_folder(spark, messy)


@pytest.fixture
def written(sources):
    return lambda field, op, value: Condition(
        field, op, sources.expression(value, WINDOW.as_of)
    )


@pytest.mark.parametrize(
    "words",
    [
        ("platform", "IN", "('ROKU', upper('web'))"),
        ("tvt_sec", "BETWEEN", "5 * 60 AND 30 * 60"),
        ("device_first_view_ts", ">", "device_first_seen_ts + INTERVAL 1 DAY"),
        ("tvt_sec", ">", "(SELECT avg(tvt_sec) FROM $device_daily)"),
        ("content_id", "IN", CONTENT_ID_SUBQUERY),
        (
            "device_id",
            "IN",
            "(SELECT device_id FROM $revenue_daily WHERE gross_revenue > 1)",
        ),
        (
            "device_id",
            "IN",
            "(SELECT r.device_id FROM $revenue_daily r WHERE r.ds = hs::DATE)",
        ),
    ],
    ids=["list", "range", "other column", "scalar", "titles", "devices", "correlated"],
)
def test_attribute_filter_expression_matches_reference_sql(
    sources, written, messy, words
):
    cohort = eligible_devices(sources, Audience(attributes=written(*words)), WINDOW)
    assert_matches_sql(
        cohort, messy, sql.hourly_devices(" ".join(words).replace("$", ""))
    )


def test_funnel_step_supports_subquery_filter(sources, written, messy):
    funnel = Funnel(
        Step("StartVideoEvent", written("content_id", "IN", CONTENT_ID_SUBQUERY))
    )
    expected = sql.funnel_devices("true", f"{sql.PLAY} AND content_id < 2", 999999)
    assert_matches_sql(
        eligible_devices(sources, Audience(funnel=funnel), WINDOW), messy, expected
    )


def test_unknown_column_in_subquery_raises(sources, written):
    audience = Audience(written("content_id", "IN", "(SELECT title FROM $event_log)"))
    with pytest.raises(AnalysisException, match="title"):
        eligible_devices(sources, audience, WINDOW)


def test_event_only_audience_needs_no_hourly_rows_and_applies_sample_factor(
    spark, messy
):
    sources = Sources.from_folder(spark, messy, event_sample_factor=3)
    report = plan_experiment(
        sources, WINDOW, "tvt", Audience(events=Step("ErrorEvent"))
    )
    error_devices_sql = f"""SELECT device_id FROM event_log
                WHERE event_name = 'ErrorEvent' AND {sql.lookback("ts")}"""
    values_sql = sql.metric_values("tvt", rows=sql.panel(error_devices_sql))
    assert_matches_sql(report, messy, sql.report(values_sql, factor=3))


def test_in_filter_preserves_large_id_precision_with_fractional_values(spark):
    rows = [{"device_id": device, "hs": START} for device in (2**62, 2**62 + 1)]
    hourly_df = make_df(spark, "activity_hourly", rows)
    condition = Condition("device_id", "IN", [str(2**62), "0.5"])
    assert devices(attribute_cohort(hourly_df, WINDOW, condition)) == [2**62]


def test_history_read_for_later_request_does_not_leak_into_earlier_request(
    spark, tmp_path
):
    null_threshold = {"threshold_filter": saved_filter("tvt_sec", "IS", "NULL")}
    folder = write_tables(
        tmp_path,
        activity_hourly=[{"device_id": device, "hs": START} for device in (1, 2, 3)],
        device_daily=[
            make_daily_row(1, 5, tvt_sec=None),
            make_daily_row(2, 25, tvt_sec=None),
        ],
        plan_requests=[
            request_row(10, as_of=datetime(2024, 1, 22), **null_threshold),
            request_row(20, **null_threshold),
        ],
    )
    assert_rows(
        build_saved_audiences(Sources.from_folder(spark, folder)),
        [(10, 1), (20, 1), (20, 2)],
    )
