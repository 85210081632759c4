"""Test sessionization and funnels on hand-built events, with one device per case."""

from datetime import timedelta

import pytest

from armsize import Condition, Funnel, InvalidSettings, Step
from armsize.functions.frames import repeat_rows
from armsize.operators.events import enrich_events
from armsize.operators.funnels import funnel_cohort, summarize_sessions
from armsize.operators.sessions import sessionize
from tests.compare import assert_rows, devices
from tests.tables import START, WINDOW, event_rows, make_df

A = "SearchEvent"
B = "StartVideoEvent"
OTHER = "HeartbeatEvent"
FUNNEL = Funnel(Step(B), earlier=Step(A), within_seconds=60)


def make_event_log(spark, *events_per_device):
    return make_df(
        spark, "event_log", [row for rows in events_per_device for row in rows]
    )


def at(seconds):
    return START + timedelta(seconds=seconds)


def test_new_session_starts_only_when_inactivity_exceeds_gap(spark):
    events = make_event_log(spark, event_rows(1, (0, A), (1800, B), (3600.000001, A)))
    columns = ["event_name", "next_time", "session_counter", "session_num"]
    sessions = sessionize(events).select(*columns)
    assert_rows(
        sessions, [(A, at(1800), 0, 1), (B, at(3600.000001), 1, 1), (A, None, 0, 2)]
    )


def test_only_last_tied_or_duplicate_event_gets_later_next_time(spark):
    first, second, later = event_rows(1, (0, A), (0, B), (4000, A))
    sessions = sessionize(make_event_log(spark, [second, first, second, later, second]))
    assert_rows(
        sessions.select("event_id", "event_name", "next_time", "session_counter"),
        [
            (1000, A, at(0), 0),
            (1001, B, at(0), 0),
            (1001, B, at(0), 0),
            (1001, B, at(4000), 1),
            (1002, A, None, 0),
        ],
    )


def test_repeat_rows_handles_large_counts(spark):
    counts = spark.sql(
        "SELECT * FROM VALUES (1, 0L), (2, 1L), (3, 250001L) t(id, copies)"
    )
    assert_rows(
        repeat_rows(counts, "copies").groupBy("id").count(), [(2, 1), (3, 250001)]
    )


def test_funnel_order_and_timing(spark):
    included = {
        "exactly on the limit": event_rows(1, (0, A), (60, B)),
        "fractions of a second are cut off": event_rows(2, (0.1, A), (60.9, B)),
        "an early B makes the time negative": event_rows(3, (0, B), (10, A), (1000, B)),
        "a tie goes by event id": event_rows(4, (5, A), (5, B)),
        "steps in different slices": event_rows(5, (1790, A), (1810, B)),
    }
    excluded = {
        "a second too slow": event_rows(11, (0.9, A), (61, B)),
        "wrong order": event_rows(12, (0, B), (10, A)),
        "wrong order within a tie": event_rows(13, (5, B), (5, A)),
        "the time runs from the first A": event_rows(14, (0, A), (100, A), (110, B)),
        "different sessions": event_rows(15, (0, B), (10, A), (1811, B)),
    }
    events = make_event_log(spark, *included.values(), *excluded.values())
    assert devices(funnel_cohort(events, WINDOW, FUNNEL)) == [1, 2, 3, 4, 5]


def test_activity_can_be_in_another_session_and_one_event_can_match_both_steps(spark):
    events = make_event_log(
        spark, event_rows(1, (0, OTHER)), event_rows(2, (0, OTHER), (9000, A))
    )
    assert devices(funnel_cohort(events, WINDOW, Funnel(Step(OTHER), Step(OTHER)))) == [
        2
    ]


def test_attribute_filter_can_split_a_session(spark):
    events = make_event_log(
        spark, event_rows(1, (0, A), (1200, OTHER, {"platform": "ipad"}), (2400, B))
    )
    funnel = Funnel(Step(B), Step(A))
    ott_filter = Condition("platform_type", "=", "OTT")
    assert devices(funnel_cohort(events, WINDOW, funnel)) == [1]
    assert devices(funnel_cohort(events, WINDOW, funnel, ott_filter)) == []
    with pytest.raises(InvalidSettings, match="country"):
        funnel_cohort(events, WINDOW, funnel, Condition("country", "=", "XA"))


def test_session_summary_counts_rows_from_first_match_of_each_step(spark):
    names = [B, OTHER, A, OTHER, B, OTHER]
    events = make_event_log(
        spark, event_rows(1, *[(1000 * i, name) for i, name in enumerate(names)])
    )
    summary = summarize_sessions(events, FUNNEL).first()
    assert (summary.sum_condition1, summary.sum_condition2) == (4, 6)
    assert summary.sum_both_conditions == 2
    assert summary.condition_difference == 2 and summary.has_both_conditions_time


def test_derived_fields(spark):
    cases = [
        ("iphone", 70_000, 100, "MOBILE", 0.7),
        ("Web", 285_000, 1000, "WEB", 0.29),
        (" IPAD", -285_000, 1000, "OTT", -0.29),
        ("ROKU", 284_999, 1000, "OTT", 0.28),
        (None, 70_000, 0, "OTT", None),
    ]
    input_columns = ("platform", "position", "duration")
    events = enrich_events(
        make_event_log(spark, [dict(zip(input_columns, case)) for case in cases])
    )
    assert_rows(
        events.select(*input_columns, "platform_type", "content_completion_pct"), cases
    )
