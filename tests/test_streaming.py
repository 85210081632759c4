"""Test that streaming jobs match batch results regardless of arrival order and restarts."""

import os
import shutil
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from armsize import Condition, Design, InvalidSettings, streaming
from armsize.operators.history import get_audience_as_of
from armsize.queries import streams_sql
from armsize.queries.defaults import KIDS_MODE, SEARCH_THEN_PLAY
from tests.compare import assert_matches_sql, assert_rows, configured, recording_writes
from tests.stops import stopped_before_commit
from tests.tables import (
    START,
    WINDOW,
    arrow_table,
    make_daily_row,
    event_rows,
    jan,
    generate_edge_case_tables,
)

SEARCH = "SearchEvent"
PLAY = "StartVideoEvent"
OTHER = "HeartbeatEvent"
ATTRIBUTE_PERIODS_SQL = (
    f"SELECT * EXCLUDE (at_exposure) FROM ({streams_sql.DEVICE_ATTRIBUTE_HISTORY})"
)

JOBS = [
    (streaming.SessionsJob, [], streams_sql.STREAM_SESSIONS),
    (streaming.DailyRollupJob, [], streams_sql.EVENT_DAILY_ROLLUP),
    (streaming.FunnelCohortJob, [SEARCH_THEN_PLAY], streams_sql.STREAM_FUNNEL_COHORT),
    (streaming.EventVolumeJob, [], streams_sql.STREAM_EVENT_VOLUME),
    (streaming.AttributeCohortJob, [KIDS_MODE], streams_sql.STREAM_ATTRIBUTE_COHORT),
    (streaming.AttributeHistoryJob, [], ATTRIBUTE_PERIODS_SQL),
    (
        streaming.LifetimeThresholdJob,
        ["tvt_sec", 3600],
        streams_sql.STREAM_LIFETIME_THRESHOLD,
    ),
    (streaming.PanelWithRevenueJob, [], streams_sql.STREAM_PANEL_WITH_REVENUE),
    (
        streaming.PlanRefreshJob,
        [WINDOW, "conversion-5min"],
        streams_sql.STREAM_PLAN_REFRESH,
    ),
]


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a table's rows to a new file and returns the inbox path."""
    file_ids = count()

    def write_input_file(table, rows):
        folder = tmp_path / "inbox" / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table(table, rows), folder / f"{next(file_ids)}.parquet")
        return str(folder.parent)

    return write_input_file


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def at(seconds):
    return START + timedelta(seconds=seconds)


@pytest.mark.parametrize("case", JOBS, ids=lambda case: case[0].__name__)
def test_matches_batch_after_out_of_order_input_and_restart(
    spark, messy, deliver, output, case
):
    job_type, settings, sql = case
    job = job_type(spark, output, *settings)
    for part in range(3):
        for table in job.inputs:
            inbox = deliver(table, generate_edge_case_tables(seed=1)[table][part::3])

    # Interrupt the second micro-batch after every table except the last has committed it.
    with stopped_before_commit(2 * len(job.tables)):
        job.catch_up(inbox, maxFilesPerTrigger=1)
    resumed = job_type(spark, output, *settings).catch_up(inbox, maxFilesPerTrigger=1)
    assert_matches_sql(resumed, messy, sql)


@pytest.mark.parametrize(
    "job_type",
    [
        streaming.DailyRollupJob,
        streaming.AttributeHistoryJob,
        streaming.LifetimeThresholdJob,
    ],
)
def test_batch_too_large_to_broadcast_uses_bloom_filter(
    spark, messy, deliver, output, job_type
):
    ((settings, sql),) = [case[1:] for case in JOBS if case[0] is job_type]
    job = job_type(spark, output, *settings)
    (table,) = job.inputs
    for part in range(2):
        inbox = deliver(table, generate_edge_case_tables(seed=1)[table][part::2])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with recording_writes() as writes:
            assert_matches_sql(job.catch_up(inbox, maxFilesPerTrigger=1), messy, sql)
    assert any("bloom-filter" in path for path in writes)


def test_late_event_merges_overnight_sessions_without_rewriting_other_days(
    spark, deliver, output
):
    job = streaming.SessionsJob(spark, output)
    steps = [(-1800, OTHER), (0, PLAY), (1800, OTHER), (900_000, OTHER)]
    before, late_event, after, much_later = event_rows(1, *steps)
    assert job.catch_up(deliver("event_log", [before, after, much_later])).count() == 3
    original_files = job.sessions.read([at(900_000).date()]).inputFiles()

    sessions = job.catch_up(deliver("event_log", [late_event, before, late_event]))
    merged = (1, at(-1800), at(1800), 3, True)
    separate = (1, at(900_000), at(900_000), 1, False)
    assert_rows(sessions, [merged, separate])
    assert job.sessions.read([at(900_000).date()]).inputFiles() == original_files
    assert_rows(job.catch_up(deliver("event_log", [after])), sessions)


def test_late_start_before_midnight_corrects_the_next_day(spark, deliver, output):
    def make_step(seconds, position, name="PlayProgressEvent"):
        return seconds, name, {"content_id": 7, "position": position}

    job = streaming.DailyRollupJob(spark, output)
    steps = [
        make_step(-5, 0, PLAY),
        make_step(5, 9_500),
        make_step(15, 900_000),
        make_step(25, 0),
    ]
    start, *progress = event_rows(1, *steps)
    assert_rows(
        job.catch_up(deliver("event_log", progress)),
        [(1, jan(10), None, 1, 0, 0, 0, 10)],
    )
    rollup = job.catch_up(deliver("event_log", [start, *progress]))
    assert_rows(
        rollup, [(1, jan(9), None, 1, 0, 1, 0, 0), (1, jan(10), None, 0, 0, 0, 0, 19.5)]
    )


def test_late_search_updates_funnel_membership_and_completion_time(
    spark, deliver, output
):
    job = streaming.FunnelCohortJob(spark, output, SEARCH_THEN_PLAY)
    *fast_funnel, early_search = event_rows(
        1, (1000, SEARCH), (1010, PLAY), (0, SEARCH)
    )
    steps = [(-900, PLAY), (100, PLAY), (200, SEARCH), (300, PLAY), (-500, SEARCH)]
    *multi_play_funnel, search_between_plays = event_rows(2, *steps)
    *prior_day_funnel, next_day_play = event_rows(
        3, (-100, SEARCH), (-90, PLAY), (100, PLAY)
    )

    members = job.catch_up(
        deliver("event_log", fast_funnel + multi_play_funnel + prior_day_funnel)
    )
    assert_rows(members, [(1, 1, at(1010)), (2, 1, at(300)), (3, 1, at(-90))])
    members = job.catch_up(deliver("event_log", [early_search, next_day_play]))
    assert_rows(members, [(2, 1, at(300)), (3, 1, at(-90))])
    members = job.catch_up(deliver("event_log", [search_between_plays]))
    assert_rows(members, [(2, 1, at(100)), (3, 1, at(-90))])


def test_late_correction_updates_threshold_date_or_removes_device(
    spark, deliver, output
):
    job = streaming.LifetimeThresholdJob(spark, output, "tvt_sec", least=3600)
    viewing = [
        make_daily_row(device, day, tvt_sec=4000)
        for device in (1, 2, 3)
        for day in (5, 9)
    ]
    job.catch_up(deliver("device_daily", viewing))
    corrections = [
        make_daily_row(1, 5, tvt_sec=-1000),
        make_daily_row(2, 1, tvt_sec=-5000),
    ]
    result = job.catch_up(deliver("device_daily", corrections))
    assert_rows(result, [(1, jan(9), 7000), (3, jan(5), 8000)])


def test_lifetime_totals_recompute_only_from_earliest_day_in_batch(
    spark, deliver, output
):
    job = streaming.LifetimeThresholdJob(spark, output, "tvt_sec", least=3600)
    history = {
        1: {2: 5000, 3: -4000, 12: 100},
        2: {2: 3000},
        3: {2: 3000, 12: 700},
        4: {2: None},
    }
    rows = [
        make_daily_row(d, day, tvt_sec=s)
        for d, days in history.items()
        for day, s in days.items()
    ]
    job.catch_up(deliver("device_daily", rows))
    original_files = job.days.read([jan(2), jan(3)]).inputFiles()

    late_rows = [make_daily_row(device, 10, tvt_sec=600) for device in history] + [
        make_daily_row(4, 11, tvt_sec=3000)
    ]
    result = job.catch_up(deliver("device_daily", late_rows))
    expected = [
        (1, jan(2), 5000),
        (2, jan(10), 3600),
        (3, jan(10), 4300),
        (4, jan(11), 3600),
    ]
    assert_rows(result, expected)
    assert sorted(job.days.read([jan(2), jan(3)]).inputFiles()) == sorted(
        original_files
    )


def spy_on_upserts(table):
    """Patch ``table.upsert`` and return a list that records each upserted row's device ID."""
    device_ids, original_upsert = [], table.upsert

    def record_upsert(df, *args):
        device_ids.extend(row.device_id for row in df.collect())
        original_upsert(df, *args)

    table.upsert = record_upsert
    return device_ids


def test_late_row_recomputes_only_affected_device(spark, deliver, output):
    job = streaming.LifetimeThresholdJob(spark, output, "tvt_sec", least=3600)
    history = [
        make_daily_row(device, day, tvt_sec=2000)
        for device in range(20)
        for day in (2, 12)
    ]
    job.catch_up(deliver("device_daily", history))
    upserted = spy_on_upserts(job.days)
    result = job.catch_up(deliver("device_daily", [make_daily_row(7, 5, tvt_sec=1600)]))
    assert_rows(
        result.where("device_id IN (6, 7)"), [(6, jan(12), 4000), (7, jan(5), 5600)]
    )
    assert upserted == [7] * 3 and job.days.last_change().agg({"ds": "min"}).first()[
        0
    ] == jan(5)


def test_late_event_upserts_one_device_and_audience_reads_one_partition(
    spark, deliver, output
):
    job = streaming.FunnelCohortJob(spark, output, SEARCH_THEN_PLAY)
    steps = [(-90_000, SEARCH), (-89_990, PLAY), (9000, SEARCH), (9009, PLAY)]
    *events, late_event = (
        row for device in range(20) for row in event_rows(device, *steps)
    )
    job.catch_up(deliver("event_log", events))
    original_files = set(job.sessions.read().inputFiles())
    upserted = spy_on_upserts(job.sessions)
    with recording_writes() as writes:
        assert (
            job.catch_up(deliver("event_log", [late_event]))
            .where("sessions = 2")
            .count()
            == 20
        )
    assert upserted == [19]
    for table in (job.sessions, job.audience):
        assert {row.end_day for row in table.last_change().collect()} == {jan(10)}
        assert table.read().count() == 40 and not {"version", "live"} & set(
            table.read().columns
        )
    (audience,) = (df for path, df in writes.items() if "/audience/" in path)
    assert original_files.isdisjoint(audience.inputFiles())


def test_late_hours_split_merge_and_shift_periods_without_double_counting(
    spark, deliver, output
):
    def ingest(*updates):
        rows = [
            {"device_id": 1, "hs": datetime(2024, 1, day), "os": os}
            for day, os in updates
        ]
        periods = job.catch_up(deliver("activity_hourly", rows)).orderBy("valid_from")
        exprs = (
            "day(valid_from)",
            "day(valid_to)",
            "attribute_value",
            "observed_hours",
        )
        return list(map(tuple, periods.selectExpr(*exprs).collect()))

    job = streaming.AttributeHistoryJob(spark, output)
    ingest((1, ""), (2, "a"), (9, "a"), (11, "a"), (16, "a"), (17, None), (20, "b"))
    original_files = job.periods.read([jan(1)]).inputFiles()
    split = [
        (1, 2, "", 1),
        (2, 10, "a", 2),
        (10, 11, "b", 1),
        (11, 18, "a", 2),
        (18, None, "b", 2),
    ]
    assert ingest((10, "b"), (18, "b"), (9, "a"), (16, "a")) == split
    assert ingest((11, "b"), (16, "b"), (18, "b")) == [*split[:2], (10, None, "b", 5)]
    assert job.periods.read([jan(1)]).inputFiles() == original_files

    conditions = [Condition("os", "=", "a"), Condition("city", "IS", None)]
    sizes = [
        get_audience_as_of(job.result(), conditions, jan(day)).count()
        for day in (2, 10, 11)
    ]
    assert sizes == [0, 1, 0]
    with pytest.raises(InvalidSettings, match="tvt_sec"):
        get_audience_as_of(job.result(), Condition("tvt_sec", ">", 1), jan(2))


def test_report_advances_with_clock_and_rejects_changed_metric_or_design(
    spark, deliver, output
):
    now = [datetime(2024, 1, 30)]
    job = streaming.PlanRefreshJob(
        spark, output, WINDOW, "visits", clock=lambda: now[0]
    )
    inbox = deliver(
        "device_daily",
        [make_daily_row(1, 2), make_daily_row(2, 30), make_daily_row(3, 31)],
    )
    assert job.catch_up(inbox).first().observations == 1
    now[0] += timedelta(weeks=1)
    assert (
        job.catch_up(deliver("device_daily", [make_daily_row(4, 33)]))
        .first()
        .observations
        == 3
    )
    for metric, design in [("tvt", Design()), ("visits", Design(effect=0.5))]:
        other_job = streaming.PlanRefreshJob(
            spark, output, WINDOW, metric, design, job.clock
        )
        with pytest.raises(InvalidSettings, match="belongs to"):
            other_job.catch_up(inbox)


def test_file_with_an_old_modification_time_is_not_skipped(spark, deliver, output):
    job = streaming.EventVolumeJob(spark, output)
    job.catch_up(deliver("event_log", event_rows(1, (0, PLAY))))
    inbox = deliver("event_log", event_rows(2, (5, PLAY)))
    os.utime(f"{inbox}/event_log.parquet/1.parquet", (1e9, 1e9))
    assert_rows(job.catch_up(inbox), [(START, PLAY, 2, 2)])


def test_job_can_start_without_input_files(spark, deliver, output, tmp_path):
    for table in streaming.PanelWithRevenueJob.inputs:
        (tmp_path / "inbox" / f"{table}.parquet").mkdir(parents=True)
    job = streaming.PanelWithRevenueJob(spark, output)
    assert job.catch_up(str(tmp_path / "inbox")).collect() == []

    revenue_row = {"device_id": 1, "ds": jan(5), "ad_impression_total_count": 4}
    assert job.catch_up(deliver("revenue_daily", [revenue_row])).collect() == []
    panel = job.catch_up(
        deliver("device_daily", [make_daily_row(1, 5, tvt_sec=60)] * 2)
    )
    assert_rows(panel, [(1, jan(5), 120, 0, 0, 4, 0)])


def test_resume_fails_with_changed_settings_or_missing_checkpoint(
    spark, deliver, output
):
    inbox = deliver("device_daily", [make_daily_row(1, 5)])
    streaming.LifetimeThresholdJob(spark, output, "tvt_sec", 3600).catch_up(inbox)
    with pytest.raises(InvalidSettings, match="belongs to"):
        streaming.LifetimeThresholdJob(spark, output, "tvt_sec", 60).catch_up(inbox)

    copy = shutil.copytree(
        output, f"{output}-copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(InvalidSettings, match="lost its checkpoint"):
        streaming.LifetimeThresholdJob(spark, copy, "tvt_sec", 3600).catch_up(inbox)
