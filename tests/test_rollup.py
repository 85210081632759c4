"""Test that the daily rollup avoids rescanning new and stored events. All data is synthetic."""

import pytest

from armsize import streaming
from armsize.operators.rollup import daily_rollup
from tests.compare import assert_rows, configured, physical_plan, recording_writes
from tests.tables import event_rows, make_df, jan, write_tables

SEARCH = "SearchEvent"
PLAY = "StartVideoEvent"
OTHER = "HeartbeatEvent"
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.fixture
def job(spark, tmp_path):
    return streaming.DailyRollupJob(spark, str(tmp_path / "output"))


def take(job, batch_dir, batch_id, rows):
    """Apply a batch and return the physical plan of each DataFrame written, keyed by path."""
    batch_dir.mkdir()
    batch = job.spark.read.parquet(
        f"{write_tables(batch_dir, event_log=rows)}/event_log.parquet"
    )
    with configured(job.spark, FULL_PATHS_CONF), recording_writes() as writes:
        job.apply(job.prepare(batch), batch_id)
        return {path: physical_plan(df) for path, df in writes.items()}


def test_first_batch_is_scanned_once_and_skips_stale_day_lookup(job, tmp_path):
    plans = take(job, tmp_path / "first", 0, event_rows(1, (0, SEARCH), (5, PLAY)))
    assert sum("event_log.parquet" in plan for plan in plans.values()) == 1
    (session_plan,) = (
        plan for path, plan in plans.items() if "/session-events-" in path
    )
    assert "/stale-days-" not in session_plan
    assert_rows(job.result(), [(1, jan(10), None, 1, 1, 1, 0, 0)])


def test_later_batch_selects_stale_events_once_and_duplicates_rewrite_no_files(
    job, tmp_path
):
    *events, late_event = event_rows(1, (-90_000, PLAY), (9, PLAY), (0, SEARCH))
    take(job, tmp_path / "first", 0, events + event_rows(2, (0, SEARCH)))
    plans = take(job, tmp_path / "second", 1, [late_event, *events])
    (stale_path,) = (path for path in plans if "/stale-events-" in path)
    assert sorted(
        row.event_id for row in job.spark.read.parquet(stale_path).collect()
    ) == [1001, 1002]
    (session_plan,) = (
        plan for path, plan in plans.items() if "/session-events-" in path
    )
    assert "/seen/" not in session_plan

    files_before = job.result().inputFiles()
    take(job, tmp_path / "third", 2, [late_event, *events])
    assert sorted(job.result().inputFiles()) == sorted(files_before)
    earlier_day_row = (1, jan(8), None, 1, 0, 1, 0, 0)
    other_device_row = (2, jan(10), None, 1, 1, 0, 0, 0)
    assert_rows(
        job.result(),
        [earlier_day_row, (1, jan(10), None, 1, 1, 1, 0, 0), other_device_row],
    )


def test_visits_and_counts_share_one_scan(spark):
    with configured(spark, FULL_PATHS_CONF):
        rollup_df = daily_rollup(
            make_df(spark, "event_log", event_rows(1, (0, SEARCH)))
        )
        assert physical_plan(rollup_df).count("/session-events-") == 1


def test_rollup_handles_nulls_ties_and_sessions_without_activity(spark):
    roku = {"platform": "ROKU"}
    web = {"platform": "WEB"}
    steps = [
        (-9, None),
        (0, SEARCH, web),
        (0, PLAY, roku),
        (90_000, OTHER),
        (180_000, None),
    ]
    null_key_events = event_rows(
        2, (0, PLAY, {"ts": None}), (0, PLAY, {"device_id": None})
    )
    rollup_df = daily_rollup(
        make_df(spark, "event_log", event_rows(1, *steps) + null_key_events)
    )
    inactive_rows = [(1, jan(day), None, 0, 0, 0, 0, 0) for day in (9, 11, 12)]
    active_rows = [
        (1, jan(10), "WEB", 1, 1, 0, 0, 0),
        (1, jan(10), "ROKU", 0, 0, 1, 0, 0),
    ]
    assert_rows(rollup_df, inactive_rows + active_rows)
    assert_rows(daily_rollup(make_df(spark, "event_log", [])), [])
