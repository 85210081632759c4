"""Tests for batch job output tables and recovery after an interruption."""

import os
from datetime import date

import pytest
from pyspark.sql import Row

from armsize import InvalidSettings, Metric, Sources
from armsize.operators.lifetime import validate_measures
from armsize.operators.metrics import resolve_metrics
from armsize.plans.backfill import backfill_reports
from armsize.plans.loads import clean_event_log, merge_daily_loads
from armsize.plans.request_checks import validate_requests
from armsize.plans.requests import Request, run_saved_requests
from armsize.queries import (
    planning,
    planning_sql,
    requests,
    requests_sql,
    warehouse_sql,
)
from armsize.queries import sql_parts as sql
from armsize.sources.files import list_folder_files
from armsize.storage import StoredTable
from tests import t_distribution
from tests.compare import assert_matches_sql, assert_rows, run_sql, sql_records
from tests.stops import stopped_before_commit
from tests.tables import make_daily_row, event_rows, make_df, jan, request_row


def files(path):
    return {file: file.stat().st_mtime_ns for file in path.rglob("*") if file.is_file()}


def with_requests(spark, folder, rows):
    sources = Sources.from_folder(spark, folder)
    requests_df = make_df(spark, "plan_requests", rows)
    return Sources(
        spark,
        lambda name: requests_df if name == "plan_requests" else sources.table(name),
    )


def test_saved_reports_match_individually_planned_requests(spark, folder):
    reports = requests.plan_saved_requests(spark, folder).collect()
    audiences_sql = f"""
        SELECT *, date_trunc('week', as_of)::DATE AS monday FROM plan_requests
        JOIN (SELECT request_id, list(device_id) AS devices
              FROM ({requests_sql.REQUEST_AUDIENCES}) GROUP BY 1) USING (request_id)"""
    requests_by_id = {
        row["request_id"]: Row(**row) for row in sql_records(folder, audiences_sql)
    }
    expected = []
    for request in requests_by_id.values():
        monday, (metric,) = f"DATE '{request.monday}'", resolve_metrics(request.metric)
        date_filter = f"ds >= {monday} - 28 AND ds < {monday}"
        panel_sql = sql.panel(f"SELECT unnest({request.devices})", date_filter)
        factor = 1000 if request.primary_events else 1
        report_sql = sql.report(
            sql.metric_values(metric.label, rows=panel_sql), factor, f"({monday} - 14)"
        )
        expected += [
            (request.request_id, *row[:5]) for row in run_sql(folder, report_sql)[1]
        ]
    assert_rows([row[:6] for row in reports], expected)

    for row in reports:
        request = requests_by_id[row.request_id]
        if not (row.avg_cuped_result and row.std_cuped_result):
            assert row.sample_required is None and row.weeks_required is None
            continue
        effect_size = request.effect * abs(row.avg_cuped_result) / row.std_cuped_result
        adjusted_alpha = request.alpha / request.treatments
        sample_size = row.sample_required
        assert t_distribution.is_nearest_size(
            sample_size, effect_size, adjusted_alpha, request.power
        )
        weekly_devices = row.observations * 0.5 * request.allocation
        assert row.weeks_required == pytest.approx(row.sample_required / weekly_devices)


def test_table_and_settings_validation_reject_the_same_requests(spark, messy):
    sources = Sources.from_folder(spark, messy)
    for row in validate_requests(sources).collect():
        try:
            thresholds = Request.from_row(row).audience.thresholds
            validate_measures(
                sources.daily, [threshold.field for threshold in thresholds]
            )
        except InvalidSettings:
            assert row.problem is not None, row
        else:
            assert row.problem is None, row


def test_saved_requests_resume_and_apply_updates_and_deletes(spark, messy, tmp_path):
    def run(*rows):
        sources = with_requests(spark, messy, rows)
        return run_saved_requests(sources, str(tmp_path), requests_per_pass=1)

    reports = StoredTable(spark, f"{tmp_path}/reports")
    saved_requests = [
        request_row(1),
        request_row(2, metric="minutes"),
        request_row(3, metric="visits"),
    ]
    with stopped_before_commit(3):
        run(*saved_requests)
    assert list(reports.stamps()) == ["1"]
    initial_files = reports.read([1]).inputFiles()

    resumed_df = run(*saved_requests).select("request_id", "metric_name").distinct()
    assert_rows(resumed_df, [(1, "tvt"), (3, "visit")])
    assert reports.read([1]).inputFiles() == initial_files
    rejected_df = StoredTable(spark, f"{tmp_path}/rejected").read()
    assert_rows(
        rejected_df.select("request_id", "metric", "problem"),
        [(2, "minutes", "metric")],
    )

    updated_df = run(request_row(1, effect=0.0), request_row(3, metric="conversion"))
    assert_rows(
        updated_df.select("request_id", "metric_name").distinct(), [(3, "conversion")]
    )
    assert run(request_row(1, effect=0.0)).collect() == []


def test_backfill_computes_only_missing_and_requested_weeks(spark, messy, tmp_path):
    sources = Sources.from_folder(spark, messy)
    history = StoredTable(spark, str(tmp_path))
    weeks = [date(2020, 1, 6), jan(15), jan(22), jan(29)]

    def run(**options):
        return backfill_reports(
            sources, str(tmp_path), weeks, "tvt", weeks_per_pass=2, **options
        )

    with stopped_before_commit(2):
        run()
    assert sorted(history.stamps()) == ["2020-01-06", "2024-01-15"]
    run()
    assert_rows(
        history.last_change().select("week_start").distinct(), [[jan(22)], [jan(29)]]
    )
    files_before_rerun = files(tmp_path)
    run()
    assert files(tmp_path) == files_before_rerun

    stored_df = run(rerun=[jan(22)]).drop("metric_name")
    assert_rows(history.last_change().select("week_start").distinct(), [[jan(22)]])
    expected = (
        f"FROM ({planning_sql.PLAN_WEEKLY_BACKFILL}) WHERE week_start >= '2024-01-15'"
    )
    assert_matches_sql(stored_df, messy, expected)
    with pytest.raises(InvalidSettings, match="Monday"):
        run(rerun=[jan(23)])


def test_backtest_computes_sample_sizes_from_actual_weekly_entrants(spark, folder):
    _, expected = run_sql(folder, planning_sql.BACKTEST_ENTRANT_STATISTICS)
    expected = {row[:2]: row[2:] for row in expected}
    rows = planning.plan_backtest(spark, folder).collect()
    planned_sql = f"""SELECT week_start, platform, observations, sample_required, weeks_required
                  FROM ({planning_sql.PLAN_WEEKLY_BACKFILL}) WHERE week_start <= '2024-01-15'"""
    assert_rows([row[:5] for row in rows], run_sql(folder, planned_sql)[1])
    for row in rows:
        device_count, mean, stddev = expected.get(row[:2], (0, None, None))
        assert row.enrolled_devices == device_count
        if mean and stddev:
            effect_size = 0.01 * abs(mean) / stddev
            assert t_distribution.is_nearest_size(
                round(row.needed_sample), effect_size, 0.05, 0.8
            )
        else:
            assert row.needed_sample is None and row.needed_weeks is None


def test_backfill_recomputes_metric_redefined_with_same_label(spark, tmp_path):
    rows = [
        make_daily_row(device, 20, tvt_sec=100, visit_total_count=3)
        for device in (1, 2)
    ]
    sources = Sources.from_frames(
        spark, device_daily=make_df(spark, "device_daily", rows)
    )
    for column, expected_mean in [("tvt_sec", 100), ("visit_total_count", 3)]:
        report = backfill_reports(
            sources, str(tmp_path), [jan(29)], Metric("mine", column)
        )
        assert {row.avg_cuped_result for row in report.collect()} == {expected_mean}


def test_panel_merge_applies_changes_to_processed_loads(spark, tmp_path):
    def merge_and_get_totals(*rows):
        daily_rows = [
            make_daily_row(1, day, load_ds=jan(load_day), tvt_sec=seconds)
            for day, load_day, seconds in rows
        ]
        panel = merge_daily_loads(
            make_df(spark, "device_daily", daily_rows), str(tmp_path), jan(10)
        )
        return {row.ds.day: row.tvt_sec for row in panel.collect()}

    assert merge_and_get_totals((5, 6, 10), (5, 12, 20), (2, 3, 1)) == {2: 1, 5: 30}
    assert merge_and_get_totals((5, 6, 10), (5, 12, 20), (2, 3, 1), (5, 12, 40)) == {
        2: 1,
        5: 70,
    }
    assert merge_and_get_totals(
        (5, 6, 10), (5, 12, 20), (2, 3, 1), (5, 12, 40), (2, 8, 4)
    ) == {2: 5, 5: 70}
    assert merge_and_get_totals((5, 6, 11), (5, 12, 20), (5, 12, 40), (5, 13, 100)) == {
        5: 171
    }


def test_panel_merge_skips_partitions_with_unchanged_files(spark, tmp_path):
    def append_and_merge(*rows):
        path = f"{tmp_path}/device_daily.parquet"
        make_df(spark, "device_daily", rows).write.parquet(
            path, "append", partitionBy="ds"
        )
        source_files = list_folder_files(spark, path)
        daily_df = spark.read.schema(make_df(spark, "device_daily", []).schema).parquet(
            path
        )
        panel = merge_daily_loads(
            daily_df, f"{tmp_path}/panel", jan(10), files=source_files
        )
        return {row.ds.day: row.tvt_sec for row in panel.collect()}

    assert append_and_merge(
        make_daily_row(1, 2, tvt_sec=1), make_daily_row(1, 5, tvt_sec=10)
    ) == {2: 1, 5: 10}
    # Corrupt the file so any read fails, but preserve its size and mtime so it looks unchanged.
    (old_file,) = tmp_path.glob("device_daily.parquet/ds=2024-01-02/*.parquet")
    file_stat = old_file.stat()
    old_file.write_bytes(bytes(file_stat.st_size))
    os.utime(old_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert append_and_merge(make_daily_row(1, 5, tvt_sec=40)) == {2: 1, 5: 50}


def test_new_events_are_appended_to_existing_partition_directory(spark, tmp_path):
    events = event_rows(1, (0, "SearchEvent"), (1, "SearchEvent"), (2, "SearchEvent"))
    clean_table = StoredTable(spark, f"{tmp_path}/events")
    for rows in (events[:2], events * 2):
        clean_event_log(make_df(spark, "event_log", rows), str(tmp_path))
    (partition_dir,) = tmp_path.glob("events/*/by_date=*")
    assert (
        spark.read.parquet(str(partition_dir)).count() == 3
        and clean_table.superseded() == []
    )

    clean_event_log(make_df(spark, "event_log", events[1:]), str(tmp_path))
    assert clean_table.read().count() == 2 and clean_table.superseded() == [
        str(partition_dir)
    ]


def test_panel_merge_resumes_and_processes_each_load_exactly_once(
    spark, messy, tmp_path
):
    daily_df = Sources.from_folder(spark, messy).daily
    panel = StoredTable(spark, str(tmp_path), partition_by="ds")
    with stopped_before_commit(3):
        merge_daily_loads(daily_df, str(tmp_path), first_build_through=jan(31))
    assert panel.position() == "2024-02-01"
    old_partition_files = panel.read([jan(5)]).inputFiles()

    merge_daily_loads(daily_df, str(tmp_path), first_build_through=jan(31))
    files_before_rerun = files(tmp_path)
    merge_daily_loads(daily_df, str(tmp_path), first_build_through=jan(31))
    assert files(tmp_path) == files_before_rerun
    assert_matches_sql(panel.read(), messy, warehouse_sql.PANEL_LATE_ROW_MERGE)
    assert panel.read([jan(5)]).inputFiles() == old_partition_files


def test_clean_load_deduplicates_events_and_reloads_only_changed_partitions(
    spark, messy, tmp_path
):
    events = Sources.from_folder(spark, messy).events
    clean_table = StoredTable(spark, f"{tmp_path}/events")
    quarantine_table = StoredTable(spark, f"{tmp_path}/quarantine")
    with stopped_before_commit(2):
        clean_event_log(
            events.where("date <> '2024-01-15' OR event_id % 2 = 0"), str(tmp_path)
        )
    clean_event_log(events, str(tmp_path))
    assert_rows(clean_table.last_change().select("date").distinct(), [[jan(15)]])
    files_before_rerun = files(tmp_path)
    counts = clean_event_log(events, str(tmp_path))
    assert files(tmp_path) == files_before_rerun

    assert_matches_sql(counts, messy, warehouse_sql.EVENT_LOG_CLEAN_LOAD)
    is_valid = "(device_id IS NOT NULL AND event_name <> '' AND ts::DATE <= date)"
    assert_matches_sql(
        clean_table.read(), messy, f"SELECT DISTINCT * FROM event_log WHERE {is_valid}"
    )
    invalid_sql = f"SELECT DISTINCT * FROM event_log WHERE {is_valid} IS NOT TRUE"
    assert_matches_sql(quarantine_table.read().drop("outcome"), messy, invalid_sql)
