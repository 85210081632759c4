"""Tests that CLI options map to the correct settings."""

import shlex

import pytest

from armsize import InvalidSettings, Sources, cli, streaming
from armsize.queries import planning_sql, streams_sql, warehouse_sql
from armsize.sources import SCHEMAS
from tests.compare import assert_matches_sql, configured, recording_writes


@pytest.fixture
def command(spark, messy, tmp_path):
    def run(line, source_args=("--data", messy)):
        argv = [*shlex.split(line), *source_args, "--save", f"{tmp_path}/result"]
        cli.run(spark, cli.build_parser().parse_args(argv))
        return spark.read.parquet(f"{tmp_path}/result")

    return run


def test_plan_with_all_filter_types(command, messy):
    report = command(
        """plan --as-of 2024-01-30 --metric tvt_vod_series --attribute platform_type = OTT
           --threshold tvt_sec >= 3600 --primary StartVideoEvent --earlier PageLoadEvent
           --earlier-where page_type IN
               "sql:(SELECT page_type FROM $event_log WHERE page_type > 'E')"
        """
    )
    assert_matches_sql(report, messy, planning_sql.PLAN_FUNNEL_THRESHOLD_AUDIENCE)


def test_stream_with_threshold(command, messy, tmp_path):
    line = (
        f"stream lifetime-threshold --output {tmp_path}/job --threshold tvt_sec >= 3600"
    )
    assert_matches_sql(command(line), messy, streams_sql.STREAM_LIFETIME_THRESHOLD)


def test_runs_predefined_query(command, messy):
    audit = command("query revenue_match_audit")
    assert_matches_sql(audit, messy, warehouse_sql.REVENUE_MATCH_AUDIT)


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("choices --as-of 2024-01-30", "kind", {"event", "measure"}),
        ("choices", "kind", {"measure"}),
        ("step-choices", "event_name", set()),
        ("design-grid --as-of 2024-01-22 --metric visits", "design_id", {1, 2, 3, 4}),
        ("power --as-of 2024-01-22 --weeks 3 5", "weeks", {3, 5}),
        ("detectable --as-of 2020-01-06", "weeks", set()),
    ],
)
def test_reports_accept_as_of_and_catalog_options(
    spark, messy, command, line, column, expected
):
    for table in SCHEMAS:
        Sources.from_folder(spark, messy).table(table).createOrReplaceGlobalTempView(
            table
        )
    result = command(line, ("--catalog", "global_temp"))
    assert {row[column] for row in result.collect()} == expected


def test_explain_shows_every_scan_and_writes_nothing(spark, messy, capsys):
    line = f"""plan --explain --data {messy} --as-of 2024-01-30 --metric ad_impressions
               --threshold tvt_sec >= 3600 --primary StartVideoEvent"""
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with recording_writes() as writes:
            cli.run(spark, cli.build_parser().parse_args(line.split()))
    plan = capsys.readouterr().out
    assert all(
        f"{table}.parquet" in plan
        for table in ("event_log", "device_daily", "revenue_daily")
    )
    assert not writes


@pytest.mark.parametrize(
    "line",
    [
        "plan --earlier SearchEvent",
        "plan --attribute country",
        "plan --treatments 0",
        "stream funnel-cohort --output unused",
        "stream lifetime-threshold --output unused --threshold tvt_sec < 5",
    ],
)
def test_invalid_settings_are_rejected(command, line):
    with pytest.raises(InvalidSettings):
        command(line)


def test_past_audience_reads_stored_history(spark, command, messy, tmp_path):
    streaming.AttributeHistoryJob(spark, f"{tmp_path}/history").catch_up(messy)
    line = f"past-audience --history {tmp_path}/history --as-of 2024-01-15 --attribute country = XA"
    sql = f"""SELECT device_id FROM ({streams_sql.DEVICE_ATTRIBUTE_HISTORY})
              WHERE at_exposure AND attribute = 'country' AND attribute_value = 'XA'"""
    assert_matches_sql(command(line), messy, sql)


def test_readout_accepts_assignments_table(spark, command, tmp_path):
    assignments_df = spark.range(70).selectExpr(
        "id device_id", "id % 2 arm", "DATE '2024-01-15' exposure_ds"
    )
    assignments_df.write.parquet(f"{tmp_path}/arms")
    result = command(
        f"readout --assignments {tmp_path}/arms --days 2024-01-15 2024-01-28"
    )
    (overall,) = result.where("platform = 'ALL'").collect()
    assert overall.difference_low < overall.difference < overall.difference_high
