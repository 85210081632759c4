"""Tests for the query plan properties needed to handle large and skewed tables."""

import re

import pytest

from armsize import Audience, Condition, Funnel, Sources, Step, eligible_devices
from armsize.functions import frames
from armsize.functions.predicates import literal
from armsize.operators import cuts, session_studies
from armsize.operators.funnels import add_funnel_flags
from armsize.operators.joins import MaterializedLookup, adaptive_skew_join
from armsize.operators.membership import build_cohort_filter
from armsize.operators.sessions import sessionize
from armsize.plans.experiment import compute_audience_units
from armsize.plans.loads import clean_event_log
from armsize.plans.request_checks import validate_requests
from armsize.plans.requests import build_request_reports, iter_valid_requests
from armsize.queries import audiences, planning
from armsize.queries.defaults import KIDS_MODE, SEARCH_THEN_PLAY
from tests.compare import (
    QUERIES,
    assert_matches_sql,
    assert_rows,
    configured,
    physical_plan,
    recording_writes,
    get_reference_sql,
)
from tests.stops import losing_shuffle_output
from tests.tables import WINDOW, event_rows, make_df

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def paths_to_leaves(df):
    """Return the operator names along each root-to-leaf path of the optimised plan."""

    def walk(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        child_paths = [path for child in children for path in walk(child)] or [[]]
        return [[node.nodeName(), *path] for path in child_paths]

    return walk(df._jdf.queryExecution().optimizedPlan())


def test_report_scans_once_with_predicate_pushdown_and_column_pruning(spark, usual):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (scan,) = re.findall(
            "FileScan.*", physical_plan(planning.plan_all_devices(spark, usual))
        )
    assert "GreaterThanOrEqual(ds,2024-01-01), LessThan(ds,2024-01-29)" in scan
    assert "linear_tvt_sec" in scan and "movie_tvt_sec" not in scan


def test_all_metrics_share_one_scan_of_each_table(spark, usual):
    assert physical_plan(planning.plan_all_metrics(spark, usual)).count("FileScan") == 2


@pytest.mark.parametrize(
    "name",
    [
        "plan_all_metrics",
        "plan_design_grid",
        "plan_every_attribute_value",
        "daily_metric_values",
        "lifetime_running_totals",
        "funnel_session_summary",
        "funnel_pair_reach",
        "session_gap_sensitivity",
        "cohort_two_step_funnel",
        "cohort_movie_finishers",
        "audience_accrual",
        "source_daily_health",
    ],
)
def test_no_cross_join_and_no_window_over_raw_rows(spark, usual, name):
    result = QUERIES[name](spark, usual)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
    # These are nondeterministic: tasks retried after executor loss would produce different rows.
    assert not re.search(r"RoundRobin|rand\(|monotonically", physical_plan(result))
    for path in paths_to_leaves(result):
        shuffle_ops = [
            op for op in path if re.match("Window|Repartition|Aggregate", op)
        ]
        assert shuffle_ops[-1:] in ([], ["Aggregate"]), path


@pytest.mark.parametrize(
    "metric", ["tvt", "tvt-capped", "retention", "ad_impressions", None]
)
def test_cohort_of_any_size_is_joined_before_aggregation(spark, messy, metric):
    sources = Sources.from_folder(spark, messy)

    def get_operators():
        if metric:
            result = compute_audience_units(
                sources, WINDOW, metric, Audience(KIDS_MODE)
            )
        else:
            result = audiences.lifetime_running_totals(spark, messy)
        return [op for op in paths_to_leaves(result)[0] if op in ("Join", "Aggregate")]

    assert get_operators()[-1] == "Join"
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert get_operators()[-2:] == ["Aggregate", "Join"]


def test_large_cohort_filter_uses_skew_join_for_hot_device(spark):
    df = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) device_id", "uuid() load"
    )
    with configured(spark, NO_BROADCAST | SMALL_PARTITIONS):
        cohort_filter = build_cohort_filter(spark.range(0, 60_000, 2).toDF("device_id"))
        totals = cohort_filter(df).groupBy("device_id").agg({"load": "max"})
        assert len(totals.collect()) == 20_001
        assert "skew=true" in physical_plan(totals)


@pytest.mark.parametrize(
    "name", ["funnel_event_flags", "funnel_session_summary", "daily_metric_values"]
)
def test_each_table_is_scanned_once_including_snapshot_writes(spark, usual, name):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with recording_writes() as writes:
            result = QUERIES[name](spark, usual)
        plans = "\n".join(map(physical_plan, [*writes.values(), result]))
    tables = re.findall(rf"{re.escape(usual)}/(\w+)\.parquet", plans)
    assert tables and len(tables) == len(set(tables))


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST], ids=["broadcasts", "no broadcasts"]
)
@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("plan_all_metrics", 6), ("daily_metric_values", 3), ("panel_with_revenue", 3)],
)
def test_daily_transformations_reuse_partitioning(
    spark, usual, settings, name, shuffles
):
    with configured(spark, settings):
        plan = physical_plan(QUERIES[name](spark, usual))
    assert len(re.findall(r"\bExchange", plan)) == shuffles


def test_saved_requests_join_units_on_device_week_and_metric(spark, messy):
    sources = Sources.from_folder(spark, messy)
    requests = list(iter_valid_requests(validate_requests(sources)))[:3]
    with configured(spark, NO_BROADCAST):
        plan = physical_plan(build_request_reports(sources, requests))
    assert re.search(
        r"SortMergeJoin \[device_id\S+ first_exposure_ds\S+ metric_name", plan
    )


@pytest.mark.parametrize(
    "microseconds_apart", [20_000, 0], ids=["burst", "stuck clock"]
)
def test_sessionize_splits_hot_device_across_partitions(spark, microseconds_apart):
    ts = f"if(id % 3 = 0, id * {microseconds_apart}, pmod(xxhash64(id), 28 * 86400000000))"
    events = spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS event_id",
        "if(id % 3 = 0, 25, id % 50) AS device_id",
        f"timestampadd(MICROSECOND, {ts}, TIMESTAMP_NTZ '2024-01-01') AS ts",
    )
    over_clause = "OVER (PARTITION BY device_id ORDER BY ts, event_id)"
    gap_flags = events.selectExpr(
        "*", f"lead(ts) {over_clause} AS next_time"
    ).selectExpr("*", "if(next_time > ts + INTERVAL 30 MINUTES, 1, 0) AS pause")
    conf = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    with configured(spark, conf):
        expected = gap_flags.selectExpr("*", f"1 + sum(pause) {over_clause} - pause")
        sessions = sessionize(events)
        assert_rows(sessions, expected)
        sessions_pdf = sessions.selectExpr(
            "*", "spark_partition_id() AS task"
        ).toPandas()
    assert sessions_pdf.task.value_counts(normalize=True).max() < 0.1


def test_full_event_rows_are_scanned_once_shuffled_once_and_never_written(spark, usual):
    def flatten_plan(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        return [
            node,
            *(descendant for child in children for descendant in flatten_plan(child)),
        ]

    with configured(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), recording_writes() as writes:
        sessions = sessionize(Sources.from_folder(spark, usual).events)
        nodes = flatten_plan(sessions._jdf.queryExecution().executedPlan())
    io_ops = [op for op in nodes if re.match("Scan|Exchange", op.nodeName())]
    payload_columns = set(sessions.columns[:-3]) - {"device_id", "ts", "event_id"}
    payload_ops = [
        op.nodeName()
        for op in io_ops
        if payload_columns & set(op.schema().fieldNames())
    ]
    assert [name.split()[0] for name in payload_ops] == [
        "Exchange",
        "Scan",
    ] and not writes
    assert sum(op.nodeName().startswith("Scan") for op in io_ops) == 2


@pytest.mark.parametrize("chunks", [2, 7, 64])
def test_sessions_are_independent_of_chunk_boundaries(
    spark, messy, monkeypatch, chunks
):
    monkeypatch.setattr(cuts, "LEAST_CHUNK_ROWS", 1)
    with configured(spark, {"spark.sql.shuffle.partitions": str(chunks)}):
        sessions = QUERIES["events_sessionized"](spark, messy)
        assert_matches_sql(sessions, messy, get_reference_sql("events_sessionized"))


@pytest.mark.parametrize("flooded", [[0], [2], [4], [0, 1, 3, 4]], ids=str)
def test_heavily_duplicated_events_share_the_original_session(
    spark, monkeypatch, flooded
):
    monkeypatch.setattr(cuts, "LEAST_CHUNK_ROWS", 1)
    seconds = [0, 10.5, 5000, 5000, 9000.000001]
    session_nums = [1, 1, 2, 2, 3]
    rows = event_rows(1, *[(second, "SearchEvent") for second in seconds])
    times = [row["ts"] for row in rows]
    last_occurrences = zip(times, [*times[1:], None], [0, 1, 0, 1, 0], session_nums)
    duplicates = [(times[i], times[i], 0, session_nums[i]) for i in flooded] * 40
    sessions = sessionize(
        make_df(spark, "event_log", rows + [rows[i] for i in flooded] * 40)
    )
    columns = ("ts", "next_time", "session_counter", "session_num")
    assert_rows(sessions.select(*columns), [*last_occurrences, *duplicates])


def test_trials_are_partitioned_by_row_count_not_core_count(spark, monkeypatch):
    monkeypatch.setattr(frames, "TRIAL_ROWS_PER_TASK", 10_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    trials = frames.explode_trials(
        spark.range(0, 2000, 1, 1).toDF("device_id"), "trial", 100
    )
    tasks = (
        trials.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .toPandas()
    )
    assert len(tasks) == 20 and tasks["count"].max() < 15_000


@pytest.mark.parametrize("devices", [1000, 4000])
def test_event_pair_partition_count_scales_with_input_size(spark, monkeypatch, devices):
    monkeypatch.setattr(session_studies, "PAIRED_EVENTS_PER_TASK", 400, raising=False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    events = spark.range(0, 2 * devices, 1, 2).selectExpr(
        "id AS event_id",
        "id DIV 2 AS device_id",
        "TIMESTAMP_NTZ '2024-01-01' AS ts",
        "if(id % 2 = 0, 'SearchEvent', 'StartVideoEvent') AS event_name",
    )
    reach = session_studies.compute_event_pair_reach(events)
    assert_rows(
        reach, [("SearchEvent", "StartVideoEvent", devices, devices, devices, 1.0)]
    )
    window_input_plan = (
        physical_plan(reach).partition("Initial Plan")[0].rpartition("Window")[2]
    )
    exchange = re.search(
        r"Exchange hashpartitioning\(device_id\S+ (\d+)\)", window_input_plan
    )
    assert "coalesced" not in window_input_plan[: exchange.start()]
    assert 2 * devices / int(exchange[1]) <= 400


def test_funnel_step_subquery_is_planned_as_splittable_join(spark, messy):
    sources = Sources.from_folder(spark, messy)
    subquery = "(WITH pages AS (SELECT nullif(page_type, 'DETAILS') FROM $event_log) TABLE pages)"

    def build_cohort(pages):
        prior_step = Step("PageLoadEvent", Condition("page_type", "IN", pages))
        return eligible_devices(
            sources, Audience(funnel=Funnel(Step("SearchEvent"), prior_step)), WINDOW
        )

    with configured(spark, NO_BROADCAST):
        joined = build_cohort(sources.expression(subquery, WINDOW.as_of))
        assert "LeftOuter" in physical_plan(
            joined
        ) and "ExistenceJoin" not in physical_plan(joined)
        assert_rows(joined, build_cohort(["HOME"]))


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    numbers = spark.range(0, 60_000, 1, 12)
    df = numbers.selectExpr("if(id % 3 = 0, 0, id) AS key", "uuid() AS load")
    with configured(spark, NO_BROADCAST | SMALL_PARTITIONS):
        joined = adaptive_skew_join(df, df.groupBy("key").count(), ["key"])
        regrouped = joined.groupBy("key").agg({"load": "max"})
        assert len(regrouped.collect()) == 40_001
        assert "skew=true" in physical_plan(regrouped)


def test_row_preserving_operators_handle_skew_from_duplicates(spark):
    events = make_df(
        spark, "event_log", event_rows(1, (0, "SearchEvent"), (9, "StartVideoEvent"))
    )
    cols = [
        literal(value).cast(dtype)
        for value, (_, dtype) in zip(events.first(), events.dtypes)
    ]
    duplicates = spark.range(0, 100_000, 1, 8).select(*cols)
    with configured(spark, NO_BROADCAST | SMALL_PARTITIONS):
        result = add_funnel_flags(events.union(duplicates), SEARCH_THEN_PLAY)
        assert len(result.collect()) == 100_002
        assert "skew=true" in physical_plan(result)
        with recording_writes() as writes:
            sessions = sessionize(events.union(duplicates))
        assert sessions.count() == 100_002 and "REPARTITION_BY_COL" in physical_plan(
            sessions
        )
        assert [spark.read.parquet(path).count() for path in writes] == [1]


def test_clean_event_log_aggregates_full_rows_only_for_duplicate_ids(spark, tmp_path):
    def get_max_agg_rows(node):
        sizes = [
            get_max_agg_rows(node.children().apply(i))
            for i in range(node.children().size())
        ]
        if "Aggregate" in node.nodeName() and "query" in list(
            node.schema().fieldNames()
        ):
            sizes.append(node.metrics().apply("numOutputRows").value())
        return max(sizes, default=0)

    rows = event_rows(1, *[(second, "SearchEvent") for second in range(1000)])
    with recording_writes() as writes:
        counts = clean_event_log(
            make_df(spark, "event_log", rows + rows[:10]), str(tmp_path)
        )
    assert_rows(counts.drop("arrival_date"), [("kept", 1000), ("repeat", 10)])
    (clean_df,) = [
        df for path, df in writes.items() if path.startswith(f"{tmp_path}/events")
    ]
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = clean_df.select("*")
        assert len(replanned_df.collect()) == 1000
        assert (
            10
            <= get_max_agg_rows(replanned_df._jdf.queryExecution().executedPlan())
            < 100
        )


def test_lookup_too_large_to_broadcast_is_salted(spark):
    df = spark.range(0, 30_000, 1, 4).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup = MaterializedLookup.of(
        df.where("key % 2 = 0").groupBy("key").count(), "counts"
    )
    with configured(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup.join_to(df, ["key"], spread_by=["id"], how="left")
        joined_pdf = joined.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert sorted(joined_pdf.id) == list(range(30_000))
    assert (
        sorted(joined_pdf["count"].fillna(0))
        == [0] * 10_000 + [1] * 10_000 + [10_000] * 10_000
    )
    assert joined_pdf.task.value_counts(normalize=True).max() < 0.15


@pytest.mark.parametrize(
    "name",
    [
        "plan_funnel_threshold_audience",
        "plan_all_metrics",
        "device_day_panel",
        "cuped_adjusted_units",
        "cohort_half_watched_titles",
        "linked_device_groups",
        "events_sessionized",
        "stream_event_volume",
    ],
)
def test_results_match_without_broadcasts_and_in_another_time_zone(spark, messy, name):
    conf = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
    }
    with configured(spark, NO_BROADCAST | conf):
        assert_matches_sql(QUERIES[name](spark, messy), messy, get_reference_sql(name))


@pytest.mark.parametrize(
    "name",
    [
        "plan_threshold_audience",
        "events_sessionized",
        "linked_device_groups",
        "stream_sessions",
    ],
)
def test_results_match_after_shuffle_output_loss(spark, messy, name):
    with losing_shuffle_output(spark):
        assert_matches_sql(QUERIES[name](spark, messy), messy, get_reference_sql(name))
