"""Command-line interface for planning experiments and running batch and streaming jobs."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from armsize import queries, streaming
from armsize.operators.choices import get_filter_options, step_choices
from armsize.operators.history import get_audience_as_of
from armsize.operators.metrics import METRICS
from armsize.operators.readout import analyze_experiment
from armsize.plans.assignments import assign_saved_requests
from armsize.plans.backfill import backfill_reports, list_mondays
from armsize.plans.dry_run import describe_request_stages, explain_full_plan
from armsize.plans.experiment import (
    compute_detectable_effect_curve,
    compute_power_curve,
    compute_segment_statistics,
    size_design_grid,
    build_size_report,
)
from armsize.plans.health import audit_source_quality
from armsize.plans.loads import clean_event_log, merge_daily_loads, write_device_samples
from armsize.plans.requests import run_saved_requests
from armsize.session import build_session
from armsize.settings import (
    AnalysisWindow,
    Audience,
    Condition,
    Design,
    Funnel,
    InvalidSettings,
    Step,
)
from armsize.sources import EVENT_SAMPLE_FACTOR, SchemaError, Sources
from armsize.storage import StoredTable, release_scratch

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

# Operands with this prefix are parsed as Spark SQL expressions rather than literals.
_SQL_PREFIX = "sql:"
_FILTER_ARG_OPTIONS = {
    "nargs": "+",
    "action": "append",
    "default": [],
    "metavar": ("FIELD OP", "OPERAND"),
}
_WEEKLY_KEY_COLUMNS = ("platform", "metric_name", "weeks")
_DESIGN_OPTIONS = {
    "effect": "relative change to detect",
    "treatments": "arms besides control",
    "allocation": "share of devices in each arm",
    "power": "chance to detect the effect",
    "alpha": "chance of a false alarm, over all treatments",
    "ratio": "size of the second arm over the first",
    "alternative": "two-sided or larger",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        run(spark, args)
    except (InvalidSettings, SchemaError) as error:
        parser.exit(2, f"armsize: {error}\n")
    finally:
        release_scratch(spark)


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command, and show, save or explain its result."""
    if args.catalog:
        sources = Sources.from_catalog(spark, args.catalog, args.event_sample_factor)
    else:
        sources = Sources.from_folder(
            spark, args.data, args.format, args.event_sample_factor
        )
    if args.arrival_index:
        sources = sources.indexed(args.arrival_index)
    args.follows_clock, args.as_of = args.as_of is None, args.as_of or datetime.now()
    if args.explain:
        print(explain_full_plan(lambda: args.job(sources, args)))
        return
    result_df = args.job(sources, args)
    if args.save:
        result_df.write.format(args.save_format).option("header", True).save(args.save)
    else:
        result_df.show(args.show, truncate=False)


def build_parser() -> Parser:
    parser = Parser(prog="armsize", description="Plan A/B tests on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *option_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(job=job, as_of=None, explain=False)
        for add_options in (_add_io_args, *option_groups):
            add_options(subparser)
        return subparser

    report_options = (
        _add_explain_arg,
        _add_as_of_arg,
        _add_metric_arg,
        _add_attribute_arg,
        _add_threshold_arg,
        _add_funnel_args,
    )
    add_command("plan", _run_plan, *report_options, _add_design_args)
    add_command("design-grid", _run_design_grid, *report_options)
    add_command("power", _run_power, *report_options, _add_design_args, _add_weeks_arg)
    add_command(
        "detectable", _run_detectable, *report_options, _add_design_args, _add_weeks_arg
    )
    add_command("choices", _run_choices, _add_explain_arg, _add_as_of_arg)
    add_command("step-choices", _run_step_choices, _add_explain_arg, _add_as_of_arg)
    add_command("health", _run_health_check, _add_explain_arg, _add_as_of_arg)
    add_command("dry-run", _dry_run)
    add_command("index-arrivals", _run_index_arrivals, _add_output_arg, _add_as_of_arg)
    add_command("superseded", _run_superseded, _add_output_arg)
    add_command("saved-requests", _run_saved_requests, _add_output_arg)
    add_command("assign-arms", _run_assign_arms, _add_output_arg)
    add_command("clean-events", _run_clean_events, _add_output_arg)

    backfill = add_command(
        "backfill",
        _run_backfill,
        _add_output_arg,
        _add_as_of_arg,
        _add_metric_arg,
        _add_design_args,
    )
    date_kwargs = {"type": date.fromisoformat, "metavar": "DATE"}
    backfill.add_argument(
        "--since", **date_kwargs, required=True, help="start of the weeks to report"
    )
    backfill.add_argument(
        "--rerun", **date_kwargs, nargs="+", default=[], help="Mondays to compute again"
    )
    merge = add_command("merge-panel", _run_merge_panel, _add_output_arg)
    merge.add_argument(
        "--first-build-through",
        **date_kwargs,
        required=True,
        help="last load of the first panel",
    )
    sample = add_command("sample-events", _run_sample_events, _add_output_arg)
    sample.add_argument(
        "--one-in", type=int, nargs="+", required=True, help="sampling rates"
    )

    past_audience = add_command(
        "past-audience", _run_past_audience, _add_as_of_arg, _add_attribute_arg
    )
    past_audience.add_argument(
        "--history", required=True, help="output of the attribute-history stream"
    )
    readout = add_command("readout", _run_readout)
    readout.add_argument(
        "--assignments",
        required=True,
        help="Parquet table of device_id, arm and exposure_ds",
    )
    readout.add_argument(
        "--days",
        **date_kwargs,
        nargs=2,
        required=True,
        help="first and last of the test",
    )
    readout.add_argument(
        "--treatments", type=int, default=1, help=_DESIGN_OPTIONS["treatments"]
    )
    readout.add_argument(
        "--alpha", type=float, default=0.05, help=_DESIGN_OPTIONS["alpha"]
    )

    stream = add_command(
        "stream", _run_stream, _add_output_arg, *report_options[1:], _add_design_args
    )
    stream.add_argument(
        "kind", choices=_STREAM_JOBS, metavar="KIND", help="one of those below"
    )
    stream.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="the most input that one batch takes"
    )
    stream.epilog = _format_choices_help(
        {kind: job for kind, (job, _) in _STREAM_JOBS.items()}
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name",
        choices=queries.get_queries_by_name(),
        metavar="NAME",
        help="one of those below",
    )
    query.epilog = _format_choices_help(queries.get_queries_by_name())
    return parser


def _format_choices_help(choices: Mapping[str, Callable]) -> str:
    """Format help text listing each choice with the first line of its docstring."""
    return "\n".join(
        f"{name}\n  {handler.__doc__.splitlines()[0]}"
        for name, handler in choices.items()
    )


def _run_statistics(sources: Sources, args: Arguments) -> DataFrame:
    window = AnalysisWindow(args.as_of)
    return compute_segment_statistics(
        sources, window, args.metric, _build_audience(sources, args)
    )


def _run_plan(sources: Sources, args: Arguments) -> DataFrame:
    """Report the sample size and duration in weeks required for a test."""
    design = _build_design(args)
    return build_size_report(_run_statistics(sources, args), design)


def _run_design_grid(sources: Sources, args: Arguments) -> DataFrame:
    """Compute the sample size and duration for every valid design in the test_designs table."""
    key_columns = ["design_id", "platform", "metric_name"]
    sizes_df = size_design_grid(_run_statistics(sources, args), sources.designs).sizes
    return sizes_df.select(*key_columns, "sample_required", "weeks_required").orderBy(
        *key_columns
    )


def _run_power(sources: Sources, args: Arguments) -> DataFrame:
    """Report the statistical power for each test duration in weeks."""
    design = _build_design(args)
    return compute_power_curve(
        _run_statistics(sources, args), args.weeks, design
    ).orderBy(*_WEEKLY_KEY_COLUMNS)


def _run_detectable(sources: Sources, args: Arguments) -> DataFrame:
    """Report the minimum detectable effect for each test duration in weeks."""
    design = _build_design(args)
    return compute_detectable_effect_curve(
        _run_statistics(sources, args), args.weeks, design
    ).orderBy(*_WEEKLY_KEY_COLUMNS)


def _run_choices(sources: Sources, args: Arguments) -> DataFrame:
    """List the event names and measures that can be filtered on."""
    options_df = get_filter_options(sources.events, sources.hourly, args.as_of)
    return options_df.orderBy("kind", "list_position")


def _run_step_choices(sources: Sources, args: Arguments) -> DataFrame:
    """List the funnel step field values for each selectable event, with device counts."""
    recent_events_df = sources.lookback("event_log", AnalysisWindow(args.as_of))
    return step_choices(sources.events, recent_events_df, args.as_of).orderBy(
        "event_name", desc("devices")
    )


def _dry_run(sources: Sources, args: Arguments) -> DataFrame:
    """Show the stages of every valid saved request, without running any."""
    return describe_request_stages(sources)


def _run_index_arrivals(sources: Sources, args: Arguments) -> DataFrame:
    """Index the time range of each arrival date so that later runs can skip old dates."""
    summary_df = sources.index_arrivals(args.output).summary(AnalysisWindow(args.as_of))
    return summary_df.orderBy("source", "arrival_date")


def _run_superseded(sources: Sources, args: Arguments) -> DataFrame:
    """List the directories of the table at --output that contain no current rows."""
    folders = StoredTable(sources.spark, args.output).superseded()
    return sources.spark.createDataFrame(
        [(folder,) for folder in folders], "folder string"
    )


def _run_health_check(sources: Sources, args: Arguments) -> DataFrame:
    """Run data quality checks for each source and day in the lookback window."""
    return audit_source_quality(sources, AnalysisWindow(args.as_of)).orderBy(
        "source", "day"
    )


def _run_saved_requests(sources: Sources, args: Arguments) -> DataFrame:
    """Write a report for each saved request whose report is missing or stale."""
    return run_saved_requests(sources, args.output)


def _run_assign_arms(sources: Sources, args: Arguments) -> DataFrame:
    """Write arm assignments for the eligible devices of each saved request."""
    return assign_saved_requests(sources, args.output)


def _run_past_audience(sources: Sources, args: Arguments) -> DataFrame:
    """List the devices that matched the attribute filters just before --as-of."""
    history_df = streaming.AttributeHistoryJob(sources.spark, args.history).result()
    return get_audience_as_of(
        history_df, _parse_conditions(sources, args, args.attribute), args.as_of
    )


def _run_readout(sources: Sources, args: Arguments) -> DataFrame:
    """Compare viewing hours between each treatment and control in a completed test."""
    assignments_df = sources.spark.read.parquet(args.assignments)
    result_df = analyze_experiment(
        sources.daily, assignments_df, *args.days, args.treatments, args.alpha
    )
    return result_df.orderBy("platform", "arm")


def _run_clean_events(sources: Sources, args: Arguments) -> DataFrame:
    """Write deduplicated events by arrival date and quarantine invalid events."""
    return clean_event_log(sources.events, args.output)


def _run_backfill(sources: Sources, args: Arguments) -> DataFrame:
    """Backfill the report for each missing week."""
    weeks = list_mondays(args.since, args.as_of.date())
    return backfill_reports(
        sources, args.output, weeks, args.metric, _build_design(args), args.rerun
    )


def _run_merge_panel(sources: Sources, args: Arguments) -> DataFrame:
    """Merge new daily loads into the stored device-day panel."""
    files, daily_df = sources.listed("device_daily")
    return merge_daily_loads(
        daily_df, args.output, args.first_build_through, files=files
    )


def _run_sample_events(sources: Sources, args: Arguments) -> DataFrame:
    """Write all events for nested device-level samples."""
    return write_device_samples(sources.events, args.output, args.one_in)


def _run_query(sources: Sources, args: Arguments) -> DataFrame:
    """Run a predefined query."""
    return queries.get_queries_by_name()[args.name](
        sources.spark, _get_parquet_dir(args)
    )


def _run_stream(sources: Sources, args: Arguments) -> DataFrame:
    """Update a table incrementally as files arrive."""
    job_class, get_job_args = _STREAM_JOBS[args.kind]
    job = job_class(
        sources.spark, args.output, *get_job_args(_build_audience(sources, args), args)
    )
    options = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    if args.every:
        job.start(_get_parquet_dir(args), args.every, **options).awaitTermination()
    return job.catch_up(_get_parquet_dir(args), **options)


def _get_session_job_args(audience: Audience, args: Arguments) -> tuple:
    return (timedelta(minutes=args.gap_minutes),)


def _get_funnel_job_args(audience: Audience, args: Arguments) -> tuple:
    if audience.funnel is None:
        raise InvalidSettings("this job needs a funnel; give at least --primary")
    return audience.funnel, audience.attributes


def _get_threshold_job_args(audience: Audience, args: Arguments) -> tuple:
    match audience.thresholds:
        case [Condition(measure, ">=", [threshold])]:
            return measure, threshold
    raise InvalidSettings("this job needs exactly one --threshold MEASURE '>=' NUMBER")


def _get_report_job_args(audience: Audience, args: Arguments) -> tuple:
    if not audience.is_everyone:
        raise InvalidSettings("this job reports on all devices and takes no filters")
    clock = datetime.now if args.follows_clock else None
    return AnalysisWindow(args.as_of), args.metric, _build_design(args), clock


# Maps each stream kind to its job class and a function that builds the job's arguments.
_STREAM_JOBS = {
    "sessions": (streaming.SessionsJob, _get_session_job_args),
    "daily-rollup": (streaming.DailyRollupJob, _get_session_job_args),
    "funnel-cohort": (streaming.FunnelCohortJob, _get_funnel_job_args),
    "event-volume": (streaming.EventVolumeJob, lambda *_: []),
    "attribute-cohort": (
        streaming.AttributeCohortJob,
        lambda audience, _: [audience.attributes],
    ),
    "attribute-history": (streaming.AttributeHistoryJob, lambda *_: []),
    "lifetime-threshold": (streaming.LifetimeThresholdJob, _get_threshold_job_args),
    "panel-with-revenue": (streaming.PanelWithRevenueJob, lambda *_: []),
    "plan-refresh": (streaming.PlanRefreshJob, _get_report_job_args),
}


def _get_parquet_dir(args: Arguments) -> str:
    has_source_overrides = (
        args.arrival_index or args.event_sample_factor != EVENT_SAMPLE_FACTOR
    )
    if args.catalog or args.format != "parquet" or has_source_overrides:
        raise InvalidSettings(
            "this command takes only a --data folder of Parquet tables as source"
        )
    return args.data


def _build_design(args: Arguments) -> Design:
    return Design(**{name: getattr(args, name) for name in _DESIGN_OPTIONS})


def _parse_conditions(
    sources: Sources, args: Arguments, filters: list[list[str]]
) -> list[Condition]:
    def parse_condition(field: str, op: str | None = None, *operands: str) -> Condition:
        if len(operands) == 1 and operands[0].startswith(_SQL_PREFIX):
            sql = operands[0].removeprefix(_SQL_PREFIX)
            return Condition(field, op, sources.expression(sql, args.as_of))
        return Condition(field, op, operands)

    return [parse_condition(*tokens) for tokens in filters]


def _build_audience(sources: Sources, args: Arguments) -> Audience:
    parse_filters = partial(_parse_conditions, sources, args)
    funnel = None
    if args.primary or args.primary_where or args.earlier:
        funnel = Funnel(
            Step(args.primary, parse_filters(args.primary_where)),
            Step(args.earlier, parse_filters(args.earlier_where)),
            args.within_seconds,
            timedelta(minutes=args.gap_minutes),
        )
    return Audience(
        parse_filters(args.attribute), parse_filters(args.threshold), funnel
    )


def _add_io_args(parser: Parser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder that holds <table>.<format>")
    source_group.add_argument("--catalog", help="namespace that holds the tables")
    parser.add_argument(
        "--format", choices=["parquet", "orc", "csv"], default="parquet"
    )
    parser.add_argument(
        "--event-sample-factor", type=float, default=EVENT_SAMPLE_FACTOR
    )
    parser.add_argument(
        "--arrival-index", help="made by index-arrivals (default: <data>/arrivals)"
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show", type=int, default=300, help="rows of the result to print"
    )
    output_group.add_argument("--save", help="new folder to write the whole result to")
    parser.add_argument("--save-format", default="parquet")


def _add_explain_arg(parser: Parser) -> None:
    parser.add_argument(
        "--explain", action="store_true", help="print the whole plan and run nothing"
    )


def _add_weeks_arg(parser: Parser) -> None:
    parser.add_argument(
        "--weeks", type=int, nargs="+", default=[1, 2, 4, 8], help="lengths of test"
    )


def _add_output_arg(parser: Parser) -> None:
    parser.add_argument(
        "--output", required=True, help="where the job keeps its tables"
    )


def _add_as_of_arg(parser: Parser) -> None:
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="run time (default: now)"
    )


def _add_metric_arg(parser: Parser) -> None:
    parser.add_argument("--metric", nargs="+", default=["tvt"], help=", ".join(METRICS))


def _add_design_args(parser: Parser) -> None:
    for name, description in _DESIGN_OPTIONS.items():
        default = getattr(Design, name)
        help_text = f"{description} (default: {default})"
        parser.add_argument(
            f"--{name}", type=type(default), default=default, help=help_text
        )


def _add_attribute_arg(parser: Parser) -> None:
    parser.add_argument(
        "--attribute",
        **_FILTER_ARG_OPTIONS,
        help="for example: platform IN ROKU AMAZON",
    )


def _add_threshold_arg(parser: Parser) -> None:
    parser.add_argument(
        "--threshold", **_FILTER_ARG_OPTIONS, help="for example: tvt_sec '>=' 3600"
    )


def _add_funnel_args(parser: Parser) -> None:
    for step in ("earlier", "primary"):
        parser.add_argument(f"--{step}", nargs="+", default=[], metavar="EVENT_NAME")
        parser.add_argument(f"--{step}-where", **_FILTER_ARG_OPTIONS)
    parser.add_argument("--within-seconds", type=int)
    parser.add_argument("--gap-minutes", type=float, default=30)
