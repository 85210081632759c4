"""Show what a run would do without reading or writing any activity data."""

from __future__ import annotations

import io
from collections.abc import Callable
from contextlib import redirect_stdout
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    create_map,
    date_sub,
    expr,
    lit,
    posexplode,
    regexp_replace,
    struct,
    to_date,
    to_json,
    try_element_at,
    when,
)

from armsize.functions.calendar import week_start
from armsize.operators.metrics import METRICS, NAME_SEPARATOR_PATTERN, name_key
from armsize.plans.experiment import plan_experiment
from armsize.plans.request_checks import validate_requests
from armsize.plans.requests import REQUESTS_PER_BATCH, Request, iter_valid_requests
from armsize.settings import PERIOD_DAYS
from armsize.sources import Sources
from armsize.storage import planning_only, scratch_folder

_PLAN_SCHEMA = "request_id bigint, plan string"


def explain_full_plan(
    build_query: Callable[[], DataFrame], mode: str = "formatted"
) -> str:
    """Return the Spark query plan for ``build_query()``, including every cohort's source scans."""
    with planning_only(), redirect_stdout(io.StringIO()) as buffer:
        build_query().explain(mode)
    return buffer.getvalue()


def describe_request_stages(
    sources: Sources, requests_per_pass: int = REQUESTS_PER_BATCH
) -> DataFrame:
    """List the stages of every valid saved request, with the source and date range each would read.

    Each description gives the stage's operation and settings. The final stage also includes the
    full query plan.
    """
    validated_requests = validate_requests(sources)
    requests_with_plans = validated_requests.join(
        _explain_requests(sources, validated_requests, requests_per_pass), "request_id"
    )
    stages = array_compact(array(*_build_stages(sources.event_sample_factor)))
    return (
        requests_with_plans.select("request_id", posexplode(stages))
        .selectExpr("request_id", "pos + 1 AS stage_number", "col.*")
        .orderBy("request_id", "stage_number")
    )


def _build_stages(event_sample_factor: float) -> list[Column]:
    """Return one column per stage in execution order, null where a request skips the stage."""
    has_funnel = expr("coalesce(array_size(primary_events) > 0, false)")
    has_threshold = col("threshold_filter").isNotNull()
    needs_attribute_stage = ~has_funnel & (
        col("attribute_filter").isNotNull() | has_threshold
    )
    funnel_cols = (
        "pre_events",
        "pre_filter",
        "primary_events",
        "primary_filter",
        "within_seconds",
    )
    history_range = (lit(None).cast("date"), to_date("as_of"))
    exposure = date_sub(week_start("as_of"), PERIOD_DAYS).alias("exposure")
    sample_factor = (
        when(has_funnel, float(event_sample_factor))
        .otherwise(1.0)
        .alias("each_device_counts")
    )
    design_cols = ("effect", "treatments", "allocation", "power", "alpha")

    attribute_stage = _build_stage(
        "attribute",
        "activity_hourly",
        "keep devices with a matching row",
        "attribute_filter",
    )
    funnel_stage = _build_stage(
        "funnel",
        "event_log",
        "keep devices that complete the steps",
        "attribute_filter",
        *funnel_cols,
    )
    threshold_stage = _build_stage(
        "threshold",
        "device_daily",
        "test highest running totals",
        "threshold_filter",
        days=history_range,
    )
    revenue_stage = _build_stage(
        "revenue", "revenue_daily", "attach the advertising of each active day"
    )
    sizing_stage = _build_stage("sizing", None, "Solve the t-test", *design_cols)
    description_with_plan = concat_ws(
        "\nThe whole query:\n", sizing_stage["description"], "plan"
    )
    return [
        when(needs_attribute_stage, attribute_stage),
        when(has_funnel, funnel_stage),
        when(has_threshold, threshold_stage),
        _build_stage(
            "panel",
            "device_daily",
            "sum the audience's measures per device, day and platform",
        ),
        when(_lookup_metric_setting("needs_revenue"), revenue_stage),
        _build_stage(
            "metric",
            None,
            "Evaluate each row of the panel",
            "metric",
            _lookup_metric_setting("value"),
        ),
        _build_stage(
            "units",
            None,
            "Collect before and after exposure",
            _lookup_metric_setting("collect"),
            exposure,
        ),
        _build_stage("cuped", None, "Adjust the results per segment", sample_factor),
        sizing_stage.withField("description", description_with_plan),
    ]


def _build_stage(
    name: str,
    source: str | None,
    operation: str,
    *settings: str | Column,
    days: tuple[Column, Column] | None = None,
) -> Column:
    """Build a stage struct. If it has a source, ``days`` defaults to the lookback date range."""
    lookback = [
        date_sub(week_start("as_of"), offset) for offset in (2 * PERIOD_DAYS, 1)
    ]
    first_day, last_day = (days or lookback) if source else [lit(None).cast("date")] * 2
    settings_json = (
        [to_json(struct(*settings), {"ignoreNullFields": "false"})] if settings else []
    )
    summary = f"From {source}, {operation}." if source else f"{operation}."
    return struct(
        lit(name).alias("stage"),
        lit(source).cast("string").alias("source"),
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        concat_ws(" ", lit(summary), *settings_json).alias("description"),
    )


def _lookup_metric_setting(setting: str) -> Column:
    """Look up ``setting`` in the definition of each request's metric."""
    pairs = (
        (name_key(name), getattr(metric, setting)) for name, metric in METRICS.items()
    )
    setting_by_metric = create_map(*[lit(value) for pair in pairs for value in pair])
    return try_element_at(
        setting_by_metric, regexp_replace("metric", NAME_SEPARATOR_PATTERN, "_")
    ).alias(setting)


def _explain_requests(
    sources: Sources, validated_requests: DataFrame, requests_per_pass: int
) -> DataFrame:
    """Return each valid request's query ``plan``, the only output that must be built on the driver.

    Plans are large, so each batch is spilled to the shared scratch folder before the next is built.
    """

    def explain_request(request: Request) -> str:
        settings = (request.window, request.metric, request.audience, request.design)
        return explain_full_plan(lambda: plan_experiment(sources, *settings), "simple")

    spark, plans, spill_path = sources.spark, [], None
    for batch in batched(iter_valid_requests(validated_requests), requests_per_pass):
        if plans:
            spill_path = spill_path or scratch_folder(spark, "request-plans")
            spark.createDataFrame(plans, _PLAN_SCHEMA).coalesce(1).write.parquet(
                spill_path, "append"
            )
        plans = [(request.request_id, explain_request(request)) for request in batch]
    last_batch = spark.createDataFrame(plans, _PLAN_SCHEMA)
    return (
        last_batch.union(spark.read.schema(_PLAN_SCHEMA).parquet(spill_path))
        if spill_path
        else last_batch
    )
