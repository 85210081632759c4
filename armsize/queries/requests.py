"""Validation, audience and report queries for saved planning requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armsize.functions.calendar import week_start
from armsize.operators.membership import compute_overlap
from armsize.plans.assignments import assign_saved_requests
from armsize.plans.dry_run import describe_request_stages
from armsize.plans.request_checks import validate_requests
from armsize.plans.requests import run_saved_requests, build_saved_audiences
from armsize.sources import Sources
from armsize.storage import scratch_folder


def plan_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved request's first validation error, without reading activity data."""
    return validate_requests(Sources.from_folder(spark, folder)).select(
        "request_id", "problem"
    )


def request_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Describe each valid saved request's settings and full query by stage, without running it."""
    return describe_request_stages(Sources.from_folder(spark, folder))


def request_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eligible devices for each valid saved request."""
    return build_saved_audiences(Sources.from_folder(spark, folder))


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the audience overlap for each pair of tests requested in the same week."""
    sources = Sources.from_folder(spark, folder)
    request_weeks = sources.requests.select(
        "request_id", week_start("as_of").alias("group")
    )
    pairs = compute_overlap(
        build_saved_audiences(sources), request_weeks, label="request_id"
    )
    return pairs.withColumnsRenamed({"a": "request_a", "b": "request_b"})


def plan_saved_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the saved requests and write their reports, quarantining invalid requests."""
    output = scratch_folder(spark, "saved-requests")
    return run_saved_requests(Sources.from_folder(spark, folder), output)


def request_arm_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Write test arm assignments for the eligible devices of each valid saved request."""
    output = scratch_folder(spark, "assignments")
    return assign_saved_requests(Sources.from_folder(spark, folder), output)
