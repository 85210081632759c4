"""Filter rows by cohort and compare cohorts. A cohort is a DataFrame of ``device_id`` values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from armsize.functions.frames import exprs, union_all
from armsize.operators.joins import MaterializedLookup
from armsize.storage import snapshot

RowFilter = Callable[[DataFrame], DataFrame]


def build_cohort_filter(cohort: DataFrame | None) -> RowFilter:
    """Build a filter that drops devices outside the cohort from a scan, before further processing.

    The cohort is materialized eagerly, since its size determines the join strategy.
    """
    if cohort is None:
        return lambda df: df
    members = MaterializedLookup.of(cohort.select("device_id"), "cohort")
    return lambda df: members.join_scan(df, ["device_id"], "left_semi")


def intersect_cohorts(cohorts: Sequence[DataFrame]) -> DataFrame:
    """Return the devices present in every cohort, using one shuffle for any number of cohorts."""
    if len(cohorts) == 1:
        return cohorts[0]
    return (
        _count_stages_passed(cohorts)
        .where(col("stages") == len(cohorts))
        .select("device_id")
    )


def compute_attrition(cohorts: Sequence[DataFrame]) -> DataFrame:
    """Apply the cohorts as successive filters and count the devices remaining after each."""
    stages = range(1, len(cohorts) + 1)
    stage_counts_sql = ", ".join(f"count_if(stages >= {stage})" for stage in stages)
    return (
        _count_stages_passed(cohorts)
        .agg(expr(f"array({stage_counts_sql}) AS left"))
        .selectExpr("left", "posexplode(left) AS (passed, devices)")
        .selectExpr(
            "passed + 1 AS stage",
            "devices",
            "try_divide(devices, get(left, passed - 1)) AS kept_share",
        )
    )


def compute_overlap(members: DataFrame, groups: DataFrame, label: str) -> DataFrame:
    """Return sizes, overlap and Jaccard index for each pair of cohorts ``a``, ``b`` in a group.

    ``members`` has one row per ``label`` and device, and ``groups`` maps each label to its
    ``group``. Devices are first counted by membership set, so cohort pairs are generated once per
    distinct set rather than once per device.
    """
    membership_sets = snapshot(
        members.groupBy("device_id")
        .agg(expr(f"sort_array(collect_set({label})) AS labels"))
        .groupBy("labels")
        .agg(expr("count(*) AS devices")),
        "membership-sets",
    )
    exploded = membership_sets.withColumn("a", explode("labels"))
    overlap_counts = (
        exploded.withColumn("b", explode("labels"))
        .where("a < b")
        .groupBy("a", "b")
        .agg(expr("sum(devices) AS shared"))
    )
    sizes = exploded.groupBy("a").agg(expr("sum(devices) AS devices_a"))
    sizes = sizes.join(groups.select(col(label).alias("a"), "group"), "a")
    cohort_pairs = sizes.join(sizes.toDF("b", "devices_b", "group"), "group").where(
        "a < b"
    )
    return cohort_pairs.join(overlap_counts, ["a", "b"], "left").selectExpr(
        "a",
        "b",
        "devices_a",
        "devices_b",
        "coalesce(shared, 0) AS shared_devices",
        "shared_devices / (devices_a + devices_b - shared_devices) AS jaccard",
    )


def _count_stages_passed(cohorts: Sequence[DataFrame]) -> DataFrame:
    """Count as ``stages`` the consecutive cohorts containing each device, starting at the first."""
    indexed_cohorts = [
        cohort.selectExpr("device_id", f"{i} AS cohort")
        for i, cohort in enumerate(cohorts)
    ]
    when_clauses = " ".join(
        f"WHEN NOT bool_or(cohort = {i}) THEN {i}" for i in range(len(cohorts))
    )
    stages_sql = f"CASE {when_clauses} ELSE {len(cohorts)} END AS stages"
    return union_all(indexed_cohorts).groupBy("device_id").agg(*exprs(stages_sql))
