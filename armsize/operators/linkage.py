"""Group devices that share accounts and estimate the design effect on a test's sample size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from armsize.functions.calendar import after_exposure
from armsize.functions.frames import exprs, union_all
from armsize.operators.components import connected_components
from armsize.operators.joins import MaterializedLookup
from armsize.settings import AnalysisWindow
from armsize.storage import snapshot


def linked_groups(hourly: DataFrame) -> DataFrame:
    """Return each device's group ID (minimum ``device_id``) and group device and account counts."""
    sign_ins, anchors = _get_sign_ins_and_anchors(hourly)
    components = _find_device_components(sign_ins, anchors)
    # Attribute each account only to its anchor device so it is counted once in its group.
    anchor_accounts = anchors.table.selectExpr("anchor AS device_id", "1 AS account")
    devices = snapshot(
        union_all([sign_ins.select("device_id"), anchor_accounts, components])
        .groupBy("device_id")
        .agg(
            *exprs(
                "coalesce(max(component), device_id) AS component",
                "count(account) AS users",
            )
        ),
        "linked-devices",
    )
    groups = devices.groupBy("component").agg(
        *exprs(
            "min(device_id) AS group_id",
            "count(*) AS group_devices",
            "sum(users) AS group_users",
        )
    )
    device_groups = MaterializedLookup.of(groups, "groups").join_to(
        devices, ["component"], spread_by=["device_id"]
    )
    return device_groups.drop("component", "users")


def compute_design_effects(
    daily: DataFrame, hourly: DataFrame, window: AnalysisWindow, measures: Sequence[str]
) -> DataFrame:
    """Return each measure's sample size inflation factor when linked devices must share an arm.

    This is the variance of the mean under cluster randomization, divided by the variance under
    device-level randomization.
    """
    sum_exprs = [f"sum(coalesce({name}, 0)) AS {name}" for name in measures]
    device_totals = (
        daily.where(after_exposure("ds", window))
        .groupBy("device_id")
        .agg(*exprs(*sum_exprs))
    )
    components = _find_device_components(*_get_sign_ins_and_anchors(hourly))
    devices = snapshot(
        device_totals.join(components, "device_id", "left"), "measured-devices"
    )
    means = devices.agg(*[avg(name).alias(name) for name in measures]).first()
    residuals = devices.select(
        coalesce("component", "device_id").alias("component"),
        *[
            (col(name) - lit(means[name]).cast("double")).alias(name)
            for name in measures
        ],
    ).unpivot("component", list(measures), "measure", "residual")
    groups = residuals.groupBy("measure", "component").agg(
        *exprs(
            "count(*) AS devices",
            "sum(residual) AS total",
            "sum(pow(residual, 2)) AS squares",
        )
    )
    return groups.groupBy("measure").agg(
        *exprs(
            "sum(devices) AS devices",
            "count(*) AS linked_groups",
            "try_divide(sum(pow(total, 2)), sum(squares)) AS design_effect",
        )
    )


def _get_sign_ins_and_anchors(
    hourly: DataFrame,
) -> tuple[DataFrame, MaterializedLookup]:
    """Return distinct device-account pairs and each account's minimum device ID as ``anchor``."""
    sign_ins = snapshot(hourly.select("device_id", "user_id").distinct(), "sign-ins")
    accounts = sign_ins.where("user_id IS NOT NULL").groupBy("user_id")
    return sign_ins, MaterializedLookup.of(
        accounts.agg(F.min("device_id").alias("anchor")), "anchors"
    )


def _find_device_components(
    sign_ins: DataFrame, anchors: MaterializedLookup
) -> DataFrame:
    """Find the connected components of devices that share accounts.

    Each device is linked to its accounts' anchors, so an account on n devices adds n - 1 edges.
    """
    signed_in = sign_ins.where("user_id IS NOT NULL")
    device_anchors = anchors.join_to(signed_in, ["user_id"], spread_by=["device_id"])
    edges = device_anchors.where("device_id <> anchor").selectExpr(
        "anchor AS a", "device_id AS b"
    )
    return connected_components(edges.distinct()).withColumnRenamed("node", "device_id")
