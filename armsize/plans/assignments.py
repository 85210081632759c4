"""Assign the eligible devices of saved requests to experiment arms."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, floor, least, when

from armsize.functions.statistics import deterministic_uniform
from armsize.plans.requests import (
    REQUESTS_PER_BATCH,
    find_eligible_devices,
    quarantine_invalid_requests,
    iter_valid_requests,
    purge_stale_requests,
)
from armsize.sources import Sources
from armsize.storage import StoredTable

_ASSIGNMENT_SCHEMA = "request_id bigint, device_id bigint, arm_share double, arm int"


def assign_arms(members: DataFrame) -> DataFrame:
    """Assign an ``arm`` to rows of ``request_id``, ``device_id``, ``treatments`` and ``allocation``.

    Arm 0 is control. Each arm gets ``arm_share`` of the devices: the allocation, capped at an even
    split. The remaining devices are held out with a null arm. Enrollment and arm are both derived
    from hashes of the two ids, so experiments are independent and reruns are deterministic. The two
    use separate hashes, so increasing the allocation adds devices without reassigning any.
    """
    num_arms = col("treatments") + 1
    id_cols = ("request_id", "device_id")
    arm_share = least("allocation", 1 / num_arms)
    is_enrolled = (arm_share == 1 / num_arms) | (
        deterministic_uniform("takes part", *id_cols) < arm_share * num_arms
    )
    arm = when(
        is_enrolled,
        floor(deterministic_uniform("arm", *id_cols) * num_arms).cast("int"),
    )
    return members.select(*id_cols, arm_share.alias("arm_share"), arm.alias("arm"))


def assign_saved_requests(
    sources: Sources, output: str, requests_per_pass: int = REQUESTS_PER_BATCH
) -> DataFrame:
    """Sync ``<output>/assignments`` with the saved requests and return the table.

    Unchanged requests keep their devices and gain newly eligible ones. Edited requests are
    recomputed from scratch, and assignments for deleted or invalid requests are purged. Invalid
    requests are written to ``<output>/rejected`` with their validation error.
    """
    table = StoredTable(
        sources.spark, f"{output}/assignments", partition_by="request_id"
    )
    validated_requests = quarantine_invalid_requests(sources, output)
    stored_stamps = table.stamps()
    for batch in batched(iter_valid_requests(validated_requests), requests_per_pass):
        current_stamps = {request.request_id: request.stamp for request in batch}
        members = find_eligible_devices(sources, batch)
        if unchanged_ids := [
            key
            for key, stamp in current_stamps.items()
            if stored_stamps.get(str(key)) == stamp
        ]:
            members = table.together_with(members, unchanged_ids).distinct()
        designs = validated_requests.where(col("request_id").isin(*current_stamps))
        table.replace(
            assign_arms(members.join(broadcast(designs), "request_id")), current_stamps
        )
    return purge_stale_requests(table, validated_requests, _ASSIGNMENT_SCHEMA)
