"""Test linked device groups against a reference connected-components implementation."""

import random

from armsize.operators.linkage import linked_groups
from tests.compare import assert_rows
from tests.tables import make_df


def reference_linked_groups(sign_ins):
    groups = []
    for device, user in sign_ins:
        devices, users = {device}, {user} - {None}
        for group in [g for g in groups if g[0] & devices or g[1] & users]:
            groups.remove(group)
            devices, users = devices | group[0], users | group[1]
        groups.append((devices, users))
    return [
        (device, min(ids), len(ids), len(users))
        for ids, users in groups
        for device in ids
    ]


def test_linked_groups_handle_long_chain_skewed_account_and_isolated_devices(spark):
    ids = random.Random(2).sample(range(2**62, 2**62 + 10_000), 300)
    chain = [
        (device, user) for i, device in enumerate(ids[:100]) for user in (i, i + 1)
    ]
    skewed = [(device, -1) for device in ids[100:250]]
    cycle = [(ids[250 + i], 1000 + (i + step) % 7) for i in range(7) for step in (0, 1)]
    # A user_id that equals a device_id must not create a link to that device.
    isolated = [
        (ids[260], None),
        (ids[261], ids[260]),
        (-3, 5000),
        (-3, 5001),
        (ids[0], None),
    ]
    sign_ins = (chain + skewed + cycle + isolated) * 2
    hourly = make_df(
        spark, "activity_hourly", [{"device_id": d, "user_id": u} for d, u in sign_ins]
    )
    assert_rows(linked_groups(hourly), reference_linked_groups(sign_ins))
