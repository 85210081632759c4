"""Test that attribute periods shuffle one row per hour, not per value. All data is synthetic."""

from datetime import timedelta

from armsize import streaming
from armsize.operators.history import (
    TRACKED_ATTRIBUTES,
    build_attribute_periods,
    hourly_values,
)
from tests.compare import assert_rows, configured, physical_plan, recording_writes
from tests.tables import START, make_df


def at(hour):
    return None if hour is None else START + timedelta(hours=hour)


def shuffle_row_counts(node):
    """Return the number of shuffle records written by each Exchange in an executed plan."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    child_counts = [count for child in children for count in shuffle_row_counts(child)]
    if node.nodeName() != "Exchange":
        return child_counts
    return [node.metrics().apply("shuffleRecordsWritten").value(), *child_counts]


def test_shuffles_one_row_per_hour_not_per_attribute(spark):
    values = dict.fromkeys(TRACKED_ATTRIBUTES, "a")
    rows = [{"device_id": 1, "hs": at(hour), **values} for hour in range(50)]
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        periods = build_attribute_periods(
            hourly_values(make_df(spark, "activity_hourly", rows))
        )
        assert_rows(
            periods, [(1, name, "a", START, None, 50) for name in TRACKED_ATTRIBUTES]
        )
        assert shuffle_row_counts(periods._jdf.queryExecution().executedPlan()) == [
            50,
            50,
        ]


def test_first_batch_is_written_without_reaggregation(spark, tmp_path):
    job = streaming.AttributeHistoryJob(spark, str(tmp_path))
    rows = [{"device_id": 1, "hs": START, "os": os} for os in ("a", "b", "b")]
    with recording_writes() as writes:
        job.apply(job.prepare(make_df(spark, "activity_hourly", rows)), 0)
    (hourly,) = (df for path, df in writes.items() if "/hours/" in path)
    assert "Aggregate" not in physical_plan(hourly)
    assert_rows(job.hours.read().select("device_id", "hs", "os"), [(1, START, "b")])


def test_periods_handle_null_keys_gaps_duplicates_and_empty_strings(spark):
    def build_periods(histories):
        rows = [
            {"device_id": device, "hs": at(hour), "os": os}
            for device, history in histories.items()
            for hour, os in history
        ]
        hourly = hourly_values(make_df(spark, "activity_hourly", rows * 2))
        return build_attribute_periods(hourly).drop("attribute")

    histories = {
        1: [
            (0, None),
            (1, "a"),
            (2, None),
            (3, "a"),
            (4, "a"),
            (5, ""),
            (6, "a"),
            (7, None),
        ],
        2: [(None, "a"), (1, "a"), (2, "a")],
        3: [(None, "b"), (1, "a")],
        4: [(0, None)],
        None: [(0, "a"), (9, "a")],
    }
    expected = [
        (1, "a", at(1), at(5), 3),
        (1, "", at(5), at(6), 1),
        (1, "a", at(6), None, 1),
        (2, "a", at(1), None, 3),
        (3, "b", None, at(1), 1),
        (3, "a", at(1), None, 1),
        (None, "a", at(0), None, 2),
    ]
    assert_rows(build_periods(histories), expected)
    assert_rows(build_periods({}), [])
