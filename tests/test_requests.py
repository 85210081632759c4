"""Test that a batch of saved requests shuffles only the rows it needs. All data is synthetic."""

from datetime import datetime

import pytest

from armsize import Sources
from armsize.plans import requests
from armsize.plans.request_checks import validate_requests
from tests.compare import assert_rows, configured
from tests.tables import START, make_daily_row, request_row, saved_filter, write_tables

ONE_HOUR_FILTER = saved_filter("tvt_sec", ">=", "3600")
WEEK_BEFORE = datetime(2024, 1, 23)
NO_AQE = {"spark.sql.adaptive.enabled": "false"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BLOOM = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "false"}


def load_valid_requests(spark, data_dir, **tables):
    sources = Sources.from_folder(spark, write_tables(data_dir, **tables))
    return sources, list(requests.iter_valid_requests(validate_requests(sources)))


def shuffle_row_counts(df, column):
    """Return the shuffle record count of each Exchange whose schema contains ``column``.

    ``df`` must already have been collected.
    """

    def walk(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        child_counts = [count for child in children for count in walk(child)]
        if node.nodeName() != "Exchange" or column not in list(
            node.schema().fieldNames()
        ):
            return child_counts
        return [node.metrics().apply("shuffleRecordsWritten").value(), *child_counts]

    return walk(df._jdf.queryExecution().executedPlan())


def test_units_are_shuffled_only_for_requested_metric_and_week_pairs(spark, tmp_path):
    request_rows = [
        request_row(1),
        request_row(2, metric="retention", as_of=WEEK_BEFORE),
    ]
    daily = [make_daily_row(1, 16, tvt_sec=3600), make_daily_row(2, 16)]
    batch = load_valid_requests(
        spark, tmp_path, plan_requests=request_rows, device_daily=daily
    )
    with configured(spark, NO_BROADCAST | NO_AQE):
        reports = requests.build_request_reports(*batch)
        overall = [row for row in reports.collect() if row.platform == "ALL"]
    assert sorted((row.request_id, row.observations) for row in overall) == [
        (1, 2),
        (2, 1),
    ]
    assert shuffle_row_counts(reports, "metric_result") == [3]


def test_daily_history_is_shuffled_only_for_devices_with_negative_corrections(
    spark, tmp_path
):
    uncorrected = [make_daily_row(1, day, tvt_sec=200) for day in range(1, 21)]
    corrected = [
        make_daily_row(2, 1, tvt_sec=3600),
        make_daily_row(2, 2, tvt_sec=-3600),
    ]
    batch = load_valid_requests(
        spark,
        tmp_path,
        plan_requests=[request_row(1, threshold_filter=ONE_HOUR_FILTER)],
        device_daily=uncorrected + corrected,
        activity_hourly=[{"device_id": device, "hs": START} for device in (1, 2)],
    )
    with configured(spark, NO_BROADCAST | NO_AQE):
        eligible_devices = requests.find_eligible_devices(*batch)
        assert_rows(eligible_devices, [(1, 1), (1, 2)])
    assert shuffle_row_counts(eligible_devices, "ds") == [3, 3]


def test_each_request_uses_history_through_its_as_of_date(spark, tmp_path):
    null_filter = saved_filter("tvt_sec", "IS", "NULL")
    request_rows = [
        request_row(1, threshold_filter=ONE_HOUR_FILTER),
        request_row(2, threshold_filter=ONE_HOUR_FILTER, as_of=WEEK_BEFORE),
        request_row(3, threshold_filter=null_filter, as_of=WEEK_BEFORE),
    ]
    history = {1: {23: 3600}, 2: {24: 3600}, 3: {31: 3600}, 4: {5: None, 30: 3600}}
    daily = [
        make_daily_row(d, day, tvt_sec=s)
        for d, days in history.items()
        for day, s in days.items()
    ]
    daily.append(make_daily_row(3, 5, tvt_sec=3600, ds=None))
    hourly = [{"device_id": device, "hs": START} for device in history]
    tables = {
        "plan_requests": request_rows,
        "device_daily": daily,
        "activity_hourly": hourly,
    }
    eligible_devices = requests.find_eligible_devices(
        *load_valid_requests(spark, tmp_path, **tables)
    )
    assert_rows(eligible_devices, [(1, 1), (1, 2), (1, 4), (2, 1), (3, 4)])


@pytest.mark.parametrize(
    "settings",
    [{}, NO_BROADCAST, NO_BROADCAST | NO_BLOOM],
    ids=["broadcast", "filter", "neither"],
)
def test_thresholds_handle_nulls_duplicates_and_devices_outside_cohort(
    spark, tmp_path, settings
):
    viewing = [(1, 1800), (1, 1800), (2, 1800), (3, None), (4, 9000), (None, 9000)]
    batch = load_valid_requests(
        spark,
        tmp_path,
        plan_requests=[request_row(1, threshold_filter=ONE_HOUR_FILTER)],
        device_daily=[
            make_daily_row(device, 5, tvt_sec=seconds) for device, seconds in viewing
        ],
        activity_hourly=[
            {"device_id": device, "hs": START} for device in (1, 1, 2, 3, 5, None)
        ],
    )
    with configured(spark, settings):
        assert_rows(requests.find_eligible_devices(*batch), [(1, 1)])
