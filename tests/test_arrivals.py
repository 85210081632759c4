"""Tests that the arrival index prunes partitions from lookback scans without losing rows."""

import shutil
from contextlib import contextmanager
from datetime import date, datetime
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from armsize import AnalysisWindow, Sources
from armsize.queries import funnels
from armsize.sources.schemas import ARRIVAL_COLUMNS, SCHEMAS, TIME_COLUMNS
from armsize.storage.location import Location
from tests.compare import assert_rows, configured, recording_writes
from tests.tables import START, WINDOW, arrow_table

SUMMER = date(2023, 7, 1)
AUTUMN = date(2023, 10, 1)


class Warehouse:
    """Test tables partitioned by arrival date.

    In the October partition, device 2 has a timestamp months ahead to simulate clock skew.
    """

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        for table in TIME_COLUMNS:
            self.deliver(table, SUMMER, [(1, datetime(2023, 7, 1))] * 50)
            self.deliver(table, AUTUMN, [(1, datetime(2023, 10, 1)), (2, START)])
            self.deliver(table, START.date(), [(3, START)])

    def partition(self, table, day):
        return self.folder / f"{table}.parquet" / f"{ARRIVAL_COLUMNS[table]}={day}"

    def deliver(self, table, day, rows, name="first"):
        rows = [
            {"device_id": d, "event_id": d, TIME_COLUMNS[table]: ts} for d, ts in rows
        ]
        self.partition(table, day).mkdir(parents=True, exist_ok=True)
        partition_data = arrow_table(table, rows).drop_columns(ARRIVAL_COLUMNS[table])
        pq.write_table(partition_data, self.partition(table, day) / f"{name}.parquet")

    def sources(self):
        return Sources.from_folder(self.spark, str(self.folder))

    def refresh(self):
        return self.sources().index_arrivals(f"{self.folder}/arrivals")

    def read(self, table, window=WINDOW):
        """Return a lookback's device IDs and the partition count from its scan metrics."""
        df = self.sources().lookback(table, window)
        return sorted({row.device_id for row in df.collect()}), count_partitions_read(
            df
        )


def count_partitions_read(df):
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def test_prunes_old_partitions_but_keeps_clock_skewed_rows(spark, warehouse):
    assert warehouse.read("event_log") == ([2, 3], 3)
    warehouse.refresh()
    for table in TIME_COLUMNS:
        assert warehouse.read(table) == ([2, 3], 2)
    assert warehouse.read("activity_hourly", AnalysisWindow(date(2023, 7, 10))) == (
        [1],
        1,
    )
    assert warehouse.sources().daily.count() == 53

    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        cohort = funnels.cohort_single_event(spark, str(warehouse.folder))
        cohort.collect()
        assert count_partitions_read(cohort) == 2


def test_new_appended_and_rewritten_partitions_are_scanned_until_indexed(warehouse):
    warehouse.refresh()
    warehouse.deliver("event_log", date(2023, 5, 1), [(4, None)])
    warehouse.deliver("activity_hourly", SUMMER, [(5, START)], name="second")
    warehouse.deliver("revenue_daily", SUMMER, [(6, START)] * 50)
    shutil.rmtree(warehouse.partition("event_log", AUTUMN))
    assert warehouse.read("event_log") == ([3], 2)
    assert warehouse.read("activity_hourly") == ([2, 3, 5], 3)
    assert warehouse.read("revenue_daily") == ([2, 3, 6], 3)

    with recording_writes() as writes:
        refreshed_index = warehouse.refresh()
    assert len(writes) == 3
    assert warehouse.read("event_log") == ([3], 1)
    rebuilt_index = warehouse.sources().index_arrivals(f"{warehouse.folder}/again")
    assert_rows(refreshed_index.summary(WINDOW), rebuilt_index.summary(WINDOW))


def test_file_added_during_refresh_is_not_marked_as_indexed(warehouse):
    sources = warehouse.sources()
    sources.table("event_log")
    warehouse.deliver("event_log", SUMMER, [(7, START)], name="second")
    sources.index_arrivals(f"{warehouse.folder}/arrivals")
    assert warehouse.read("event_log") == ([2, 3, 7], 3)


def count_files_listed(spark):
    """Return the cumulative number of files discovered by Spark's file listings."""
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    return metrics.METRIC_FILES_DISCOVERED().getCount()


@contextmanager
def recording_fetches(spark):
    """Record every value returned by `collect`; fail the test on `inputFiles` or `toArrow`."""
    df_class, values = type(spark.range(0)), []
    original_collect = df_class.collect

    def collect_spy(df):
        rows = original_collect(df)
        values.extend(value for row in rows for value in row)
        return rows

    with patch.multiple(
        df_class, collect=collect_spy, inputFiles=pytest.fail, toArrow=pytest.fail
    ):
        yield values


def test_lookback_collects_only_dates_regardless_of_file_count(spark, warehouse):
    for i in range(40):
        warehouse.deliver(
            "event_log", SUMMER, [(1, datetime(2023, 7, 1))], name=f"more-{i}"
        )
    with recording_fetches(spark) as values:
        warehouse.refresh()
        values.clear()
        df = warehouse.sources().lookback("event_log", WINDOW)
    assert {type(value) for value in values} == {date, bool} and len(values) < 10
    assert len(df.collect()) == 2 and count_partitions_read(df) == 2


def test_partition_of_empty_files_is_indexed_once_and_pruned(warehouse):
    warehouse.deliver("event_log", date(2023, 5, 1), [])
    assert (
        warehouse.refresh().summary(WINDOW).where("source = 'event_log'").count() == 3
    )
    with recording_writes() as writes:
        warehouse.refresh()
    assert not writes and warehouse.read("event_log") == ([2, 3], 2)


def test_null_arrival_date_partition_is_never_pruned(warehouse):
    warehouse.deliver("event_log", "__HIVE_DEFAULT_PARTITION__", [(8, START)])
    warehouse.refresh()
    assert warehouse.read("event_log") == ([2, 3, 8], 3)


class CatalogWarehouse(Warehouse):
    """Catalog-backed test tables whose partition dates cannot be inferred from their paths."""

    def __init__(self, spark, folder):
        self.namespace = f"warehouse_{uuid4().hex}"
        spark.sql(f"CREATE DATABASE {self.namespace}")
        for table, arrival_col in ARRIVAL_COLUMNS.items():
            columns = SCHEMAS[table].toDDL()
            name = f"{self.namespace}.{table}"
            spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({arrival_col})"
            )
        super().__init__(spark, folder)

    def partition(self, table, day):
        return self.folder / table / f"load {day.toordinal()}"

    def deliver(self, table, day, rows, name="first", registered=True):
        super().deliver(table, day, rows, name)
        if registered:
            self.alter(
                table,
                day,
                "ADD IF NOT EXISTS",
                f"LOCATION '{self.partition(table, day)}'",
            )

    def alter(self, table, day, action, suffix=""):
        partition_spec = f"PARTITION ({ARRIVAL_COLUMNS[table]} = '{day}')"
        self.spark.sql(
            f"ALTER TABLE {self.namespace}.{table} {action} {partition_spec} {suffix}"
        )

    def sources(self):
        return Sources.from_catalog(self.spark, self.namespace).indexed(
            f"{self.folder}/arrivals"
        )


@pytest.fixture
def catalog(spark, tmp_path):
    return CatalogWarehouse(spark, tmp_path)


def test_prunes_catalog_partitions_with_custom_locations(catalog):
    assert catalog.read("activity_hourly") == ([2, 3], 3)
    catalog.refresh()
    for table in TIME_COLUMNS:
        assert catalog.read(table) == ([2, 3], 2)

    # Add a file without updating the catalog metadata.
    catalog.deliver(
        "activity_hourly", SUMMER, [(5, START)], name="second", registered=False
    )
    assert catalog.read("activity_hourly") == ([2, 3, 5], 3)
    catalog.refresh()
    assert catalog.read("activity_hourly") == ([2, 3, 5], 3)


def test_detects_added_moved_and_dropped_catalog_partitions(catalog):
    spring = date(2023, 4, 1)
    winter = date(2023, 2, 1)
    catalog.deliver("event_log", spring, [(4, START)], registered=False)
    catalog.deliver("event_log", winter, [(5, START)], registered=False)
    catalog.refresh()
    assert catalog.read("event_log") == ([2, 3], 2)

    added_path, moved_path = (
        catalog.partition("event_log", day) for day in (spring, winter)
    )
    catalog.alter("event_log", spring, "ADD", f"LOCATION '{added_path}'")
    catalog.alter("event_log", SUMMER, "", f"SET LOCATION '{moved_path}'")
    catalog.alter("event_log", AUTUMN, "DROP")
    assert catalog.read("event_log") == ([3, 4, 5], 3)
    index_summary = catalog.refresh().summary(WINDOW).where("source = 'event_log'")
    assert_rows(
        index_summary.select("arrival_date"), [(spring,), (SUMMER,), (START.date(),)]
    )


def listed_dates(warehouse, table):
    files = warehouse.sources().listed(table).files
    return [
        date.fromisoformat(day)
        for (day,) in files.select(ARRIVAL_COLUMNS[table]).collect()
    ]


def test_catalog_listing_avoids_per_partition_existence_checks(catalog):
    with patch.object(Location, "exists", side_effect=AssertionError):
        assert sorted(listed_dates(catalog, "event_log")) == [
            SUMMER,
            AUTUMN,
            START.date(),
        ]


def test_catalog_listing_ignores_missing_partition_directories(catalog):
    for day in (SUMMER, AUTUMN):
        shutil.rmtree(catalog.partition("event_log", day))
    assert listed_dates(catalog, "event_log") == [START.date()]
    shutil.rmtree(catalog.partition("event_log", START.date()))
    assert listed_dates(catalog, "event_log") == []


def test_glob_characters_in_partition_location_are_treated_literally(catalog):
    folder = catalog.folder / "reload [2] {a,b}*"
    shutil.copytree(catalog.partition("event_log", SUMMER), folder)
    catalog.alter("event_log", SUMMER, "", f"SET LOCATION '{folder}'")
    catalog.refresh()
    assert catalog.read("event_log") == ([2, 3], 2)


def test_view_falls_back_to_full_scan(spark, warehouse):
    warehouse.refresh()
    warehouse.sources().events.createOrReplaceGlobalTempView("event_log")
    sources = Sources.from_catalog(spark, "global_temp").indexed(
        f"{warehouse.folder}/arrivals"
    )
    df = sources.lookback("event_log", WINDOW)
    assert len(df.collect()) == 2 and count_partitions_read(df) == 3


@pytest.mark.parametrize("table", ["event_log", "activity_hourly"])
@pytest.mark.parametrize("tables", ["warehouse", "catalog"])
def test_repeated_lookbacks_reuse_file_listing(request, spark, tables, table):
    source_warehouse = request.getfixturevalue(tables)
    source_warehouse.refresh()
    sources = source_warehouse.sources()
    count_before = count_files_listed(spark)
    sources.lookback(table, WINDOW)
    count_after_first = count_files_listed(spark)
    assert count_after_first > count_before

    summer_df = sources.filtered(lambda df: df).lookback(
        table, AnalysisWindow(date(2023, 7, 10))
    )
    with recording_fetches(spark) as values:
        sources.lookback(table, WINDOW)
    assert count_files_listed(spark) == count_after_first and not values
    assert len(summer_df.collect()) == 50 and count_partitions_read(summer_df) == 1
