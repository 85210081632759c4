"""Tests for reading source tables with their declared schemas."""

import pytest
from pyspark.sql.functions import col

from armsize import (
    Audience,
    Condition,
    InvalidSettings,
    SchemaError,
    Sources,
    eligible_devices,
)
from armsize.operators.events import get_measure_columns
from armsize.sources import SCHEMAS, read_stream
from tests.compare import assert_rows, devices
from tests.tables import START, WINDOW, make_daily_row, make_df


def test_declared_schemas_match_tables(spark, usual):
    for table, schema in SCHEMAS.items():
        assert spark.read.parquet(f"{usual}/{table}.parquet").schema == schema


def test_missing_column_raises_schema_error(spark, messy, tmp_path):
    path = f"{tmp_path}/device_daily.parquet"
    Sources.from_folder(spark, messy).daily.drop("linear_tvt_sec").write.parquet(path)
    with pytest.raises(SchemaError, match="device_daily .* lacks .* linear_tvt_sec"):
        Sources.from_folder(spark, str(tmp_path)).table("device_daily")
    with pytest.raises(SchemaError, match="linear_tvt_sec"):
        read_stream(spark, "device_daily", path)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv"])
def test_partitioned_files_round_trip_in_each_format(
    spark, messy, tmp_path, file_format
):
    date_filter = col("ds").between("2024-01-01", "2024-01-04")
    daily = Sources.from_folder(spark, messy).daily.where(date_filter)
    path = f"{tmp_path}/device_daily.{file_format}"
    write_options = {"header": True, "ignoreLeadingWhiteSpace": False}
    daily.write.partitionBy("ds").options(**write_options).format(file_format).save(
        path
    )
    loaded_df = Sources.from_folder(spark, str(tmp_path), file_format).daily
    assert_rows(loaded_df.select(*daily.columns), daily)


def test_catalog_tables_are_cast_to_the_declared_types(spark, messy):
    revenue = Sources.from_folder(spark, messy).revenue
    decimal_df = revenue.withColumn(
        "gross_revenue", col("gross_revenue").cast("decimal(9, 3)")
    )
    decimal_df.createOrReplaceGlobalTempView("revenue_daily")
    loaded_df = Sources.from_catalog(spark, "global_temp").revenue
    assert loaded_df.dtypes == revenue.dtypes
    assert_rows(loaded_df, revenue)


def test_new_measure_column_is_detected_and_usable_in_thresholds(spark):
    daily = make_df(spark, "device_daily", [make_daily_row(1, 5), make_daily_row(2, 5)])
    hourly = make_df(
        spark, "activity_hourly", [{"device_id": d, "hs": START} for d in (1, 2)]
    )
    daily = daily.withColumn("cast_count", col("device_id"))
    sources = Sources.from_frames(spark, device_daily=daily, activity_hourly=hourly)
    assert get_measure_columns(sources.daily)[-1] == "cast_count"

    audience = Audience(thresholds=Condition("cast_count", ">", 1))
    assert devices(eligible_devices(sources, audience, WINDOW)) == [2]
    with pytest.raises(InvalidSettings, match="not a daily measure"):
        eligible_devices(
            sources, Audience(thresholds=Condition("search_count", ">", 1)), WINDOW
        )
    with pytest.raises(SchemaError, match="event_log"):
        sources.table("event_log")
