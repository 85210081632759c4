"""Compare results regardless of row order, with a tolerance on floating-point values."""

import math
from contextlib import contextmanager
from importlib import import_module
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrameWriter

from armsize import queries
from armsize.sources import SCHEMAS

QUERIES = queries.get_queries_by_name()


def get_reference_sql(name):
    """Return the reference SQL for a built-in query, or None if it has none."""
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def sql_records(data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(frame, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert frame.columns == columns
    assert_rows(frame, rows)


def assert_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(map(tuple, _collect_rows(data)), key=_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def devices(cohort):
    return sorted(row.device_id for row in cohort.collect())


def physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_writes():
    """Capture each DataFrame written as Parquet within the block, keyed by output path."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, *args):
        dfs_by_path[path] = writer._df
        original_parquet(writer, path, *args)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield dfs_by_path


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _collect_rows(data):
    return data.collect() if hasattr(data, "collect") else data


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    def round_if_float(value):
        return round(value, 7) if isinstance(value, float) else value

    return [(0, 0) if value is None else (1, round_if_float(value)) for value in row]
