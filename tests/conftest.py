"""Shared fixtures: the SparkSession and the test data directories."""

import os

import pytest

from armsize import build_session
from tests.tables import generate_edge_case_tables, write_tables

# Tests run thousands of tiny jobs, each with its own generated code.
JVM_OPTIONS = "-Xms1g -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("SPARK_SUBMIT_OPTS", JVM_OPTIONS)
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def usual():
    """Path to a realistic dataset of about a thousand devices."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large():
    """Path to a realistic dataset of about ten thousand devices."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Path to a small dataset of mostly edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a dataset with plan requests and test designs, but no activity."""
    tables = generate_edge_case_tables(seed=1)
    settings_tables = {name: tables[name] for name in ("plan_requests", "test_designs")}
    return write_tables(tmp_path_factory.mktemp("empty"), **settings_tables)


@pytest.fixture(params=["usual", "messy", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)
