"""Tests for atomic table commits and scratch data in the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from armsize.storage import (
    StoredTable,
    release_scratch,
    scratch_folder,
    scratch_scope,
    snapshot,
)
from armsize.storage.location import Location
from tests.compare import assert_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, pairs))} t(day, n)"
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    stored_table = StoredTable(spark, str(tmp_path), partition_by="day")
    stored_table.replace(rows((1, 10), (2, 20), (3, 30)), position=0)
    return stored_table


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("n").cast("int").alias("n"))


def test_replace_overwrites_only_specified_and_written_partitions(table, rows):
    original_files = table.read([1]).inputFiles()
    table.replace(rows((2, 21)), {3: "emptied"})
    assert_rows(table.read(), [(1, 10), (2, 21)])
    assert table.read([1]).inputFiles() == original_files
    assert table.stamps() == {"1": None, "2": None, "3": "emptied"}
    assert [Path(path).name for path in table.superseded()] == ["by_day=2", "by_day=3"]
    assert all(Path(path).exists() for path in table.superseded())


def test_writes_are_idempotent_per_position(table, rows):
    for _ in range(2):
        table.merge(rows((1, 5), (4, 40)), add_up, position=1)
        table.append(rows((4, 1)), position=2)
    assert_rows(table.read(), [(1, 15), (2, 20), (3, 30), (4, 40), (4, 1)])
    assert_rows(table.last_change(), [(4, 1)])


def test_upsert_replaces_matching_rows_and_can_empty_a_partition(table, rows):
    table.append(rows((2, 21)))
    original_files = table.read([1]).inputFiles()
    for _ in range(2):
        table.upsert(rows((2, 22), (4, 40)), rows((2, 20), (3, 30)), position=1)
    assert_rows(table.read(), [(1, 10), (2, 21), (2, 22), (4, 40)])
    assert table.read([1]).inputFiles() == original_files


def test_repeated_appends_are_compacted(table, rows):
    for n in range(4):
        table.append(rows((1, n)), most_folders=2)
    assert len(table.read([1]).inputFiles()) == 2
    assert_rows(table.read([1]), [(1, n) for n in (10, 0, 1, 2, 3)])
    assert_rows(table.last_change(), [(1, 3)])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "int(id) AS day", "int(6 / (id - 3)) AS n"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, position=1)
    assert_rows(table.read(), [(1, 10), (2, 20), (3, 30)])
    assert table.position() == 0


def test_commit_is_never_overwritten(spark, tmp_path):
    commit = Location(spark, f"{tmp_path}/1.json")
    commit.publish_text("first")
    with pytest.raises(FileExistsError):
        commit.publish_text("second")
    assert commit.read_text() == "first"


def test_release_scratch_deletes_only_own_snapshots_from_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "another-job").mkdir()
    (file,) = snapshot(spark.range(3).coalesce(1), "numbers").inputFiles()
    snapshot_path = Path(file.removeprefix("file://"))
    assert snapshot_path.exists() and snapshot_path.is_relative_to(checkpoint_dir)
    release_scratch(spark)
    assert not snapshot_path.exists() and (checkpoint_dir / "another-job").exists()


def test_scratch_scope_cleans_up_own_snapshots_on_failure(spark):
    def write_snapshot():
        (file,) = snapshot(spark.range(1).coalesce(1), "numbers").inputFiles()
        return Path(file.removeprefix("file://"))

    outer_path = write_snapshot()
    with pytest.raises(ConnectionError), scratch_scope(spark):
        scoped_path = write_snapshot()
        raise ConnectionError
    assert not scoped_path.exists() and outer_path.exists()
    assert write_snapshot().parents[1] == outer_path.parents[1]


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "cohort")
