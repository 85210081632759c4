"""Table file listings as DataFrames, used to detect changed date partitions in Spark.

A listing has one row per file: the table's partition columns and a ``file`` struct with its path,
size and modification time. File contents are never read, and file names are not collected.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructField, StructType

from armsize.storage.location import Location

_FILE_METADATA_EXPR = "struct(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
_READER_COLUMNS = ("path", "modificationTime", "length", "content")
_GLOB_METACHARACTERS = re.compile(r"[\\{}\[\]*?]")


class ListedTable(NamedTuple):
    """A table's ``files`` listing (None if unavailable) and its ``rows``, loaded in that order.

    If a file arrives between the two steps, the next run detects its partition as changed. In the
    reverse order, the file would be marked as processed without having been read.
    """

    files: DataFrame | None
    rows: DataFrame


def list_folder_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files under ``path``, with partition columns inferred from directory names."""
    return (
        _list_files(spark, [path])
        .selectExpr("*", _FILE_METADATA_EXPR)
        .drop(*_READER_COLUMNS)
    )


def list_catalog_files(spark: SparkSession, table_name: str) -> DataFrame | None:
    """List the files at a catalog table's registered partition locations.

    Unregistered directories are not part of the table and are excluded. Catalog sizes and
    timestamps are ignored because adding a file may not update them. Returns None for views,
    unpartitioned tables, and tables in other catalogs, which handle their own pruning.
    """
    partitions = _get_catalog_partitions(spark, table_name)
    if not partitions:
        return None
    partition_cols = list(partitions[0][1])
    schema = StructType(
        [StructField(column, StringType()) for column in ("_folder", *partition_cols)]
    )
    rows = [(folder, *map(spec.get, partition_cols)) for folder, spec in partitions]
    files = _list_existing_folders(spark, sorted({folder for folder, _ in partitions}))
    # Invalidate Spark's cached file index so that later scans see every file just listed.
    spark.catalog.refreshTable(table_name)
    return (
        files.selectExpr(
            "regexp_replace(path, '/[^/]*$', '') AS _folder", _FILE_METADATA_EXPR
        )
        .join(spark.createDataFrame(rows, schema), "_folder")
        .drop("_folder")
    )


def fingerprint_partitions(
    files: DataFrame | None, partition_col: str
) -> DataFrame | None:
    """Fingerprint each date partition from its files' paths, sizes and modification times.

    Returns ``date`` and ``stamp`` columns, or None if there is no listing or the files are not
    partitioned by ``partition_col``.
    """
    if files is None or partition_col not in files.columns:
        return None
    fingerprint_expr = (
        "concat(count(*), '/', sum(CAST(xxhash64(file) AS DECIMAL(19)))) AS stamp"
    )
    # Coalesce because Spark sizes tasks by file size, even though no contents are read.
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    dated_files = files.coalesce(num_partitions).select(
        col(partition_col).try_cast("date").alias("date"), "file"
    )
    return (
        dated_files.where("date IS NOT NULL")
        .groupBy("date")
        .agg(expr(fingerprint_expr))
    )


def _list_files(spark: SparkSession, paths: list[str], **options: object) -> DataFrame:
    return spark.read.load(paths, "binaryFile", ignoreMissingFiles=True, **options)


def _list_existing_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """List the files in ``folders``, skipping missing ones. Paths are literal, not glob patterns.

    Spark checks the paths in parallel. They are checked sequentially only if one is missing.
    """

    def list_literal_paths(paths: list[str]) -> DataFrame:
        escaped_paths = [_GLOB_METACHARACTERS.sub(r"\\\g<0>", path) for path in paths]
        return _list_files(spark, escaped_paths, recursiveFileLookup=True)

    try:
        return list_literal_paths(folders)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return list_literal_paths(
            [folder for folder in folders if Location(spark, folder).exists()]
        )


def _get_catalog_partitions(
    spark: SparkSession, table_name: str
) -> list[tuple[str, dict[str, str]]]:
    """Return every partition's location and spec, fetched in a single metastore call."""
    table = spark.catalog.getTable(table_name)
    if table.catalog != "spark_catalog" or table.tableType not in (
        "MANAGED",
        "EXTERNAL",
    ):
        return []
    catalog = spark._jsparkSession.sharedState().externalCatalog()
    identifier = (table.namespace[-1], table.name)
    if catalog.getTable(*identifier).partitionColumnNames().isEmpty():
        return []
    to_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    partitions = []
    for partition in to_java(
        catalog.listPartitions(*identifier, spark._jvm.scala.Option.empty())
    ):
        location = Location(spark, to_path(partition.location()).toString())
        partitions.append((location.full_path(), dict(to_java(partition.spec()))))
    return partitions
