"""Skew-resistant ordering that avoids sorting all rows of a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lag,
    max_by,
    spark_partition_id,
    struct,
)

from armsize.storage import snapshot


def assign_ordered_chunks(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Range-partition by ``order_by``, a unique sort key, and add the partition ID as ``chunk``.

    Window functions can then run per chunk, with a join only for chunk boundaries. There are at
    most ``spark.sql.shuffle.partitions`` chunks, so a table with a row or two per chunk is safe to
    broadcast. Spark samples the data to choose range boundaries, so the result is materialized to
    give every consumer the same chunks.
    """
    partitioned = df.repartitionByRange(*order_by)
    return snapshot(partitioned.withColumn("chunk", spark_partition_id()), "chunks")


def repartition_by_chunk(chunks: DataFrame) -> DataFrame:
    """Repartition by chunk ID for per-chunk windows. Hashing could put several in one task."""
    return chunks.repartitionById(max(len(chunks.inputFiles()), 1), "chunk")


def with_previous_row(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``columns``. The sort key must be unique."""
    chunks = assign_ordered_chunks(df, *order_by)
    row_struct = struct(*columns)
    boundaries = (
        chunks.groupBy("chunk")
        .agg(max_by(row_struct, struct(*order_by)).alias("last"))
        .selectExpr("chunk", "lag(last) OVER (ORDER BY chunk) AS before_chunk")
    )
    lag_in_chunk = lag(row_struct).over(Window.partitionBy("chunk").orderBy(*order_by))
    joined = repartition_by_chunk(chunks).join(broadcast(boundaries), "chunk")
    return joined.select(
        *df.columns, coalesce(lag_in_chunk, "before_chunk").alias("previous")
    )
