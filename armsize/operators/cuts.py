"""Range-partition a DataFrame into balanced chunks by sampling only its sort key columns.

Spark's range partitioning samples full rows and does not expose its boundaries. These boundaries
are literals, so any scan can compute a row's chunk. A narrow scan can then handle the chunk
boundaries, while full rows are shuffled once and never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from armsize.storage import is_planning

# Smaller chunks do not justify the task overhead.
LEAST_CHUNK_ROWS = 4096
# At this sample size, chunk sizes vary by about 6%.
_SAMPLES_PER_CHUNK = 256
_EXACT_JSON = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class RangePartitioner:
    """Chunk boundaries for a sort ``order``. Their balance affects performance, not correctness.

    ``starts`` is a constant array with the lower bound of every chunk but the first. ``floods``
    holds the hot keys among them, which each fill at least half a chunk, or None if there are none.
    There are at most ``spark.sql.shuffle.partitions`` chunks, so a few rows per chunk can safely be
    broadcast.
    """

    order: tuple[str, ...]
    chunks: int
    starts: Column
    floods: Column | None = None

    @classmethod
    def of(cls, rows: DataFrame, sort_columns: Sequence[str]) -> RangePartitioner:
        """Count the rows and pick evenly spaced boundaries from a bounded sample of their keys."""
        keys = rows.select(struct(*sort_columns).alias("key"))
        array_type = ArrayType(keys.schema["key"].dataType)

        def parse_keys(keys_json: str) -> Column:
            return from_json(lit(keys_json), array_type, _EXACT_JSON)

        row_count = 0 if is_planning() else keys.count()
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        target_chunks = min(shuffle_partitions, row_count // LEAST_CHUNK_ROWS)
        if target_chunks < 2:
            return cls(tuple(sort_columns), 1, parse_keys("[]"))
        sample = keys.sample(
            min(1.0, target_chunks * _SAMPLES_PER_CHUNK / row_count), seed=0
        )
        # Quantiles are spaced half a chunk apart, and every second one is a chunk boundary.
        indices = f"sequence(0L, {2 * target_chunks})"
        quantiles = f"transform({indices}, i -> get(keys, int(i * (size(keys) - 1) div {2 * target_chunks})))"
        is_boundary = f"i % 2 = 0 AND i > 0 AND i < {2 * target_chunks}"
        is_hot_key = "mark IN (get(marks, i - 1), get(marks, i + 1))"
        bounds_df = (
            sample.agg(sort_array(collect_list("key")).alias("keys"))
            .selectExpr(f"{quantiles} AS marks")
            .selectExpr(
                f"filter(marks, (mark, i) -> mark IS NOT NULL AND ({is_boundary} OR {is_hot_key})) starts",
                f"filter(marks, (mark, i) -> {is_hot_key}) AS floods",
            )
        )
        bounds, hot_keys = (array_distinct(name) for name in bounds_df.columns)
        json_columns = [to_json(keys, _EXACT_JSON) for keys in (bounds, hot_keys)]
        num_bounds, num_hot_keys, bounds, hot_keys = bounds_df.select(
            size(bounds), size(hot_keys), *json_columns
        ).first()
        return cls(
            tuple(sort_columns),
            num_bounds + 1,
            parse_keys(bounds),
            parse_keys(hot_keys) if num_hot_keys else None,
        )

    @property
    def key(self) -> Column:
        return struct(*self.order)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``chunk`` using a binary search that runs entirely in generated code."""
        rows = rows.withColumn("chunk", lit(0))
        for bit in reversed(range((self.chunks - 1).bit_length())):
            candidate = col("chunk") + (1 << bit)
            meets_bound = self.key >= get(self.starts, candidate - 1)
            rows = rows.withColumn(
                "chunk", when(meets_bound, candidate).otherwise(col("chunk"))
            )
        return rows

    def deal(self, rows: DataFrame) -> DataFrame:
        """Apply :meth:`assign` and repartition into one partition per chunk.

        Hash partitioning would put several chunks in some partitions.
        """
        return self.assign(rows).repartitionById(self.chunks, "chunk")
