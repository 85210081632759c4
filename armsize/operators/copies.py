"""Deduplicate a wide table without holding every row in a hash table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, xxhash64

from armsize.operators.bloom import BloomFilter
from armsize.storage import snapshot


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows as ``df.distinct()``. The ``key`` column may be non-unique or null.

    With a plain ``distinct``, each scan task keeps its entire input in memory, at many times its
    size on disk. Only rows with a repeated key can be duplicates, so this finds those keys from
    that column alone and deduplicates just their rows, in tasks sized by adaptive query execution.
    Other rows pass through. ``df`` is read three times, so materialize it first if it is expensive
    to compute.
    """
    key_counts = df.groupBy(key).agg(count("*").alias("key_rows"))
    bloom_filter = BloomFilter.of(
        snapshot(key_counts.where("key_rows > 1"), "repeated-keys"), key
    )
    may_be_duplicate = bloom_filter.may_hold(df) if bloom_filter else lit(True)
    # Rebalance on the key's hash. Partitioning by the key itself would satisfy the aggregation's
    # required distribution, which would prevent splitting a skewed partition.
    candidates = df.where(may_be_duplicate).withColumn("key_hash", xxhash64(key))
    deduplicated = candidates.hint("rebalance", "key_hash").drop("key_hash").distinct()
    return df.where(~may_be_duplicate).unionByName(deduplicated)
