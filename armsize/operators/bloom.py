"""A Bloom filter using only built-in functions, to prefilter a scan before a shuffle join.

Spark injects a runtime Bloom filter only when the other side is small and has a selective
predicate, which excludes large materialized lookups. This filter honors the same two settings.

All bits for a key are in one 64-bit word (Putze, Sanders and Singler, WEA 2007), so the filter is
built with a partial ``bit_or`` aggregate and probed with one array access in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    expr,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from armsize.storage import is_planning, snapshot

BLOOM_ENABLED_CONF = "spark.sql.optimizer.runtime.bloomFilter.enabled"
BLOOM_MAX_BITS_CONF = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"

# Gives a false positive rate of about 1 in 200.
_TARGET_BITS_PER_KEY = 16
# Below this, the false positive rate exceeds 40% and the filter is not worth building.
_MIN_BITS_PER_KEY = 2
_MAX_PROBES = 5
_WORD_BITS = 64
# Number of hash bits needed to select one bit in a word.
_PROBE_WIDTH = 6


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on the ``key`` column, stored as a single row with a ``words`` array."""

    table: DataFrame
    key: str
    kind: str
    words: int
    probes: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BloomFilter | None:
        """Build a filter with at most the number of bits set by ``BLOOM_MAX_BITS_CONF``.

        Returns None if that limit is too low or Bloom filters are disabled. ``df`` is read twice,
        so materialize it first if it is expensive to compute.
        """
        spark = df.sparkSession
        if is_planning() or spark.conf.get(BLOOM_ENABLED_CONF).lower() != "true":
            return None
        num_keys = max(df.count(), 1)
        num_words = (
            min(
                num_keys * _TARGET_BITS_PER_KEY + _WORD_BITS,
                int(spark.conf.get(BLOOM_MAX_BITS_CONF)),
            )
            // _WORD_BITS
        )
        bits_per_key = num_words * _WORD_BITS // num_keys
        if bits_per_key < _MIN_BITS_PER_KEY:
            return None
        num_probes = min(bits_per_key // 2, _MAX_PROBES)
        zero_words = spark.range(num_words).selectExpr("int(id) AS place", "0L AS word")
        bitset = (
            zero_words.union(
                df.select(_word_index(key, num_words), _bit_mask(key, num_probes))
            )
            .groupBy("place")
            .agg(bit_or("word").alias("word"))
            .agg(expr("sort_array(collect_list(struct(place, word))).word AS words"))
        )
        return cls(
            snapshot(bitset, "bloom-filter"),
            key,
            _get_key_type(df, key),
            num_words,
            num_probes,
        )

    def may_hold(self, df: DataFrame) -> Column:
        """Return a non-null membership predicate with few false positives and no false negatives.

        Equal values of different types hash differently, so all rows pass if the key types differ.
        """
        if _get_key_type(df, self.key) != self.kind:
            return lit(True)
        word = get(self.table.scalar(), _word_index(self.key, self.words))
        return _bit_mask(self.key, self.probes).bitwiseAND(bitwise_not(word)) == 0


def _get_key_type(df: DataFrame, key: str) -> str:
    """Return the key's data type, ignoring nullability at any nesting level."""
    return df.schema[key].dataType.simpleString()


def _word_index(key: str, num_words: int) -> Column:
    """Compute a key's word index from the hash bits that no probe uses."""
    unused_bits = shiftrightunsigned(xxhash64(key), _MAX_PROBES * _PROBE_WIDTH)
    return (unused_bits % num_words).cast("int")


def _bit_mask(key: str, num_probes: int) -> Column:
    """Build a 64-bit mask with only the key's probe bits set."""

    def probe_mask(probe: int) -> Column:
        bit_index = shiftright(xxhash64(key), probe * _PROBE_WIDTH).bitwiseAND(
            _WORD_BITS - 1
        )
        return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))

    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(probe_mask, range(num_probes))
    )
