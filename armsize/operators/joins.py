"""Join strategies for skewed keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from armsize.operators.bloom import BloomFilter
from armsize.storage import is_planning, snapshot

# A salted join distributes each key's rows across this many buckets.
NUM_SALT_BUCKETS = 4096


@dataclass(frozen=True)
class MaterializedLookup:
    """A materialized lookup table with one row per key and an estimated size."""

    table: DataFrame
    size_bytes: float

    @classmethod
    def of(cls, table: DataFrame, snapshot_name: str) -> MaterializedLookup:
        """Materialize ``table`` and estimate its size.

        The estimate is based on the values, since compressed files can be far smaller.
        """
        if is_planning():
            return cls(table, math.inf)
        materialized = snapshot(table, snapshot_name)
        size_exprs = [_field_size_sql(field) for field in materialized.schema]
        return cls(
            materialized,
            materialized.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0,
        )

    def named(self, *columns: str) -> MaterializedLookup:
        return MaterializedLookup(self.table.toDF(*columns), self.size_bytes)

    @property
    def fits_broadcast(self) -> bool:
        """Whether it is within ``spark.sql.autoBroadcastJoinThreshold``."""
        return self.size_bytes <= _get_broadcast_threshold(self.table.sparkSession)

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to this lookup, using a broadcast join if it fits and a salted join if not.

        The ``spread_by`` columns must distinguish rows that share a join key. A lookup row is
        replicated only for the salts that occur with its key, which avoids inflating rare keys.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.table), list(keys), how)
        salted = df.withColumn(
            "salt", pmod(xxhash64(*spread_by), lit(NUM_SALT_BUCKETS))
        )
        replicated_lookup = (
            salted.select(*keys, "salt").distinct().join(self.table, list(keys))
        )
        return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")

    def join_scan(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join like :meth:`join_to`, but scan ``df`` only once. Lookup keys must be non-null.

        A lookup that is too large to broadcast relies on adaptive execution to split hot keys. For
        inner and semi joins, a Bloom filter drops most unmatched rows before the shuffle.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.table), list(keys), how)
        if how in ("inner", "left_semi"):
            df = self.narrow(df, keys[0])
        return adaptive_skew_join(df, self.table.hint("merge"), keys, how)

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter ``df`` to keys in this lookup without a shuffle. False positives may remain."""
        if self.fits_broadcast:
            return self.join_scan(df, [key], "left_semi")
        return df.where(self._may_hold(df, key))

    def exclude_from(self, df: DataFrame, key: str) -> DataFrame:
        """Anti-join ``df`` to this lookup on ``key``.

        Only possible matches are shuffled, at the cost of scanning ``df`` up to twice.
        """
        if self.fits_broadcast:
            return self.join_scan(df, [key], "left_anti")
        false_positives = self.join_scan(self.narrow(df, key), [key], "left_anti")
        return df.where(~self._may_hold(df, key)).unionByName(false_positives)

    @cached_property
    def _filters(self) -> dict[str, BloomFilter | None]:
        return {}

    def _may_hold(self, df: DataFrame, key: str) -> Column:
        if key not in self._filters:
            self._filters[key] = BloomFilter.of(self.table, key)
        return self._filters[key].may_hold(df) if self._filters[key] else lit(True)


def adaptive_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left`` to ``right`` so that adaptive execution can split hot keys. Null keys match.

    Skew join optimization applies only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Neither holds next to an aggregation on the same
    keys. A null-safe comparison gives the join its own partitioning, so it stays eligible.
    """
    key_aliases = {key: f"other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _field_size_sql(field: StructField) -> str:
    """Return SQL that estimates a value's size in bytes. Nested types use their JSON length."""
    if not isinstance(field.dataType, AtomicType):
        return f"16 + coalesce(octet_length(to_json({field.name})), 0)"
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({field.name}), 0)"
    return "8"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, negative if broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
