"""Statistical aggregates and deterministic pseudorandom values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64


def sample_variance(column: str) -> Column:
    """Compute the sample variance, returning exactly 0 for a constant column.

    Merging partial aggregates adds floating-point error to ``var_samp``, which could otherwise be
    mistaken for real variance.
    """
    return expr(f"var_samp({column}) * int(min({column}) < max({column}))")


def deterministic_uniform(salt: str, *key_columns: str) -> Column:
    """Hash the salt and key columns to a uniform pseudorandom value in [0, 1).

    Unlike ``rand``, the result is stable across task retries.
    """
    return shiftrightunsigned(xxhash64(lit(salt), *key_columns), 11) / float(2**53)
