"""General DataFrame helpers for unioning, labelling and replicating rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, lit, when

from armsize.functions.predicates import all_of, any_of
from armsize.storage import snapshot

_COPIES_PER_CHUNK = 100_000
TRIAL_ROWS_PER_TASK = 2_000_000


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, allowing ``selectExpr``-style strings in ``agg``."""
    return [expr(expression) for expression in expressions]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_values(rows: DataFrame, name: str, values: Iterable[Any]) -> DataFrame:
    """Replicate each row once per value in a small list of literals."""
    return rows.withColumn(name, explode(lit(list(values))))


def explode_trials(units_df: DataFrame, name: str, num_trials: int) -> DataFrame:
    """Replicate each row once per numbered trial. Assumes few rows per device.

    Spark sizes tasks by their input and cannot anticipate the fan-out, so the rows are counted and
    repartitioned first.
    """
    units_df = snapshot(units_df, "trial-units")
    num_partitions = max(
        math.ceil(units_df.count() * num_trials / TRIAL_ROWS_PER_TASK), 1
    )
    partitioned_df = units_df.repartition(num_partitions, "device_id")
    return partitioned_df.withColumn(
        name, expr(f"explode(sequence(1, {num_trials:d}))")
    )


def explode_matching_labels(
    rows: DataFrame, name: str, predicates: Mapping[Any, Column]
) -> DataFrame:
    """Emit one labelled row per matching predicate, so that multiple filters share one scan."""
    matched_df = rows.where(any_of(predicates.values()))
    if len(predicates) == 1:
        return matched_df.withColumn(name, lit(next(iter(predicates))))
    labels = array(
        *[when(predicate, lit(label)) for label, predicate in predicates.items()]
    )
    return (
        matched_df.withColumn(name, labels)
        .withColumn(name, explode(name))
        .dropna(subset=[name])
    )


def repeat_rows(rows: DataFrame, count: str, max_count: float = math.inf) -> DataFrame:
    """Replicate each row by its ``count`` column, for which ``max_count`` is an upper bound.

    Large counts are split into chunks and expanded in parallel. The shuffle is skipped when
    ``max_count`` fits in a single chunk.
    """
    columns = [name for name in rows.columns if name != count]
    chunk_starts = expr(f"explode(sequence(0, {count} - 1, {_COPIES_PER_CHUNK}))")
    chunks_df = rows.where(f"{count} > 0").withColumn("chunk_start", chunk_starts)
    explode_sql = f"explode(array_repeat(0, int(least({count} - chunk_start, {_COPIES_PER_CHUNK}))))"
    partitioned_df = (
        chunks_df.repartition(*columns, "chunk_start")
        if max_count > _COPIES_PER_CHUNK
        else chunks_df
    )
    return partitioned_df.withColumn("copy", expr(explode_sql)).select(*columns)


def first_failed_constraint(
    constraints: Mapping[str, Column | Iterable[Column]],
) -> Column:
    """Return the name of the first failed constraint, or null. A null predicate is a failure."""
    violations = []
    for name, predicate in constraints.items():
        predicate = predicate if isinstance(predicate, Column) else all_of(predicate)
        violations.append(when(predicate, lit(None)).otherwise(lit(name)))
    return coalesce(*violations)
