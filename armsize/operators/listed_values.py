"""Rewrite ``field IN (subquery)`` conditions as skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from armsize.operators.joins import MaterializedLookup
from armsize.settings import Condition, Expression, Step


def listed_values(df: DataFrame, condition: Condition) -> DataFrame | None:
    """Return the distinct non-null values of an uncorrelated ``IN`` subquery, otherwise None."""
    if condition.op != "IN" or not isinstance(condition.operands, Expression):
        return None
    try:
        values = df.sparkSession.sql(
            f"WITH listed AS {condition.operands.sql} TABLE listed"
        )
    except AnalysisException:
        # A literal list or correlated subquery. Invalid SQL is reported when the filter is applied.
        return None
    return values.toDF(condition.field).dropna().distinct()


def resolve_steps(
    events: DataFrame, steps: Sequence[Step | None]
) -> tuple[DataFrame, list[Step | None]]:
    """Join ``IN`` subquery results to the events and rewrite the steps to use the joined columns."""
    rewrites: dict[Condition, Condition] = {}
    for condition in dict.fromkeys(
        cond for step in steps if step for cond in step.where
    ):
        if (values := listed_values(events, condition)) is not None:
            column = f"listed_{len(rewrites)}"
            lookup = MaterializedLookup.of(
                values.withColumn(column, col(condition.field)), "listed-values"
            )
            events = lookup.join_scan(events, [condition.field], "left")
            rewrites[condition] = Condition(condition.field, "=", Expression(column))
    return events, [
        step and replace(step, where=[rewrites.get(cond, cond) for cond in step.where])
        for step in steps
    ]
