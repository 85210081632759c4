"""Build boolean column predicates from filter settings."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from armsize.settings import (
    Condition,
    Conditions,
    Expression,
    InvalidSettings,
    Step,
    as_tuple,
)

_COMPARISONS = {
    "=": operator.eq,
    "<>": operator.ne,
    ">": operator.gt,
    "<": operator.lt,
    ">=": operator.ge,
    "<=": operator.le,
    "IS": lambda column, _: column.isNull(),
    "IS NOT": lambda column, _: column.isNotNull(),
    "BETWEEN": lambda column, low, high: column.between(low, high),
}


def all_of(predicates: Iterable[Column]) -> Column:
    predicates = list(predicates)
    return reduce(operator.and_, predicates) if predicates else lit(True)


def any_of(predicates: Iterable[Column]) -> Column:
    predicates = list(predicates)
    return reduce(operator.or_, predicates) if predicates else lit(False)


def literal(value: Any) -> Column:
    """Build a literal column. Datetimes use ``timestamp_ntz`` to ignore the session time zone."""
    if isinstance(value, datetime):
        return lit(value.isoformat()).cast("timestamp_ntz")
    return lit(value)


def meets(condition: Condition, column: str | None = None) -> Column:
    """Apply the condition to its field, or to ``column`` if given. Nulls match only ``IS``."""
    column_name = column or condition.field
    if isinstance(condition.operands, Expression):
        return expr(f"{column_name} {condition.op} {condition.operands.sql}")
    if condition.op == "IN":
        return _is_in(col(column_name), condition.operands)
    return _COMPARISONS[condition.op](
        col(column_name), *map(literal, condition.operands)
    )


def matches_all_conditions(df: DataFrame, conditions: Conditions) -> Column:
    """Combine conditions with AND. Raise ``InvalidSettings`` if a field is missing from ``df``."""
    conditions = as_tuple(conditions)
    if missing_fields := [
        cond.field for cond in conditions if cond.field not in df.columns
    ]:
        raise InvalidSettings(
            f"cannot filter on {', '.join(missing_fields)}: the rows have no such field"
        )
    return all_of(map(meets, conditions))


def event_match(step: Step | None) -> Column:
    """Check whether an enriched event matches ``step``. An unset step matches every event."""
    if step is None or not step.names:
        return lit(True)
    return all_of([col("event_name").isin(*step.names), *map(meets, step.where)])


def _is_in(column: Column, values: tuple) -> Column:
    """Build one IN list per type, since a single float would make Spark cast all ids to double."""
    value_types = dict.fromkeys(map(type, values))
    return any_of(
        column.isin([literal(v) for v in values if type(v) is value_type])
        for value_type in value_types
    )
