"""Validate saved planning requests using only the schemas of the source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, expr, lit, regexp_replace, when

from armsize.functions.frames import first_failed_constraint
from armsize.operators.events import enrich_events, get_measure_columns
from armsize.operators.metrics import METRICS, NAME_SEPARATOR_PATTERN, name_key
from armsize.settings import (
    EVENT_ATTRIBUTE_FIELDS,
    NUMBER_FIELDS,
    NUMBER_PATTERN,
    TIMESTAMP_FIELDS,
    TIMESTAMP_PATTERN,
    check_design_limits,
)
from armsize.sources import Sources
from armsize.vocabulary import ATTRIBUTE_FIELDS, COMPARATORS, STEP_FIELDS

_HAS_EARLIER_STEP = "coalesce(array_size(pre_events) > 0, false)"
_HAS_PRIMARY_STEP = "coalesce(array_size(primary_events) > 0, false)"

# Conditions for skipping each filter's validation. A step with no events ignores its filter.
_FILTER_UNUSED_SQL = {
    "attribute_filter": "attribute_filter IS NULL",
    "threshold_filter": "threshold_filter IS NULL",
    "pre_filter": f"pre_filter IS NULL OR NOT {_HAS_EARLIER_STEP}",
    "primary_filter": f"primary_filter IS NULL OR NOT {_HAS_PRIMARY_STEP}",
}


def validate_requests(sources: Sources) -> DataFrame:
    """Return the saved requests with a ``problem`` column naming the first failed check, or null.

    ``design``: a design limit is violated. ``metric``: the metric is unknown. ``steps``: there is
    an earlier step but no primary step. ``field``: a filter references a field not available in its
    table. ``comparison``: a comparator is unknown, or the operands are invalid for it or the field.
    """
    requests = sources.requests
    measures = get_measure_columns(sources.daily)
    event_columns = enrich_events(sources.events).columns
    step_fields = _available_fields(STEP_FIELDS, event_columns)
    allowed_fields = {
        "attribute_filter": when(
            expr(_HAS_PRIMARY_STEP),
            _available_fields(EVENT_ATTRIBUTE_FIELDS, event_columns),
        ).otherwise(_available_fields(ATTRIBUTE_FIELDS, sources.hourly.columns)),
        "threshold_filter": lit(measures),
        "pre_filter": step_fields,
        "primary_filter": step_fields,
    }
    constraints = {
        "design": check_design_limits(requests).values(),
        "metric": regexp_replace("metric", NAME_SEPARATOR_PATTERN, "_").isin(
            *map(name_key, METRICS)
        ),
        "steps": expr(f"{_HAS_PRIMARY_STEP} OR NOT {_HAS_EARLIER_STEP}"),
        "field": [
            expr(unused_sql)
            | array_contains(allowed_fields[name], col(f"{name}.field"))
            for name, unused_sql in _FILTER_UNUSED_SQL.items()
        ],
        "comparison": [
            expr(unused_sql) | _operands_are_valid(name, [*NUMBER_FIELDS, *measures])
            for name, unused_sql in _FILTER_UNUSED_SQL.items()
        ],
    }
    return requests.withColumn("problem", first_failed_constraint(constraints))


def _available_fields(fields: Sequence[str], columns: Sequence[str]) -> Column:
    return lit([field for field in fields if field in columns])


def _operands_are_valid(filter_name: str, numeric_fields: Sequence[str]) -> Column:
    field = f"{filter_name}.field"
    op = f"{filter_name}.op"
    operands = f"{filter_name}.operands"
    expected_count = (
        f"if({op} = 'IN', greatest(size({operands}), 1), if({op} = 'BETWEEN', 2, 1))"
    )
    is_parseable = rf"""
        CASE WHEN {field} IN {tuple(numeric_fields)} THEN text RLIKE r'^{NUMBER_PATTERN}\z'
             WHEN {field} IN {TIMESTAMP_FIELDS} THEN text RLIKE r'^{TIMESTAMP_PATTERN}\z'
                  AND try_cast(text AS TIMESTAMP_NTZ) IS NOT NULL
             ELSE text IS NOT NULL END"""
    return expr(
        f"""CASE WHEN {op} IN ('IS', 'IS NOT') THEN {operands} = array('NULL')
                 WHEN {op} IN {COMPARATORS}
                 THEN size({operands}) = {expected_count} AND forall({operands}, text -> {is_parseable}) END"""
    )
