"""Declared warehouse table schemas. All timestamps are naive and share one implicit time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from armsize.vocabulary import DEVICE_ATTRIBUTES, EVENT_DETAILS, MEASURES


class SchemaError(ValueError):
    """Raised when a table is missing a required column."""


def _build_schema(*field_groups: tuple) -> StructType:
    """Build a schema from ``(data_type, *column_names)`` tuples."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, *names in field_groups
            for name in names
        ]
    )


_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE, _TIME = DateType(), TimestampNTZType()
_TEXT_ARRAY = ArrayType(_TEXT)
_FILTER_SCHEMA = _build_schema((_TEXT, "field", "op"), (_TEXT_ARRAY, "operands"))
_DESIGN_FIELDS = (
    (_DOUBLE, "effect"),
    (_LONG, "treatments"),
    (_DOUBLE, "allocation", "power", "alpha"),
)

SCHEMAS = {
    "device_daily": _build_schema(
        (_LONG, "device_id"),
        (_DATE, "ds"),
        (_TEXT, "platform", "platform_type"),
        (_TIME, "device_first_seen_ts", "device_first_view_ts"),
        (_LONG, *MEASURES),
        (_DATE, "load_ds"),
    ),
    "activity_hourly": _build_schema(
        (_LONG, "device_id"),
        (_TIME, "hs"),
        (_LONG, "user_id"),
        (_TIME, "device_first_seen_ts", "device_first_view_ts"),
        (_TEXT, "platform", "platform_type", *DEVICE_ATTRIBUTES),
        (_LONG, "content_id", "program_id"),
        (_TEXT, "content_type"),
        (_LONG, *MEASURES, "search_count"),
        (_DATE, "load_ds"),
    ),
    "event_log": _build_schema(
        (_LONG, "event_id", "device_id", "user_id"),
        (_TIME, "ts"),
        (_DATE, "date"),
        (_TIME, "device_first_seen_ts"),
        (_TEXT, "event_name", "platform"),
        (_LONG, "content_id", "content_series_id"),
        (_TEXT, "content_type"),
        (_LONG, "position", "duration"),
        (_TEXT, *EVENT_DETAILS),
        (BooleanType(), "is_confirmed"),
    ),
    "revenue_daily": _build_schema(
        (_LONG, "device_id"),
        (_DATE, "ds"),
        (_TEXT, "platform"),
        (_TIME, "device_first_seen_ts"),
        (_LONG, "ad_impression_total_count"),
        (_DOUBLE, "gross_revenue"),
        (_DATE, "load_ds"),
    ),
    "plan_requests": _build_schema(
        (_LONG, "request_id"),
        (_TIME, "as_of"),
        (_TEXT, "metric"),
        (_FILTER_SCHEMA, "attribute_filter", "threshold_filter"),
        (_TEXT_ARRAY, "pre_events"),
        (_FILTER_SCHEMA, "pre_filter"),
        (_TEXT_ARRAY, "primary_events"),
        (_FILTER_SCHEMA, "primary_filter"),
        (_LONG, "within_seconds"),
        *_DESIGN_FIELDS,
    ),
    "test_designs": _build_schema(
        (_LONG, "design_id"),
        *_DESIGN_FIELDS,
        (_DOUBLE, "ratio"),
        (_TEXT, "alternative"),
    ),
}

# Event-time and arrival-date columns for each activity table.
TIME_COLUMNS = {
    "device_daily": "ds",
    "activity_hourly": "hs",
    "event_log": "ts",
    "revenue_daily": "ds",
}
ARRIVAL_COLUMNS = dict.fromkeys(TIME_COLUMNS, "load_ds") | {"event_log": "date"}


def resolve_read_schema(
    table: str, stored_schema: StructType, location: str
) -> StructType:
    """Return the read schema for ``table``: its stored columns with the declared types applied.

    Missing columns raise an error because Spark would fill them with nulls, making devices look
    inactive. Extra columns are preserved so that new measures become available automatically.
    """
    declared_types: dict[str, DataType] = {
        field.name: field.dataType for field in SCHEMAS[table]
    }
    if missing := [name for name in declared_types if name not in stored_schema.names]:
        raise SchemaError(
            f"{table} ({location}) lacks the column(s) {', '.join(missing)}"
        )
    return StructType(
        [
            StructField(field.name, declared_types.get(field.name, field.dataType))
            for field in stored_schema
        ]
    )
