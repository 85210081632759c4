"""Filter options for experiment planning: event names, measures and step field values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from armsize.functions.events import completion_percent
from armsize.functions.frames import exprs, union_all
from armsize.operators.events import (
    enrich_events,
    get_measure_columns,
    get_recent_event_names,
)
from armsize.operators.joins import MaterializedLookup
from armsize.operators.ordering import assign_ordered_chunks
from armsize.operators.sessions import session_events
from armsize.settings import AnalysisWindow
from armsize.vocabulary import STEP_FIELDS


def get_filter_options(
    events: DataFrame, hourly: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the form's dropdown options: recent event names in code point order, and measures.

    ``as_of`` defaults to the current time.
    """
    recent_names = get_recent_event_names(events, as_of or datetime.now())
    chunks = assign_ordered_chunks(recent_names, asc_nulls_last("event_name"))
    offset_expr = "sum(count) OVER (ORDER BY chunk) - count AS earlier"
    chunk_offsets = chunks.groupBy("chunk").count().selectExpr("chunk", offset_expr)
    position_expr = "earlier + row_number() OVER (PARTITION BY chunk ORDER BY event_name NULLS LAST)"
    event_options = chunks.join(broadcast(chunk_offsets), "chunk").selectExpr(
        "'event' AS kind",
        f"int({position_expr}) AS list_position",
        "event_name AS choice",
    )
    measures = hourly.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(get_measure_columns(hourly)).cast("array<string>"))
    )
    return event_options.union(measures.selectExpr("'measure'", "pos + 1", "col"))


def step_choices(
    events: DataFrame, recent_events: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count events and devices per field value for each event name available at ``as_of``.

    ``as_of`` defaults to the current time. Names come from all ``events``, and counts from the
    deduplicated ``recent_events`` in the lookback. A row with a null field and value holds the
    totals for its event name.
    """
    window = AnalysisWindow(as_of or datetime.now())
    available_names = MaterializedLookup.of(
        get_recent_event_names(events, window.as_of).dropna(), "offered-names"
    )
    completion_fraction = completion_percent() * expr("0.01BD")
    field_structs = [
        struct(lit(name).alias("field"), col(name).cast("string").alias("field_value"))
        for name in STEP_FIELDS
    ]
    total_struct = expr("struct(string(NULL) AS field, string(NULL) AS field_value)")
    group_keys = ["event_name", "field", "field_value"]
    field_values = (
        enrich_events(session_events(recent_events, window))
        .withColumn("content_completion_pct", completion_fraction)
        .select("event_id", "device_id", "event_name", *STEP_FIELDS)
        .distinct()
        .select("event_name", "device_id", inline(array(total_struct, *field_structs)))
        .where("field IS NULL OR field_value IS NOT NULL")
    )
    matched = available_names.join_scan(field_values, ["event_name"], "left_semi")
    return (
        union_all([matched, available_names.table])
        .groupBy(*group_keys)
        .agg(
            *exprs("count(device_id) AS events", "count(DISTINCT device_id) AS devices")
        )
    )
