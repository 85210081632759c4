"""DuckDB SQL for :mod:`armsize.queries.requests`. Saved filters are interpreted per row."""

from armsize.operators.metrics import METRICS
from armsize.queries import sql_parts as sql
from armsize.vocabulary import ATTRIBUTE_FIELDS, COMPARATORS, MEASURES, STEP_FIELDS

_NUMERIC_FIELDS = (
    "device_id",
    "user_id",
    "content_id",
    "program_id",
    "content_completion_pct",
    *MEASURES,
)
_TIMESTAMP_FIELDS = ("device_first_seen_ts", "device_first_view_ts")
_EVENT_FIELDS = (
    "device_id",
    "user_id",
    "device_first_seen_ts",
    "platform",
    "platform_type",
    "content_id",
    "program_id",
    "content_type",
)
_HAS_PRE = "coalesce(len(pre_events), 0) > 0"
_HAS_PRIMARY = "coalesce(len(primary_events), 0) > 0"
_FILTER_APPLIES = {
    "attribute_filter": "attribute_filter IS NOT NULL",
    "threshold_filter": "threshold_filter IS NOT NULL",
    "pre_filter": f"pre_filter IS NOT NULL AND {_HAS_PRE}",
    "primary_filter": f"primary_filter IS NOT NULL AND {_HAS_PRIMARY}",
}
_FIELD_ALLOWED = {
    "attribute_filter": f"""if({_HAS_PRIMARY}, attribute_filter.field IN {_EVENT_FIELDS},
                               attribute_filter.field IN {ATTRIBUTE_FIELDS})""",
    "threshold_filter": f"threshold_filter.field IN {MEASURES}",
    "pre_filter": f"pre_filter.field IN {STEP_FIELDS}",
    "primary_filter": f"primary_filter.field IN {STEP_FIELDS}",
}


def _operands_valid(filter_col: str) -> str:
    is_parseable = rf"""CASE
        WHEN {filter_col}.field IN {_NUMERIC_FIELDS} THEN regexp_full_match(o, '[+-]?(\d+\.?\d*|\.\d+)')
        WHEN {filter_col}.field IN {_TIMESTAMP_FIELDS}
            THEN strftime(try_strptime(o, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = o
        ELSE o IS NOT NULL END"""
    return f"""CASE
        WHEN {filter_col}.op IN ('IS', 'IS NOT') THEN {filter_col}.operands = ['NULL']
        WHEN {filter_col}.op IN {COMPARATORS}
        THEN len([o FOR o IN {filter_col}.operands IF {is_parseable}]) = len({filter_col}.operands)
             AND CASE {filter_col}.op WHEN 'IN' THEN len({filter_col}.operands) > 0
                                 WHEN 'BETWEEN' THEN len({filter_col}.operands) = 2
                                 ELSE len({filter_col}.operands) = 1 END END"""


def _any_check_fails(checks: dict[str, str]) -> str:
    return " OR ".join(
        f"({_FILTER_APPLIES[name]} AND ({check}) IS NOT TRUE)"
        for name, check in checks.items()
    )


_METRIC_KEYS = f"[regexp_replace(name, '--?', '_', 'g') FOR name IN {list(METRICS)}]"

PLAN_REQUEST_VALIDATION = f"""
    SELECT request_id, CASE
        WHEN NOT (effect > 0 AND effect <= 1 AND allocation > 0 AND allocation <= 1
                  AND treatments BETWEEN 1 AND 8 AND 0 < alpha AND alpha < power AND power < 1)
            THEN 'design'
        WHEN NOT list_contains({_METRIC_KEYS}, regexp_replace(metric, '--?', '_', 'g'))
            THEN 'metric'
        WHEN {_HAS_PRE} AND NOT {_HAS_PRIMARY} THEN 'steps'
        WHEN {_any_check_fails(_FIELD_ALLOWED)} THEN 'field'
        WHEN {_any_check_fails({name: _operands_valid(name) for name in _FILTER_APPLIES})} THEN 'comparison' END AS problem
    FROM plan_requests"""


def _comparison_sql(filter_col: str, value: str, sql_type: str) -> str:
    operands = f"[try_cast(o AS {sql_type}) FOR o IN {filter_col}.operands]"
    binary_op_cases = " ".join(
        f"WHEN '{op}' THEN {value} {op} ({operands})[1]"
        for op in ("=", "<>", ">", "<", ">=", "<=")
    )
    return f"""CASE {filter_col}.op {binary_op_cases} WHEN 'IN' THEN list_contains({operands}, {value})
        WHEN 'IS' THEN {value} IS NULL WHEN 'IS NOT' THEN {value} IS NOT NULL
        ELSE {value} BETWEEN ({operands})[1] AND ({operands})[2] END"""


def _filter_predicate(filter_col: str, fields: tuple[str, ...]) -> str:
    fields_by_type: dict[str, list[str]] = {}
    for field in fields:
        sql_type = (
            "DECIMAL(30, 9)"
            if field in _NUMERIC_FIELDS
            else "TIMESTAMP" if field in _TIMESTAMP_FIELDS else "TEXT"
        )
        fields_by_type.setdefault(sql_type, []).append(field)
    cases = []
    for sql_type, names in fields_by_type.items():
        field_cases = " ".join(
            f"WHEN '{name}' THEN \"{name}\"::{sql_type}" for name in names
        )
        comparison = _comparison_sql(
            filter_col, f"(CASE {filter_col}.field {field_cases} END)", sql_type
        )
        cases.append(
            f"WHEN list_contains({names}, {filter_col}.field) THEN {comparison}"
        )
    return f"(CASE WHEN {filter_col} IS NULL THEN true {' '.join(cases)} END)"


def _in_period(column: str) -> str:
    return f"{column} >= monday - 28 AND {column} < monday"


# Use [request_id, device_id] as a composite device key to sessionize each request separately.
_REQUEST_EVENTS = f"""
    SELECT [request_id, device_id] AS device_id, event_id, ts, event_name,
           NOT {_HAS_PRE} OR (list_contains(pre_events, event_name)
                              AND {_filter_predicate("pre_filter", STEP_FIELDS)}) AS is_a,
           list_contains(primary_events, event_name)
               AND {_filter_predicate("primary_filter", STEP_FIELDS)} AS is_b
    FROM valid JOIN ({sql.ENRICHED_EVENTS}) e ON {_in_period("ts")}
    WHERE {_HAS_PRIMARY} AND e.device_id IS NOT NULL
      AND {_filter_predicate("attribute_filter", _EVENT_FIELDS)}"""

_REQUEST_PROGRESS = sql.funnel_progress(
    "is_a", "is_b", sql.sessions("true", 30, _REQUEST_EVENTS)
)

_RUNNING_TOTALS = sql.union_all(
    f"SELECT '{measure}' AS measure, * FROM ({sql.running_totals(measure, 'true')})"
    for measure in MEASURES
)

REQUEST_AUDIENCES = f"""
    WITH valid AS (
        SELECT *, date_trunc('week', as_of)::DATE AS monday
        FROM plan_requests JOIN ({PLAN_REQUEST_VALIDATION}) USING (request_id) WHERE problem IS NULL
    ), candidates AS (
        SELECT request_id, device_id FROM valid JOIN device_daily ON {_in_period("ds")}
        WHERE attribute_filter IS NULL AND threshold_filter IS NULL AND NOT {_HAS_PRIMARY}
        UNION
        SELECT request_id, device_id FROM valid JOIN activity_hourly ON {_in_period("hs")}
        WHERE (attribute_filter IS NOT NULL OR threshold_filter IS NOT NULL) AND NOT {_HAS_PRIMARY}
          AND {_filter_predicate("attribute_filter", ATTRIBUTE_FIELDS)}
        UNION
        SELECT request_id, device_id[2]
        FROM ({_REQUEST_PROGRESS}) JOIN valid ON request_id = device_id[1]
        GROUP BY 1, 2
        HAVING bool_or({sql.IS_ACTIVITY}) AND bool_or(completed_ts IS NOT NULL
            AND epoch(date_trunc('second', b_ts)) - epoch(date_trunc('second', a_ts))
                <= coalesce(within_seconds, 999999))
    ), peaks AS (
        SELECT request_id, device_id, max(running_total)::DECIMAL(30, 9) AS peak,
               true AS has_history
        FROM valid
        JOIN ({_RUNNING_TOTALS}) ON measure = threshold_filter.field AND ds <= as_of::DATE
        GROUP BY 1, 2)
    SELECT request_id, device_id
    FROM candidates JOIN valid USING (request_id) LEFT JOIN peaks USING (request_id, device_id)
    WHERE threshold_filter IS NULL
       OR has_history AND {_comparison_sql("threshold_filter", "peak", "DECIMAL(30, 9)")}"""

AUDIENCE_OVERLAP = f"""
    WITH audiences AS (
        SELECT request_id, date_trunc('week', as_of) AS week, list(device_id) AS devices
        FROM ({REQUEST_AUDIENCES}) JOIN plan_requests USING (request_id) GROUP BY 1, 2)
    SELECT a.request_id AS request_a, b.request_id AS request_b, len(a.devices) AS devices_a,
           len(b.devices) AS devices_b, len(list_intersect(a.devices, b.devices)) AS shared_devices,
           shared_devices / (devices_a + devices_b - shared_devices) AS jaccard
    FROM audiences a JOIN audiences b ON a.week = b.week AND a.request_id < b.request_id"""
