"""DuckDB reference SQL for :mod:`armsize.queries.audiences`."""

from armsize.queries import sql_parts as sql
from armsize.vocabulary import DEVICE_ATTRIBUTES, STEP_FIELDS

FORM_CHOICES = """
    SELECT 'event' AS kind, (row_number() OVER (ORDER BY event_name NULLS LAST))::INTEGER
           AS list_position, event_name AS choice
    FROM (SELECT DISTINCT event_name FROM event_log WHERE date >= DATE '2024-01-29')
    UNION ALL
    SELECT 'measure', (row_number() OVER ())::INTEGER, column_name
    FROM (DESCRIBE activity_hourly) WHERE regexp_matches(column_name, '_(count|sec)$')"""

_CONDITIONS = {
    "=": "app_mode = 'KIDS'",
    "<>": "country <> 'XA'",
    "IN": "platform IN ('ROKU', 'AMAZON')",
    "IS": "dma IS NULL",
    "IS NOT": "user_id IS NOT NULL",
    ">": "tvt_sec > 3000",
    "<": "app_version < '4.12.0'",
    ">=": "device_first_seen_ts >= TIMESTAMP '2024-01-15 00:00:00'",
    "<=": "device_first_view_ts <= TIMESTAMP '2023-12-01 00:00:00'",
    "BETWEEN": "tvt_sec BETWEEN 10 AND 300",
}

COHORTS_BY_ATTRIBUTE = sql.union_all(
    f"SELECT '{op}' AS comparator, device_id FROM ({sql.hourly_devices(condition)})"
    for op, condition in _CONDITIONS.items()
)

LIFETIME_RUNNING_TOTALS = f"SELECT * FROM ({sql.running_totals('tvt_sec')}) WHERE device_id IN ({sql.hourly_devices()})"

COHORTS_BY_LIFETIME_THRESHOLD = sql.union_all(
    f"""SELECT '{cohort}' AS cohort, device_id, peak FROM ({sql.peak_running_totals(measure)})
        WHERE peak {comparison} AND device_id IN ({sql.hourly_devices()})"""
    for cohort, measure, comparison in [
        ("heavy", "tvt_sec", ">= 3600"),
        ("light", "tvt_sec", "< 3600"),
        ("regular", "visit_total_count", "BETWEEN 5 AND 20"),
    ]
)

_RECENT_EVENT_DEVICES = f"SELECT device_id FROM event_log WHERE {sql.lookback('ts')}"

COHORT_SEVERAL_FILTERS = f"""
    ({sql.hourly_devices("app_mode = 'DEFAULT' AND content_type = 'EPISODE'")})
    INTERSECT ({sql.devices_by_peak("tvt_sec", ">= 3600")})
    INTERSECT ({sql.devices_by_peak("visit_total_count", "< 60")})
    INTERSECT ({_RECENT_EVENT_DEVICES} AND {sql.PLAY})
    INTERSECT ({_RECENT_EVENT_DEVICES}
               AND event_name = 'PageLoadEvent' AND page_type = 'DETAILS')"""

COHORT_HALF_WATCHED_TITLES = f"""
    SELECT *, watched_sec / duration_sec AS watched_share
    FROM (SELECT content_id, device_id, sum(tvt_sec)::BIGINT AS watched_sec
          FROM activity_hourly WHERE {sql.lookback("hs")} GROUP BY 1, 2)
    JOIN (SELECT content_id, max(duration) AS duration_sec
          FROM event_log WHERE duration > 0 GROUP BY 1) USING (content_id)
    WHERE 2 * watched_sec >= duration_sec"""

COHORT_MOVIE_FINISHERS = """
    SELECT device_id, count(*) AS movies, list(finished ORDER BY finished)[3] AS qualified_ts
    FROM (SELECT device_id, content_id, min(ts) AS finished FROM event_log
          WHERE device_id IS NOT NULL AND ts IS NOT NULL AND content_id IS NOT NULL
            AND event_name = 'PlayProgressEvent' AND content_type = 'MOVIE'
            AND duration > 0 AND "position" >= 900 * duration::HUGEINT
          GROUP BY 1, 2)
    GROUP BY device_id"""

_STAGES = [
    sql.hourly_devices(),
    sql.hourly_devices("platform_type = 'OTT'"),
    sql.devices_by_peak("tvt_sec", ">= 3600"),
    f"SELECT device_id FROM device_daily WHERE {sql.lookback('ds')}",
    f"SELECT device_id FROM device_daily WHERE {sql.lookback('ds')} AND {sql.IS_POST_EXPOSURE}",
]

_STAGE_COUNTS = sql.union_all(
    f"SELECT {stage} AS stage, count(*) AS devices FROM ({' INTERSECT '.join(_STAGES[:stage])})"
    for stage in range(1, 6)
)

AUDIENCE_ATTRITION = f"""
    SELECT *, devices / nullif(lag(devices) OVER (ORDER BY stage), 0) AS kept_share
    FROM ({_STAGE_COUNTS})"""

AUDIENCE_ACCRUAL = f"""
    SELECT segment AS platform, DATE '2023-12-31' + day::INTEGER AS ds,
           len([d FOR d IN arrivals IF d = day]) AS new_devices,
           len([d FOR d IN arrivals IF d <= day]) AS cumulative_devices,
           len(arrivals) * day / 14 AS assumed_devices
    FROM (SELECT *, unnest(range(1, 29)) AS day
          FROM (SELECT segment, list(arrival) AS arrivals
                FROM (SELECT segment, device_id, min(ds) - DATE '2023-12-31' AS arrival
                      FROM ({sql.explode_segments(sql.panel())}) GROUP BY 1, 2)
                GROUP BY 1))"""

# Exact counts for the two approximate queries.
EXACT_AUDIENCE_SIZES = sql.union_all(
    f"""SELECT '{name}' AS attribute, {name} AS attribute_value, segment,
               count(DISTINCT device_id) AS devices
        FROM ({sql.explode_segments("SELECT * FROM activity_hourly")})
        WHERE {sql.lookback("hs")} AND level <> 'platform' GROUP BY 2, 3"""
    for name in ("platform", *DEVICE_ATTRIBUTES, "content_type")
)

EXACT_ROLLING_REACH = f"""
    WITH members AS ({sql.explode_segments("SELECT * FROM device_daily")})
    SELECT days.segment AS platform, days.ds, window_days, count(DISTINCT device_id) AS devices
    FROM (SELECT DISTINCT segment, ds, unnest([7, 14, 28]) AS window_days FROM members) days
    JOIN members ON members.segment = days.segment
                AND members.ds <= days.ds AND members.ds > days.ds - window_days
    GROUP BY 1, 2, 3"""

_COMPLETION_PCT_STRING = """(sign("position") * sign(duration)
    * ((abs("position"::HUGEINT) + 5 * abs(duration::HUGEINT))
       // nullif(10 * abs(duration::HUGEINT), 0))
    )::DECIMAL(22) * 0.01"""
_STEP_VALUES = {name: name for name in STEP_FIELDS} | {
    "content_completion_pct": _COMPLETION_PCT_STRING
}
_VALUE_COUNTS = sql.union_all(
    f"""SELECT event_name, '{name}', ({value})::VARCHAR AS v, count(*), count(DISTINCT device_id)
        FROM taken WHERE v IS NOT NULL GROUP BY 1, 3"""
    for name, value in _STEP_VALUES.items()
)

STEP_FILTER_CHOICES = f"""
    WITH offered AS (SELECT DISTINCT event_name FROM event_log
                     WHERE date >= DATE '2024-01-29' AND event_name IS NOT NULL),
         taken AS (SELECT DISTINCT * FROM ({sql.ENRICHED_EVENTS})
                   SEMI JOIN offered USING (event_name)
                   WHERE device_id IS NOT NULL AND {sql.lookback("ts")})
    SELECT event_name, NULL::VARCHAR AS field, NULL::VARCHAR AS field_value,
           count(event_id) AS events, count(DISTINCT device_id) AS devices
    FROM offered LEFT JOIN taken USING (event_name) GROUP BY 1
    UNION ALL {_VALUE_COUNTS}"""
