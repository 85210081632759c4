"""DuckDB SQL for :mod:`armsize.queries.warehouse`."""

from armsize.queries import sql_parts as sql
from armsize.vocabulary import MEASURES


def _any_invalid_amount(*columns: str) -> str:
    return " OR ".join(f"{column} IS NULL OR {column} < 0" for column in columns)


SOURCE_DAILY_HEALTH = sql.union_all(
    f"""SELECT '{table}' AS source, day, count(whole) AS row_count,
               count(DISTINCT device_id) AS devices,
               count(whole) - count(DISTINCT whole) AS repeated_rows,
               count(whole) FILTER ({arrival_col} > day + 1) AS late_rows,
               count(whole) FILTER ({invalid_predicate}) AS flawed_rows
        FROM (SELECT DATE '2024-01-01' + n::INTEGER AS day FROM range(28) days(n))
        LEFT JOIN (SELECT *, t AS whole FROM {table} t) ON {time_col}::DATE = day GROUP BY day"""
    for table, time_col, arrival_col, invalid_predicate in [
        ("device_daily", "ds", "load_ds", _any_invalid_amount(*MEASURES)),
        (
            "activity_hourly",
            "hs",
            "load_ds",
            _any_invalid_amount(*MEASURES, "search_count"),
        ),
        ("event_log", "ts", "date", "device_id IS NULL OR event_name IS NULL"),
        (
            "revenue_daily",
            "ds",
            "load_ds",
            _any_invalid_amount("ad_impression_total_count", "gross_revenue"),
        ),
    ]
)


def _daily_viewing_seconds(table: str, time_col: str) -> str:
    return f"""SELECT device_id, {time_col}::DATE AS ds, platform, coalesce(sum(tvt_sec), 0) AS total
               FROM {table} WHERE {sql.lookback(time_col)} GROUP BY 1, 2, 3"""


DAILY_HOURLY_RECONCILIATION = f"""
    SELECT coalesce(d.ds, h.ds) AS ds, coalesce(d.platform, h.platform) AS platform,
           count(d.total + h.total) AS devices_both,
           count(*) FILTER (h.total IS NULL) AS devices_daily_only,
           count(*) FILTER (d.total IS NULL) AS devices_hourly_only,
           count(*) FILTER (d.total <> h.total) AS devices_differing,
           coalesce(sum(d.total), 0)::BIGINT AS daily_tvt_sec,
           coalesce(sum(h.total), 0)::BIGINT AS hourly_tvt_sec
    FROM ({_daily_viewing_seconds("device_daily", "ds")}) d
    FULL JOIN ({_daily_viewing_seconds("activity_hourly", "hs")}) h
      ON d.device_id = h.device_id AND d.ds = h.ds AND d.platform IS NOT DISTINCT FROM h.platform
    GROUP BY 1, 2"""


def _week_coverage(start_day: int, rule: str, event_filter: str) -> str:
    week_start = f"DATE '2024-01-{start_day:02d}'"
    event_devices_sql = f"""SELECT DISTINCT device_id FROM event_log
                 WHERE date_trunc('week', ts) = {week_start} AND device_id IS NOT NULL AND {event_filter}"""
    hourly_devices_sql = f"SELECT DISTINCT device_id FROM activity_hourly WHERE date_trunc('week', hs) = {week_start}"
    return f"""
        SELECT *, 1 - shared_devices / nullif(event_devices, 0) AS unmatched_share,
               hourly_devices / nullif(event_devices, 0) AS implied_sample_factor
        FROM (SELECT {week_start} AS week_start, '{rule}' AS rule,
                     (SELECT count(*) FROM ({event_devices_sql})) AS event_devices,
                     (SELECT count(*) FROM ({hourly_devices_sql})) AS hourly_devices,
                     (SELECT count(*) FROM ({event_devices_sql} INTERSECT {hourly_devices_sql})) AS shared_devices)"""


EVENT_HOURLY_DEVICE_COVERAGE = sql.union_all(
    _week_coverage(start_day, rule, event_filter)
    for start_day in (1, 8, 15, 22)
    for rule, event_filter in [("any", "true"), ("activity", sql.IS_ACTIVITY)]
)

REVENUE_MATCH_AUDIT = f"""
    SELECT ds, count(*) AS devices, count(*) FILTER (k IS NULL) AS unmatched_devices,
           sum(total)::BIGINT AS booked_impressions,
           coalesce(sum(total) FILTER (k IS NULL), 0)::BIGINT AS dropped_impressions,
           coalesce(sum(total * (k - 1)), 0)::BIGINT AS extra_impressions,
           coalesce(sum(total * k), 0)::BIGINT AS credited_impressions
    FROM (SELECT device_id, ds, coalesce(sum(ad_impression_total_count), 0) AS total
          FROM revenue_daily WHERE {sql.lookback("ds")} GROUP BY 1, 2)
    LEFT JOIN (SELECT device_id, ds, count(*) AS k FROM ({sql.panel()}) GROUP BY 1, 2)
    USING (device_id, ds) GROUP BY ds"""

EVENT_LOG_CLEAN_LOAD = """
    SELECT arrival_date, outcome, count(*) AS row_count
    FROM (SELECT date AS arrival_date,
                 CASE WHEN row_number() OVER (PARTITION BY event_id) > 1 THEN 'repeat'
                      WHEN device_id IS NULL THEN 'no_device' WHEN ts IS NULL THEN 'no_time'
                      WHEN coalesce(event_name, '') = '' THEN 'no_name'
                      WHEN ts::DATE > date THEN 'future' ELSE 'kept' END AS outcome
          FROM event_log)
    GROUP BY 1, 2"""

PANEL_LATE_ROW_MERGE = f"""
    SELECT {sql.PANEL_KEY}, {sql.MEASURE_SUMS}, count(*) AS source_rows,
           max(load_ds) AS last_load_ds
    FROM device_daily GROUP BY ALL"""

SOURCE_ARRIVAL_INDEX = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, {arrival_col} AS arrival_date, count(*) AS row_count,
               count(*) - count({time_col}) AS untimed_rows,
               min({time_col})::TIMESTAMP AS first_time, max({time_col})::TIMESTAMP AS last_time,
               coalesce(first_time < '2024-01-29' AND last_time >= '2024-01-01', false) AS needed,
               count(*) FILTER ({time_col} >= '2024-01-01' AND {time_col} < '2024-01-29') AS lookback_rows
        FROM {table} GROUP BY 2"""
    for table, arrival_col, time_col in [
        ("device_daily", "load_ds", "ds"),
        ("activity_hourly", "load_ds", "hs"),
        ("event_log", "date", "ts"),
        ("revenue_daily", "load_ds", "ds"),
    ]
)
