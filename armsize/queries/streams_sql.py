"""DuckDB SQL for :mod:`armsize.queries.streams`, computing final results from the full tables."""

from armsize.queries import sql_parts as sql
from armsize.vocabulary import DEVICE_ATTRIBUTES

STREAM_SESSIONS = f"""
    SELECT device_id, min(ts) AS session_start, max(ts) AS session_end,
           count(DISTINCT event_id) AS events, bool_or({sql.IS_ACTIVITY}) AS has_activity_event
    FROM ({sql.sessions("true")}) GROUP BY device_id, session_num"""

STREAM_FUNNEL_COHORT = f"""
    SELECT device_id, count(*) AS sessions, min(completed_ts) AS qualified_ts
    FROM ({sql.funnel_sessions(sql.SEARCH, sql.PLAY, 300, sql.sessions("true"))})
    WHERE from_both > 0 AND in_time GROUP BY device_id"""

STREAM_EVENT_VOLUME = """
    SELECT date_trunc('hour', ts) AS hour_start, event_name, count(DISTINCT event_id) AS events,
           count(DISTINCT device_id) AS devices
    FROM event_log WHERE ts IS NOT NULL GROUP BY 1, 2"""

STREAM_ATTRIBUTE_COHORT = """
    SELECT date_trunc('week', hs)::DATE AS week_start, device_id, min(hs) AS first_hs,
           max(hs) AS last_hs, count(DISTINCT hs) AS active_hours
    FROM activity_hourly WHERE app_mode = 'KIDS' GROUP BY 1, 2"""

STREAM_LIFETIME_THRESHOLD = f"""
    SELECT device_id, min(ds) FILTER (running_total >= 3600) AS reached_ds,
           max(running_total) AS peak
    FROM ({sql.running_totals("tvt_sec", "true")}) GROUP BY device_id HAVING peak >= 3600"""

_DEVICE_DAYS = (
    f"SELECT device_id, ds, {sql.MEASURE_SUMS} FROM device_daily GROUP BY 1, 2"
)

STREAM_PANEL_WITH_REVENUE = sql.join_ad_revenue(
    "device_id, ds, tvt_sec, linear_tvt_sec, visit_total_count", _DEVICE_DAYS
)

STREAM_PLAN_REFRESH = sql.report(sql.metric_values("conversion-5min"))

EVENT_DAILY_ROLLUP = f"""
    WITH placed AS ({sql.sessions("true", source="SELECT DISTINCT * FROM event_log")}),
         visits AS (SELECT event_id FROM placed WHERE {sql.IS_ACTIVITY}
                    QUALIFY row_number() OVER (PARTITION BY device_id, session_num
                                               ORDER BY ts, event_id) = 1),
         playback AS (SELECT event_id, ("position" - lag("position") OVER w) / 1000 AS rise,
                             (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS elapsed
                      FROM placed
                      WHERE event_name IN ('StartVideoEvent', 'PlayProgressEvent')
                        AND content_id IS NOT NULL AND "position" >= 0
                      WINDOW w AS (PARTITION BY device_id, session_num, platform, content_id
                                   ORDER BY ts, event_id))
    SELECT device_id, ts::DATE AS ds, platform, count(visits.event_id) AS visit_count,
           count(*) FILTER (event_name = 'SearchEvent') AS search_count,
           count(*) FILTER (event_name = 'StartVideoEvent') AS video_start_count,
           count(*) FILTER (event_name = 'StartAdEvent') AS ad_start_count,
           sum(if(event_name = 'PlayProgressEvent' AND rise > 0, least(rise, elapsed), 0))
               AS played_sec
    FROM placed LEFT JOIN visits USING (event_id) LEFT JOIN playback USING (event_id)
    GROUP BY 1, 2, 3"""

_HOURLY_VALUES = sql.union_all(
    f"""SELECT device_id, '{name}' AS attribute, hs, max({name}) AS attribute_value
        FROM activity_hourly WHERE {name} IS NOT NULL GROUP BY device_id, hs"""
    for name in ("platform", "platform_type", *DEVICE_ATTRIBUTES)
)

DEVICE_ATTRIBUTE_HISTORY = f"""
    WITH runs AS (
             SELECT *, row_number() OVER (PARTITION BY device_id, attribute ORDER BY hs)
                       - row_number() OVER (PARTITION BY device_id, attribute, attribute_value
                                            ORDER BY hs) AS run
             FROM ({_HOURLY_VALUES})),
         periods AS (
             SELECT device_id, attribute, attribute_value, min(hs) AS valid_from, count(*) AS hours
             FROM runs GROUP BY device_id, attribute, attribute_value, run)
    SELECT device_id, attribute, attribute_value, valid_from,
           lead(valid_from) OVER (PARTITION BY device_id, attribute ORDER BY valid_from) valid_to,
           hours AS observed_hours,
           valid_from IS NOT DISTINCT FROM max(if(valid_from < DATE '2024-01-15', valid_from, NULL))
               OVER (PARTITION BY device_id, attribute) AS at_exposure
    FROM periods"""
