"""DuckDB SQL for :mod:`armsize.queries.funnels`, using windows over each device's full partition."""

from armsize.queries import sql_parts as sql

EVENTS_ENRICHED = f"""
    SELECT event_id, device_id, ts, event_name, platform_type, content_completion_pct, program_id,
           start_video_content_id
    FROM ({sql.ENRICHED_EVENTS}) WHERE {sql.lookback("ts")}"""

EVENTS_SESSIONIZED = f"""
    SELECT event_id, device_id, ts, next_time,
           ((next_time > ts + INTERVAL 30 MINUTE) IS TRUE)::BIGINT AS session_counter, session_num
    FROM ({sql.sessions()})"""

_IS_DETAILS_PAGE_EVENT = (
    "event_name IN ('PageLoadEvent', 'NavigateEvent') AND page_type = 'DETAILS'"
)

FUNNEL_EVENT_FLAGS = f"""
    SELECT event_id, device_id, ts, session_num, a_ts IS NOT NULL AS has_condition1,
           b_ts IS NOT NULL AS has_condition2,
           completed_ts IS NOT NULL AS has_condition1_condition2,
           a_ts AS ts_condition1, b_ts AS ts_condition2
    FROM ({sql.funnel_progress("event_name = 'PageLoadEvent'", _IS_DETAILS_PAGE_EVENT)})"""

_SEARCH_SESSIONS = sql.funnel_sessions(sql.SEARCH, sql.PLAY, 300)

FUNNEL_SESSION_SUMMARY = f"""
    SELECT device_id, session_num, active AS has_activity_event,
           from_both > 0 AS has_condition1_condition2, in_time AS time_condition,
           nullif(from_a, 0) AS sum_condition1, nullif(from_b, 0) AS sum_condition2,
           from_both AS sum_both_conditions,
           if(from_both > 0, true, NULL) AS condition1_before_condition2,
           from_a - from_both AS condition_difference, if(from_a > 0, true, NULL) AS has_condition1,
           if(from_b > 0, true, NULL) AS has_condition2, from_both > 0 AS has_both_conditions,
           from_both > 0 AND in_time AS has_both_conditions_time
    FROM ({_SEARCH_SESSIONS})"""

COHORT_TWO_STEP_FUNNEL = sql.funnel_devices(
    "event_name = 'PlayProgressEvent' AND content_completion_pct >= 0.7",
    "event_name = 'ExitPlayerEvent'",
    600,
)

COHORT_SINGLE_EVENT = sql.funnel_devices("true", "event_name = 'ErrorEvent'", 120)

_FROM_HOME_ON_OTT = sql.funnel_devices(
    "event_name = 'PageLoadEvent' AND page_type = 'HOME'",
    sql.PLAY,
    999999,
    sql.sessions(f"{sql.lookback('ts')} AND platform_type = 'OTT'"),
)

COHORT_FILTERED_FUNNEL_THRESHOLD = (
    f"({_FROM_HOME_ON_OTT}) INTERSECT ({sql.devices_by_peak('tvt_sec', '>= 3600')})"
)

COHORT_FUNNEL_STEP_LIMIT = f"""
    SELECT device_id, count(*) AS sessions, min(from_a - from_both) AS fewest_steps
    FROM ({_SEARCH_SESSIONS}) WHERE from_both > 0 AND from_a - from_both <= 3 GROUP BY device_id"""

SESSION_GAP_SENSITIVITY = sql.union_all(
    f"""SELECT {minutes} AS gap_minutes, count(*) AS sessions,
               count(*) FILTER (session_rows = 1) AS single_row_sessions,
               coalesce(max(session_rows), 0) AS largest_session_rows,
               avg(length) / 1e6 AS mean_seconds,
               count(DISTINCT device_id) FILTER (from_both > 0) AS funnel_devices
        FROM ({sql.funnel_sessions(sql.SEARCH, sql.PLAY, 0, sql.sessions(minutes=minutes))})"""
    for minutes in (5, 15, 30, 60, 120)
)

FUNNEL_PAIR_REACH = f"""
    WITH named AS (
        SELECT device_id, session_num, event_name, min(place) AS first_at, max(place) AS last_at
        FROM ({sql.sessions()}) WHERE event_name IS NOT NULL GROUP BY ALL)
    SELECT *, sessions / pre_sessions AS completion_rate
    FROM (SELECT a.event_name AS pre_event, b.event_name AS primary_event, count(*) AS sessions,
                 count(DISTINCT device_id) AS devices
          FROM named a JOIN named b USING (device_id, session_num)
          WHERE a.event_name <> b.event_name AND b.last_at > a.first_at GROUP BY 1, 2)
    JOIN (SELECT event_name AS pre_event, count(*) AS pre_sessions FROM named GROUP BY 1)
    USING (pre_event)"""
