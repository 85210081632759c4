"""DuckDB SQL for :mod:`armsize.queries.variance`, with CUPED applied at the unit level."""

from armsize.queries import sql_parts as sql

_TOTALS = sql.units(
    sql.metric_values("tvt", "tvt-vod_series", "tvt-vod_movie", "visit")
)
_ADJUSTED_HOURS = sql.cuped_adjust(
    sql.explode_segments(sql.units(sql.metric_values("tvt")))
)
_VARIANCE_RATIO = "var_samp(z) / nullif(var_samp(y), 0) AS variance_ratio"

CUPED_FIT = f"""
    SELECT level, segment, count(*) AS units, count(x) AS covariate_units, avg(x) AS covariate_mean,
           max(theta) AS theta
    FROM ({_ADJUSTED_HOURS}) GROUP BY level, segment"""

CUPED_ADJUSTED_UNITS = f"""
    SELECT level, device_id, platform, platform_type, metric_result, metric_covariate,
           z AS cuped_result
    FROM ({_ADJUSTED_HOURS})"""

CUPED_SEGMENT_SUMMARY = f"""
    SELECT metric_name, segment AS platform, count(DISTINCT device_id) AS size,
           avg(y) AS result_avg, stddev_samp(y) AS result_std, avg(z) AS avg_cuped_result,
           stddev_samp(z) AS std_cuped_result, {_VARIANCE_RATIO}
    FROM ({sql.cuped_adjust(sql.explode_segments(_TOTALS))}) GROUP BY metric_name, segment"""

_PAIRED_TOTALS = f"""
    SELECT r.metric_name, c.metric_name AS covariate_name, r.metric_result, c.metric_covariate
    FROM ({_TOTALS}) r JOIN ({_TOTALS}) c ON r.device_id = c.device_id
     AND r.platform IS NOT DISTINCT FROM c.platform
     AND r.platform_type IS NOT DISTINCT FROM c.platform_type"""

CUPED_COVARIATE_COMPARISON = f"""
    SELECT metric_name, covariate_name, max(theta) AS theta, {_VARIANCE_RATIO}
    FROM ({sql.cuped_adjust(_PAIRED_TOTALS, "metric_name, covariate_name")}) GROUP BY 1, 2"""

_VISIT_HISTORIES = sql.union_all(
    f"""SELECT {days} AS history_days, sum(visits) FILTER ({sql.IS_POST_EXPOSURE}) AS metric_result,
               coalesce(sum(visits) FILTER (NOT {sql.IS_POST_EXPOSURE}),
                        if(bool_or(device_first_seen_ts < DATE '2024-01-15' - {days}), 0, NULL))
                   AS metric_covariate
        FROM (SELECT *, coalesce(visit_total_count, 0)::DOUBLE AS visits FROM device_daily)
        WHERE ds >= DATE '2024-01-15' - {days} AND ds < DATE '2024-01-29'
        GROUP BY device_id, platform HAVING bool_or({sql.IS_POST_EXPOSURE})"""
    for days in (7, 14, 28, 56)
)

CUPED_HISTORY_LENGTH = f"""
    SELECT history_days, count(*) AS units, count(x) AS covariate_units, max(theta) AS theta,
           {_VARIANCE_RATIO}
    FROM ({sql.cuped_adjust(_VISIT_HISTORIES, "history_days")}) GROUP BY history_days"""

LINKED_DEVICE_GROUPS = """
    WITH RECURSIVE sign_ins AS (SELECT DISTINCT device_id, user_id FROM activity_hourly),
    reached(device_id, origin) AS (
        SELECT device_id, device_id FROM sign_ins
        UNION
        SELECT other.device_id, origin
        FROM reached JOIN sign_ins own USING (device_id) JOIN sign_ins other USING (user_id)
        WHERE other.device_id > origin),
    grouped AS (SELECT device_id, min(origin) AS group_id FROM reached GROUP BY 1)
    SELECT device_id, group_id, group_devices, group_users
    FROM grouped
    JOIN (SELECT group_id, count(DISTINCT device_id) AS group_devices,
                 count(DISTINCT user_id) AS group_users
          FROM grouped JOIN sign_ins USING (device_id) GROUP BY 1) USING (group_id)"""

_RESIDUALS = sql.union_all(
    f"""SELECT '{measure}' AS measure, device_id, y - avg(y) OVER () AS residual
        FROM (SELECT device_id, sum(coalesce({measure}, 0)) AS y FROM device_daily
              WHERE {sql.lookback("ds")} AND {sql.IS_POST_EXPOSURE} GROUP BY 1)"""
    for measure in ("tvt_sec", "linear_tvt_sec", "visit_total_count")
)

LINKED_GROUP_DESIGN_EFFECT = f"""
    SELECT measure, sum(members)::BIGINT AS devices, count(*) AS linked_groups,
           sum(total ** 2) / nullif(sum(squares), 0) AS design_effect
    FROM (SELECT measure, count(*) AS members, sum(residual) AS total, sum(residual ** 2) AS squares
          FROM ({_RESIDUALS}) LEFT JOIN ({LINKED_DEVICE_GROUPS}) USING (device_id)
          GROUP BY measure, coalesce(group_id, device_id))
    GROUP BY measure"""

# Exact per-device inputs to the sampling, regression and prediction queries.
DEVICE_OUTCOMES = f"""
    SELECT device_id, min(ds) AS first_ds,
           coalesce(sum(hours) FILTER (later), 0) AS metric_result,
           coalesce(sum(hours) FILTER (earlier), 0) AS metric_covariate,
           coalesce(sum(demand) FILTER (earlier), 0) / 3600 AS demand_hours,
           coalesce(sum(live) FILTER (earlier), 0) / 3600 AS linear_hours,
           coalesce(sum(visits) FILTER (earlier), 0)::DOUBLE AS visits,
           count(*) FILTER (earlier) AS earlier_days, count(*) FILTER (later) AS later_days,
           count(*) FILTER (ds >= DATE '2023-12-18' AND NOT {sql.IS_POST_EXPOSURE}) AS recent_days
    FROM (SELECT device_id, ds, {sql.lookback("ds")} AND {sql.IS_POST_EXPOSURE} AS later,
                 {sql.lookback("ds")} AND NOT {sql.IS_POST_EXPOSURE} AS earlier,
                 coalesce(sum(tvt_sec), 0) AS demand, coalesce(sum(linear_tvt_sec), 0) AS live,
                 least(greatest((demand + live) / 3600, 0), 4) AS hours,
                 sum(visit_total_count) AS visits
          FROM device_daily GROUP BY device_id, ds)
    GROUP BY device_id"""
