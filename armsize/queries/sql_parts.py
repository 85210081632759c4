"""Shared DuckDB SQL fragments. Each function returns a SELECT statement or an expression."""

from __future__ import annotations

from armsize.vocabulary import (
    ACTIVITY_EVENTS,
    MEASURES,
    MOBILE_PLATFORMS,
    REPORTED_PLATFORMS,
)

DEVICE_DAY_KEY = "device_id, ds, platform, platform_type, device_first_seen_ts"
PANEL_KEY = f"{DEVICE_DAY_KEY}, device_first_view_ts"
MEASURE_SUMS = ", ".join(f"sum({measure})::BIGINT AS {measure}" for measure in MEASURES)
IS_POST_EXPOSURE = "ds >= DATE '2024-01-15'"
VIEWING_SECONDS = "(tvt_sec + linear_tvt_sec)"
IS_ACTIVITY = f"coalesce(event_name IN {ACTIVITY_EVENTS}, false)"
SEARCH = "event_name = 'SearchEvent'"
PLAY = "event_name = 'StartVideoEvent'"

ENRICHED_EVENTS = f"""
    SELECT *,
           CASE WHEN upper(platform) IN {MOBILE_PLATFORMS} THEN 'MOBILE'
                WHEN upper(platform) = 'WEB' THEN 'WEB' ELSE 'OTT' END AS platform_type,
           sign("position") * sign(duration)
               * ((abs("position"::HUGEINT) + 5 * abs(duration::HUGEINT))
                  // nullif(10 * abs(duration::HUGEINT), 0)) / 100 AS content_completion_pct,
           if(content_type = 'EPISODE', content_series_id, content_id) AS program_id,
           coalesce(content_series_id, content_id) AS start_video_content_id
    FROM event_log"""


def lookback(column: str) -> str:
    return f"{column} >= DATE '2024-01-01' AND {column} < DATE '2024-01-29'"


def union_all(selects) -> str:
    return " UNION ALL ".join(f"({select})" for select in selects)


def hourly_devices(condition: str = "true") -> str:
    return f"SELECT DISTINCT device_id FROM activity_hourly WHERE {lookback('hs')} AND {condition}"


def running_totals(measure: str, days: str = "ds <= DATE '2024-01-30'") -> str:
    return f"""
        SELECT device_id, platform_type, platform, ds, sum({measure})::BIGINT AS daily_total,
               (sum(sum({measure})) OVER (PARTITION BY device_id, platform_type, platform
                                          ORDER BY ds))::BIGINT AS running_total
        FROM device_daily WHERE {days} GROUP BY device_id, platform_type, platform, ds"""


def peak_running_totals(measure: str) -> str:
    totals = running_totals(measure)
    return f"SELECT device_id, max(running_total) AS peak FROM ({totals}) GROUP BY device_id"


def devices_by_peak(measure: str, comparison: str) -> str:
    return f"SELECT device_id FROM ({peak_running_totals(measure)}) WHERE peak {comparison}"


def sessions(
    rows: str = lookback("ts"), minutes: int = 30, source: str = ENRICHED_EVENTS
) -> str:
    """Sessionize events, adding a per-device row number (``place``) and ``session_num``."""
    return f"""
        SELECT *, (sum(opens) OVER (PARTITION BY device_id ORDER BY place))::BIGINT AS session_num
        FROM (SELECT *, row_number() OVER device AS place, lead(ts) OVER device AS next_time,
                     if(ts <= lag(ts) OVER device + INTERVAL {minutes} MINUTE, 0, 1) AS opens
              FROM ({source}) WHERE device_id IS NOT NULL AND ts IS NOT NULL AND {rows}
              WINDOW device AS (PARTITION BY device_id ORDER BY ts, event_id))"""


def funnel_progress(pre_step: str, primary_step: str, events: str = sessions()) -> str:
    """Add the session's first pre-step, primary-step and completion times as of each event."""
    running_window = (
        "WINDOW so_far AS (PARTITION BY device_id, session_num ORDER BY place)"
    )
    return f"""
        SELECT *, min(if(({primary_step}) AND a_ts IS NOT NULL, ts, NULL)) OVER so_far AS completed_ts
        FROM (SELECT *, min(if({pre_step}, ts, NULL)) OVER so_far AS a_ts,
                        min(if({primary_step}, ts, NULL)) OVER so_far AS b_ts
              FROM ({events}) {running_window}) {running_window}"""


def funnel_sessions(
    pre_step: str, primary_step: str, within_seconds: int, events: str = sessions()
) -> str:
    return f"""
        SELECT device_id, session_num, bool_or({IS_ACTIVITY}) AS active, count(*) AS session_rows,
               count(a_ts) AS from_a, count(b_ts) AS from_b, count(completed_ts) AS from_both,
               min(completed_ts) AS completed_ts, epoch_us(max(ts)) - epoch_us(min(ts)) AS length,
               coalesce(epoch(date_trunc('second', min(b_ts)))
                        - epoch(date_trunc('second', min(a_ts))) <= {within_seconds}, false) AS in_time
        FROM ({funnel_progress(pre_step, primary_step, events)}) GROUP BY device_id, session_num"""


def funnel_devices(
    pre_step: str, primary_step: str, within_seconds: int, events: str = sessions()
) -> str:
    return f"""
        SELECT device_id FROM ({funnel_sessions(pre_step, primary_step, within_seconds, events)})
        GROUP BY device_id HAVING bool_or(from_both > 0 AND in_time) AND bool_or(active)"""


def panel(cohort: str | None = None, days: str = lookback("ds")) -> str:
    cohort_filter = f"AND device_id IN ({cohort})" if cohort else ""
    return f"""
        SELECT {PANEL_KEY}, {MEASURE_SUMS} FROM device_daily WHERE {days} {cohort_filter} GROUP BY ALL"""


def join_ad_revenue(keys: str, rows: str = panel()) -> str:
    """Left join the panel to ad impressions and revenue on device and day, then sum by ``keys``."""
    return f"""
        SELECT {keys}, coalesce(sum(shown), 0)::DOUBLE AS ad_impression_total_count,
               sum(earned) AS gross_revenue
        FROM ({rows})
        LEFT JOIN (SELECT device_id, ds, ad_impression_total_count AS shown,
                          coalesce(gross_revenue, 0) AS earned
                   FROM revenue_daily) USING (device_id, ds)
        GROUP BY {keys}"""


def daily_values(
    label: str, method: str, value: str, rows: str, condition: str = "true"
) -> str:
    return f"""
        SELECT '{label}' AS metric_name, '{method}' AS metric_collection_method, {DEVICE_DAY_KEY},
               ({value})::DOUBLE AS metric_value
        FROM ({rows}) WHERE {condition}"""


def capped_hours(cap: int) -> str:
    daily_hours = (
        f"sum({VIEWING_SECONDS}) OVER (PARTITION BY device_id, ds, platform) / 3600"
    )
    return f"if({daily_hours} > {cap}, {cap}, {daily_hours})"


def _first_week(start_col: str) -> str:
    return f"ds >= {start_col}::DATE AND ds::TIMESTAMP < {start_col} + INTERVAL 7 DAY"


_NEW_VISITOR = _first_week("device_first_seen_ts")
_NEW_VIEWER = _first_week("device_first_view_ts")
_IS_RETURN_DAY = "ds::TIMESTAMP > device_first_view_ts + INTERVAL 24 HOUR"

# Metric label -> (aggregation method, daily value expression, row filter).
METRIC_RULES = {
    "tvt": ("SUM", f"{VIEWING_SECONDS} / 3600", "true"),
    "tvt-capped": ("SUM", capped_hours(4), "true"),
    "tvt-capped-new_visitors": ("SUM", capped_hours(4), _NEW_VISITOR),
    "tvt-vod_series": ("SUM", "series_tvt_sec / 3600", "true"),
    "tvt-vod_movie": ("SUM", "movie_tvt_sec / 3600", "true"),
    "visit": ("SUM", "visit_total_count", "true"),
    "ad_impressions": ("SUM", "ad_impression_total_count", "true"),
    "retention": ("SUMGREATERTHAN", "1", f"{VIEWING_SECONDS} > 10"),
    "retention--new_viewers": (
        "MAX",
        f"({VIEWING_SECONDS} > 10 AND {_IS_RETURN_DAY}) IS TRUE",
        _NEW_VIEWER,
    ),
    "conversion": ("MAX", f"({VIEWING_SECONDS} > 10) IS TRUE", "true"),
    "conversion--new_visitors": (
        "MAX",
        f"({VIEWING_SECONDS} > 10) IS TRUE",
        _NEW_VISITOR,
    ),
    "conversion-5min": ("MAX", f"({VIEWING_SECONDS} > 300) IS TRUE", "true"),
    "conversion-5min-new_visitors": (
        "MAX",
        f"({VIEWING_SECONDS} > 300) IS TRUE",
        _NEW_VISITOR,
    ),
    "registration-did_signup": ("MAX", "(user_signup_count > 0) IS TRUE", "true"),
    "registration-did_activate": (
        "MAX",
        "(device_registration_count > 0) IS TRUE",
        "true",
    ),
}


def metric_values(*labels: str, rows: str = panel()) -> str:
    def build_metric_sql(label: str) -> str:
        method, value, condition = METRIC_RULES[label]
        source = (
            join_ad_revenue(DEVICE_DAY_KEY, rows) if label == "ad_impressions" else rows
        )
        values = daily_values(label, method, value, source, condition)
        return f"SELECT DISTINCT * FROM ({values})" if label == "retention" else values

    return union_all(map(build_metric_sql, labels))


def units(values: str, exposure: str = "DATE '2024-01-15'") -> str:
    def build_aggregate_sql(column: str) -> str:
        return f"""
            CASE any_value(method) WHEN 'SUM' THEN sum({column}) WHEN 'MAX' THEN max({column})
                 WHEN 'AVG' THEN avg({column}) ELSE ((sum({column}) > 1) IS TRUE)::DOUBLE END"""

    return f"""
        SELECT device_id, platform, unnest(types) AS platform_type, metric_name,
               metric_result, metric_covariate
        FROM (SELECT device_id, platform, metric_name, list(DISTINCT platform_type) AS types,
                     {build_aggregate_sql("later")} AS metric_result,
                     {build_aggregate_sql("earlier")} AS metric_covariate
              FROM (SELECT *, metric_collection_method AS method,
                           CASE WHEN ds >= {exposure} THEN metric_value
                                WHEN method <> 'AVG' THEN 0 END AS later,
                           CASE WHEN ds < {exposure} THEN metric_value
                                WHEN device_first_seen_ts < {exposure} - 14 THEN 0 END AS earlier
                    FROM ({values}))
              GROUP BY device_id, platform, metric_name)"""


def explode_segments(rows: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT *, unnest(['overall', 'platform_type', 'platform']) AS level,
                   unnest(['ALL', platform_type,
                           if(platform IN {REPORTED_PLATFORMS}, platform, NULL)]) AS segment
            FROM ({rows}))
        WHERE segment IS NOT NULL"""


def cuped_adjust(rows: str, keys: str = "metric_name, segment") -> str:
    """Add each group's CUPED coefficient ``theta`` and each unit's adjusted result ``z``."""
    return f"""
        SELECT *, coalesce(y - theta * dx, y) AS z
        FROM (SELECT *, sum(dx * dy) OVER g / nullif(var_samp(x) OVER g * count(*) OVER g, 0)
                            AS theta
              FROM (SELECT *, x - avg(x) OVER g AS dx, y - avg(y) OVER g AS dy
                    FROM (SELECT *, metric_covariate AS x, metric_result AS y FROM ({rows}))
                    WINDOW g AS (PARTITION BY {keys}))
              WINDOW g AS (PARTITION BY {keys}))"""


def with_sample_sizes(statistics: str, mean: str, stddev: str) -> str:
    """Add default-design sample sizes using Guenther's formula (The American Statistician, 1981).

    The result is within about 1/n of the exact size n, an error far below one device at a 1% effect.
    """
    arm_size = f"2 * (2.801581787014 * {stddev} / (0.01 * {mean})) ** 2 + 1.959963984540 ** 2 / 4"
    return f"""
        SELECT *, if({mean} <> 0 AND {stddev} <> 0, try_cast(round({arm_size}) AS BIGINT), NULL)
                      AS sample_required,
               sample_required / (observations * 0.25) AS weeks_required
        FROM ({statistics})"""


def sizes(rows: str, keys: str, factor: int = 1) -> str:
    statistics = f"""
        SELECT {keys}, count(DISTINCT device_id)::DOUBLE * {factor} AS observations,
               avg(z) AS avg_cuped_result, stddev_samp(z) AS std_cuped_result
        FROM ({cuped_adjust(rows, keys)}) GROUP BY {keys}"""
    return with_sample_sizes(statistics, "avg_cuped_result", "std_cuped_result")


def report(values: str, factor: int = 1, exposure: str = "DATE '2024-01-15'") -> str:
    sample_sizes = sizes(
        explode_segments(units(values, exposure)), "metric_name, segment", factor
    )
    return f"""
        SELECT metric_name, segment AS platform, * EXCLUDE (metric_name, segment) FROM ({sample_sizes})"""
