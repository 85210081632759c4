"""DuckDB SQL for :mod:`armsize.queries.planning`."""

from datetime import date, timedelta

from armsize.queries import sql_parts as sql
from armsize.queries.funnels_sql import COHORT_FILTERED_FUNNEL_THRESHOLD


def _build_plan_sql(label: str, cohort: str | None = None, factor: int = 1) -> str:
    return sql.report(sql.metric_values(label, rows=sql.panel(cohort)), factor)


PLAN_ALL_DEVICES = _build_plan_sql("tvt")

PLAN_ATTRIBUTE_AUDIENCE = _build_plan_sql(
    "tvt-capped", sql.hourly_devices("platform IN ('ROKU', 'AMAZON')")
)

PLAN_THRESHOLD_AUDIENCE = _build_plan_sql(
    "retention",
    f"({sql.hourly_devices()}) INTERSECT ({sql.devices_by_peak('tvt_sec', '>= 3600')})",
)

PLAN_FUNNEL_AUDIENCE = _build_plan_sql(
    "visit", sql.funnel_devices(sql.SEARCH, sql.PLAY, 300), 1000
)

PLAN_FUNNEL_THRESHOLD_AUDIENCE = _build_plan_sql(
    "tvt-vod_series", COHORT_FILTERED_FUNNEL_THRESHOLD, 1000
)

PLAN_AD_IMPRESSIONS = _build_plan_sql("ad_impressions")

PLAN_NEW_VIEWER_RETENTION = _build_plan_sql("retention--new_viewers")

PLAN_ALL_METRICS = sql.report(sql.metric_values(*sql.METRIC_RULES))

PLAN_CUSTOM_REVENUE_METRIC = sql.report(
    sql.daily_values(
        "daily_revenue",
        "AVG",
        "coalesce(gross_revenue, 0)",
        sql.join_ad_revenue(sql.PANEL_KEY),
    )
)

PLAN_VERIFICATION_RATE = sql.report(
    sql.daily_values(
        "verification",
        "MAX",
        "is_confirmed IS TRUE",
        f"SELECT *, ts::DATE AS ds FROM ({sql.ENRICHED_EVENTS})",
        f"event_name = 'AccountEvent' AND device_id IS NOT NULL AND {sql.lookback('ts')}",
    ),
    factor=1000,
)

_OPENED_A_BOOKMARKED_TITLE = sql.hourly_devices(
    """device_first_seen_ts < TIMESTAMP '2024-01-09 09:30:00'
       AND content_id IN (SELECT content_id FROM event_log WHERE event_name = 'BookmarkEvent')"""
)

PLAN_FREE_FORM_AUDIENCE = _build_plan_sql(
    "tvt",
    f"({_OPENED_A_BOOKMARKED_TITLE}) INTERSECT ({sql.devices_by_peak('tvt_sec', '>= 1800')})",
)

_ATTRIBUTE_MEMBERS = sql.union_all(
    f"""SELECT DISTINCT '{name}' AS attribute, {name} AS attribute_value, device_id
        FROM activity_hourly WHERE {sql.lookback("hs")} AND {name} IS NOT NULL"""
    for name in ("country", "city", "app_mode", "manufacturer", "device_language")
)

PLAN_EVERY_ATTRIBUTE_VALUE = sql.sizes(
    f"""SELECT * FROM ({sql.units(sql.metric_values("tvt"))})
        JOIN ({_ATTRIBUTE_MEMBERS}) USING (device_id)""",
    "attribute, attribute_value",
)


def _build_weekly_report_sql(week_start: date) -> str:
    week = f"DATE '{week_start}'"
    values = sql.metric_values(
        "tvt", rows=sql.panel(days=f"ds >= {week} - 28 AND ds < {week}")
    )
    report = sql.report(values, exposure=f"({week} - 14)")
    return f"SELECT {week} AS week_start, * EXCLUDE (metric_name) FROM ({report})"


PLAN_WEEKLY_BACKFILL = sql.union_all(
    _build_weekly_report_sql(date(2023, 12, 4) + timedelta(weeks=week))
    for week in range(9)
)

_RATIO_ROWS = f"""
    SELECT device_id, platform, platform_type, {sql.IS_POST_EXPOSURE} AS counts,
           (coalesce(tvt_sec, 0) + coalesce(linear_tvt_sec, 0)) / 3600 AS hours,
           coalesce(visit_total_count, 0) AS visits,
           (SELECT coalesce(sum(r.ad_impression_total_count), 0) FROM revenue_daily r
            WHERE r.device_id = p.device_id AND r.ds = p.ds) * share AS ads
    FROM (SELECT *, greatest(tvt_sec, 0) + greatest(linear_tvt_sec, 0) AS viewed,
                 if(sum(viewed) OVER d > 0, viewed / sum(viewed) OVER d, 1 / count(*) OVER d)
                 AS share
          FROM ({sql.panel()}) WINDOW d AS (PARTITION BY device_id, ds)) p"""

_RATIO_DEVICES = sql.union_all(
    f"""SELECT '{label}' AS metric_name, segment, device_id,
               sum(if(counts, {numerator}, 0)) AS top, sum(if(counts, {denominator}, 0)) AS bottom
        FROM ({sql.explode_segments(_RATIO_ROWS)}) GROUP BY 2, 3"""
    for label, numerator, denominator in [
        ("hours_per_visit", "hours", "visits"),
        ("ads_per_hour", "ads", "hours"),
    ]
)

PLAN_RATIO_METRICS = sql.with_sample_sizes(
    f"""SELECT metric_name, segment AS platform, count(*)::DOUBLE AS observations,
               max(r) AS ratio_of_totals, stddev_samp((top - r * bottom) / scale) AS unit_std
        FROM (SELECT *, avg(bottom) OVER g AS scale, avg(top) OVER g / nullif(scale, 0) AS r
              FROM ({_RATIO_DEVICES}) WINDOW g AS (PARTITION BY metric_name, segment))
        GROUP BY 1, 2""",
    "ratio_of_totals",
    "unit_std",
)

# The part of the backtest expressible in SQL: entrant counts and CUPED-adjusted viewing per test.
BACKTEST_ENTRANT_STATISTICS = f"""
    WITH days AS (SELECT segment, device_id, ds,
                         coalesce(tvt_sec, 0) + coalesce(linear_tvt_sec, 0) AS seconds
                  FROM ({sql.explode_segments("FROM device_daily")})),
         entrants AS (SELECT week_start, segment, device_id, min(ds) AS entry,
                             sum(seconds) / 3600 AS y
                      FROM (SELECT DATE '2023-12-04' + 7 * range::INT AS week_start FROM range(7))
                      JOIN days ON ds >= week_start AND ds < week_start + 14 GROUP BY ALL),
         units AS (SELECT *, (SELECT coalesce(sum(seconds), 0) / 3600 FROM days d
                              WHERE d.segment = e.segment AND d.device_id = e.device_id
                                AND d.ds >= e.entry - 14 AND d.ds < e.entry) AS x
                   FROM entrants e),
         adjusted AS (SELECT *, covar_pop(x, y) OVER g / nullif(var_samp(x) OVER g, 0) AS theta,
                             y - coalesce(theta, 0) * (x - avg(x) OVER g) AS z
                      FROM units WINDOW g AS (PARTITION BY week_start, segment))
    SELECT week_start, segment, count(*) AS devices, avg(z) AS mean, stddev_samp(z) AS deviation
    FROM adjusted GROUP BY ALL"""
