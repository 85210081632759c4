"""DuckDB SQL for :mod:`armsize.queries.metrics`."""

from armsize.queries import sql_parts as sql

DEVICE_DAY_PANEL = f"""
    SELECT {sql.PANEL_KEY}, DATE '2024-01-15' AS first_exposure_ds, * EXCLUDE ({sql.PANEL_KEY})
    FROM ({sql.panel(sql.hourly_devices("country = 'XA'"))})"""

PANEL_WITH_REVENUE = sql.join_ad_revenue(sql.DEVICE_DAY_KEY)

DAILY_METRIC_VALUES = sql.metric_values(*sql.METRIC_RULES)

UNIT_VIEWING_TOTALS = sql.units(
    sql.metric_values("tvt", "tvt-capped", "tvt-vod_series", "tvt-vod_movie", "visit")
)

UNIT_CONVERSION_FLAGS = sql.units(
    sql.metric_values(
        "conversion",
        "conversion-5min",
        "registration-did_signup",
        "registration-did_activate",
    )
)

UNIT_FIRST_WEEK_METRICS = sql.units(
    sql.metric_values(*[label for label in sql.METRIC_RULES if "new_vi" in label])
)

UNIT_RETENTION = (
    f"SELECT * EXCLUDE (metric_name) FROM ({sql.units(sql.metric_values('retention'))})"
)

UNIT_MEAN_DAILY_HOURS = f"""
    SELECT * EXCLUDE (metric_name)
    FROM ({sql.units(sql.daily_values("hours", "AVG", f"{sql.VIEWING_SECONDS} / 3600", sql.panel()))})"""
