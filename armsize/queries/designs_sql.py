"""DuckDB reference SQL for :mod:`armsize.queries.designs`.

The other queries in that module have no SQL equivalent because they require the noncentral
t-distribution or return approximate results.
"""

from armsize.queries import sql_parts as sql

_CAPPED_VALUES = sql.union_all(
    sql.daily_values(str(cap), "SUM", sql.capped_hours(cap), sql.panel())
    for cap in (1, 2, 4, 8, 24)
)

VIEWING_CAP_SENSITIVITY = f"""
    SELECT metric_name::INTEGER AS cap_hours, * EXCLUDE (metric_name)
    FROM ({sql.report(_CAPPED_VALUES)})"""
