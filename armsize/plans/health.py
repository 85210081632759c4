"""Data quality checks for the source tables used in experiment planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from armsize.functions.frames import union_all
from armsize.operators.audits import audit_event_quality, audit_table_quality
from armsize.settings import AnalysisWindow
from armsize.sources import Sources


def audit_source_quality(sources: Sources, window: AnalysisWindow) -> DataFrame:
    """Count rows, devices, and duplicate, late and invalid rows per source and lookback day.

    A row is late if it arrived more than a day after its event date. Missing days have zero counts.
    """
    audits = {
        "device_daily": audit_table_quality(
            sources.lookback("device_daily", window), "ds", window
        ),
        "activity_hourly": audit_table_quality(
            sources.lookback("activity_hourly", window), "hs", window
        ),
        "event_log": audit_event_quality(sources.lookback("event_log", window), window),
        "revenue_daily": audit_table_quality(
            sources.lookback("revenue_daily", window), "ds", window
        ),
    }
    return union_all(
        daily_counts.select(lit(name).alias("source"), "*")
        for name, daily_counts in audits.items()
    )
