"""An index of event times by arrival date, used for partition pruning in lookback reads.

Client clock skew is unbounded, so arrival dates cannot be inferred from an event-time range. The
index records exactly which event dates each arrival date contains. An entry is valid only while
its partition's files are unchanged, which is checked by comparing fingerprints in a join. Only
dates are collected to the driver, regardless of how many files a table has.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from armsize.functions.calendar import in_lookback
from armsize.functions.frames import exprs, union_all
from armsize.functions.predicates import any_of
from armsize.settings import AnalysisWindow
from armsize.sources.files import ListedTable, fingerprint_partitions
from armsize.sources.schemas import ARRIVAL_COLUMNS, TIME_COLUMNS
from armsize.storage import StoredTable

_FINGERPRINT_COLUMNS = ["arrival_date", "stamp"]


@dataclass(frozen=True)
class ValidatedArrivalIndex:
    """One source's index, with the ``current`` arrival dates whose fingerprints still match."""

    days: DataFrame | None = None
    current: frozenset[date] = frozenset()
    _answers: dict[frozenset, list[date]] = field(default_factory=dict)

    def skippable(self, *windows: AnalysisWindow) -> list[date]:
        """Return the arrival dates known to have no rows in any of the lookback windows."""
        if not self.current:
            return []
        cache_key = frozenset((window.start, window.end) for window in windows)
        if cache_key not in self._answers:
            lookback_entries = self.days.where(
                any_of(in_lookback("day", window) for window in windows)
            )
            required_dates = {
                day
                for (day,) in lookback_entries.select("arrival_date")
                .distinct()
                .collect()
            }
            self._answers[cache_key] = sorted(self.current - required_dates)
        return self._answers[cache_key]


class ArrivalIndex:
    """One index table per source under ``path``, with a row per arrival date and event date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._records = {
            name: StoredTable(spark, f"{path}/{name}") for name in TIME_COLUMNS
        }

    def refresh(self, name: str, table: ListedTable) -> None:
        """Index the new or changed arrival dates of an unfiltered table and drop deleted ones.

        Change detection requires partitioning by arrival date; other tables are scanned in full.
        """
        index_table = self._records[name]
        arrival_col = ARRIVAL_COLUMNS[name]
        fingerprints = _get_fingerprints(name, table.files)
        index_df = self._read(name)
        matches_by_date = _compare_fingerprints(index_df, fingerprints)
        unchanged_dates = [
            day for day, is_unchanged in matches_by_date.items() if is_unchanged
        ]
        if matches_by_date and len(unchanged_dates) == len(matches_by_date):
            return
        event_time = f"CAST({TIME_COLUMNS[name]} AS TIMESTAMP_NTZ)"
        new_entries = (
            table.rows.where(~col(arrival_col).isin(unchanged_dates))
            .groupBy(
                col(arrival_col).alias("arrival_date"),
                expr(f"date({event_time}) AS day"),
            )
            .agg(
                *exprs(
                    "count(*) AS rows",
                    f"min({event_time}) AS first",
                    f"max({event_time}) AS last",
                )
            )
        )
        is_unchanged = col("arrival_date").isin(unchanged_dates)
        if fingerprints is None:
            new_entries = new_entries.withColumn("stamp", lit(None).cast("string"))
        else:
            # Index partitions with empty files too, or every refresh would treat them as new.
            new_entries = new_entries.join(
                fingerprints.where(~is_unchanged), "arrival_date", "full"
            ).fillna({"rows": 0})
        index_table.replace(
            new_entries.unionByName(index_df.where(is_unchanged))
            if unchanged_dates
            else new_entries
        )

    def check(
        self, name: str, list_files: Callable[[], DataFrame | None]
    ) -> ValidatedArrivalIndex:
        """Validate a source's index against its files, listing them only if the index exists."""
        index_df = self._read(name)
        if index_df is None:
            return ValidatedArrivalIndex()
        matches_by_date = _compare_fingerprints(
            index_df, _get_fingerprints(name, list_files())
        )
        return ValidatedArrivalIndex(
            index_df,
            frozenset(
                day for day, is_unchanged in matches_by_date.items() if is_unchanged
            ),
        )

    def summary(self, window: AnalysisWindow) -> DataFrame:
        """Return row counts, event-time range and lookback overlap per source and arrival date."""
        index_df = union_all(
            index_table.read().where("rows > 0").withColumn("source", lit(name))
            for name, index_table in self._records.items()
            if index_table.exists()
        )
        overlaps = (
            f"min(day) < DATE '{window.end}' AND max(day) >= DATE '{window.start}'"
        )
        lookback_rows = when(in_lookback("day", window), col("rows")).otherwise(0)
        return index_df.groupBy("source", "arrival_date").agg(
            *exprs(
                "sum(rows) AS row_count",
                "sum(if(day IS NULL, rows, 0)) AS untimed_rows",
                "min(first) AS first_time",
                "max(last) AS last_time",
                f"coalesce({overlaps}, false) AS needed",
            ),
            F.sum(lookback_rows).alias("lookback_rows"),
        )

    def _read(self, name: str) -> DataFrame | None:
        """Read a source's index, or return None if it is missing or has no fingerprint column."""
        index_table = self._records[name]
        index_df = index_table.read() if index_table.exists() else None
        return (
            index_df if index_df is not None and "stamp" in index_df.columns else None
        )


def _get_fingerprints(name: str, files: DataFrame | None) -> DataFrame | None:
    fingerprints = fingerprint_partitions(files, ARRIVAL_COLUMNS[name])
    return None if fingerprints is None else fingerprints.toDF(*_FINGERPRINT_COLUMNS)


def _compare_fingerprints(
    index_df: DataFrame | None, fingerprints: DataFrame | None
) -> dict[date, bool]:
    """Map each arrival date in the index or file listing to whether its fingerprints match."""
    if index_df is None or fingerprints is None:
        return {}
    stored_fingerprints = (
        index_df.select(*_FINGERPRINT_COLUMNS)
        .distinct()
        .withColumnRenamed("stamp", "recorded")
    )
    joined = fingerprints.join(stored_fingerprints, "arrival_date", "full")
    return dict(
        joined.selectExpr("arrival_date", "coalesce(stamp = recorded, false)").collect()
    )
