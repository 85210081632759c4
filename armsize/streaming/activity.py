"""Streaming jobs over daily and hourly activity and ad revenue. Input rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from armsize.functions.calendar import in_lookback, week_start
from armsize.functions.frames import union_all
from armsize.functions.predicates import matches_all_conditions
from armsize.operators.cuped import summarize_cuped, scale_observations
from armsize.operators.history import (
    TRACKED_ATTRIBUTES,
    build_attribute_periods,
    rebuild_reopened_periods,
    hourly_values,
)
from armsize.operators.joins import MaterializedLookup
from armsize.operators.lifetime import HISTORY_KEY, validate_measures, running_total
from armsize.operators.metrics import Metrics, needs_revenue, resolve_metrics
from armsize.operators.panel import PANEL_KEY, sum_measures
from armsize.operators.units import compute_unit_metrics
from armsize.plans.experiment import build_size_report
from armsize.settings import (
    AnalysisWindow,
    Conditions,
    Design,
    InvalidSettings,
    as_tuple,
)
from armsize.storage import snapshot
from armsize.streaming.job import StreamJob
from armsize.vocabulary import MEASURES


class AttributeCohortJob(StreamJob):
    """Maintains the weekly members of an attribute audience and their first/last active hours."""

    inputs = ("activity_hourly",)

    def __init__(
        self, spark: SparkSession, output: str, attributes: Conditions
    ) -> None:
        self.attributes = as_tuple(attributes)
        super().__init__(spark, output, self.attributes)
        self.hours = self.table("hours", partition_by="week_start")
        self.members = self.table("members", partition_by="week_start")

    def prepare(self, hourly: DataFrame) -> DataFrame:
        matching = hourly.where(matches_all_conditions(hourly, self.attributes))
        return matching.select(week_start("hs").alias("week_start"), "device_id", "hs")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.merge(batch, lambda df: df.distinct(), position=batch_id)
        members = (
            self.hours.last_change()
            .groupBy("week_start", "device_id")
            .agg(
                F.min("hs").alias("first_hs"),
                F.max("hs").alias("last_hs"),
                count("*").alias("active_hours"),
            )
        )
        self.members.replace(members, position=batch_id)

    def result(self) -> DataFrame:
        return self.members.read()


class AttributeHistoryJob(StreamJob):
    """Maintains the validity periods of each device's attribute values (SCD Type 2).

    Late-arriving rows can split, merge or shift periods, so hourly values are stored as well.
    Periods are partitioned by end week, so a batch reads no hours or periods from before its
    earliest week. Reprocessing the same rows is idempotent.
    """

    inputs = ("activity_hourly",)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output, TRACKED_ATTRIBUTES)
        self.periods = self.table("periods", partition_by="end_week")
        self.hours = self.table("hours", partition_by="day")

    def prepare(self, hourly: DataFrame) -> DataFrame:
        return hourly.select(
            "device_id", "hs", to_date("hs").alias("day"), *TRACKED_ATTRIBUTES
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Update periods first, because rebuilding them needs the hours table before the merge.
        new_hours = snapshot(hourly_values(batch), "arrived-hours")
        delete_keys = None
        if self.hours.exists() and not self.periods.has_reached(batch_id):
            reopened, stored_hours = self._within_reach(new_hours)
            periods = rebuild_reopened_periods(reopened, stored_hours, new_hours)
            delete_keys = reopened.select(
                "device_id", "attribute", "valid_from", "end_week"
            )
        else:
            periods = build_attribute_periods(new_hours)
        end_week = coalesce(week_start("valid_to"), lit(date.max))
        periods = snapshot(periods.withColumn("end_week", end_week), "periods")
        self.periods.upsert(periods, delete_keys, batch_id)
        # New hours are already deduplicated, so only shuffle again when merging with stored ones.
        merge_fn = hourly_values if self.hours.exists() else lambda df: df
        self.hours.merge(new_hours, merge_fn, batch_id)

    def result(self) -> DataFrame:
        return self.periods.read().drop("end_week")

    def _within_reach(self, new_hours: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Read each device's stored periods and hours from ``since``, its earliest new hour."""
        affected_devices = MaterializedLookup.of(
            new_hours.groupBy("device_id").agg(F.min("hs").alias("since")), "touched"
        )
        first_week = (
            affected_devices.table.agg(F.min(week_start("since"))).first()[0]
            or date.max
        )
        periods, hours = (
            affected_devices.join_scan(
                table.read(table.partitions_from(first_week)), ["device_id"]
            )
            for table in (self.periods, self.hours)
        )
        reopened = snapshot(
            periods.where("valid_to IS NULL OR valid_to >= since"), "reopened"
        )
        return reopened, hours.where("hs >= since")


class LifetimeThresholdJob(StreamJob):
    """Tracks which devices reached a running total of ``least`` on one platform, and on what date.

    A late correction changes all subsequent totals, and can shift that date or remove the device.
    Each daily row therefore stores the prior state in ``before``: the running total, its peak and
    the date the threshold was reached. A batch replays only the affected devices, each starting
    from the state on its earliest date in the batch. A sentinel row dated ``date.max`` holds the
    current state.
    """

    inputs = ("device_daily",)

    def __init__(
        self, spark: SparkSession, output: str, measure: str, least: float
    ) -> None:
        super().__init__(spark, output, measure, least)
        self.measure = measure
        self.least = least
        self.days = self.table("day_totals", partition_by="ds")
        self.devices = self.table("devices")

    def prepare(self, daily: DataFrame) -> DataFrame:
        validate_measures(daily, [self.measure])
        null_state = "CAST(NULL AS STRUCT<total: BIGINT, peak: BIGINT, reached_ds: DATE>) AS before"
        return daily.selectExpr(
            *HISTORY_KEY, "ds", f"{self.measure} AS amount", null_state
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with_sentinel_row = (
            f"stack(2, ds, amount, DATE '{date.max}', NULL) AS (ds, amount)"
        )
        df = batch.selectExpr(*HISTORY_KEY, "before", with_sentinel_row)
        if self.days.exists():
            affected_devices = MaterializedLookup.of(
                batch.groupBy("device_id").agg(F.min("ds").alias("since")), "touched"
            )
            first_day = (
                affected_devices.table.agg(F.min("since")).first()[0] or date.max
            )
            recent_days = self.days.read(self.days.partitions_from(first_day))
            stored_days = affected_devices.join_scan(recent_days, ["device_id"])
            df = df.unionByName(stored_days.where("ds >= since").drop("since"))
        replayed = snapshot(self._replay(df), "replayed-days")
        self.days.upsert(replayed, replayed.select("device_id", "ds"), batch_id)

        states = self.days.read([date.max]).select("device_id", "before.*")
        qualified_devices = (
            states.where("reached_ds IS NOT NULL")
            .groupBy("device_id")
            .agg(F.min("reached_ds").alias("reached_ds"), F.max("peak").alias("peak"))
        )
        self.devices.replace(qualified_devices, position=batch_id)

    def result(self) -> DataFrame:
        return self.devices.read()

    def _replay(self, df: DataFrame) -> DataFrame:
        """Sum amounts by day and recompute each day's state from the earliest stored state."""
        history = Window.partitionBy(*HISTORY_KEY).orderBy("ds")
        all_days = history.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prior_days = history.rowsBetween(Window.unboundedPreceding, -1)
        days = df.groupBy(*HISTORY_KEY, "ds").agg(
            F.sum("amount").alias("amount"), F.max("before").alias("before")
        )
        initial_state = first("before", ignorenulls=True).over(all_days)
        days = days.withColumns(
            {"start": initial_state, "since": running_total("amount")}
        )
        total = expr("coalesce(start.total + since, start.total, since)")
        threshold_date = when(total >= self.least, col("ds"))
        prior_state = struct(
            coalesce(lag(total).over(history), "start.total").alias("total"),
            greatest(F.max(total).over(prior_days), "start.peak").alias("peak"),
            F.least(F.min(threshold_date).over(prior_days), "start.reached_ds").alias(
                "reached_ds"
            ),
        )
        return days.select(*HISTORY_KEY, "ds", "amount", prior_state.alias("before"))


class PanelWithRevenueJob(StreamJob):
    """Maintains activity and ad revenue per device and day, regardless of arrival order.

    Both streams are summed by the same key, so they are unioned and aggregated instead of joined.
    Ad data is stored but excluded from the result until the device has activity for that day.
    """

    inputs = ("device_daily", "revenue_daily")
    activity = ("tvt_sec", "linear_tvt_sec", "visit_total_count")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.days = self.table("device_days", partition_by="ds")

    def prepare(self, daily: DataFrame, revenue: DataFrame) -> DataFrame:
        activity = daily.selectExpr(
            "device_id", "ds", *self.activity, "1L AS activity_rows"
        )
        ad_measures = (
            "ad_impression_total_count",
            "coalesce(gross_revenue, 0) AS gross_revenue",
        )
        return union_all(
            [activity, revenue.selectExpr("device_id", "ds", *ad_measures)]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        sums = [
            F.sum(name).alias(name) for name in batch.drop("device_id", "ds").columns
        ]
        self.days.merge(
            batch, lambda df: df.groupBy("device_id", "ds").agg(*sums), batch_id
        )

    def result(self) -> DataFrame:
        impressions = "double(coalesce(ad_impression_total_count, 0)) AS ad_impression_total_count"
        active = self.days.read().where("activity_rows > 0")
        return active.selectExpr(
            "device_id", "ds", *self.activity, impressions, "gross_revenue"
        )


class PlanRefreshJob(StreamJob):
    """Maintains the lookback panel and rebuilds the all-device sample size report on each batch.

    If a ``clock`` such as ``datetime.now`` is given, the analysis window advances each week.
    """

    inputs = ("device_daily",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: AnalysisWindow,
        metrics: Metrics,
        design: Design = Design(),
        clock: Callable[[], datetime] | None = None,
    ) -> None:
        self.window = window
        self.metrics = resolve_metrics(metrics)
        self.design = design
        self.clock = clock
        period = (
            "moving" if clock else window.end,
            window.before_days,
            window.after_days,
        )
        super().__init__(spark, output, *period, self.metrics, design)
        if needs_revenue(self.metrics):
            raise InvalidSettings(
                "this job follows daily activity only, which has no advertising"
            )
        self.panel = self.table("panel", partition_by="ds")
        self.report = self.table("report")

    def prepare(self, daily: DataFrame) -> DataFrame:
        in_range = (
            col("ds") >= self.window.start
            if self.clock
            else in_lookback("ds", self.window)
        )
        return daily.where(in_range).select(*PANEL_KEY, *MEASURES)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.panel.merge(batch, sum_measures, position=batch_id)
        window = replace(self.window, as_of=self.clock()) if self.clock else self.window
        panel = (
            self.panel.read(self.panel.partitions_from(window.start))
            .where(in_lookback("ds", window))
            .withColumn("first_exposure_ds", lit(window.exposure))
        )
        unit_metrics = compute_unit_metrics(panel, self.metrics, window.before_days)
        report = build_size_report(
            scale_observations(summarize_cuped(unit_metrics)), self.design
        )
        self.report.replace(report, position=batch_id)

    def result(self) -> DataFrame:
        return self.report.read()
