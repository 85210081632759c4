"""Backfill a report into a history table partitioned by week."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add

from armsize.operators.cuped import summarize_cuped, scale_observations
from armsize.operators.metrics import Metrics, resolve_metrics
from armsize.operators.sizing import size_experiments, with_design
from armsize.operators.units import compute_unit_metrics
from armsize.plans.experiment import REPORT_COLUMNS, build_metric_panel
from armsize.settings import PERIOD_DAYS, AnalysisWindow, Design, InvalidSettings
from armsize.sources import Sources
from armsize.storage import StoredTable

WEEKS_PER_BATCH = 5


def list_mondays(start_date: date, end_date: date) -> list[date]:
    """Return the Mondays between ``start_date`` and ``end_date``, inclusive."""
    days = (
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.weekday() == 0]


def weekly_reports(
    sources: Sources, weeks: Sequence[date], metrics: Metrics, design: Design = Design()
) -> DataFrame:
    """Build the report for all devices as of each Monday. Overlapping lookbacks share one scan."""
    units = compute_unit_metrics(
        build_metric_panel(sources, metrics, *map(AnalysisWindow, weeks)), metrics
    )
    statistics = scale_observations(summarize_cuped(units, by=["first_exposure_ds"]))
    week_start = date_add("first_exposure_ds", PERIOD_DAYS).alias("week_start")
    return size_experiments(with_design(statistics, design)).select(
        week_start, *REPORT_COLUMNS
    )


def backfill_reports(
    sources: Sources,
    output: str,
    weeks: Sequence[date],
    metrics: Metrics,
    design: Design = Design(),
    rerun: Iterable[date] = (),
    weeks_per_pass: int = WEEKS_PER_BATCH,
) -> DataFrame:
    """Backfill the table at ``output`` and return the reports for ``weeks``.

    Each week is a partition that is overwritten independently. A week is computed if it is missing,
    was stored with different metric definitions or a different design, or is listed in ``rerun``
    (e.g. after late-arriving data). An interrupted run loses at most the batch in progress.
    """
    metrics, rerun = resolve_metrics(metrics), set(rerun)
    if not weeks or any(week.weekday() for week in [*weeks, *rerun]):
        raise InvalidSettings(
            "give at least one week, and name each week by its Monday"
        )
    config_stamp = f"{metrics} {design}"
    history = StoredTable(sources.spark, output, partition_by="week_start")
    stored_stamps = history.stamps()
    pending_weeks = {
        week for week in weeks if stored_stamps.get(str(week)) != config_stamp
    }
    for batch in batched(sorted(pending_weeks | rerun), weeks_per_pass):
        reports = weekly_reports(sources, batch, metrics, design)
        history.replace(reports, dict.fromkeys(batch, config_stamp))
    return history.read(weeks)
