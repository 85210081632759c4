"""Jobs that maintain cleaned, aggregated or sampled copies of the source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from armsize.functions.frames import union_all
from armsize.operators.copies import deduplicate_rows
from armsize.operators.panel import PANEL_KEY, sum_measures
from armsize.operators.sampling import sample_devices
from armsize.sources.files import fingerprint_partitions
from armsize.storage import StoredTable, snapshot
from armsize.vocabulary import MEASURES

_OUTCOME_SQL = """
    CASE WHEN device_id IS NULL THEN 'no_device'
         WHEN ts IS NULL THEN 'no_time'
         WHEN event_name IS NULL OR event_name = '' THEN 'no_name'
         WHEN to_date(ts) > date THEN 'future'
         ELSE 'kept' END"""


def clean_event_log(events: DataFrame, output_path: str) -> DataFrame:
    """Validate, deduplicate and store events, and return row counts by arrival date and outcome.

    Valid events are written unchanged to ``<output_path>/events``, partitioned by arrival date.
    Events with no device, timestamp or name, or dated after their arrival, are written to
    ``<output_path>/quarantine`` with the reason in ``outcome``. Redelivered duplicates are dropped
    and counted as ``repeat``.

    Duplicates share an arrival date, so each partition is processed independently. A date is
    reloaded only if its event ids have changed, so rerunning on the same log writes nothing. New
    events are appended to their partition, which is overwritten only if events were removed.
    """
    spark = events.sparkSession
    fingerprints = _arrivals(events)
    valid_table = StoredTable(spark, f"{output_path}/events", partition_by="date")
    quarantine_table = StoredTable(
        spark, f"{output_path}/quarantine", partition_by="date"
    )
    classified = events.withColumn("outcome", expr(_OUTCOME_SQL))
    _reload_changed_dates(
        valid_table, classified.where("outcome = 'kept'").drop("outcome"), fingerprints
    )
    _reload_changed_dates(
        quarantine_table, classified.where("outcome <> 'kept'"), fingerprints
    )

    outcomes = union_all(
        [
            valid_table.read(fingerprints).selectExpr("date", "'kept' AS outcome"),
            quarantine_table.read(fingerprints).select("date", "outcome"),
            events.selectExpr("date", "'repeat' AS outcome"),
        ]
    )
    stored_count_sql = "sum(if(outcome = 'repeat', 0, count)) OVER (PARTITION BY date)"
    row_count_sql = (
        f"if(outcome = 'repeat', count - {stored_count_sql}, count) AS row_count"
    )
    counts = outcomes.groupBy("date", "outcome").count()
    return counts.selectExpr("date AS arrival_date", "outcome", row_count_sql).where(
        "row_count > 0"
    )


def merge_daily_loads(
    daily: DataFrame,
    output_path: str,
    first_build_through: date,
    *,
    files: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update the device-day panel at ``output_path`` and return it.

    The first run aggregates all loads through ``first_build_through`` in one batch. Each later
    ``load_ds`` is then merged in order, rewriting only the partitions it has rows for, and a rerun
    resumes after the last merged load. Each partition records the fingerprints of its loads. If an
    earlier load has rows added, removed or changed, or arrives late, its partitions are rebuilt.

    ``files`` must list a whole table, as returned by ``Sources.listed``. If that table is
    partitioned by ``ds``, partitions with no file changes since the last completed run are skipped.
    """
    checkpoint = StoredTable(daily.sparkSession, f"{output_path}/_finished")
    source_partitions = fingerprint_partitions(files, "ds")
    checkpoint_stamps = checkpoint.stamps()
    source_stamps = (
        {}
        if source_partitions is None
        else {str(day): stamp for day, stamp in source_partitions.collect()}
    )
    unchanged_days = {
        day
        for day, stamp in source_stamps.items()
        if checkpoint_stamps.get(day) == stamp
    }
    daily = daily.where(~_date_in("ds", unchanged_days))
    panel = StoredTable(daily.sparkSession, output_path, partition_by="ds")
    load_rows = daily.selectExpr(
        *PANEL_KEY, *MEASURES, "1L AS source_rows", "load_ds AS last_load_ds"
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_columns = ", ".join(
        f"{name}, isnull({name})" for name in (*PANEL_KEY, *MEASURES)
    )
    loads = sorted(
        load_rows.groupBy("last_load_ds", "ds")
        .agg(_fingerprint(hash_columns))
        .collect()
    )

    def build_stamps_through(cutoff: date) -> dict[str, str]:
        stamps = {}
        for load_ds, ds, fingerprint in loads:
            if load_ds <= cutoff:
                stamps[str(ds)] = f"{stamps.get(str(ds), '')}{load_ds}:{fingerprint} "
        return stamps

    watermark = (
        date.fromisoformat(panel.position()) if panel.exists() else first_build_through
    )
    skipped_stamps = {
        day: stamp for day, stamp in panel.stamps().items() if day in unchanged_days
    }
    _rebuild_changed_days(
        panel, load_rows, watermark, build_stamps_through(watermark) | skipped_stamps
    )
    for load_ds in sorted({load_ds for load_ds, *_ in loads if load_ds > watermark}):
        days, stamps = [
            str(ds) for day, ds, _ in loads if day == load_ds
        ], build_stamps_through(load_ds)
        merged = _merge_load_totals(
            panel.together_with(load_rows.where(col("last_load_ds") == load_ds), days)
        )
        panel.replace(
            merged, {day: stamps[day] for day in days}, position=load_ds.isoformat()
        )
    if source_stamps != {
        day: stamp for day, stamp in checkpoint_stamps.items() if stamp
    }:
        checkpoint.replace(
            daily.select("ds").limit(0),
            dict.fromkeys(checkpoint_stamps) | source_stamps,
        )
    return panel.read()


def write_device_samples(
    events: DataFrame, output_path: str, rates: Sequence[int]
) -> DataFrame:
    """Write all events of sampled devices, partitioned by rate, and return counts per device."""
    samples = StoredTable(events.sparkSession, output_path, partition_by="one_in")
    samples.replace(sample_devices(events, rates), rates)
    return (
        samples.read(rates)
        .groupBy("one_in", "device_id")
        .agg(count("*").alias("event_rows"))
    )


def _fingerprint(columns: str) -> Column:
    """Build a checksum from the row count and hash sum. With XOR, duplicate pairs would cancel."""
    return expr(f"concat(count(*), '/', sum(CAST(xxhash64({columns}) AS DECIMAL(19))))")


def _merge_load_totals(load_rows: DataFrame) -> DataFrame:
    return sum_measures(
        load_rows,
        "sum(source_rows) AS source_rows",
        "max(last_load_ds) AS last_load_ds",
    )


def _rebuild_changed_days(
    panel: StoredTable, load_rows: DataFrame, watermark: date, stamps: Mapping[str, str]
) -> None:
    stored_stamps = panel.stamps()
    changed_days = {
        day: stamps.get(day)
        for day in {*stored_stamps, *stamps}
        if stored_stamps.get(day) != stamps.get(day)
    }
    if changed_days or not panel.exists():
        rows = load_rows.where(
            (col("last_load_ds") <= watermark) & _date_in("ds", changed_days)
        )
        panel.replace(
            _merge_load_totals(rows),
            changed_days,
            None if panel.exists() else watermark.isoformat(),
        )


def _arrivals(events: DataFrame) -> dict[str, str]:
    """Return a fingerprint of the event ids for each arrival date."""
    rows = events.groupBy("date").agg(_fingerprint("event_id")).collect()
    return {str(day): fingerprint for day, fingerprint in rows}


def _reload_changed_dates(
    table: StoredTable, events: DataFrame, fingerprints: dict[str, str]
) -> None:
    stored_stamps = table.stamps()
    changed_days = {
        day: stamp
        for day, stamp in fingerprints.items()
        if stored_stamps.get(day) != stamp
    }
    if changed_days.keys() & stored_stamps.keys():
        incoming = events.where(_date_in("date", changed_days))
        existing = table.read(changed_days)
        days_with_deletes = table.partitions_of(
            existing.join(incoming, ["date", "event_id"], "left_anti")
        )
        append_days = {
            day: changed_days.pop(day)
            for day in table.partitions_of(existing)
            if day not in days_with_deletes
        }
        if append_days:
            new_events = deduplicate_rows(
                incoming.where(_date_in("date", append_days)), "event_id"
            ).join(existing, ["date", "event_id"], "left_anti")
            table.top_up(
                snapshot(new_events.select(*events.columns), "gained-events"),
                append_days,
            )
    if changed_days or not table.exists():
        table.replace(
            deduplicate_rows(events.where(_date_in("date", changed_days)), "event_id"),
            changed_days,
        )


def _date_in(column: str, days: Iterable[str]) -> Column:
    return col(column).isin([date.fromisoformat(day) for day in days])
