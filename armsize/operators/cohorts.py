"""Select devices by attributes, lifetime thresholds and events."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, when

from armsize.functions.calendar import in_lookback
from armsize.functions.frames import explode_matching_labels
from armsize.functions.predicates import (
    all_of,
    any_of,
    event_match,
    meets,
    matches_all_conditions,
)
from armsize.operators.events import enrich_events
from armsize.operators.joins import MaterializedLookup
from armsize.operators.lifetime import compute_lifetime_peaks
from armsize.operators.listed_values import listed_values, resolve_steps
from armsize.operators.sessions import session_events
from armsize.settings import AnalysisWindow, Condition, Conditions, Step, as_tuple


def attribute_cohort(
    hourly: DataFrame, window: AnalysisWindow, attributes: Conditions = ()
) -> DataFrame:
    """Return devices that meet all conditions on the same hourly row in the lookback.

    An ``IN (query)`` condition is a join whose key may be heavily skewed, as titles are. It
    therefore uses a materialized lookup with a known row count, applied after the other conditions
    and after deduplication.
    """
    subquery_values = {
        cond: listed_values(hourly, cond) for cond in as_tuple(attributes)
    }
    lookups = {
        cond: values for cond, values in subquery_values.items() if values is not None
    }
    row_filter = matches_all_conditions(
        hourly, [cond for cond in subquery_values if cond not in lookups]
    )
    columns = sorted({"device_id", *(cond.field for cond in lookups)})
    df = (
        hourly.where(in_lookback("hs", window) & row_filter).select(*columns).distinct()
    )
    for cond, values in lookups.items():
        df = MaterializedLookup.of(values, "listed-values").join_to(
            df, [cond.field], columns, "left_semi"
        )
    return df.select("device_id").distinct()


def build_attribute_cohorts(
    hourly: DataFrame, window: AnalysisWindow, cohorts: Mapping[str, Conditions]
) -> DataFrame:
    """Build named attribute cohorts in one scan, returning ``cohort`` and ``device_id``."""
    predicates = {
        name: matches_all_conditions(hourly, attributes)
        for name, attributes in cohorts.items()
    }
    return find_matching_devices(
        hourly.where(in_lookback("hs", window)), "cohort", predicates
    )


def find_matching_devices(
    df: DataFrame, label_column: str, predicates: Mapping[Any, Column]
) -> DataFrame:
    """Pair each predicate's label with the devices that have at least one matching row.

    Each device is shuffled as one row of flags, regardless of how many predicates it matches.
    """
    flag_names = {label: f"passed_{i}" for i, label in enumerate(predicates)}
    device_flags = _aggregate_device_flags(
        df, dict(zip(flag_names.values(), predicates.values()))
    )
    flag_columns = {label: col(flag) for label, flag in flag_names.items()}
    return explode_matching_labels(device_flags, label_column, flag_columns).select(
        label_column, "device_id"
    )


def build_threshold_cohort(
    daily: DataFrame,
    window: AnalysisWindow,
    thresholds: Conditions,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return the candidate devices whose lifetime peaks meet all thresholds.

    History extends through the run date, so it includes the current, incomplete week.
    """
    thresholds = as_tuple(thresholds)
    peaks = _compute_threshold_peaks(daily, window, thresholds, candidates)
    return peaks.where(all_of(map(meets, thresholds))).select("device_id")


def build_threshold_cohorts(
    daily: DataFrame,
    window: AnalysisWindow,
    cohorts: Mapping[str, Condition],
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Build named threshold cohorts in one pass, as ``cohort``, ``device_id`` and ``peak``."""
    peaks = _compute_threshold_peaks(daily, window, cohorts.values(), candidates)
    labelled = explode_matching_labels(
        peaks, "cohort", {name: meets(cond) for name, cond in cohorts.items()}
    )
    peak_exprs = [
        when(col("cohort") == name, col(cond.field)) for name, cond in cohorts.items()
    ]
    return labelled.select("cohort", "device_id", coalesce(*peak_exprs).alias("peak"))


def build_event_cohort(
    events: DataFrame, window: AnalysisWindow, steps: Sequence[Step]
) -> DataFrame:
    """Return devices that completed all ``steps`` in the lookback, in any order and any session."""
    events, steps = resolve_steps(enrich_events(session_events(events, window)), steps)
    predicates = {f"step_{i}": event_match(step) for i, step in enumerate(steps)}
    device_flags = _aggregate_device_flags(events, predicates)
    return device_flags.where(all_of(map(col, predicates))).select("device_id")


def _aggregate_device_flags(
    df: DataFrame, predicates: Mapping[str, Column]
) -> DataFrame:
    """Flag which predicates each device matches on any row, omitting devices that match none."""
    matched = df.where(any_of(predicates.values())).withColumns(dict(predicates))
    return matched.groupBy("device_id").agg(
        *[bool_or(flag).alias(flag) for flag in predicates]
    )


def _compute_threshold_peaks(
    daily: DataFrame,
    window: AnalysisWindow,
    thresholds: Iterable[Condition],
    candidates: DataFrame | None,
) -> DataFrame:
    peak_specs = {
        threshold.field: (threshold.field, window.today) for threshold in thresholds
    }
    return compute_lifetime_peaks(daily, peak_specs, candidates)
