"""Run saved planning requests as a batch job.

Requests are processed in batches, with ``request_id`` as an additional key, so a batch needs the
same few scans regardless of how many requests it contains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from armsize.functions.calendar import in_lookback
from armsize.functions.events import is_activity
from armsize.functions.frames import explode_matching_labels, union_all
from armsize.functions.predicates import (
    all_of,
    any_of,
    event_match,
    meets,
    matches_all_conditions,
)
from armsize.operators.cohorts import find_matching_devices
from armsize.operators.cuped import summarize_cuped, scale_observations
from armsize.operators.events import enrich_events
from armsize.operators.funnels import find_completing_devices, mark_steps
from armsize.operators.joins import MaterializedLookup
from armsize.operators.lifetime import compact_monotonic_history, compute_lifetime_peaks
from armsize.operators.metrics import Metric, resolve_metrics
from armsize.operators.sessions import session_events
from armsize.operators.sizing import size_experiments
from armsize.operators.units import compute_unit_metrics
from armsize.plans.experiment import (
    REPORT_COLUMNS,
    build_metric_panel,
    get_sample_factor,
)
from armsize.plans.request_checks import validate_requests
from armsize.settings import (
    SESSION_GAP,
    AnalysisWindow,
    Audience,
    Condition,
    Design,
    Funnel,
    Step,
)
from armsize.sources import Sources
from armsize.storage import StoredTable, snapshot

REQUESTS_PER_BATCH = 32

_MEMBER_SCHEMA = "request_id bigint, device_id bigint"
_REPORT_SCHEMA = (
    "request_id bigint, metric_name string, platform string, observations double,"
    " avg_cuped_result double, std_cuped_result double, sample_required bigint,"
    " weeks_required double"
)


@dataclass(frozen=True)
class Request:
    """A valid saved request. ``stamp`` is a hash of its settings, used for change detection."""

    request_id: int
    window: AnalysisWindow
    audience: Audience
    metric: Metric
    design: Design
    stamp: str

    @classmethod
    def from_row(cls, row: Row) -> Request:
        def parse_conditions(filter_row: Row | None) -> list[Condition]:
            return (
                [Condition(filter_row.field, filter_row.op, filter_row.operands)]
                if filter_row
                else []
            )

        def parse_step(
            event_names: list[str] | None, filter_row: Row | None
        ) -> Step | None:
            return (
                Step(event_names, parse_conditions(filter_row)) if event_names else None
            )

        primary = parse_step(row.primary_events, row.primary_filter)
        earlier = parse_step(row.pre_events, row.pre_filter)
        funnel = (
            Funnel(primary, earlier, row.within_seconds) if primary or earlier else None
        )
        return cls(
            row.request_id,
            AnalysisWindow(datetime.fromisoformat(str(row.as_of))),
            Audience(
                parse_conditions(row.attribute_filter),
                parse_conditions(row.threshold_filter),
                funnel,
            ),
            resolve_metrics(row.metric)[0],
            Design(row.effect, row.treatments, row.allocation, row.power, row.alpha),
            hashlib.sha256(repr(row.asDict(recursive=True)).encode()).hexdigest()[:16],
        )


def iter_valid_requests(validated: DataFrame) -> Iterator[Request]:
    """Lazily iterate over the requests that passed validation, ordered by ``request_id``."""
    valid = validated.where("problem IS NULL").withColumn(
        "as_of", col("as_of").cast("string")
    )
    return map(Request.from_row, valid.orderBy("request_id").toLocalIterator())


def run_saved_requests(
    sources: Sources, output_path: str, requests_per_pass: int = REQUESTS_PER_BATCH
) -> DataFrame:
    """Incrementally update the stored reports from the saved requests and return them.

    ``<output_path>/reports`` is partitioned by request, and ``<output_path>/rejected`` holds the
    invalid requests with their ``problem``. Each batch of reports is committed atomically. A rerun
    processes only unfinished, new or modified requests, and drops the reports of requests that
    were deleted or became invalid.
    """
    reports = StoredTable(
        sources.spark, f"{output_path}/reports", partition_by="request_id"
    )
    validated = quarantine_invalid_requests(sources, output_path)
    stored_stamps = reports.stamps()
    pending = (
        r
        for r in iter_valid_requests(validated)
        if stored_stamps.get(str(r.request_id)) != r.stamp
    )
    for batch in batched(pending, requests_per_pass):
        reports.replace(
            build_request_reports(sources, batch),
            {r.request_id: r.stamp for r in batch},
        )
    return purge_stale_requests(reports, validated, _REPORT_SCHEMA)


def quarantine_invalid_requests(sources: Sources, output_path: str) -> DataFrame:
    """Validate and return all saved requests, writing invalid ones to ``<output_path>/rejected``."""
    validated = snapshot(validate_requests(sources), "checked-requests")
    StoredTable(sources.spark, f"{output_path}/rejected").replace(
        validated.where("problem IS NOT NULL")
    )
    return validated


def purge_stale_requests(
    table: StoredTable, validated: DataFrame, schema: str
) -> DataFrame:
    """Clear the partitions of deleted or invalid requests and return the remaining rows."""
    stored_ids = [(int(key),) for key, stamp in table.stamps().items() if stamp]
    stored_requests = table.spark.createDataFrame(stored_ids, "request_id bigint")
    stale_requests = stored_requests.join(
        validated.where("problem IS NULL"), "request_id", "left_anti"
    )
    if (stale_partitions := table.partitions_of(stale_requests)) or not table.exists():
        table.replace(table.spark.createDataFrame([], schema), stale_partitions)
    return table.read()


def build_saved_audiences(
    sources: Sources, requests_per_pass: int = REQUESTS_PER_BATCH
) -> DataFrame:
    """Return ``request_id`` and ``device_id`` for each valid saved request's eligible devices."""
    batches = batched(
        iter_valid_requests(validate_requests(sources)), requests_per_pass
    )
    members = [find_eligible_devices(sources, batch) for batch in batches]
    return (
        union_all(members)
        if members
        else sources.spark.createDataFrame([], _MEMBER_SCHEMA)
    )


def find_eligible_devices(sources: Sources, requests: Sequence[Request]) -> DataFrame:
    """Find eligible devices for a request batch. Operands enter the query plan only as literals."""
    requests_by_finder = {
        _find_active_devices: [],
        _find_attribute_devices: [],
        _find_funnel_devices: [],
    }
    for request in requests:
        filtered_finder = (
            _find_funnel_devices if request.audience.funnel else _find_attribute_devices
        )
        requests_by_finder[
            _find_active_devices if request.audience.is_everyone else filtered_finder
        ].append(request)
    candidates = union_all(
        finder(sources, batch) for finder, batch in requests_by_finder.items() if batch
    )
    candidates = candidates.selectExpr("bigint(request_id) AS request_id", "device_id")
    threshold_requests = [
        request for request in requests if request.audience.thresholds
    ]
    return (
        _apply_thresholds(sources, candidates, threshold_requests)
        if threshold_requests
        else candidates
    )


def build_request_reports(sources: Sources, requests: Sequence[Request]) -> DataFrame:
    """Build reports for a request batch, computing unit-level values once per week and metric."""
    metrics = [request.metric for request in requests]
    panel = build_metric_panel(sources, metrics, *_get_analysis_windows(requests))

    def build_settings_struct(request: Request) -> Column:
        factor = float(get_sample_factor(sources, request.audience))
        values = {**asdict(request.design), "factor": factor}
        return struct(*[lit(value).alias(name) for name, value in values.items()])

    join_keys = {
        "first_exposure_ds": _value_by_request(
            requests, lambda request: request.window.exposure
        ),
        "metric_name": _value_by_request(
            requests, lambda request: request.metric.label
        ),
    }
    members = find_eligible_devices(sources, requests).withColumns(join_keys)
    units = compute_unit_metrics(panel, metrics).where(_is_requested(requests))
    units = units.join(members, ["device_id", *join_keys])
    summary = summarize_cuped(units, by=["request_id", "first_exposure_ds"])
    scenarios = summary.withColumn(
        "own", _value_by_request(requests, build_settings_struct)
    ).select("*", "own.*")
    sized = size_experiments(scale_observations(scenarios, col("factor")))
    return sized.select(col("request_id").cast("bigint"), *REPORT_COLUMNS)


def _is_requested(requests: Sequence[Request]) -> Column:
    """Build a predicate matching units whose exposure date and metric appear in the same request."""
    pairs = dict.fromkeys(
        (request.window.exposure, request.metric.label) for request in requests
    )
    exposure = col("first_exposure_ds")
    metric = col("metric_name")
    return any_of((exposure == day) & (metric == label) for day, label in pairs)


def _get_analysis_windows(requests: Sequence[Request]) -> list[AnalysisWindow]:
    """Return one analysis window per distinct request week."""
    return list({request.window.end: request.window for request in requests}.values())


def _value_by_request(
    requests: Sequence[Request], get_value: Callable[[Request], Any]
) -> Column:
    """Build a column that maps each row's ``request_id`` to ``get_value(request)``."""
    cases = [
        when(expr(f"request_id = {r.request_id:d}"), get_value(r)) for r in requests
    ]
    return coalesce(*cases)


def _build_row_predicates(
    df: DataFrame, time_column: str, requests: Sequence[Request]
) -> dict[int, Column]:
    """Build a predicate per request that combines its lookback window and attribute filter."""
    return {
        r.request_id: in_lookback(time_column, r.window)
        & matches_all_conditions(df, r.audience.attributes)
        for r in requests
    }


def _find_active_devices(sources: Sources, requests: Sequence[Request]) -> DataFrame:
    daily = sources.lookback("device_daily", *_get_analysis_windows(requests))
    return find_matching_devices(
        daily, "request_id", _build_row_predicates(daily, "ds", requests)
    )


def _find_attribute_devices(sources: Sources, requests: Sequence[Request]) -> DataFrame:
    hourly = sources.lookback("activity_hourly", *_get_analysis_windows(requests))
    return find_matching_devices(
        hourly, "request_id", _build_row_predicates(hourly, "hs", requests)
    )


def _find_funnel_devices(sources: Sources, requests: Sequence[Request]) -> DataFrame:
    events = enrich_events(
        session_events(sources.lookback("event_log", *_get_analysis_windows(requests)))
    )
    flagged_events = mark_steps(
        explode_matching_labels(
            events, "request_id", _build_row_predicates(events, "ts", requests)
        ),
        _value_by_request(requests, lambda r: event_match(r.audience.funnel.earlier)),
        _value_by_request(requests, lambda r: event_match(r.audience.funnel.primary)),
        is_activity(),
    )
    limit_seconds = _value_by_request(
        requests, lambda r: r.audience.funnel.limit_seconds
    )
    return find_completing_devices(
        flagged_events, SESSION_GAP, limit_seconds, by=["request_id"]
    )


def _apply_thresholds(
    sources: Sources, candidates: DataFrame, requests: Sequence[Request]
) -> DataFrame:
    def get_peak_alias(request: Request, threshold: Condition) -> str:
        return f"{threshold.field}_{request.window.today:%Y%m%d}"

    def meets_thresholds(request: Request) -> Column:
        predicates = [
            meets(t, get_peak_alias(request, t)) for t in request.audience.thresholds
        ]
        return all_of([col("first_ds") <= request.window.today, *predicates])

    candidates = snapshot(candidates, "candidates")
    has_thresholds = col("request_id").isin(
        *[request.request_id for request in requests]
    )
    peak_specs = {
        get_peak_alias(r, t): (t.field, r.window.today)
        for r in requests
        for t in r.audience.thresholds
    }
    devices = MaterializedLookup.of(
        candidates.where(has_thresholds).select("device_id").distinct(), "cohort"
    )
    # Pre-filtering the history needs no shuffle. Defer the join until there is one row per device.
    history = compact_monotonic_history(
        devices.narrow(sources.daily, "device_id"), peak_specs
    )
    peaks = devices.join_scan(
        compute_lifetime_peaks(history, peak_specs), ["device_id"], "left_semi"
    )
    with_peaks = candidates.where(has_thresholds).join(peaks, "device_id")
    eligible = with_peaks.where(_value_by_request(requests, meets_thresholds))
    return candidates.where(~has_thresholds).union(eligible.select(*candidates.columns))
