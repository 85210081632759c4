"""Immutable settings for a planning run.

Each object is validated on construction, so invalid settings fail before any data is read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from typing import Any

from armsize.vocabulary import (
    ACTIVITY_EVENTS,
    ATTRIBUTE_FIELDS,
    COMPARATORS,
    MEASURE_SUFFIXES,
    STEP_FIELDS,
)

SESSION_GAP = timedelta(minutes=30)
UNSET_FUNNEL_SECONDS = 999_999
PERIOD_DAYS = 14
MAX_TREATMENTS = 8

# Attribute fields that also exist on enriched events, so they can filter a funnel's events.
EVENT_ATTRIBUTE_FIELDS = (
    "device_id",
    "user_id",
    "device_first_seen_ts",
    "platform",
    "platform_type",
    "content_id",
    "program_id",
    "content_type",
)

# Non-string filter fields. All measures are also numeric.
NUMBER_FIELDS = (
    "device_id",
    "user_id",
    "content_id",
    "program_id",
    "content_completion_pct",
)
TIMESTAMP_FIELDS = ("device_first_seen_ts", "device_first_view_ts")

# Required formats for numeric and timestamp operands passed as strings.
NUMBER_PATTERN = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


class InvalidSettings(ValueError):
    """Raised when a filter, metric or design is invalid."""


def as_tuple(values: Any) -> tuple:
    """Convert a scalar or iterable to a tuple, treating strings as scalars."""
    is_collection = isinstance(values, Iterable) and not isinstance(values, str)
    return tuple(values) if is_collection else (values,)


@dataclass(frozen=True)
class AnalysisWindow:
    """The date range of a run: complete weeks up to the Monday of the ``as_of`` week.

    No treatment has been applied yet, so the run simulates one exposure date for all devices. The
    post-exposure period represents the test, and the pre-exposure period gives the CUPED covariate.
    """

    as_of: datetime
    before_days: int = PERIOD_DAYS
    after_days: int = PERIOD_DAYS

    def __post_init__(self) -> None:
        if not isinstance(self.as_of, date):
            raise InvalidSettings(
                f"the run time must be a date or datetime, not {self.as_of!r}"
            )
        if min(self.before_days, self.after_days) < 1:
            raise InvalidSettings(
                "the periods before and after exposure need at least a day each"
            )
        object.__setattr__(self, "as_of", _parse_timestamp(self.as_of))

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def end(self) -> date:
        """The exclusive end date: Monday of the current week."""
        return self.today - timedelta(days=self.today.weekday())

    @property
    def exposure(self) -> date:
        return self.end - timedelta(days=self.after_days)

    @property
    def start(self) -> date:
        return self.exposure - timedelta(days=self.before_days)


@dataclass(frozen=True)
class Expression:
    """Raw Spark SQL for the entire right-hand side of a condition, such as ``(SELECT ...)``.

    It executes with the job's privileges, so accept it only from users authorized to run queries.
    Plain operands and all values in a saved request are always treated as literals.
    """

    sql: str


@dataclass(frozen=True)
class Condition:
    """A predicate on a single field. String operands are parsed according to the field's type."""

    field: str
    op: str
    operands: Any = None

    def __post_init__(self) -> None:
        if not (
            self.field in ATTRIBUTE_FIELDS + STEP_FIELDS or _is_measure(self.field)
        ):
            raise InvalidSettings(f"unknown field {self.field!r}")
        if self.op not in COMPARATORS:
            raise InvalidSettings(
                f"unknown comparator {self.op!r}; choose from {COMPARATORS}"
            )
        if not isinstance(self.operands, Expression):
            object.__setattr__(self, "operands", self._values(as_tuple(self.operands)))

    def _values(self, operands: tuple) -> tuple:
        if self.op in ("IS", "IS NOT"):
            if operands not in ((None,), ("NULL",)):
                raise InvalidSettings(f"{self.op} takes only NULL, not {operands!r}")
            return (None,)
        expected_count = {"IN": max(len(operands), 1), "BETWEEN": 2}.get(self.op, 1)
        if len(operands) != expected_count or None in operands:
            raise InvalidSettings(
                f"{self.op} takes {expected_count} non-null operand(s), not {operands!r}"
            )
        if self.field in NUMBER_FIELDS or _is_measure(self.field):
            return tuple(map(_parse_number, operands))
        return tuple(
            map(
                _parse_timestamp if self.field in TIMESTAMP_FIELDS else _parse_text,
                operands,
            )
        )


Conditions = Iterable[Condition] | Condition


@dataclass(frozen=True)
class Step:
    """An event filter on any of ``names`` and all conditions. Empty names match every event."""

    names: Sequence[str] | str = ()
    where: Conditions = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "names", as_tuple(self.names))
        object.__setattr__(self, "where", as_tuple(self.where) if self.names else ())
        _require_fields(self.where, STEP_FIELDS, "a field of an event step")


@dataclass(frozen=True)
class Funnel:
    """A ``primary`` step that occurs at or after an ``earlier`` step in the same session.

    ``within_seconds`` limits the time from a session's first earlier step to its first primary
    step. If that primary step precedes the earlier step, the limit is considered met. Without an
    earlier step, time is measured from the session start. Devices with no ``activity_events`` are
    treated as background traffic and excluded even if they complete the funnel.
    """

    primary: Step
    earlier: Step | None = None
    within_seconds: int | None = None
    gap: timedelta = SESSION_GAP
    activity_events: Sequence[str] = ACTIVITY_EVENTS

    def __post_init__(self) -> None:
        if self.primary is None or not self.primary.names:
            raise InvalidSettings(
                "a funnel needs a primary step; an earlier step alone is none"
            )
        if self.gap < timedelta(seconds=1):
            raise InvalidSettings("the session gap must be at least a second")

    @property
    def limit_seconds(self) -> int:
        return (
            UNSET_FUNNEL_SECONDS if self.within_seconds is None else self.within_seconds
        )

    @property
    def implies_activity(self) -> bool:
        """Whether completing the funnel already requires an activity event."""
        steps = [step for step in (self.earlier, self.primary) if step and step.names]
        return any(set(step.names) <= set(self.activity_events) for step in steps)


@dataclass(frozen=True)
class Audience:
    """The devices eligible for a test. Filters are ANDed; with none, all devices are eligible.

    ``attributes`` must all match the same hourly row. With a ``funnel``, they instead filter events
    before sessionization. ``thresholds`` apply to the lifetime maximum of daily measures. Each of
    ``events`` must have occurred, in any order and in any session.
    """

    attributes: Conditions = ()
    thresholds: Conditions = ()
    funnel: Funnel | None = None
    events: Sequence[Step] | Step = ()

    def __post_init__(self) -> None:
        for name in ("attributes", "thresholds", "events"):
            object.__setattr__(self, name, as_tuple(getattr(self, name)))
        _require_fields(self.attributes, ATTRIBUTE_FIELDS, "an attribute")
        if self.funnel:
            _require_fields(
                self.attributes, EVENT_ATTRIBUTE_FIELDS, "an attribute of events"
            )
        for threshold in self.thresholds:
            if not _is_measure(threshold.field):
                raise InvalidSettings(
                    f"{threshold.field!r} is not a _count or _sec measure"
                )

    @property
    def is_everyone(self) -> bool:
        return not (self.attributes or self.thresholds or self.uses_event_log)

    @property
    def uses_event_log(self) -> bool:
        return bool(self.funnel or self.events)


def check_design_limits(design: Any) -> dict[str, Any]:
    """Map each constraint to whether the design satisfies it. Fields may be numbers or Columns."""
    effect = design.effect
    treatments = design.treatments
    allocation = design.allocation
    return {
        "effect must lie in (0, 1]": (effect > 0) & (effect <= 1),
        f"treatments must be 1 to {MAX_TREATMENTS}": (
            (treatments >= 1) & (treatments <= MAX_TREATMENTS)
        ),
        "allocation must lie in (0, 1]": (allocation > 0) & (allocation <= 1),
        "0 < alpha < power < 1 must hold": (
            (design.alpha > 0) & (design.alpha < design.power) & (design.power < 1)
        ),
    }


def check_arm_limits(design: Any) -> dict[str, Any]:
    """Like :func:`check_design_limits`, for the arm size ratio and the alternative hypothesis."""
    return {
        "ratio must be positive and finite": (design.ratio > 0)
        & (design.ratio < math.inf),
        "alternative must be two-sided or larger": (
            (design.alternative == "two-sided") | (design.alternative == "larger")
        ),
    }


@dataclass(frozen=True)
class Design:
    """Experiment design parameters for a sample size calculation.

    ``effect`` is the relative minimum detectable effect, ``treatments`` the number of non-control
    arms, ``allocation`` the fraction of devices in each arm and ``ratio`` the size of the second
    arm relative to the first.
    """

    effect: float = 0.01
    treatments: int = 1
    allocation: float = 0.5
    power: float = 0.8
    alpha: float = 0.05
    ratio: float = 1.0
    alternative: str = "two-sided"

    def __post_init__(self) -> None:
        checks = check_design_limits(self) | check_arm_limits(self)
        if violations := [message for message, passed in checks.items() if not passed]:
            raise InvalidSettings("; ".join(violations))


def _is_measure(field: Any) -> bool:
    return (
        isinstance(field, str)
        and field.isidentifier()
        and field.endswith(MEASURE_SUFFIXES)
    )


def _require_fields(
    conditions: Sequence[Condition], allowed: Collection[str], field_kind: str
) -> None:
    for condition in conditions:
        if condition.field not in allowed:
            raise InvalidSettings(
                f"{condition.field!r} is not {field_kind}; choose from {allowed}"
            )


def _parse_text(operand: Any) -> str:
    if not isinstance(operand, str):
        raise InvalidSettings(f"{operand!r} is not text")
    return operand


def _parse_number(operand: Any) -> int | float:
    """Parse a number, keeping whole numbers as integers so that 64-bit IDs compare exactly."""
    is_numeric_string = isinstance(operand, str) and re.fullmatch(
        NUMBER_PATTERN, operand
    )
    if not is_numeric_string and not (
        isinstance(operand, (int, float, Decimal)) and math.isfinite(operand)
    ):
        raise InvalidSettings(f"{operand!r} is not a decimal number")
    number = Decimal(operand)
    return (
        int(number) if abs(number) < 2**63 and number == int(number) else float(number)
    )


def _parse_timestamp(operand: Any) -> datetime:
    if isinstance(operand, datetime):
        return operand
    if isinstance(operand, date):
        return datetime.combine(operand, time())
    if not (isinstance(operand, str) and re.fullmatch(TIMESTAMP_PATTERN, operand)):
        raise InvalidSettings(f"{operand!r} is not written as YYYY-MM-DD hh:mm:ss")
    try:
        return datetime.fromisoformat(operand)
    except ValueError as error:
        raise InvalidSettings(f"{operand!r} is not a time: {error}") from None
