"""Plan A/B tests on Spark: estimate the sample size and duration for an audience and metric."""

from armsize.operators.metrics import METRICS, Metric
from armsize.plans.audiences import eligible_devices
from armsize.plans.experiment import plan_experiment
from armsize.session import build_session
from armsize.settings import (
    AnalysisWindow,
    Audience,
    Condition,
    Design,
    Expression,
    Funnel,
    InvalidSettings,
    Step,
)
from armsize.sources import SchemaError, Sources

__all__ = [
    "METRICS",
    "AnalysisWindow",
    "Audience",
    "Condition",
    "Design",
    "Expression",
    "Funnel",
    "InvalidSettings",
    "Metric",
    "SchemaError",
    "Sources",
    "Step",
    "build_session",
    "eligible_devices",
    "plan_experiment",
]
