"""Structured Streaming jobs that incrementally update sessions, audiences, panels and reports."""

from armsize.streaming.activity import (
    AttributeCohortJob,
    AttributeHistoryJob,
    LifetimeThresholdJob,
    PanelWithRevenueJob,
    PlanRefreshJob,
)
from armsize.streaming.events import (
    DailyRollupJob,
    EventVolumeJob,
    FunnelCohortJob,
    SessionsJob,
)
from armsize.streaming.job import StreamJob

__all__ = [
    "AttributeCohortJob",
    "AttributeHistoryJob",
    "DailyRollupJob",
    "EventVolumeJob",
    "FunnelCohortJob",
    "LifetimeThresholdJob",
    "PanelWithRevenueJob",
    "PlanRefreshJob",
    "SessionsJob",
    "StreamJob",
]
