"""Event enrichment, sessionization and funnel queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armsize.operators.events import enrich_events
from armsize.operators.funnels import (
    EVENT_KEY,
    funnel_cohort,
    add_funnel_flags,
    find_completers_within_steps,
    summarize_sessions,
)
from armsize.operators.session_studies import (
    compute_gap_sensitivity,
    compute_event_pair_reach,
)
from armsize.operators.sessions import sessionize
from armsize.plans.audiences import eligible_devices
from armsize.queries.defaults import OTT_VIEWERS_FROM_HOME, SEARCH_THEN_PLAY, WINDOW
from armsize.settings import Condition, Funnel, Step
from armsize.sources import Sources


def events_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich events in the lookback window with platform type, content completion and program."""
    derived_columns = (
        "platform_type",
        "content_completion_pct",
        "program_id",
        "start_video_content_id",
    )
    return enrich_events(_load_recent_events(spark, folder)).select(
        *EVENT_KEY, "event_name", *derived_columns
    )


def events_sessionized(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize events in the lookback window, splitting on inactivity gaps over 30 minutes."""
    return sessionize(_load_recent_events(spark, folder).select(*EVENT_KEY))


def funnel_event_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each event with its session's funnel progress from a page load to a details page."""
    details_step = Step(
        ["PageLoadEvent", "NavigateEvent"], Condition("page_type", "=", "DETAILS")
    )
    return add_funnel_flags(
        _load_recent_events(spark, folder), Funnel(details_step, Step("PageLoadEvent"))
    )


def funnel_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize search-to-playback conversion, elapsed time and step count for each session."""
    return summarize_sessions(_load_recent_events(spark, folder), SEARCH_THEN_PLAY)


def cohort_two_step_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that exited the player within ten minutes of reaching 70% of a title."""
    progress_step = Step(
        "PlayProgressEvent", Condition("content_completion_pct", ">=", 0.7)
    )
    funnel = Funnel(Step("ExitPlayerEvent"), earlier=progress_step, within_seconds=600)
    return funnel_cohort(_load_recent_events(spark, folder), WINDOW, funnel)


def cohort_single_event(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices with qualifying activity and an error in the first two minutes of a session."""
    funnel = Funnel(Step("ErrorEvent"), within_seconds=120)
    return funnel_cohort(_load_recent_events(spark, folder), WINDOW, funnel)


def cohort_filtered_funnel_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find OTT devices with at least an hour of lifetime viewing that play from the home page."""
    return eligible_devices(
        Sources.from_folder(spark, folder), OTT_VIEWERS_FROM_HOME, WINDOW
    )


def cohort_funnel_step_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices that convert from search to playback within three events."""
    return find_completers_within_steps(
        funnel_session_summary(spark, folder), max_steps=3
    )


def session_gap_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sessions and the search-to-playback audience for session gaps of 5 to 120 minutes."""
    return compute_gap_sensitivity(
        _load_recent_events(spark, folder), SEARCH_THEN_PLAY, [5, 15, 30, 60, 120]
    )


def funnel_pair_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reach of every possible two-step funnel to find those large enough to test."""
    return compute_event_pair_reach(_load_recent_events(spark, folder))


def _load_recent_events(spark: SparkSession, folder: str) -> DataFrame:
    return Sources.from_folder(spark, folder).lookback("event_log", WINDOW)
