"""Settings shared by the predefined queries."""

from datetime import datetime

from armsize.settings import AnalysisWindow, Audience, Condition, Funnel, Step

# Gives a lookback window of 1 to 28 January, with exposure on 15 January.
WINDOW = AnalysisWindow(as_of=datetime(2024, 1, 30, 9, 30))

VIEWED_AT_LEAST_ONE_HOUR = Condition("tvt_sec", ">=", 3600)
KIDS_MODE = Condition("app_mode", "=", "KIDS")
ON_OTT = Condition("platform_type", "=", "OTT")
ON_ROKU_OR_AMAZON = Condition("platform", "IN", ["ROKU", "AMAZON"])

SEARCH_THEN_PLAY = Funnel(
    Step("StartVideoEvent"), earlier=Step("SearchEvent"), within_seconds=300
)

OTT_VIEWERS_FROM_HOME = Audience(
    attributes=ON_OTT,
    thresholds=VIEWED_AT_LEAST_ONE_HOUR,
    funnel=Funnel(
        Step("StartVideoEvent"),
        earlier=Step("PageLoadEvent", Condition("page_type", "=", "HOME")),
    ),
)

UNCAPPED_TOTALS = ("tvt", "tvt-vod_series", "tvt-vod_movie", "visits")
