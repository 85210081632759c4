"""Column names and allowed values shared by the warehouse and the planning form."""

# Platforms that get their own report row. Spelling and case must match exactly.
REPORTED_PLATFORMS = (
    "ROKU",
    "AMAZON",
    "IPHONE",
    "IPAD",
    "ANDROID",
    "SONY",
    "PS4",
    "COMCAST",
    "VIZIO",
    "XBOXONE",
    "SAMSUNG",
    "COX",
)

# Upper-cased platforms whose platform type is MOBILE.
MOBILE_PLATFORMS = (
    "IPHONE",
    "IPAD",
    "ANDROID",
    "FIRETABLET",
    "ANDROID-SAMSUNG",
    "ANDROID_SAMSUNG",
    "FOR_SAMSUNG",
    "IOS_WEB",
    "IOS",
)

# Events that indicate user activity, as opposed to background traffic.
ACTIVITY_EVENTS = (
    "AccountEvent",
    "ActiveEvent",
    "BookmarkEvent",
    "CastEvent",
    "FinishAdEvent",
    "LivePlayProgressEvent",
    "LivePlayProgressEventEvent",
    "PageLoadEvent",
    "PauseToggleEvent",
    "PlayProgressEvent",
    "ResumeAfterBreakEvent",
    "SearchEvent",
    "SeekEvent",
    "StartAdEvent",
    "StartLiveVideoEvent",
    "StartTrailerEvent",
    "StartVideoEvent",
    "SubtitlesToggleEvent",
)

# Comparison operators supported in filters.
COMPARATORS = ("=", "<>", "IN", "IS", "IS NOT", ">", "<", ">=", "<=", "BETWEEN")

# String columns of hourly activity that describe a device, its location and its app.
DEVICE_ATTRIBUTES = (
    "country",
    "region",
    "city",
    "dma",
    "os",
    "os_version",
    "manufacturer",
    "app_mode",
    "app_version",
    "device_language",
)

# Columns of hourly activity that an attribute filter can reference.
ATTRIBUTE_FIELDS = (
    "device_id",
    "user_id",
    "device_first_seen_ts",
    "device_first_view_ts",
    "platform",
    "platform_type",
    *DEVICE_ATTRIBUTES,
    "content_id",
    "program_id",
    "content_type",
    "tvt_sec",
)

# String columns of the event log that hold event details.
EVENT_DETAILS = (
    "component__left_nav_section",
    "component__utility_tile__id",
    "dest_page__category_slug",
    "page_type",
    "dest_page_type",
    "container_id",
    "container_slug",
    "query",
    "manip",
    "auth_type",
    "current_auth_type",
    "status",
    "dialog_type",
)

# Fields of an enriched event that a funnel step can filter on.
STEP_FIELDS = (*EVENT_DETAILS, "content_id", "program_id", "content_completion_pct")

# Additive measures of daily activity. "tvt" is total viewing time.
MEASURES = (
    "tvt_sec",
    "linear_tvt_sec",
    "series_tvt_sec",
    "movie_tvt_sec",
    "user_signup_count",
    "device_registration_count",
    "signup_or_registration_activity_count",
    "visit_total_count",
)

# A column is a measure if its name ends in one of these.
MEASURE_SUFFIXES = ("_count", "_sec")
