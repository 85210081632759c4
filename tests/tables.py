"""Build small test tables. All devices, accounts and values are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from armsize import METRICS, AnalysisWindow
from armsize.sources import SCHEMAS
from armsize.vocabulary import DEVICE_ATTRIBUTES, MEASURES

WINDOW = AnalysisWindow(datetime(2024, 1, 30))
START = datetime(2024, 1, 10)
DESIGN = {
    "effect": 0.01,
    "treatments": 1,
    "allocation": 0.5,
    "power": 0.8,
    "alpha": 0.05,
}


def jan(day):
    return date(2024, 1, 1) + timedelta(days=day - 1)


def arrow_table(table_name, rows):
    """Build an Arrow table from dict rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(folder, **tables):
    # Disable Parquet statistics: they exclude NaN, so DuckDB would prune row groups incorrectly.
    for table_name in SCHEMAS:
        table = arrow_table(table_name, tables.get(table_name, []))
        pq.write_table(
            table, Path(folder, f"{table_name}.parquet"), write_statistics=False
        )
    return str(folder)


def make_daily_row(device_id, day, **values):
    defaults = {"platform": "ROKU", "platform_type": "OTT", "load_ds": jan(day + 1)}
    return {
        "device_id": device_id,
        "ds": jan(day),
        **dict.fromkeys(MEASURES, 0),
        **defaults,
        **values,
    }


def event_rows(device_id, *event_specs):
    """Build events with increasing ids from (seconds after START, name[, overrides]) tuples."""
    return [
        {
            "event_id": device_id * 1000 + i,
            "device_id": device_id,
            "ts": START + timedelta(seconds=seconds),
            "date": START.date(),
            "event_name": name,
            **(overrides[0] if overrides else {}),
        }
        for i, (seconds, name, *overrides) in enumerate(event_specs)
    ]


def saved_filter(field, op, *operands):
    return {"field": field, "op": op, "operands": list(operands)}


def request_row(request_id, **values):
    return {
        "request_id": request_id,
        "as_of": WINDOW.as_of,
        "metric": "tvt",
        **DESIGN,
        **values,
    }


def generate_edge_case_tables(seed):
    """Generate tables with nulls, ties, duplicates, corrections and boundary values.

    The data is skewed: device 1 has about a third of the rows.
    """
    chance = random.Random(seed)
    row_factories = {
        "device_daily": (_random_daily_row, 900),
        "activity_hourly": (_random_hourly_row, 500),
        "revenue_daily": (_random_revenue_row, 500),
    }
    tables = {
        name: [make_row(chance) for _ in range(n_rows)]
        for name, (make_row, n_rows) in row_factories.items()
    }
    tables["event_log"] = _random_events(chance, bursts=260)
    for rows in tables.values():
        rows += chance.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        chance.shuffle(rows)
    return {
        **tables,
        "plan_requests": _make_requests(),
        "test_designs": _make_designs(),
    }


_PLATFORMS = [
    "ROKU",
    "ROKU",
    "AMAZON",
    "IPHONE",
    "WEB",
    "Web",
    "roku",
    " IPAD",
    "",
    None,
]
_EVENT_NAMES = [
    "SearchEvent",
    "StartVideoEvent",
    "PageLoadEvent",
    "PlayProgressEvent",
    "ExitPlayerEvent",
    "NavigateEvent",
    "ErrorEvent",
    "AccountEvent",
    "BookmarkEvent",
    "searchevent",
    "",
    None,
]


def _random_device(chance):
    device_id = (
        1 if chance.random() < 1 / 3 else chance.choice([*range(2, 70), -5, 2**62])
    )
    default_platform = _PLATFORMS[device_id % len(_PLATFORMS)]
    first_seen = datetime(2023, 12, 20) + timedelta(
        days=device_id % 37, hours=chance.choice([0, 0, 6])
    )
    return {
        "device_id": device_id,
        "platform": (
            default_platform if chance.random() < 0.8 else chance.choice(_PLATFORMS)
        ),
        "platform_type": chance.choice(["OTT"] * 5 + ["MOBILE", "WEB", None]),
        "device_first_seen_ts": chance.choice([first_seen] * 7 + [None]),
        "device_first_view_ts": chance.choice(
            [first_seen] * 4 + [first_seen + timedelta(hours=30), None]
        ),
    }


def _random_device_day(chance):
    day = jan(
        chance.randint(-3, 31) if chance.random() < 0.85 else chance.randint(-60, 0)
    )
    device = _random_device(chance)
    return {
        **device,
        "ds": day,
        "load_ds": day + timedelta(chance.choice([0, 1, 1, 2, 4])),
    }


def _random_daily_row(chance):
    seconds = [
        0,
        0,
        10,
        11,
        300,
        301,
        1800,
        3600,
        20000,
        -2500,
        None,
        chance.randint(1, 9000),
    ]
    counts = [0, 0, 1, 2, 5, -1, None]
    measures = {
        name: chance.choice(seconds if "_sec" in name else counts) for name in MEASURES
    }
    return {**_random_device_day(chance), **measures}


def _random_hourly_row(chance):
    row = _random_daily_row(chance)
    return {
        **row,
        **{
            attribute: chance.choice(["a", "A", " a", "", "é😀", None])
            for attribute in DEVICE_ATTRIBUTES
        },
        "hs": datetime.combine(row["ds"], time(chance.choice([0, 9, 23]))),
        "user_id": chance.choice(
            [None] * 6 + [row["device_id"] // 2, (row["device_id"] + 1) // 2]
        ),
        "country": chance.choice(["XA", "XB", "xa", None]),
        "app_mode": chance.choice(["DEFAULT", "DEFAULT", "KIDS", "kids", None]),
        "app_version": chance.choice(["4.12.0", "4.9.1", "4.11", None]),
        "content_id": chance.choice([None, *range(8)]),
        "content_type": chance.choice(["MOVIE", "EPISODE", None]),
        "search_count": chance.choice([0, 1, None]),
    }


def _random_revenue_row(chance):
    return {
        **_random_device_day(chance),
        "ad_impression_total_count": chance.choice([0, 3, 8, -1, None]),
        "gross_revenue": chance.choice([0.0, 0.25, 1.5, -0.125, None]),
    }


def _random_events(chance, bursts):
    gap_seconds = [
        0,
        0,
        0.4,
        1,
        20,
        120,
        120.7,
        300,
        300.6,
        600,
        1800,
        1800.000001,
        3600,
        7200,
    ]
    events = []
    for _ in range(bursts):
        device = _random_device(chance)
        ts = datetime(2023, 12, 31, 23, 30) + timedelta(
            chance.choice([0, 0, 5, 14, 21, 28, 30])
        )
        for _ in range(chance.randint(1, 14)):
            ts += timedelta(seconds=chance.choice(gap_seconds))
            events.append(
                {
                    **device,
                    "device_id": chance.choice([device["device_id"]] * 30 + [None]),
                    "platform": chance.choice([device["platform"]] * 6 + ["IPHONE"]),
                    "ts": chance.choice([ts] * 30 + [None]),
                    "date": ts.date() + timedelta(chance.choice([0, 0, 0, 1, 2, -1])),
                    "event_name": chance.choice(_EVENT_NAMES[:5] + _EVENT_NAMES),
                    "content_id": chance.choice([None, *range(7)]),
                    "content_series_id": chance.choice([None, 100]),
                    "content_type": chance.choice(["MOVIE", "MOVIE", "EPISODE", None]),
                    "position": chance.choice(
                        [None, -5000, 694999, 695000, 899999, 900000, 2**62]
                    ),
                    "duration": chance.choice([1000] * 5 + [0, -7, None]),
                    "page_type": chance.choice(["HOME", "DETAILS", None]),
                    "is_confirmed": chance.choice([True, False, None]),
                }
            )
    event_ids = chance.sample(range(-(2**40), 2**62), len(events))
    return [
        {**event, "event_id": event_id} for event, event_id in zip(events, event_ids)
    ]


def _make_requests():
    play_audience = {"primary_events": ["StartVideoEvent", None]}
    valid_overrides = [
        {},
        {"as_of": datetime(2024, 1, 22), "effect": 1.0, "treatments": 8},
        # Synthetic SQL injection attempt, which must be treated as a string literal.
        {"attribute_filter": saved_filter("city", "=", "a' OR '1' = '1")},
        {
            "attribute_filter": saved_filter(
                "device_id", "IN", "1", "2.0", "3.5", str(2**62)
            )
        },
        {
            "attribute_filter": saved_filter(
                "device_first_seen_ts", "<", "2024-01-05 06:00:00"
            )
        },
        {
            "attribute_filter": saved_filter("os", "BETWEEN", "A", "a"),
            "allocation": 0.1,
        },
        {
            "threshold_filter": saved_filter("tvt_sec", ">", "3600.5"),
            "as_of": datetime(2024, 1, 28),
        },
        {"threshold_filter": saved_filter("movie_tvt_sec", "IS NOT", "NULL")},
        {
            **play_audience,
            "pre_filter": saved_filter("ignored", "LIKE"),
            "within_seconds": 0,
        },
        {
            **play_audience,
            "pre_events": ["SearchEvent"],
            "within_seconds": -1,
            "power": 0.9,
        },
        {**play_audience, "pre_events": [None]},
        {
            **play_audience,
            "attribute_filter": saved_filter("platform_type", "<>", "MOBILE"),
            "threshold_filter": saved_filter("visit_total_count", "<=", "9"),
            "pre_events": ["PlayProgressEvent", "PageLoadEvent"],
            "pre_filter": saved_filter("content_completion_pct", ">=", "0.70"),
            "primary_filter": saved_filter("query", "IS", "NULL"),
        },
        {"alpha": 0.1},
        {"effect": 0.5},
        {"treatments": 3},
    ]
    invalid_requests = [
        {"effect": float("nan"), "metric": "minutes"},
        {"metric": "visit"},
        {"metric": "tvt__capped"},
        {"pre_events": ["SearchEvent"], "primary_events": []},
        {"attribute_filter": saved_filter(None, "=", "a")},
        {**play_audience, "attribute_filter": saved_filter("country", "=", "XA")},
        {"threshold_filter": saved_filter("search_count", "LIKE", "2")},
        {**play_audience, "primary_filter": saved_filter("platform", "=", "ROKU")},
        {"attribute_filter": saved_filter("city", None, "a")},
        {"attribute_filter": {"field": "city", "op": "=", "operands": None}},
        {"attribute_filter": saved_filter("city", "IN")},
        {"attribute_filter": saved_filter("city", "IN", "a", None)},
        {"attribute_filter": saved_filter("city", "IS", "null")},
        {"attribute_filter": saved_filter("tvt_sec", ">", "12\n")},
        {
            "attribute_filter": saved_filter(
                "device_first_seen_ts", ">", "2024-02-30 00:00:00"
            )
        },
        {"attribute_filter": saved_filter("device_first_seen_ts", ">", "2024-01-05")},
    ]
    valid_requests = [
        {"metric": metric, **overrides}
        for metric, overrides in zip(METRICS, valid_overrides)
    ]
    return [
        request_row(request_id, **values)
        for request_id, values in enumerate(valid_requests + invalid_requests, start=1)
    ]


def _make_designs():
    designs = [
        {},
        {"effect": 1.0, "treatments": 8, "power": 0.95, "ratio": 1.0},
        {"effect": 0.5, "ratio": 0.25, "alternative": "larger"},
        {
            "effect": 1.0,
            "alpha": 0.6,
            "power": 0.7,
            "ratio": 9.0,
            "alternative": "larger",
        },
        {"ratio": float("inf")},
        {"alternative": "smaller"},
        {"treatments": 0},
        {"power": 0.05},
    ]
    return [
        {"design_id": design_id, **DESIGN, **values}
        for design_id, values in enumerate(designs, start=1)
    ]
