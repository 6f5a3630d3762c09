"""Small hand-built tables for the golden tests."""

from __future__ import annotations

import datetime as dt

from dormancy.sources.raw_events import RAW_EVENT_SCHEMA

DAILY_SCHEMA = (
    "tdid STRING, appKey STRING, receiveTime DATE, platform INT, installTime DATE, "
    "brand STRING, standardModel STRING, osStandardVersion STRING, freq INT, day DATE"
)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def raw_rows(spark, rows):
    """Raw events from (tdid, receiveMs, platform, appKey, installMs, model, log_day) tuples."""
    data = [
        (
            tdid,
            ms,
            platform,
            None if app is None else (app, install),
            ("brandX", model),
            ("Android 7.0",),
            f"e{i:04d}",
            log_day,
        )
        for i, (tdid, ms, platform, app, install, model, log_day) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_EVENT_SCHEMA)


def activity_rows(spark, spec):
    """Daily rows from (tdid, app, install, model, 'MM-DD:freq ...') tuples in 2017.

    Each entry becomes one daily row dated that day, written into that day's folder.
    """
    rows = []
    for tdid, app, install, model, activity in spec:
        for item in activity.split():
            day, freq = item.split(":")
            date = d(f"2017-{day}")
            rows.append((tdid, app, date, 1, d(install), "b", model, "Android 7.0", int(freq), date))
    return spark.createDataFrame(rows, DAILY_SCHEMA)


# Features and labels fixture: app A, watch day 2017-07-01, 14-day window, 7 label days.
FEATURE_SPEC = [
    ("u1", "A", "2017-06-01", "m1", "06-18:2 06-20:4 06-24:6 07-07:1"),
    ("u2", "A", "2017-06-01", "m1", "06-16:9 06-17:1 06-18:1 06-19:1 06-30:5 07-08:1"),
    ("u2", "B", "2017-06-01", "m1", "07-02:1"),
    ("u3", "A", "2017-06-01", "m1", "06-20:5 06-21:5"),
    ("u4", "A", "2017-06-20", "m1", "06-21:1 06-22:1 06-27:1"),
    ("u5", "A", "2017-06-01", "m1", "06-20:1 06-25:2 07-01:1"),
    ("u5", "A", "2017-06-01", "m2", "06-20:3"),
    ("u6", "A", "1970-01-01", "m3", "06-28:1 06-29:1 06-30:1"),
    ("u7", "A", "2017-06-01", "m1", "06-19:1 06-19:2 06-22:3 06-25:3"),
]

# tdid, model, tMean, tMax, tMin, tVar, fMean, fMax, fMin, fVar, fSum,
# fPeriodActive, fDayActive, tNearUseDiff, tAliveTime, label
FEATURE_EXPECTED = [
    ("u1", "m1", 3, 4, 2, 1, 4, 6, 2, 8 / 3, 12, 3, 12 / 14, 7, 23, 0.0),
    ("u2", "m1", 13 / 3, 11, 1, 200 / 9, 2, 5, 1, 3, 8, 4, 8 / 14, 1, 29, 1.0),
    ("u5", "m1", 2.5, 5, 0, 6.25, 2, 3, 1, 2 / 3, 6, 3, 6 / 14, 6, 24, 0.0),
    ("u5", "m2", 2.5, 5, 0, 6.25, 2, 3, 1, 2 / 3, 6, 3, 6 / 14, 6, 24, 0.0),
    ("u6", "m3", 1, 1, 1, 0, 1, 1, 1, 0, 3, 3, 3 / 14, 1, 17347, 1.0),
    ("u7", "m1", 3, 3, 3, 0, 3, 3, 3, 0, 9, 3, 9 / 14, 6, 24, 1.0),
]
