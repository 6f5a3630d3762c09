"""Daily extraction: raw events to one counted row per device, app, day and attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormancy.functions.dates import epoch_ms_to_date
from dormancy.sources.raw_events import flatten_events

# Column order of the daily activity table.
DAILY_COLUMNS = [
    "tdid",
    "appKey",
    "receiveTime",
    "platform",
    "installTime",
    "brand",
    "standardModel",
    "osStandardVersion",
    "freq",
    "day",
]

EPOCH_DAY = dt.date(1970, 1, 1)

#: Columns and types of the daily table; a table without rows has them too.
DAILY_SCHEMA = (
    "tdid STRING, appKey STRING, receiveTime DATE, platform INT, installTime DATE, brand STRING, "
    "standardModel STRING, osStandardVersion STRING, freq BIGINT, day DATE"
)

#: App keys as a list, or as a table with an ``appKey`` column and one row for each.
AppKeys = list[str] | DataFrame


def tracked_app_keys(activity: DataFrame) -> DataFrame:
    """The distinct app keys of an existing daily table, as the allow-list.

    They stay a table, so any number of apps can be tracked; Spark broadcasts
    it when it is small.
    """
    return activity.select("appKey").where(F.col("appKey").isNotNull()).distinct()


def keep_apps(rows: DataFrame, app_keys: AppKeys, column: str = "appKey") -> DataFrame:
    """Rows of the allow-listed apps (case and spaces count); re-sends and null devices stay.

    A list is inlined and so reaches the Parquet scan; a table is joined.
    """
    if isinstance(app_keys, DataFrame):
        keys = app_keys.select(F.col("appKey").alias("_tracked"))
        return rows.join(keys, F.col(column) == F.col("_tracked"), "left_semi")
    return rows.where(F.col(column).isin(list(app_keys)))


def count_events(
    flat: DataFrame,
    day: Column,
    tz: str = "UTC",
) -> DataFrame:
    """Count events per day folder and the eight flat fields.

    The receive time is reduced to a date before grouping, but the install
    time stays in milliseconds, so two installs on one day stay separate
    groups.  Null values group together.  Partial aggregation runs before the
    shuffle, so a device sending a large share of events is combined map-side.
    """
    return flat.groupBy(
        day.alias("day"),
        "tdid",
        "appKey",
        epoch_ms_to_date("receiveTime", tz).alias("receiveTime"),
        "platform",
        F.col("installTime").alias("installMs"),
        "brand",
        "standardModel",
        "osStandardVersion",
    ).agg(F.count(F.lit(1)).alias("freq"))


def finish_daily(counted: DataFrame, tz: str = "UTC", default_install: bool = True) -> DataFrame:
    """Turn counted groups into daily rows: install date, platform default, column order."""
    install = epoch_ms_to_date("installMs", tz)
    if default_install:
        install = F.coalesce(install, F.lit(EPOCH_DAY))
    return counted.select(
        "tdid",
        "appKey",
        "receiveTime",
        F.coalesce(F.col("platform"), F.lit(0)).cast("int").alias("platform"),
        install.alias("installTime"),
        "brand",
        "standardModel",
        "osStandardVersion",
        F.col("freq").cast("bigint").alias("freq"),
        "day",
    )


def daily_counts(raw: DataFrame, app_keys: AppKeys, day: Column, tz: str = "UTC") -> DataFrame:
    """Counts of the kept events: those of the allow-listed apps with a device id.

    Apps are matched after counting.  A join by app before it would let Spark
    count all events of one app in one task.  Spark still filters first when the
    apps are a list or a table that it knows to be small.
    """
    flat = flatten_events(raw.withColumn("_day", day), extra=["_day"])
    return keep_apps(count_events(flat.where(F.col("tdid").isNotNull()), F.col("_day"), tz), app_keys)


def daily_activity(
    raw: DataFrame,
    app_keys: AppKeys,
    tz: str = "UTC",
    day: str | Column | None = "log_day",
    default_install: bool = True,
) -> DataFrame:
    """Extract daily activity rows from the nested raw log.

    Keeps events of the allow-listed apps with a device id and counts them per
    day folder (``day``: a column of the raw log, or ``None`` for the receive
    date), device, app, receive date, platform, raw install time, brand,
    model and OS.  A missing install time becomes 1970-01-01 and a missing
    platform 0, unless ``default_install`` is False, which leaves the install
    date null.  The sum of ``freq`` equals the number of kept events.
    """
    if day is None:
        day_col = epoch_ms_to_date("receiveTime", tz)
    else:
        day_col = F.col(day) if isinstance(day, str) else day
    return finish_daily(daily_counts(raw, app_keys, day_col, tz), tz, default_install)


def rejected_events(raw: DataFrame, app_keys: AppKeys) -> DataFrame:
    """The raw rows the extraction drops, with the first rule that applies in ``reason``."""
    if isinstance(app_keys, DataFrame):
        keys = app_keys.select(F.col("appKey").alias("_tracked"))
        flagged = raw.join(keys, F.col("app.appKey") == F.col("_tracked"), "left")
        tracked = F.col("_tracked").isNotNull()
    else:
        flagged = raw
        tracked = F.coalesce(F.col("app.appKey").isin(list(app_keys)), F.lit(False))
    reason = F.when(~tracked, "untracked_app").when(F.col("tdid").isNull(), "null_tdid")
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*raw.columns, "reason")


def late_event_report(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per upload day: all events, late ones, early ones and the longest delay.

    A late event's receive date is before its upload day; an ahead event's is
    after it (a clock error).  Late days are the ones to re-extract.
    """
    received = epoch_ms_to_date("receiveTime", tz)
    delay = F.datediff(F.col("log_day"), received)
    return raw.groupBy("log_day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > 0).alias("late_events"),
        F.count_if(delay < 0).alias("ahead_events"),
        F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
    )


def event_dates_in_zone(raw: DataFrame, tz: str) -> DataFrame:
    """Receive and install calendar dates of each raw event in time zone ``tz``."""
    return raw.select(
        "eventId",
        epoch_ms_to_date("receiveTime", tz).alias("receive_date"),
        epoch_ms_to_date(F.col("app.installTime"), tz).alias("install_date"),
    )
