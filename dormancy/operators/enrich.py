"""Enrichment of feature rows with app profiles, device attributes and first-week usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormancy.functions.dates import date_literal
from dormancy.functions.parsing import os_version_code, parse_decimal
from dormancy.operators.extract import EPOCH_DAY

# Columns the model does not use; dropped before enrichment.
UNUSED_FEATURES = ["tMin", "fMin"]

DEVICE_ATTRIBUTES = ["price_range", "hardware_type", "network_type", "RAM"]

MISSING_INITIAL_USAGE = 2.0


def select_features(features: DataFrame, drop: list[str] = UNUSED_FEATURES) -> DataFrame:
    """Feature rows without the columns the model does not use."""
    return features.drop(*drop)


def drop_incomplete(df: DataFrame, optional: list[str] = ()) -> DataFrame:
    """Drop rows with a null in any column or NaN in any floating-point column.

    An empty string is a value, not a gap, and stays.  ``optional`` columns
    may have gaps.
    """
    cond = F.lit(True)
    for field in df.schema.fields:
        if field.name in optional:
            continue
        c = F.col(f"`{field.name}`")
        ok = c.isNotNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.where(cond)


def join_app_features(features: DataFrame, apps: DataFrame) -> DataFrame:
    """Add the user's app profile columns; users without a profile are dropped.

    Both tables grow with the number of users, so this is a shuffle join on
    ``tdid`` (the feature side is usually already partitioned by it).
    """
    return features.join(apps, "tdid", "inner")


def join_device_info(features: DataFrame, devices: DataFrame) -> DataFrame:
    """Add device attributes by exact model name, keeping both model columns.

    Rows without a device are dropped.  Spark broadcasts the device table when
    its size in bytes allows that, and otherwise splits very popular models.
    """
    return features.join(devices, features["standardModel"] == devices["standard_model"], "inner")


def join_device_info_lenient(features: DataFrame, devices: DataFrame) -> DataFrame:
    """Add device attributes where known, then drop both model names and repeats.

    Rows without a known device keep nulls.  Equal rows are kept once
    (null equals null, NaN equals NaN), so two profiles of a user that
    differ only in model name and share the device attributes become one.
    """
    joined = features.join(devices, features["standardModel"] == devices["standard_model"], "left")
    return joined.drop("standardModel", "standard_model").distinct()


def join_initial_usage(features: DataFrame, usage: DataFrame) -> DataFrame:
    """Add ``initUsefreq`` as a number: 2.0 when missing, null when unreadable.

    Exports of one device are copies of each other, so they are reduced to
    one row per device; aggregating by ``tdid`` (rather than a distinct over
    both columns) leaves the usage side partitioned like the features, so
    the join needs no further shuffle, and every feature row stays one row.
    """
    first_week = usage.groupBy("tdid").agg(F.max("initUsefreq").alias("_raw"))
    joined = features.join(first_week, "tdid", "left")
    value = F.when(F.col("_raw").isNull(), F.lit(MISSING_INITIAL_USAGE)).otherwise(
        parse_decimal("_raw")
    )
    return joined.withColumn("initUsefreq", value).drop("_raw")


def first_week_usage(activity: DataFrame, app_key: str, first, last) -> DataFrame:
    """(tdid, initUsefreq): events in the seven days from a user's install day, as text.

    The install day is the earliest install date that any of the user's rows
    reports; 1970-01-01 stands for a missing one.  Only users installed from
    ``first`` to ``last`` are listed.  Rows are summed per user and day before
    the window, which therefore holds at most one row per day of the history.
    """
    rows = activity.where((F.col("appKey") == F.lit(app_key)) & F.col("tdid").isNotNull())
    known = F.when(F.col("installTime") != F.lit(EPOCH_DAY), F.col("installTime"))
    daily = rows.groupBy("tdid", "receiveTime").agg(F.sum("freq").alias("freq"), F.min(known).alias("installed"))
    installed = daily.withColumn("installed", F.min("installed").over(Window.partitionBy("tdid")))
    in_week = F.datediff("receiveTime", "installed").between(0, 6)
    return (
        installed.where(F.col("installed").between(date_literal(first), date_literal(last)))
        .groupBy("tdid")
        .agg(F.coalesce(F.sum(F.when(in_week, F.col("freq"))), F.lit(0)).cast("string").alias("initUsefreq"))
    )


def merge_features(features: DataFrame, apps: DataFrame, devices: DataFrame) -> DataFrame:
    """Features without tMin/fMin, plus app profile and device attributes, complete rows only."""
    merged = join_device_info(join_app_features(select_features(features), apps), devices)
    return drop_incomplete(merged)


def device_ram_numeric(devices: DataFrame) -> DataFrame:
    """The device table's memory text as gigabytes (null when not a plain number)."""
    return devices.select("standard_model", "RAM", parse_decimal("RAM").alias("ram_gb"))
