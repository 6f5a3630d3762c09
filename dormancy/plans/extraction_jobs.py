"""Extraction jobs: from the raw event log to the day-partitioned activity table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.operators import extract as ext
from dormancy.operators.features import action_features
from dormancy.operators.windows import lookback_window
from dormancy.plans.study import DEFAULT_STUDY, RAW_WATCH_DAY, Study
from dormancy.sources.raw_events import flatten_events, read_raw_events
from dormancy.sources.sinks import write_table
from dormancy.sources.tables import TableFolder, read_table
from dormancy.sources.workspace import new_run_folder, stored


def write_partitioned(df: DataFrame, path: str) -> DataFrame:
    """Write a new ``day``-partitioned table and return it read back.

    The rows are rebalanced by ``day`` before the write: adaptive execution
    packs small days into one file each and splits a large day across
    several tasks and files of the advisory partition size, so file sizes
    follow the data instead of a fixed count.
    """
    df.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class RawInputs:
    """The raw log of a table folder and the allow-list from its daily table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables = TableFolder(spark, tables_dir)
        self._keys: DataFrame | None = None

    def raw(self, start=None, end=None) -> DataFrame:
        return read_raw_events(self.spark, self.tables.path("app_events"), start, end)

    @property
    def app_keys(self) -> DataFrame:
        if self._keys is None:
            self._keys = stored(ext.tracked_app_keys(self.tables["activity_days"]), "tracked_apps")
        return self._keys


def run_flatten_events(spark, tables_dir) -> DataFrame:
    """The whole raw log as eight flat columns, one row per received event."""
    return flatten_events(RawInputs(spark, tables_dir).raw())


def run_allowed_app_events(spark, tables_dir) -> DataFrame:
    """Flattened raw events of the tracked apps only (exact key match), before counting."""
    inputs = RawInputs(spark, tables_dir)
    return ext.keep_apps(flatten_events(inputs.raw()), inputs.app_keys)


def run_extract_daily_activity(spark, tables_dir, tz: str = "UTC") -> DataFrame:
    """Extract the whole raw log into a new day-partitioned table; return it."""
    inputs = RawInputs(spark, tables_dir)
    daily = ext.daily_activity(inputs.raw(), inputs.app_keys, tz)
    return write_partitioned(daily, new_run_folder(spark, "daily_activity"))


def run_extract_keep_null_install(spark, tables_dir, tz: str = "UTC") -> DataFrame:
    """Extraction that leaves a missing install time null instead of 1970-01-01."""
    inputs = RawInputs(spark, tables_dir)
    return ext.daily_activity(inputs.raw(), inputs.app_keys, tz, default_install=False)


def extraction_rejects(raw: DataFrame, app_keys: ext.AppKeys, side_table: str) -> DataFrame:
    """Write dropped raw rows with their reason to ``side_table``; return counts by reason.

    One pass over the raw log writes the side table; the dropped counts come
    from that (much smaller) table and the kept count from the total row
    count, which Parquet answers from file footers.
    """
    write_table(ext.rejected_events(raw, app_keys), side_table)
    spark = raw.sparkSession
    dropped = {
        r["reason"]: r["events"]
        for r in read_table(spark, side_table).groupBy("reason").agg(F.count(F.lit(1)).alias("events")).collect()
    }
    total = raw.count()
    rows = [
        ("untracked_app", dropped.get("untracked_app", 0)),
        ("null_tdid", dropped.get("null_tdid", 0)),
        ("kept", total - sum(dropped.values())),
    ]
    return spark.createDataFrame(rows, "reason STRING, events BIGINT")


def run_extraction_rejects(spark, tables_dir) -> DataFrame:
    """Kept and dropped raw rows by reason; dropped rows go to a side table."""
    inputs = RawInputs(spark, tables_dir)
    return extraction_rejects(inputs.raw(), inputs.app_keys, new_run_folder(spark, "extraction_rejects"))


def run_late_event_report(spark, tables_dir) -> DataFrame:
    """Per upload day: events, late and early arrivals and the longest delay, to pick days to re-extract."""
    return ext.late_event_report(RawInputs(spark, tables_dir).raw())


def run_event_dates_in_zone(spark, tables_dir, tz: str = "Asia/Shanghai") -> DataFrame:
    """Receive and install calendar dates of every raw event in the zone ``tz``."""
    return ext.event_dates_in_zone(RawInputs(spark, tables_dir).raw(), tz)


def busiest_raw_app(raw: DataFrame, app_keys: ext.AppKeys) -> str:
    """The allow-listed app with the most raw events (ties: the smaller key)."""
    row = (
        ext.keep_apps(raw, app_keys, "app.appKey")
        .groupBy(F.col("app.appKey").alias("appKey"))
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("events").desc(), F.col("appKey").asc())
        .first()
    )
    if row is None:
        raise ValueError("no raw events of the tracked apps")
    return row["appKey"]


def features_from_raw(
    spark: SparkSession,
    raw_path: str,
    app_key: str,
    study: Study,
) -> DataFrame:
    """Extract only the observation days of one app from the raw log, then derive features.

    Only the upload days of the window are read, and only the app's events
    are extracted; the features then follow the same rules as on the stored
    daily table, including the received-before-the-watch-day rule.
    """
    w = study.watch_day
    raw = read_raw_events(
        spark, raw_path, w - dt.timedelta(days=study.period), w - dt.timedelta(days=1)
    )
    daily = ext.daily_activity(raw, [app_key], study.tz)
    window = lookback_window(daily, app_key, w, study.period)
    return action_features(window, w, study.period, study.min_active, study.min_tenure)


RAW_FEATURE_STUDY = DEFAULT_STUDY.replace(watch_day=RAW_WATCH_DAY)


def run_features_from_raw(spark, tables_dir, study: Study = RAW_FEATURE_STUDY) -> DataFrame:
    """Features of the tracked app with the most raw events, extracted straight from the raw log."""
    inputs = RawInputs(spark, tables_dir)
    app_key = study.app_key or busiest_raw_app(inputs.raw(), inputs.app_keys)
    return features_from_raw(spark, inputs.tables.path("app_events"), app_key, study)
