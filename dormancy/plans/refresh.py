"""Keep stored churn features of many watch days equal to the daily table they come from.

Late uploads and backfills replace single day folders of the daily table.  A
watch day depends only on the folders of its two windows, so a refresh
rebuilds the watch days that read a replaced folder and no others.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from dormancy.operators.features import FEATURE_TABLE_COLUMNS
from dormancy.operators.windows import watch_day_series
from dormancy.plans.feature_jobs import rolling_labeled_features
from dormancy.plans.study import DEFAULT_STUDY, SERIES_COUNT, SERIES_FIRST_WATCH_DAY, SERIES_STEP_DAYS, Study
from dormancy.sources.sinks import day_folder_files, path_exists, write_daily, write_table
from dormancy.sources.tables import read_table
from dormancy.streaming.daily import read_daily_table


def _folder_versions(spark: SparkSession, daily_path: str, days: list[dt.date]) -> dict[dt.date, str]:
    """A name for the present content of each day folder, from its file names alone.

    Every write gives its files new names, so a replaced folder gets a new version.
    """
    files = day_folder_files(spark, daily_path, days)
    return {day: hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest() for day, names in files.items() if names}


def _versions_read(spark: SparkSession, path: str) -> dict[dt.date, str]:
    """The day versions that the stored features were built from; none if a run broke off while noting them."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return {}
    return {r["day"]: r["version"] for r in read_table(spark, path).collect()}


def refresh_labeled_features(
    spark: SparkSession,
    daily_path: str,
    target: str,
    app_key: str,
    study: Study = DEFAULT_STUDY,
    first: dt.date = SERIES_FIRST_WATCH_DAY,
    step_days: int = SERIES_STEP_DAYS,
    count: int = SERIES_COUNT,
) -> list[dt.date]:
    """Bring the labeled features at ``target`` up to date; return the watch days rebuilt.

    ``daily_path`` is a table partitioned by ``day``.  The first run builds every
    watch day of the series, a later one those whose windows hold a day folder
    that was replaced, added or emptied since.  Versions are taken before the
    folders are read and noted after all features are written: a run that
    breaks off, or that a write overtakes, leaves its watch days to the next.
    One target belongs to one app, study and series.
    """
    watch_days = watch_day_series(first, step_days, count)
    start = watch_days[0] - dt.timedelta(days=study.period)
    n_days = (watch_days[-1] - start).days + study.label_period
    days = [start + dt.timedelta(days=i) for i in range(n_days)]
    known = _versions_read(spark, f"{target}/days_read")
    present = _folder_versions(spark, daily_path, days)
    changed = [day for day in days if known.get(day) != present.get(day)]

    def is_stale(watch_day: dt.date) -> bool:
        since = watch_day - dt.timedelta(days=study.period)
        until = watch_day + dt.timedelta(days=study.label_period - 1)
        return not known or any(since <= day <= until for day in changed)

    rebuilt = []
    # Stale watch days that follow each other share one scan and one write.
    for stale, run in groupby(watch_days, is_stale):
        run = list(run)
        if stale:
            daily = read_daily_table(spark, daily_path)
            features = rolling_labeled_features(daily, app_key, run[0], step_days, len(run), study)
            write_daily(features.withColumnRenamed("watch_day", "day"), f"{target}/features", run[0], run[-1], None)
            rebuilt += run
    if changed:
        versions = spark.createDataFrame(sorted(present.items()), "day DATE, version STRING")
        write_table(versions, f"{target}/days_read", 1)
    return rebuilt


def read_labeled_features(spark: SparkSession, target: str) -> DataFrame:
    """The stored labeled features of all watch days, also if there are none."""
    types = {"tdid": "STRING", "standardModel": "STRING", "fPeriodActive": "BIGINT"}
    columns = [f"{c} {types.get(c, 'DOUBLE')}" for c in FEATURE_TABLE_COLUMNS]
    schema = ", ".join(["day DATE", *columns, "label DOUBLE"])
    return spark.read.schema(schema).parquet(f"{target}/features").withColumnRenamed("day", "watch_day")
