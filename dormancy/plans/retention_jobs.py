"""Retention and churn-rate jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.operators import retention as ret
from dormancy.operators import windows as win
from dormancy.operators.labels import CHURNED
from dormancy.operators.vectors import MODEL_FEATURES
from dormancy.plans.feature_jobs import rolling_labeled_features, run_features_rolling_watch_days
from dormancy.plans.study import (
    DEFAULT_STUDY,
    OUTAGE_COUNT,
    OUTAGE_FIRST_WATCH_DAY,
    RETURN_COUNT,
    RETURN_WEEKS,
    SERIES_COUNT,
    SERIES_FIRST_WATCH_DAY,
    SERIES_STEP_DAYS,
    Study,
    StudyInputs,
)
from dormancy.sources.sinks import overwrite_days, write_table
from dormancy.sources.tables import read_table
from dormancy.sources.workspace import new_run_folder

#: Days that daily, weekly and monthly active users are counted over.
ACTIVE_RANGES = [1, 7, 30]

LOG = logging.getLogger(__name__)


def run_label_window_retention(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Share of established users active on each day after the watch day."""
    inputs = StudyInputs(spark, tables_dir, study)
    return ret.label_window_retention(
        inputs.features(), inputs.lookahead(), study.watch_day, study.label_period
    )


def run_install_cohort_retention(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Weekly install cohorts of the study's app over the whole activity history."""
    inputs = StudyInputs(spark, tables_dir, study)
    return ret.install_cohort_retention(inputs.activity, inputs.app_key)


def run_churn_rate_by_watch_day(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Churn rate of established users for each watch day of the weekly series."""
    return ret.churn_rate_by_watch_day(run_features_rolling_watch_days(spark, tables_dir, study))


def run_churn_by_device_segment(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Churn rate of the watch day's labeled users per device price band and hardware class."""
    inputs = StudyInputs(spark, tables_dir, study)
    return ret.churn_by_device_segment(inputs.labeled(), inputs.tables["device_models"])


def run_feature_drift_report(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Mean, spread and range of each model feature for every watch day of the weekly series."""
    return ret.feature_drift(run_features_rolling_watch_days(spark, tables_dir, study), MODEL_FEATURES)


def run_churn_by_install_cohort(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Churn rate of established users at the watch day, per week of install."""
    return ret.churn_by_install_cohort(StudyInputs(spark, tables_dir, study).labeled(), study.watch_day)


def run_churner_return_rate(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """How many churned users of each weekly watch day come back in the four weeks after."""
    inputs = StudyInputs(spark, tables_dir, study)
    series = (SERIES_FIRST_WATCH_DAY, SERIES_STEP_DAYS, RETURN_COUNT)
    labeled = rolling_labeled_features(inputs.activity, inputs.app_key, *series, study)
    churned = labeled.where(F.col("label") == CHURNED).select("watch_day", "tdid").distinct()
    later = win.lookahead_series(
        inputs.activity, inputs.app_key, *series, period=7 * RETURN_WEEKS, offset=study.label_period
    )
    return ret.churner_return_rate(churned, later, win.watch_day_series(*series), RETURN_WEEKS, study.label_period)


def run_labels_around_outages(
    spark, tables_dir, study: Study = DEFAULT_STUDY, target: str | None = None
) -> DataFrame:
    """Missing days and labeled rows per weekly watch day of a history with lost days.

    A watch day is usable if every day of both its windows has rows of the
    app.  The labeled features of the usable ones are stored at ``target``; the
    others are logged as failed checks and have null counts.
    """
    activity = StudyInputs(spark, tables_dir, study).tables["activity_outages"]
    app_key = study.app_key or win.busiest_app(activity)
    series = (OUTAGE_FIRST_WATCH_DAY, SERIES_STEP_DAYS, OUTAGE_COUNT)
    days = activity.where(F.col("appKey") == F.lit(app_key)).select("day").distinct()
    held = {row["day"] for row in days.collect()}

    coverage = []
    for watch_day in win.watch_day_series(*series):
        before, after = (
            sum(day not in held for day in win.watch_day_series(start, 1, length))
            for start, length in (
                (watch_day - dt.timedelta(days=study.period), study.period),
                (watch_day, study.label_period),
            )
        )
        coverage.append((watch_day, before, after, before == after == 0))
        if before or after:
            LOG.warning("watch day %s left out: %d observation and %d label days without data", *coverage[-1][:3])
    report = spark.createDataFrame(
        coverage, "watch_day DATE, missing_observation_days INT, missing_label_days INT, usable BOOLEAN"
    )
    usable = [row[0] for row in coverage if row[3]]
    labeled = rolling_labeled_features(activity, app_key, *series, study).where(F.col("watch_day").isin(usable))
    path = target or new_run_folder(spark, "labels_around_outages")
    write_table(labeled, path)
    counts = read_table(spark, path).groupBy("watch_day").agg(
        F.count("*").alias("rows"), F.count_if(F.col("label") == CHURNED).alias("churned")
    )
    return report.join(counts, "watch_day", "left").select(
        *report.columns,
        F.when(F.col("usable"), F.coalesce("rows", F.lit(0))).cast("bigint").alias("labeled_rows"),
        F.when(F.col("usable"), F.coalesce("churned", F.lit(0))).cast("bigint").alias("churned_rows"),
    )


def run_feature_distribution_shift(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """How far each model feature's distribution moved from one weekly watch day to the next."""
    labeled = run_features_rolling_watch_days(spark, tables_dir, study)
    watch_days = win.watch_day_series(SERIES_FIRST_WATCH_DAY, SERIES_STEP_DAYS, SERIES_COUNT)[1:]
    return ret.feature_distribution_shift(labeled, MODEL_FEATURES, watch_days, SERIES_STEP_DAYS)


def run_days_until_return(spark, tables_dir) -> DataFrame:
    """After how many days users come back, to judge when one is lost."""
    return ret.days_until_return(StudyInputs(spark, tables_dir).activity)


def store_user_sketches(activity: DataFrame, target: str) -> None:
    """Store the user summaries of each app and day of ``activity`` at ``target``.

    Summaries of other days stay as they are, so a day that is extracted again
    replaces only its own.
    """
    overwrite_days(ret.daily_user_sketches(activity), target, 1, files_per_day=None)


def run_active_users_any_range(spark, tables_dir, target: str | None = None) -> DataFrame:
    """Daily, weekly and monthly active users per app, from stored daily summaries."""
    path = target or new_run_folder(spark, "user_sketches")
    store_user_sketches(StudyInputs(spark, tables_dir).activity, path)
    return ret.active_users_by_range(read_table(spark, path), ACTIVE_RANGES)
