"""Feature and label jobs over a folder of tables (``activity_days.parquet`` ...).

Each ``run_*`` function takes a Spark session and the folder and returns a
DataFrame; study settings default to ``DEFAULT_STUDY``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.operators import features as feat
from dormancy.operators import labels as lab
from dormancy.operators import windows as win
from dormancy.plans.study import (
    DEFAULT_STUDY,
    SCAN_RANGE,
    SERIES_COUNT,
    SERIES_FIRST_WATCH_DAY,
    SERIES_STEP_DAYS,
    STANDARD_PERIODS,
    Study,
    StudyInputs,
)
from dormancy.sources.sinks import write_report, write_table
from dormancy.sources.tables import read_table, scan_day_range
from dormancy.sources.workspace import new_run_folder

FEATURE_TABLE_FILES = 6

LOG = logging.getLogger(__name__)


def run_scan_day_range(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = SCAN_RANGE[0],
    end: dt.date = SCAN_RANGE[1],
) -> DataFrame:
    """Daily rows of the day folders ``[start, end]``."""
    return scan_day_range(StudyInputs(spark, tables_dir).activity, start, end)


def run_lookback_window(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The study app's daily rows (busiest app by default) of the observation window before the watch day."""
    return StudyInputs(spark, tables_dir, study).lookback()


def run_lookahead_window(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The study app's daily rows (busiest app by default) of the label window from the watch day on."""
    return StudyInputs(spark, tables_dir, study).lookahead()


def run_window_coverage(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Rows per day over both windows; label days without data fail the check.

    The failed check is logged; ``require_label_coverage`` turns it into an
    error for jobs that must not label on missing days.
    """
    inputs = StudyInputs(spark, tables_dir, study)
    coverage = win.window_coverage(
        inputs.activity, inputs.app_key, study.watch_day, study.period, study.label_period
    )
    try:
        win.require_label_coverage(coverage)
    except win.CoverageError as failed:
        LOG.warning("window coverage check failed: %s", failed)
    return coverage


def _rollup(spark, tables_dir, study: Study) -> DataFrame:
    return feat.user_day_rollup(StudyInputs(spark, tables_dir, study).lookback())


def run_user_day_rollup(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Observation-window rows merged to one count per user, day, install date and model."""
    return _rollup(spark, tables_dir, study)


def run_activity_gaps(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Rolled-up rows with the days since each user's previous row."""
    return feat.activity_gaps(_rollup(spark, tables_dir, study))


def run_user_gap_stats(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Mean, maximum, minimum and population variance of each user's gaps."""
    return feat.user_gap_stats(_rollup(spark, tables_dir, study))


def run_user_frequency_stats(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Per-user statistics of daily counts, active rows and events per window day."""
    return feat.user_frequency_stats(_rollup(spark, tables_dir, study), study.period)


def _user_rows(spark, tables_dir, study: Study) -> DataFrame:
    # Rolling up merges rows but changes neither a user's latest day nor the
    # set of install dates, so recency and tenure read the window rows
    # directly and save the rollup's shuffle.
    return StudyInputs(spark, tables_dir, study).lookback().where(F.col("tdid").isNotNull())


def run_user_recency(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each user's last active day and its distance to the watch day."""
    return feat.user_recency(_user_rows(spark, tables_dir, study), study.watch_day)


def run_user_tenure(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Days from each of a user's install dates to the user's last active day."""
    return feat.user_tenure(_user_rows(spark, tables_dir, study))


def run_window_user_profiles(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Distinct (install date, model) pairs each user reported in the window."""
    return feat.window_user_profiles(StudyInputs(spark, tables_dir, study).lookback())


def run_user_timelines(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each user's ordered (day, count) timeline over the window."""
    return feat.user_timelines(_rollup(spark, tables_dir, study))


def save_feature_table(
    features: DataFrame, path: str, files: int | None = FEATURE_TABLE_FILES
) -> DataFrame:
    """Write the feature table (``files`` files) and return it read back.

    Six files suit a feature table of up to a few gigabytes; for larger
    tables pass ``None`` so adaptive execution sizes the files instead of
    funnelling the write through six tasks.  Reading the written table back
    cuts the lineage: later steps (counting, labeling, training) start from
    stored rows instead of recomputing.
    """
    write_table(features, path, files)
    return read_table(features.sparkSession, path)


def run_action_features(
    spark, tables_dir, study: Study = DEFAULT_STUDY, target: str | None = None
) -> DataFrame:
    """Compute the action features, store them at ``target``, and return the stored table.

    Without ``target`` the table goes to a new folder under the checkpoint
    folder; a given ``target`` is replaced.
    """
    features = StudyInputs(spark, tables_dir, study).features()
    path = target or new_run_folder(spark, "action_features")
    return save_feature_table(features, path, study.feature_files)


def feature_count(features: DataFrame) -> DataFrame:
    """One row: the number of feature rows."""
    return features.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def run_feature_count_report(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Count the feature rows and write the count to a report folder named by run time."""
    report = feature_count(StudyInputs(spark, tables_dir, study).features())
    folder = write_report(report, new_run_folder(spark, "feature_count_report"))
    return spark.read.schema("rows BIGINT").json(folder)


def run_features_multi_window(
    spark, tables_dir, study: Study = DEFAULT_STUDY, periods: list[int] = STANDARD_PERIODS
) -> DataFrame:
    """Features for several window lengths from one scan, tagged with ``period``."""
    inputs = StudyInputs(spark, tables_dir, study)
    rows = win.lookback_periods(inputs.activity, inputs.app_key, study.watch_day, periods)
    out = feat.action_features(
        rows, study.watch_day, F.col("period"), study.min_active, study.min_tenure, by=["period"]
    )
    return out.withColumn("period", F.col("period").cast("int"))


def run_features_all_apps(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Features for every app of the daily table at once, each app on its own rows."""
    activity = StudyInputs(spark, tables_dir, study).activity
    w = study.watch_day
    rows = activity.where(
        F.col("appKey").isNotNull()
        & F.col("day").between(F.lit(w - dt.timedelta(days=study.period)), F.lit(w - dt.timedelta(days=1)))
        & (F.col("receiveTime") < F.lit(w))
    )
    return feat.action_features(
        rows, w, study.period, study.min_active, study.min_tenure, by=["appKey"]
    )


def run_active_users(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Users of the study app active in the label window, label 0.0."""
    return lab.active_users(StudyInputs(spark, tables_dir, study).lookahead())


def run_label_features(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Feature rows with the churn label of the watch day."""
    return StudyInputs(spark, tables_dir, study).labeled()


def run_label_balance(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Rows and users per class of the labeled features."""
    return lab.label_balance(StudyInputs(spark, tables_dir, study).labeled())


def run_churned_users(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Established users who churned at the watch day, with their last active day."""
    return lab.churned_users(StudyInputs(spark, tables_dir, study).labeled(), study.watch_day)


def rolling_labeled_features(
    activity: DataFrame,
    app_key: str,
    first: dt.date,
    step_days: int,
    count: int,
    study: Study,
) -> DataFrame:
    """Labeled features for the watch days ``first + step_days * k``, ``k < count``.

    One scan covers all windows; each row is tagged with the watch days whose
    windows contain it, and ``watch_day`` becomes part of every key, so each
    watch day is computed only from its own windows.
    """
    back = win.lookback_series(activity, app_key, first, step_days, count, study.period)
    ahead = win.lookahead_series(activity, app_key, first, step_days, count, study.label_period)
    features = feat.action_features(
        back, F.col("watch_day"), study.period, study.min_active, study.min_tenure, by=["watch_day"]
    )
    return lab.label_features(features, lab.active_users(ahead, by=["watch_day"]), by=["watch_day"])


def run_features_rolling_watch_days(
    spark,
    tables_dir,
    study: Study = DEFAULT_STUDY,
    first: dt.date = SERIES_FIRST_WATCH_DAY,
    step_days: int = SERIES_STEP_DAYS,
    count: int = SERIES_COUNT,
) -> DataFrame:
    """Labeled features for every watch day of the weekly series, computed in one pass."""
    inputs = StudyInputs(spark, tables_dir, study)
    return rolling_labeled_features(inputs.activity, inputs.app_key, first, step_days, count, study)


def run_save_intermediates(
    spark, tables_dir, study: Study = DEFAULT_STUDY, target: str | None = None
) -> DataFrame:
    """Store the active-user labels and the labeled features; return the latter read back.

    Both tables go under ``target`` (``active_users`` and ``label_features``),
    replacing what an earlier run stored there; without ``target`` a new
    folder under the checkpoint folder is used.
    """
    inputs = StudyInputs(spark, tables_dir, study)
    folder = target or new_run_folder(spark, "intermediates")
    active = lab.active_users(inputs.lookahead())
    write_table(active, f"{folder}/active_users")
    labels = read_table(spark, f"{folder}/active_users")
    labeled = lab.label_features(inputs.features(), labels)
    write_table(labeled, f"{folder}/label_features")
    return read_table(spark, f"{folder}/label_features")
