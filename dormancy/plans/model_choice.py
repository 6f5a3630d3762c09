"""Jobs that compare churn models: across apps, across observation lengths, and week by week."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.operators import metrics as met
from dormancy.operators import vectors as vec
from dormancy.operators.labels import CHURNED, active_users, label_features
from dormancy.operators.model import ChurnModel, fit_churn_model
from dormancy.operators.sampling import downsample_retained, split_column
from dormancy.operators.windows import watch_day_series
from dormancy.plans.feature_jobs import run_features_all_apps, run_features_multi_window, run_features_rolling_watch_days
from dormancy.plans.model_jobs import END_TO_END_RATIO, forest_params, stable_layout
from dormancy.plans.study import (
    DEFAULT_STUDY,
    SERIES_COUNT,
    SERIES_FIRST_WATCH_DAY,
    SERIES_STEP_DAYS,
    Study,
    StudyInputs,
)
from dormancy.sources.sinks import folder_names, mark_path
from dormancy.sources.tables import scan_day_range
from dormancy.sources.workspace import new_run_folder, stored

#: Observation lengths to choose from, in days.
CANDIDATE_PERIODS = [14, 21, 30]


def _fit_if_learnable(rows: DataFrame, study: Study) -> ChurnModel | None:
    """A forest fitted on ``rows``, or None if they hold fewer than two labels."""
    if rows.select("label").distinct().count() < 2:
        return None
    training = stable_layout(rows.select("tdid", "features", "label"), study.training_partitions)
    return fit_churn_model(training, training, forest_params(study))


def _with_sides(labeled: DataFrame, by: str, study: Study) -> DataFrame:
    """(by, tdid, features, label, split) of labeled rows; a user is on one side under every ``by``."""
    split = split_column(study.train_share, study.seed).alias("split")
    return labeled.select(by, "tdid", vec.feature_array(study.model_columns).alias("features"), "label", split)


def run_cross_app_models(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """How well a churn model of each app predicts the users of every app.

    One row for each pair of apps.  No user of the training side is scored, in
    any app.  The AUC is null if the training or the scored rows hold a single label.
    """
    activity = StudyInputs(spark, tables_dir, study).activity
    until = study.watch_day + dt.timedelta(days=study.label_period - 1)
    active = active_users(scan_day_range(activity, study.watch_day, until), by=["appKey"])
    labeled = label_features(run_features_all_apps(spark, tables_dir, study), active, by=["appKey"])
    rows = stored(_with_sides(labeled, "appKey", study), "cross_app_models")
    test = rows.where("split = 'test'")

    # One row for each tracked app.
    apps = sorted(r[0] for r in activity.where("appKey IS NOT NULL").select("appKey").distinct().collect())
    counts = test.groupBy("appKey").agg(F.count("*").alias("n"), F.count_if(F.col("label") == CHURNED).alias("churned"))
    sizes = {r["appKey"]: (r["n"], r["churned"]) for r in counts.collect()}
    report = []
    for app in apps:
        own = rows.where((F.col("appKey") == app) & (F.col("split") == "train"))
        model = _fit_if_learnable(downsample_retained(own, END_TO_END_RATIO, study.seed), study)
        areas = met.grouped_auc(model.score(test), ["appKey"]).collect() if model else []
        auc = {r["appKey"]: r["auc"] for r in areas}
        report += [(app, other, *sizes.get(other, (0, 0)), auc.get(other)) for other in apps]
    return spark.createDataFrame(
        report, "train_app STRING, test_app STRING, test_rows BIGINT, churned_rows BIGINT, auc_probability DOUBLE"
    )


def run_choose_observation_period(
    spark, tables_dir, study: Study = DEFAULT_STUDY, periods: list[int] = CANDIDATE_PERIODS
) -> DataFrame:
    """Compare forests that see different numbers of past days, on the same held-out users.

    A longer period establishes more users, so only test users with features
    under every period are compared, each by the riskiest of their rows.
    """
    features = run_features_multi_window(spark, tables_dir, study, periods)
    labeled = label_features(features, active_users(StudyInputs(spark, tables_dir, study).lookahead()))
    rows = stored(_with_sides(labeled, "period", study), "choose_observation_period")
    users = rows.groupBy("period").agg(
        F.count_distinct("tdid").alias("users"),
        F.count_distinct(F.when(F.col("label") == CHURNED, F.col("tdid"))).alias("churned"),
    )
    sizes = {r["period"]: (r["users"], r["churned"]) for r in users.collect()}
    test = rows.where("split = 'test'")
    shared = test.groupBy("tdid").agg(F.count_distinct("period").alias("n")).where(F.col("n") == len(periods)).select("tdid")
    test = stored(test.join(shared, "tdid"), "choose_observation_period_test")
    test_users = test.select("tdid").distinct().count()

    areas = {}
    for period in periods:
        own = rows.where((F.col("period") == period) & (F.col("split") == "train"))
        model = _fit_if_learnable(downsample_retained(own, END_TO_END_RATIO, study.seed), study)
        if model:
            scored = model.score(test.where(F.col("period") == period))
            risks = scored.groupBy("tdid", "label").agg(F.max("churn_probability").alias("churn_probability"))
            areas[period] = met.probability_auc(risks)
    best = max((p for p in periods if areas.get(p) is not None), key=lambda p: (areas[p], -p), default=None)
    report = [(p, *sizes.get(p, (0, 0)), test_users, areas.get(p), p == best) for p in periods]
    return spark.createDataFrame(
        report, "period INT, labeled_users BIGINT, churned_users BIGINT, test_users BIGINT, auc DOUBLE, best BOOLEAN"
    )


def promote_model(spark: SparkSession, model: ChurnModel, folder: str, trained_on: dt.date) -> None:
    """Save a model and put it in use in place of the last one.

    The mark that puts it in use comes last, so readers never load half a model.
    """
    model.save(f"{folder}/{trained_on.isoformat()}")
    mark_path(spark, f"{folder}/{trained_on.isoformat()}.in_use")


def model_in_use(spark: SparkSession, folder: str) -> tuple[dt.date, ChurnModel] | None:
    """The newest promoted model and the watch day that it was trained on."""
    newest = max(folder_names(spark, f"{folder}/*.in_use"), default=None)
    if newest is None:
        return None
    day = newest.removesuffix(".in_use")
    return dt.date.fromisoformat(day), ChurnModel.load(f"{folder}/{day}")


def promote_weekly(rows: DataFrame, watch_days: list[dt.date], study: Study, folder: str) -> DataFrame:
    """Compare the model in use with a newly trained one at each watch day but the first.

    ``rows`` are (watch_day, tdid, features, label).  Both score all users of the
    watch day; the new one was trained on the watch day before.  It takes over
    if its AUC is higher, or if there is no model yet.
    """
    spark = rows.sparkSession
    report = []
    for before, watch_day in pairwise(watch_days):
        current = rows.where(F.col("watch_day") == F.lit(watch_day))
        kept = downsample_retained(rows.where(F.col("watch_day") == F.lit(before)), study.retained_ratio, study.seed)
        challenger, champion = _fit_if_learnable(kept, study), model_in_use(spark, folder)
        new_auc = met.probability_auc(challenger.score(current)) if challenger else None
        old_day, old_auc = (champion[0], met.probability_auc(champion[1].score(current))) if champion else (None, None)
        better = new_auc is not None and old_auc is not None and new_auc > old_auc
        promoted = challenger is not None and (champion is None or better)
        if promoted:
            promote_model(spark, challenger, folder, before)
        report.append((watch_day, old_day, old_auc, new_auc, promoted))
    return spark.createDataFrame(
        report, "watch_day DATE, champion_day DATE, champion_auc DOUBLE, challenger_auc DOUBLE, promoted BOOLEAN"
    )


def run_promote_better_model(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Retrain every week, and replace the model in use only by one that predicts the week better."""
    labeled = run_features_rolling_watch_days(spark, tables_dir, study)
    features = vec.feature_array(study.model_columns).alias("features")
    rows = stored(labeled.select("watch_day", "tdid", features, "label"), "promote_better_model")
    watch_days = watch_day_series(SERIES_FIRST_WATCH_DAY, SERIES_STEP_DAYS, SERIES_COUNT)
    return promote_weekly(rows, watch_days, study, new_run_folder(spark, "promoted_models"))
