"""Training-set, model and evaluation jobs over a folder of tables."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.functions.parsing import os_version_code
from dormancy.operators import labels as lab
from dormancy.operators import metrics as met
from dormancy.operators import sampling as smp
from dormancy.operators import vectors as vec
from dormancy.operators.enrich import MISSING_INITIAL_USAGE
from dormancy.operators.model import ChurnModel, ForestParams, fit_churn_model
from dormancy.plans.enrichment_jobs import run_enriched_training_set
from dormancy.plans.feature_jobs import feature_count, rolling_labeled_features, save_feature_table
from dormancy.plans.study import (
    DECAY_COUNT,
    DECAY_FIRST_WATCH_DAY,
    DEFAULT_STUDY,
    TRANSFER_SCORE_WATCH_DAY,
    TRANSFER_TRAIN_WATCH_DAY,
    Study,
    StudyInputs,
)
from dormancy.sources.sinks import write_report, write_table
from dormancy.sources.tables import read_table
from dormancy.sources.workspace import new_run_folder, stored

METRIC_COLUMNS = ["auc", "precision", "recall", "f1", "tp", "fn", "fp", "tn", "test_rows"]


def forest_params(study: Study) -> ForestParams:
    """The forest settings of a study."""
    return ForestParams(study.num_trees, study.max_depth, study.max_categories, study.seed)


def training_set(labeled: DataFrame, ratio: float, study: Study) -> DataFrame:
    """Model rows (tdid, features, label): all churners, a ``ratio`` share of retained users.

    The features are the study's model columns.
    """
    return vec.feature_vectors(smp.downsample_retained(labeled, ratio, study.seed), study.model_columns)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint folder and read it back.

    The forest passes over its input many times; reading stored rows cuts
    the lineage, so a lost executor costs a re-read, not a recomputation.
    """
    path = new_run_folder(df.sparkSession, job)
    write_table(df, path)
    return read_table(df.sparkSession, path)


@dataclasses.dataclass
class Evaluation:
    model: ChurnModel
    scored: DataFrame
    metrics: DataFrame


def stable_layout(training: DataFrame, partitions: int) -> DataFrame:
    """Deal the training rows into a fixed number of partitions by their values.

    The forest draws its bootstrap samples per input partition, so a layout
    that depends only on the rows (not on the cluster or the stored files)
    makes a fitted forest, and its metrics, the same on any cluster.  Rows of
    one user spread over all partitions.
    """
    dealt = training.repartition(partitions, "tdid", "features", "label")
    return dealt.sortWithinPartitions("tdid", "label", "features")


def train_and_evaluate(training: DataFrame, study: Study) -> Evaluation:
    """Split users 70/30, fit on the training side, score and evaluate the test side."""
    rows = smp.train_test_split(stable_layout(training, study.training_partitions), study.train_share, study.seed)
    model = fit_churn_model(
        training, rows.where(F.col("split") == "train"), forest_params(study)
    )
    test = rows.where(F.col("split") == "test").drop("split")
    scored = model.score(test)
    report = met.model_report(scored).withColumnRenamed("rows", "test_rows")
    return Evaluation(model, scored, report.select(*METRIC_COLUMNS))


def evaluate_and_report(training: DataFrame, study: Study, job: str) -> DataFrame:
    """Train, evaluate, write the named metrics to a report folder named by run time."""
    spark = training.sparkSession
    evaluation = train_and_evaluate(materialize(training, f"{job}/training_set"), study)
    folder = write_report(evaluation.metrics, new_run_folder(spark, f"{job}/metrics"))
    return spark.read.schema(evaluation.metrics.schema).json(folder)


def run_feature_vectors(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Labeled rows as (tdid, eleven features in model order, label)."""
    return vec.feature_vectors(StudyInputs(spark, tables_dir, study).labeled())


def run_minmax_scaled_features(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Feature vectors with every position rescaled to [0, 1] over all rows."""
    return vec.minmax_scaled_features(run_feature_vectors(spark, tables_dir, study))


def run_categorical_feature_maps(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Features the forest treats as categorical and the index of each value."""
    return vec.categorical_feature_maps(
        run_feature_vectors(spark, tables_dir, study), max_categories=study.max_categories
    )


def run_downsample_retained(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Labeled rows with all churners and a ``retained_ratio`` share of retained users."""
    labeled = StudyInputs(spark, tables_dir, study).labeled()
    return smp.downsample_retained(labeled, study.retained_ratio, study.seed)


def run_training_set(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The model's training rows: every churned row and the sampled retained users, as vectors."""
    labeled = StudyInputs(spark, tables_dir, study).labeled()
    return training_set(labeled, study.retained_ratio, study)


def run_train_test_split(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Labeled rows with their side of the 70/30 user split."""
    labeled = StudyInputs(spark, tables_dir, study).labeled()
    return smp.train_test_split(labeled, study.train_share, study.seed)


def label_index(labeled: DataFrame) -> DataFrame:
    """Rows per label present and the index the label encoder gives it.

    The more frequent label gets index 0.0; on a tie label 0.0 does.  One
    global aggregation of two conditional counts, unpivoted to a row per
    label.
    """
    counts = labeled.agg(
        F.count_if(F.col("label") == 0.0).alias("r0"),
        F.count_if(F.col("label") == 1.0).alias("r1"),
    )
    rows = counts.select(
        F.expr(
            "stack(2, 0.0D, r0, CASE WHEN r0 >= r1 THEN 0.0D ELSE 1.0D END, "
            "1.0D, r1, CASE WHEN r0 >= r1 THEN 1.0D ELSE 0.0D END)"
        ).alias("label", "rows", "label_index")
    )
    return rows.where(F.col("rows") > 0).select(
        "label", F.col("rows").cast("bigint"), "label_index"
    )


def run_label_index(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Rows per label and the index the label encoder gives it."""
    return label_index(StudyInputs(spark, tables_dir, study).labeled())


def _evaluation(spark, tables_dir, study: Study, job: str) -> Evaluation:
    training = materialize(run_training_set(spark, tables_dir, study), f"{job}/training_set")
    return train_and_evaluate(training, study)


def run_train_and_evaluate(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Train on the rebalanced rows, evaluate on held-out users, write the metrics report."""
    StudyInputs(spark, tables_dir, study).check_coverage()
    training = run_training_set(spark, tables_dir, study)
    return evaluate_and_report(training, study, "train_and_evaluate")


def run_score_holdout(
    spark, tables_dir, study: Study = DEFAULT_STUDY, target: str | None = None
) -> DataFrame:
    """Prediction and churn probability of every held-out row.

    With ``target`` the predictions are also stored there as a table
    (replacing it) and returned read back.
    """
    scored = _evaluation(spark, tables_dir, study, "score_holdout").scored
    out = scored.select("tdid", "features", "label", "prediction", "churn_probability")
    if target is None:
        return out
    write_table(out, target)
    return read_table(spark, target)


def run_forest_summary(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Depth and node count of each tree of the fitted forest."""
    return _evaluation(spark, tables_dir, study, "forest_summary").model.tree_summary(spark)


def run_churn_probability_auc(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Probability AUC of the held-out rows beside the hard-prediction AUC."""
    evaluation = _evaluation(spark, tables_dir, study, "churn_probability_auc")
    scored = materialize(evaluation.scored, "churn_probability_auc/scored")
    auc_probability = met.probability_auc(scored)
    row = met.model_report(scored).select("auc", F.col("rows").alias("test_rows")).first()
    return spark.createDataFrame(
        [(auc_probability, row["auc"], row["test_rows"])],
        "auc_probability DOUBLE, auc DOUBLE, test_rows BIGINT",
    )


def run_save_churn_model(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Fit and save the churn model; return where it went and what it encodes."""
    evaluation = _evaluation(spark, tables_dir, study, "save_churn_model")
    path = new_run_folder(spark, "churn_model")
    evaluation.model.save(path)
    loaded = ChurnModel.load(path)
    categorical = loaded.pipeline.stages[1].categoryMaps
    return spark.createDataFrame(
        [
            (
                path,
                [float(x) for x in loaded.labels],
                loaded.churn_index,
                sorted(int(k) for k in categorical),
                loaded.forest.getNumTrees,
            )
        ],
        "model_path STRING, labels ARRAY<DOUBLE>, churn_index INT, "
        "categorical_features ARRAY<INT>, trees INT",
    )


def score_new_watch_day(
    spark: SparkSession,
    tables_dir: str,
    study: Study,
    train_watch_day: dt.date,
    score_watch_day: dt.date,
) -> DataFrame:
    """Train at one watch day, save the model, load it and score a later watch day.

    The later rows are scored whole (no down-sampling); feature values never
    seen in training, including new categories, are scored, not rejected.
    """
    trained = _evaluation(spark, tables_dir, study.replace(watch_day=train_watch_day), "score_new")
    path = new_run_folder(spark, "churn_model")
    trained.model.save(path)
    model = ChurnModel.load(path)
    later = StudyInputs(spark, tables_dir, study.replace(watch_day=score_watch_day)).labeled()
    rows = later.select("tdid", "standardModel", "tAliveTime", "label", vec.feature_array(study.model_columns).alias("features"))
    return model.score(rows).select(
        "tdid", "standardModel", "tAliveTime", "label", "prediction", "churn_probability"
    )


def run_score_new_watch_day(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Scores of the later watch day's users by the model trained at the earlier one."""
    return score_new_watch_day(
        spark, tables_dir, study, TRANSFER_TRAIN_WATCH_DAY, TRANSFER_SCORE_WATCH_DAY
    )


def churn_from_features(
    spark: SparkSession, feature_path: str, tables_dir: str, study: Study
) -> DataFrame:
    """Train and evaluate from a saved feature table plus the activity table for labels.

    A label-window day without data is logged: users look churned on it.
    """
    inputs = StudyInputs(spark, tables_dir, study)
    inputs.check_coverage()
    features = read_table(spark, feature_path)
    labeled = lab.label_features(features, lab.active_users(inputs.lookahead()))
    return evaluate_and_report(
        training_set(labeled, study.retained_ratio, study), study, "churn_from_features"
    )


def run_churn_from_features(
    spark, tables_dir, study: Study = DEFAULT_STUDY, features_path: str | None = None
) -> DataFrame:
    """Entry point: saved features, labels from activity, model metrics.

    Without ``features_path`` the features are computed and saved first.
    """
    if features_path:
        return churn_from_features(spark, features_path, tables_dir, study)
    features = StudyInputs(spark, tables_dir, study).features()
    path = new_run_folder(spark, "action_features")
    save_feature_table(features, path, study.feature_files)
    return churn_from_features(spark, path, tables_dir, study)


END_TO_END_RATIO = 0.5


def churn_end_to_end(spark: SparkSession, tables_dir: str, study: Study, ratio: float) -> DataFrame:
    """Daily activity to saved features, count report, labels, rebalanced training, metrics.

    A label-window day without data is logged: users look churned on it.
    """
    inputs = StudyInputs(spark, tables_dir, study)
    inputs.check_coverage()
    features = save_feature_table(
        inputs.features(), new_run_folder(spark, "action_features"), study.feature_files
    )
    write_report(feature_count(features), new_run_folder(spark, "feature_count_report"))
    labeled = lab.label_features(features, lab.active_users(inputs.lookahead()))
    return evaluate_and_report(training_set(labeled, ratio, study), study, "churn_end_to_end")


def run_churn_end_to_end(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Entry point: features, count report, labels, rebalanced training and metrics in one run."""
    return churn_end_to_end(spark, tables_dir, study, END_TO_END_RATIO)


def score_report_by_watch_day(
    spark: SparkSession,
    tables_dir: str,
    study: Study,
    train_watch_day: dt.date,
    first: dt.date,
    count: int,
) -> DataFrame:
    """Metrics of a model trained at one watch day on each watch day of a later daily series.

    The series starts no earlier than the training label window's end, so
    the model never saw the outcomes it is scored on.  All watch days are
    labeled in one pass (each daily row tagged with the windows containing
    it) and scored by the one model; the metrics are one aggregation grouped
    by watch day.
    """
    if first < train_watch_day + dt.timedelta(days=study.label_period):
        raise ValueError("scored watch days must start after the training label window")
    trained = _evaluation(spark, tables_dir, study.replace(watch_day=train_watch_day), "decay")
    inputs = StudyInputs(spark, tables_dir, study)
    later = rolling_labeled_features(inputs.activity, inputs.app_key, first, 1, count, study)
    rows = later.select("watch_day", "tdid", "label", vec.feature_array(study.model_columns).alias("features"))
    scored = trained.model.score(rows)
    return met.model_report(scored, by=["watch_day"])


def run_score_report_by_watch_day(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Metrics of the model trained at the transfer watch day on each later day of the series."""
    return score_report_by_watch_day(
        spark, tables_dir, study, TRANSFER_TRAIN_WATCH_DAY, DECAY_FIRST_WATCH_DAY, DECAY_COUNT
    )


#: What the enriched model sees beside the action features.
ENRICHED_FEATURES = [
    *vec.MODEL_FEATURES,
    "game_share",
    "finance_share",
    "social_share",
    "price_range",
    "hardware_type",
    "initUsefreq",
    "os_code",
]


def run_enriched_forest(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Metrics of the action features' forest and of one that also sees app
    profile, device, first-week usage and OS version, on the same users."""
    codes = (
        StudyInputs(spark, tables_dir, study)
        .lookback()
        .groupBy("tdid")
        .agg(F.max(os_version_code("osStandardVersion")).alias("os_code"))
    )
    rows = run_enriched_training_set(spark, tables_dir, study).join(codes, "tdid")
    rows = rows.withColumn("initUsefreq", F.coalesce("initUsefreq", F.lit(MISSING_INITIAL_USAGE)))
    kept = stored(smp.downsample_retained(rows, END_TO_END_RATIO, study.seed), "enriched_forest")
    reports = [
        train_and_evaluate(vec.feature_vectors(kept, columns), study).metrics.select(F.lit(name).alias("model"), "*")
        for name, columns in (("action", vec.MODEL_FEATURES), ("enriched", ENRICHED_FEATURES))
    ]
    both = reports[0].unionByName(reports[1])
    folder = write_report(both, new_run_folder(spark, "enriched_forest/metrics"))
    return spark.read.schema(both.schema).json(folder)


def run_probability_calibration(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Observed churn rate per tenth of predicted churn probability on the held-out rows."""
    scored = _evaluation(spark, tables_dir, study, "probability_calibration").scored
    return met.calibration(scored)
