"""Jobs around the churn forecast: backtest, choice of forest settings, and the risk list."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormancy.functions.hashing import unit_hash
from dormancy.operators import metrics as met
from dormancy.operators import vectors as vec
from dormancy.operators.labels import CHURNED
from dormancy.operators.model import ChurnModel, ForestParams, fit_churn_model
from dormancy.operators.sampling import DOWNSAMPLE_SALT
from dormancy.operators.windows import watch_day_series
from dormancy.plans.extraction_jobs import run_features_from_raw
from dormancy.plans.feature_jobs import run_features_rolling_watch_days
from dormancy.plans.model_jobs import (
    END_TO_END_RATIO,
    forest_params,
    run_training_set,
    stable_layout,
    train_and_evaluate,
)
from dormancy.plans.study import (
    DEFAULT_STUDY,
    RISK_SCORE_WATCH_DAY,
    RISK_TRAIN_WATCH_DAY,
    SERIES_COUNT,
    SERIES_FIRST_WATCH_DAY,
    SERIES_STEP_DAYS,
    Study,
    StudyInputs,
)
from dormancy.sources.sinks import write_table
from dormancy.sources.tables import read_table
from dormancy.sources.workspace import new_run_folder, stored

FOLDS = 3
TREES = (20, 50)
DEPTHS = (3, 5, 8)
#: Times that each feature is shuffled to see what predictions lose without it.
SHUFFLES = 10


def has_both_labels(rows: DataFrame) -> bool:
    """Whether labeled rows hold churned and retained users."""
    return rows.select("label").distinct().count() == 2


def run_walk_forward_backtest(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Metrics of weekly retraining: each watch day is predicted from all earlier ones.

    Retained users are thinned out per watch day for training, never for
    scoring.  Metrics are null where the earlier rows hold a single label.
    """
    labeled = run_features_rolling_watch_days(spark, tables_dir, study)
    drawn = unit_hash(F.concat_ws(":", "watch_day", "tdid"), DOWNSAMPLE_SALT, study.seed) < study.retained_ratio
    features = vec.feature_array(study.model_columns).alias("features")
    rows = labeled.select("watch_day", "tdid", features, "label", ((F.col("label") == CHURNED) | drawn).alias("kept"))
    rows = stored(rows, "walk_forward_backtest")

    reports = []
    for watch_day in watch_day_series(SERIES_FIRST_WATCH_DAY, SERIES_STEP_DAYS, SERIES_COUNT)[1:]:
        earlier = rows.where((F.col("watch_day") < F.lit(watch_day)) & F.col("kept")).select("tdid", "features", "label")
        current = rows.where(F.col("watch_day") == F.lit(watch_day))
        fitted = has_both_labels(earlier)
        if fitted:
            training = stable_layout(earlier, study.training_partitions)
            scored = fit_churn_model(training, training, forest_params(study)).score(current)
        else:
            scored = current.withColumn("prediction", F.lit(0.0))
        figures = [F.when(F.lit(fitted), F.col(c)).alias(c) for c in ("auc", "precision", "recall", "f1")]
        reports.append(
            met.model_report(scored).select(
                F.lit(watch_day).alias("watch_day"),
                F.col("rows").alias("test_rows"),
                (F.col("tp") + F.col("fn")).alias("churned_rows"),
                *figures,
            )
        )
    return reduce(DataFrame.unionByName, reports)


def run_tune_forest(spark, tables_dir, study: Study = DEFAULT_STUDY, target: str | None = None) -> DataFrame:
    """Mean AUC of each forest size over three parts of the users, each scored by the others' forest.

    Turns with a single label on either side are left out.  The best setting is
    fitted on all rows and saved at ``target``.
    """
    fold = F.floor(unit_hash("tdid", "fold", study.seed) * FOLDS).cast("int")
    rows = stored(run_training_set(spark, tables_dir, study).withColumn("fold", fold), "tune_forest")
    turns = []
    for k in range(FOLDS):
        training = stable_layout(rows.where(F.col("fold") != k).drop("fold"), study.training_partitions)
        held_out = rows.where(F.col("fold") == k).drop("fold")
        if has_both_labels(training) and has_both_labels(held_out):
            turns.append((training, held_out))

    results = []
    for trees in TREES:
        for depth in DEPTHS:
            params = ForestParams(trees, depth, study.max_categories, study.seed)
            areas = [met.probability_auc(fit_churn_model(a, a, params).score(b)) for a, b in turns]
            results.append((trees, depth, sum(areas) / len(areas) if areas else None))
    best = max((r for r in results if r[2] is not None), key=lambda r: (r[2], -r[0], -r[1]), default=None)
    if best:
        training = stable_layout(rows.drop("fold"), study.training_partitions)
        params = ForestParams(best[0], best[1], study.max_categories, study.seed)
        fit_churn_model(training, training, params).save(target or new_run_folder(spark, "tuned_churn_model"))
    return spark.createDataFrame([(*r, r == best) for r in results], "trees INT, depth INT, mean_auc DOUBLE, best BOOLEAN")


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows from 1 in a total order without gathering them in one task.

    Rows are dealt into ranges of the order; each range is numbered by itself
    and moved up by the sizes of the ranges before it.
    """
    dealt = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranked")
    sizes = dealt.groupBy("_range").count()
    # One row for each range, however many rows the table has.
    before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    moved = dealt.withColumn("_place", place).join(F.broadcast(sizes.select("_range", before.alias("_before"))), "_range")
    return moved.withColumn(name, F.col("_place") + F.col("_before")).drop("_range", "_place", "_before")


def shuffled_copies(rows: DataFrame, column: str, copies: int, seed: int) -> DataFrame:
    """Every row ``copies`` times, each copy with the value that another row has in
    ``column``, as ``<column>_drawn``; ``copy`` numbers the copies from 0.

    Within a copy each row's value is drawn exactly once.  Rows are numbered in
    one random order, values in another, and equal numbers meet, so no task
    holds all rows.
    """
    numbered = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "shuffled_copies")
    total = numbered.count()
    every = numbered.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def dealt(side: str, *columns: str) -> DataFrame:
        drawn = every.select("copy", "_row", *columns, F.xxhash64("_row", "copy", F.lit(f"{side}:{seed}")).alias("_draw"))
        # All copies have equally many rows, so places in the whole order tell places within a copy.
        placed = ranked(drawn, [F.col("copy").asc(), F.col("_draw").asc(), F.col("_row").asc()], "_at")
        return placed.withColumn("_at", F.col("_at") - F.col("copy") * F.lit(total)).drop("_draw", "_row")

    values = dealt("values", column).withColumnRenamed(column, f"{column}_drawn")
    return dealt("rows", *rows.columns).join(values, ["copy", "_at"]).drop("_at")


def churn_drivers(model: ChurnModel, rows: DataFrame, names: list[str], copies: int, seed: int) -> DataFrame:
    """How much each feature adds to a model's AUC on ``rows`` (features, label).

    ``auc_drop`` is the mean loss of AUC when the feature's values are shuffled
    among the rows, over ``copies`` shuffles; ``driver_rank`` orders the features
    by it.  Both are null if the rows hold a single label.
    """
    at = F.col("feature_at")
    swapped = F.transform("features", lambda value, i: F.when(i == at, F.get("features_drawn", i)).otherwise(value))
    copied = shuffled_copies(rows.select("features", "label"), "features", copies, seed)
    copied = copied.withColumn("feature_at", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))))
    shuffled = copied.select("feature_at", "copy", swapped.alias("features"), "label")
    whole = rows.select(F.lit(-1).alias("feature_at"), F.lit(0).alias("copy"), "features", "label")
    # One row for each feature and copy.
    areas = met.grouped_auc(model.score(shuffled.unionByName(whole)), ["feature_at", "copy"]).collect()
    area = {(r["feature_at"], r["copy"]): r["auc"] for r in areas}
    base = area.get((-1, 0))
    if base is None:
        report = [(name, None, None) for name in names]
    else:
        drops = [sum(base - area[i, k] for k in range(copies)) / copies for i in range(len(names))]
        order = sorted(range(len(names)), key=lambda i: (-drops[i], i))
        report = [(name, drops[i], order.index(i) + 1) for i, name in enumerate(names)]
    return rows.sparkSession.createDataFrame(report, "feature STRING, auc_drop DOUBLE, driver_rank INT")


def run_churn_drivers(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """The features that churn predictions depend on, measured on held-out users."""
    training = stored(run_training_set(spark, tables_dir, study), "churn_drivers/training_set")
    evaluation = train_and_evaluate(training, study)
    test = evaluation.scored.select(vector_to_array("features").alias("features"), "label")
    return churn_drivers(evaluation.model, test, list(study.model_columns), SHUFFLES, study.seed)


def run_churn_risk_list(spark, tables_dir, study: Study = DEFAULT_STUDY, target: str | None = None) -> DataFrame:
    """Current users of the app by churn risk, scored straight from the raw event log.

    The model comes from the last watch day whose outcome is known, is saved and
    loaded again.  A user with several profiles counts with the riskiest one.
    The list replaces the table at ``target``.
    """
    app_key = StudyInputs(spark, tables_dir, study).app_key
    past = study.replace(app_key=app_key, watch_day=RISK_TRAIN_WATCH_DAY, retained_ratio=END_TO_END_RATIO)
    training = stored(run_training_set(spark, tables_dir, past), "churn_risk_list/training_set")
    model_path = new_run_folder(spark, "churn_model")
    train_and_evaluate(training, past).model.save(model_path)

    current = run_features_from_raw(spark, tables_dir, past.replace(watch_day=RISK_SCORE_WATCH_DAY))
    rows = current.select("tdid", "tNearUseDiff", vec.feature_array(study.model_columns).alias("features"))
    users = (
        ChurnModel.load(model_path)
        .score(rows)
        .groupBy("tdid")
        .agg(F.max("churn_probability").alias("churn_probability"), F.max("tNearUseDiff").alias("tNearUseDiff"))
    )
    listed = ranked(users, [F.col("churn_probability").desc(), F.col("tdid").asc()], "risk_rank")
    path = target or new_run_folder(spark, "churn_risk_list")
    write_table(listed.select("tdid", "churn_probability", F.col("risk_rank").cast("bigint"), "tNearUseDiff"), path)
    return read_table(spark, path)
