"""The churn forest learns a planted rule, decodes labels, and persists."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dormancy.operators import metrics as met
from dormancy.operators.labels import SingleClassError
from dormancy.operators.model import ChurnModel, ForestParams, fit_churn_model
from dormancy.operators.sampling import train_test_split
from dormancy.operators.vectors import MODEL_FEATURES, categorical_feature_maps, minmax_scaled_features

RECENCY = MODEL_FEATURES.index("tNearUseDiff")
TOTAL = MODEL_FEATURES.index("fSum")


def _planted(spark, k: int):
    """Users 0-999: recency 1 + i % 14 and volume 3 + i % 11; churn when recency > k."""
    rows = []
    for i in range(1000):
        feats = [0.0] * len(MODEL_FEATURES)
        feats[RECENCY] = float(1 + i % 14)
        feats[TOTAL] = float(3 + i % 11)
        feats[MODEL_FEATURES.index("fPeriodActive")] = float(3 + i % 2)
        rows.append((f"user{i:04d}", feats, 1.0 if feats[RECENCY] > k else 0.0))
    return spark.createDataFrame(rows, "tdid STRING, features ARRAY<DOUBLE>, label DOUBLE")


@pytest.mark.parametrize("k", [10, 3])
def test_forest_recovers_planted_rule_in_either_majority(spark, k):
    data = _planted(spark, k)
    rows = train_test_split(data, 0.7, 7)
    model = fit_churn_model(data, rows.where("split = 'train'"), ForestParams(20, 5, 4, 7))
    scored = model.score(rows.where("split = 'test'").drop("split"))
    report = met.model_report(scored).first()
    assert report.auc >= 0.95
    churn_is_majority = k == 3
    assert model.labels[0] == ("1.0" if churn_is_majority else "0.0")
    assert met.probability_auc(scored) >= 0.95
    probs = scored.select(
        F.min("churn_probability").alias("lo"), F.max("churn_probability").alias("hi")
    ).first()
    assert 0.0 <= probs.lo <= probs.hi <= 1.0
    disagree = scored.where(
        ((F.col("churn_probability") > 0.5) & (F.col("prediction") != 1.0))
        | ((F.col("churn_probability") < 0.5) & (F.col("prediction") != 0.0))
    )
    assert disagree.count() == 0


def test_tree_summary_laws_and_persistence(spark, scratch):
    data = _planted(spark, 10)
    model = fit_churn_model(data, data, ForestParams(20, 5, 4, 3))
    trees = model.tree_summary(spark).collect()
    assert len(trees) == 20
    for t in trees:
        assert 0 <= t.depth <= 5
        assert t.nodes % 2 == 1
        assert 2 * t.depth + 1 <= t.nodes <= 2 ** (t.depth + 1) - 1
    path = os.path.join(scratch, "model")
    model.save(path)
    loaded = ChurnModel.load(path)
    a = model.score(data).select("tdid", "prediction", "churn_probability")
    b = loaded.score(data).select("tdid", "prediction", "churn_probability")
    assert a.exceptAll(b).count() == 0


def test_unseen_category_values_are_scored(spark):
    data = _planted(spark, 10)
    model = fit_churn_model(data, data, ForestParams(5, 3, 4, 3))
    unseen = spark.createDataFrame(
        [("new", [9.0] * len(MODEL_FEATURES), 0.0)], "tdid STRING, features ARRAY<DOUBLE>, label DOUBLE"
    )
    assert model.score(unseen).count() == 1


def test_single_class_input_fails_clearly(spark):
    data = _planted(spark, 100)
    with pytest.raises(SingleClassError):
        fit_churn_model(data, data)


def test_categorical_maps_and_scaling(spark):
    data = _planted(spark, 10)
    maps = {(r.feature, r.value): r.category for r in categorical_feature_maps(data).collect()}
    assert maps[("fPeriodActive", 3.0)] == 0 and maps[("fPeriodActive", 4.0)] == 1
    assert maps[("tMean", 0.0)] == 0
    assert not any(f == "tNearUseDiff" for f, _ in maps)
    scaled = minmax_scaled_features(data)
    values = [v for r in scaled.collect() for v in r.features]
    assert min(values) >= 0.0 and max(values) <= 1.0
    constant = scaled.select(F.col("features")[0].alias("x")).distinct().collect()
    assert [r.x for r in constant] == [0.5]


def test_decay_report_covers_every_scored_row(spark, odd_dir):
    import datetime as dt

    from dormancy.plans.feature_jobs import rolling_labeled_features
    from dormancy.plans.model_jobs import score_report_by_watch_day
    from dormancy.plans.study import DEFAULT_STUDY, StudyInputs

    first = dt.date(2026, 8, 8)
    report = score_report_by_watch_day(spark, odd_dir, DEFAULT_STUDY, dt.date(2026, 8, 1), first, 3)
    inputs = StudyInputs(spark, odd_dir)
    labeled = rolling_labeled_features(inputs.activity, inputs.app_key, first, 1, 3, DEFAULT_STUDY)
    expected = {r.watch_day: r["count"] for r in labeled.groupBy("watch_day").count().collect()}
    got = {r.watch_day: r for r in report.collect()}
    assert set(got) == set(expected)
    for day, r in got.items():
        assert r.tp + r.fn + r.fp + r.tn == r.rows == expected[day]
    with pytest.raises(ValueError):
        score_report_by_watch_day(spark, odd_dir, DEFAULT_STUDY, dt.date(2026, 8, 1), dt.date(2026, 8, 3), 2)


def test_holdout_scores_agree_with_the_metrics_report(spark, odd_dir):
    from dormancy.operators.sampling import split_column
    from dormancy.plans.model_jobs import run_score_holdout, run_train_and_evaluate
    from dormancy.plans.study import DEFAULT_STUDY

    scored = run_score_holdout(spark, odd_dir)
    report = run_train_and_evaluate(spark, odd_dir).first()
    counts = met.model_report(scored).first()
    assert (counts.tp, counts.fn, counts.fp, counts.tn) == (report.tp, report.fn, report.fp, report.tn)
    assert counts.rows == report.test_rows
    sides = scored.select(split_column(DEFAULT_STUDY.train_share, DEFAULT_STUDY.seed).alias("s")).distinct()
    assert [r.s for r in sides.collect()] in ([], ["test"])


def test_metrics_repeat_whatever_the_input_layout(spark):
    from dormancy.plans.model_jobs import train_and_evaluate
    from dormancy.plans.study import DEFAULT_STUDY

    data = _planted(spark, 7)
    study = DEFAULT_STUDY.replace(num_trees=5, max_depth=3)
    first = train_and_evaluate(data, study).metrics.first()
    assert train_and_evaluate(data.repartition(7), study).metrics.first() == first
    assert train_and_evaluate(data.coalesce(1), study).metrics.first() == first
