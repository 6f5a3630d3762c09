"""Backtest, forest settings and risk list keep their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from dormancy.plans import forecast_jobs
from dormancy.plans.feature_jobs import run_features_rolling_watch_days


def test_backtest_covers_every_later_watch_day(spark, medium_dir):
    found = {r.watch_day: r for r in forecast_jobs.run_walk_forward_backtest(spark, medium_dir).collect()}
    labeled = run_features_rolling_watch_days(spark, medium_dir).groupBy("watch_day")
    counts = {r.watch_day: r for r in labeled.agg(F.count("*").alias("n"), F.sum("label").alias("churned")).collect()}
    assert len(found) == 16 and min(found) > min(counts)
    for day, r in found.items():
        assert (r.test_rows, r.churned_rows) == (counts[day].n, counts[day].churned)
        assert r.f1 is None or 0 <= r.f1 <= 1


def test_one_forest_setting_is_best(spark, medium_dir):
    rows = forecast_jobs.run_tune_forest(spark, medium_dir).collect()
    assert {(r.trees, r.depth) for r in rows} == {(t, d) for t in (20, 50) for d in (3, 5, 8)}
    (best,) = (r for r in rows if r.best)
    assert best.mean_auc == max(r.mean_auc for r in rows)


def test_risk_list_is_ranked(spark, medium_dir):
    rows = sorted(forecast_jobs.run_churn_risk_list(spark, medium_dir).collect(), key=lambda r: r.risk_rank)
    assert rows and [r.risk_rank for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r.churn_probability, r.tdid))
    assert len({r.tdid for r in rows}) == len(rows)


def test_ranks_over_many_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("score"), "id").repartition(9)
    found = forecast_jobs.ranked(rows, [F.col("score").desc(), F.col("id").asc()], "place").collect()
    expected = sorted(((i % 7, i) for i in range(1000)), key=lambda x: (-x[0], x[1]))
    assert [(r.score, r.id) for r in sorted(found, key=lambda r: r.place)] == expected
