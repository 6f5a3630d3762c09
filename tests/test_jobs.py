"""Jobs as users start them: handovers between backfill and stream, entry points, enrichment."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from builders import d, raw_rows
from dormancy.__main__ import main
from dormancy.operators import enrich
from dormancy.operators.extract import DAILY_COLUMNS, daily_activity, tracked_app_keys
from dormancy.plans import model_jobs
from dormancy.plans.backfill import backfill_daily, read_daily_range
from dormancy.plans.extraction_jobs import write_partitioned
from dormancy.plans.study import DEFAULT_STUDY
from dormancy.streaming.daily import read_daily_table, start_daily_stream

DAY_MS = 86_400_000
BASE = 1_788_220_800_000  # 2026-09-01 00:00 UTC


def _events(spark, days, per_day, first=0, app="A"):
    rows = [
        (f"u{(first + n) % 3}", BASE + i * DAY_MS + (first + n) * 1000, 1, app, BASE - 10 * DAY_MS + n % 2, "m", d("2026-09-01") + dt.timedelta(days=i))
        for i in days
        for n in range(per_day)
    ]
    return raw_rows(spark, rows)


def _totals(table):
    return {r.day.day: r["sum(freq)"] for r in table.groupBy("day").sum("freq").collect()}


def _rows(table):
    return sorted(tuple(map(str, r)) for r in table.select(*DAILY_COLUMNS).collect())


def test_resume_ignores_days_of_an_earlier_finished_run(spark, scratch):
    old, new, target = (os.path.join(scratch, x) for x in ("old", "new", "daily"))
    _events(spark, range(4), 4).write.parquet(old)
    _events(spark, range(4), 9).write.parquet(new)
    span = ("2026-09-01", "2026-09-04", ["A"])
    backfill_daily(spark, old, target, *span, days_per_batch=1)
    backfill_daily(spark, new, target, *span, days_per_batch=1, max_batches=1)
    result = backfill_daily(spark, new, target, *span, days_per_batch=1, resume=True)
    assert result.days_skipped == [d("2026-09-01")]
    assert _totals(spark.read.parquet(target)) == {1: 9, 2: 9, 3: 9, 4: 9}


@pytest.mark.parametrize("publish", ["each_batch", "on_close"])
def test_streams_add_to_backfilled_days(spark, scratch, publish):
    raw, landing, target = (os.path.join(scratch, x) for x in ("raw", "landing", "daily"))
    early, late, later = _events(spark, range(3), 4), _events(spark, [2, 3], 3, first=4), _events(spark, [3, 4], 2, first=9)
    early.write.parquet(raw)
    backfill_daily(spark, raw, target, "2026-09-01", "2026-09-03", ["A"])
    late.write.parquet(landing)
    start_daily_stream(spark, landing, target, f"{scratch}/one", ["A"], publish=publish).awaitTermination()
    later.write.parquet(f"{landing}2")
    start_daily_stream(spark, f"{landing}2", target, f"{scratch}/two", ["A"]).awaitTermination()
    everything = daily_activity(early.union(late).union(later), ["A"])
    assert _rows(read_daily_table(spark, target)) == _rows(everything)

    backfill_daily(spark, raw, target, "2026-09-03", "2026-09-03", ["A"])
    assert _totals(read_daily_table(spark, target))[3] == 4


def test_no_kept_events_give_an_empty_table(spark, scratch):
    raw, target = os.path.join(scratch, "raw"), os.path.join(scratch, "daily")
    events = _events(spark, range(2), 3)
    events.write.parquet(raw)
    backfill_daily(spark, raw, target, "2026-09-01", "2026-09-02", ["other"])
    start_daily_stream(spark, raw, f"{target}2", f"{scratch}/c", ["other"]).awaitTermination()
    os.makedirs(f"{target}2", exist_ok=True)
    for table in (
        read_daily_range(spark, target, "2026-09-01", "2026-09-02"),
        read_daily_table(spark, f"{target}2"),
        write_partitioned(daily_activity(events, ["other"]), f"{target}3"),
    ):
        assert table.columns == DAILY_COLUMNS and table.count() == 0


def test_more_apps_than_a_list_would_hold(spark):
    keys = tracked_app_keys(spark.range(30_000).selectExpr("concat('K', id % 15000) AS appKey"))
    events = _events(spark, [0], 5, app="K14999").union(_events(spark, [0], 2, app="k1"))
    assert _totals(daily_activity(events, keys)) == {1: 5}


def test_entry_points_agree(spark, medium_dir):
    study = DEFAULT_STUDY.replace(retained_ratio=0.5, num_trees=5)
    whole = model_jobs.run_train_and_evaluate(spark, medium_dir, study).collect()
    assert model_jobs.run_churn_from_features(spark, medium_dir, study).collect() == whole
    assert model_jobs.churn_end_to_end(spark, medium_dir, study, 0.5).collect() == whole


def test_later_watch_day_is_scored_once(spark, small_dir):
    scored = model_jobs.run_score_new_watch_day(spark, small_dir, DEFAULT_STUDY.replace(retained_ratio=1.0))
    labeled = model_jobs.StudyInputs(spark, small_dir, DEFAULT_STUDY.replace(watch_day=model_jobs.TRANSFER_SCORE_WATCH_DAY)).labeled()
    keys = ["tdid", "standardModel", "tAliveTime", "label"]
    assert sorted(map(str, scored.select(keys).collect())) == sorted(map(str, labeled.select(keys).collect()))


def test_backfill_and_training_from_the_command_line(spark, medium_dir, scratch):
    target, features, out = (os.path.join(scratch, x) for x in ("daily", "features", "metrics"))
    main(["backfill_daily_activity", "--tables", medium_dir, "--start", "2026-09-12", "--end", "2026-09-13", "--target", target])
    assert {r.day for r in spark.read.parquet(target).select("day").distinct().collect()} == {d("2026-09-12"), d("2026-09-13")}
    main(["action_features", "--tables", medium_dir, "--target", features])
    main(["churn_from_features", "--tables", medium_dir, "--features", features, "--ratio", "0.5", "--output", out])
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(SystemExit):
        main(["label_balance", "--tables", medium_dir, "--features", features])


def test_enrichment_keeps_complete_rows(spark):
    features = spark.createDataFrame(
        [("u1", 1.0, 1.0, "m1"), ("u2", 2.0, 1.0, "m1"), ("u5", 5.0, 1.0, "m1"), ("u5", 5.0, 1.0, "m2"), ("u6", 6.0, 1.0, "m3"), ("u7", 7.0, 1.0, "m1"), ("u7", 7.0, 1.0, None)],
        "tdid STRING, tMin DOUBLE, fMin DOUBLE, standardModel STRING",
    )
    apps = spark.createDataFrame([("u1", 0.1), ("u2", math.nan), ("u5", 0.5), ("u6", 0.6)], "tdid STRING, game_share DOUBLE")
    devices = spark.createDataFrame([("m1", 1.0, "2"), ("m2", 2.0, None)], "standard_model STRING, price_range DOUBLE, RAM STRING")
    usage = spark.createDataFrame([("u1", " 7"), ("u1", " 7"), ("u2", "n/a"), ("u5", None)], "tdid STRING, initUsefreq STRING")

    merged = enrich.merge_features(features, apps, devices)
    assert sorted(tuple(r) for r in merged.select("tdid", "standardModel", "game_share", "price_range", "RAM").collect()) == [
        ("u1", "m1", 0.1, 1.0, "2"),
        ("u5", "m1", 0.5, 1.0, "2"),
    ]
    lenient = enrich.join_device_info_lenient(features, devices)
    assert sorted((r.tdid, r.price_range or 0.0) for r in lenient.collect()) == [
        ("u1", 1.0), ("u2", 1.0), ("u5", 1.0), ("u5", 2.0), ("u6", 0.0), ("u7", 0.0), ("u7", 1.0),
    ]
    first_week = {r.tdid: r.initUsefreq for r in enrich.join_initial_usage(features, usage).collect()}
    assert first_week == {"u1": 7.0, "u2": None, "u5": 2.0, "u6": 2.0, "u7": 2.0}


def test_enriched_forest_and_install_cohorts(spark, medium_dir):
    from dormancy.plans.feature_jobs import run_churned_users, run_label_features
    from dormancy.plans.retention_jobs import run_churn_by_install_cohort

    both = {r.model: r for r in model_jobs.run_enriched_forest(spark, medium_dir).collect()}
    action, enriched = both["action"], both["enriched"]
    assert (action.test_rows, action.tp + action.fn) == (enriched.test_rows, enriched.tp + enriched.fn)
    cohorts = run_churn_by_install_cohort(spark, medium_dir).collect()
    assert all(r.install_week is None or r.install_week.weekday() == 0 for r in cohorts)
    assert sum(r.users for r in cohorts) == run_label_features(spark, medium_dir).select("tdid").distinct().count()
    assert sum(r.churned_users for r in cohorts) == run_churned_users(spark, medium_dir).count()
