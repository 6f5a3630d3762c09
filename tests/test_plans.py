"""Physical plans: filters reach the scan, few shuffles, no Python in the hot path."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

from builders import raw_rows
from dormancy.operators.extract import daily_activity
from dormancy.operators.features import action_features
from dormancy.operators.windows import lookback_window
from dormancy.plans import feature_jobs
from dormancy.plans.enrichment_jobs import enrich_from_buckets
from dormancy.sources.raw_events import read_raw_events
from dormancy.sources.sinks import write_buckets


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_feature_plan_pushes_filters_and_combines_before_each_shuffle(spark, small_dir):
    activity = spark.read.parquet(os.path.join(small_dir, "activity_days.parquet"))
    features = action_features(lookback_window(activity, "X", "2026-08-15", 14), "2026-08-15", 14)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(features)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PushedFilters: [IsNotNull(appKey), IsNotNull(day), IsNotNull(receiveTime), EqualTo(appKey,X)" in plan
    assert "GreaterThanOrEqual(day,2026-08-01)" in plan
    # Profiles, rollup, user days, and the ordered window over the latter.
    assert plan.count("Arguments: hashpartitioning(") == 4
    assert plan.count("Arguments: [lag(") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_labeled_plan_has_no_python(spark, small_dir):
    plan = _plan(feature_jobs.run_label_features(spark, small_dir))
    assert "EvalPython" not in plan


def test_users_in_buckets_are_joined_without_a_shuffle(spark, small_dir, scratch):
    tables = {
        "labeled": feature_jobs.run_label_features(spark, small_dir),
        "apps": spark.read.parquet(os.path.join(small_dir, "app_features.parquet")),
        "usage": spark.read.parquet(os.path.join(small_dir, "initial_usage.parquet")),
    }
    stored = [write_buckets(rows, f"plan_{name}", f"{scratch}/{name}", buckets=3) for name, rows in tables.items()]
    devices = spark.read.parquet(os.path.join(small_dir, "device_models.parquet"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        plan = _plan(enrich_from_buckets(*stored, devices))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # Only the join by device model moves rows.
    shuffled = [line for line in plan.splitlines() if "Arguments: hashpartitioning(" in line]
    assert len(shuffled) == 2 and not any("tdid" in line for line in shuffled)
    assert plan.count("SelectedBucketsCount: 3 out of 3") == 3


def test_raw_scan_prunes_nested_columns_and_pushes_app_filter(spark, small_dir):
    raw = read_raw_events(spark, os.path.join(small_dir, "app_events.parquet"), "2026-09-10", "2026-09-20")
    plan = _plan(daily_activity(raw, ["K1", "K2"]))
    assert "In(app.appKey, [K1,K2])" in plan
    assert "GreaterThanOrEqual(log_day,2026-09-10)" in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "eventId" not in read_schema


def test_hot_device_is_combined_before_the_shuffle(spark):
    import collections
    import datetime as dt

    from builders import raw_rows

    day = dt.date(2026, 9, 1)
    base = 1_788_220_800_000
    rows = []
    for i in range(900):
        device = "rig" if i % 3 == 0 else f"u{i % 50}"
        rows.append((device, base + (i % 5) * 3_600_000, 1, "A", base, "m", day))
    raw = raw_rows(spark, rows).repartition(6)
    daily = daily_activity(raw, ["A"])
    got = {r.tdid: r.freq for r in daily.collect()}
    expected = collections.Counter(r[0] for r in rows)
    assert got == dict(expected)
    plan = _plan(daily)
    details = plan.split("\n\n")
    partial = next(i for i, d in enumerate(details) if "Functions [1]: [partial_count(1)]" in d)
    shuffle = next(i for i, d in enumerate(details) if "Arguments: hashpartitioning(" in d)
    final = next(i for i, d in enumerate(details) if "Functions [1]: [count(1)]" in d)
    assert partial < shuffle < final


def test_events_of_one_app_are_counted_in_many_tasks(spark):
    day = dt.date(2026, 9, 1)
    raw = raw_rows(spark, [(f"u{i}", 1_788_220_800_000, 1, "A", None, "m", day) for i in range(200)])
    # Spark can't tell that this table is short.
    apps = spark.range(3_000_000).selectExpr("'A' AS appKey").distinct()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counts = daily_activity(raw, apps)
        plan = _plan(counts)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert counts.count() == 200
    assert re.search(r"hashpartitioning\(\w+#\d+, tdid#", plan)
