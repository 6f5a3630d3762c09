"""Sessions, devices, alerts, running totals and churn drivers against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import activity_rows, d, raw_rows
from dormancy.operators import metrics, retention, usage
from dormancy.operators.model import fit_churn_model
from dormancy.operators.running import running_totals
from dormancy.plans.forecast_jobs import churn_drivers, shuffled_copies
from dormancy.plans.retention_jobs import store_user_sketches
from dormancy.streaming.alerts import read_alerts, start_alert_stream

MINUTE = 60_000


def test_sessions_equal_a_loop_over_each_users_events(spark):
    draw = random.Random(1)
    events = []
    for user in ("u1", "u2", None):
        at = -200 * MINUTE
        for _ in range(60):
            at += draw.choice([0, 1, 5, 29 * MINUTE, 30 * MINUTE - 1, 30 * MINUTE, 31 * MINUTE, 300 * MINUTE])
            events.append((user, at, 1, draw.choice("ABZ"), 0, "m", d("2026-09-01")))
    raw = raw_rows(spark, events)
    found = usage.app_sessions(raw.union(raw), ["A", "B"])

    expected = []
    by_user = defaultdict(list)
    for user, at, _, app, *_ in events:
        if user and app != "Z":
            by_user[user, app].append(at)
    for (user, app), times in by_user.items():
        for at in sorted(times):
            if expected and expected[-1][:2] == [user, app] and at - expected[-1][3] < 30 * MINUTE:
                expected[-1][3:] = [at, expected[-1][4] + 1]
            else:
                expected.append([user, app, at, at, 1])
    assert sorted(map(list, found.collect())) == sorted(expected)


def test_last_known_device_takes_no_later_model(spark):
    rows = activity_rows(
        spark,
        [
            ("u1", "A", "2017-06-01", None, "06-01:1 06-05:1 06-09:1"),
            ("u1", "B", "2017-06-01", "m2", "06-03:1 06-09:1"),
            ("u1", "A", "2017-06-01", "m1", "06-03:1 06-20:1"),
            ("u2", "A", "2017-06-01", None, "06-05:1 06-05:1"),
            (None, "A", "2017-06-01", None, "06-05:1"),
            (None, "A", "2017-06-01", "m9", "06-01:1"),
        ],
    )
    found = usage.last_known_device(rows).where("standardModel IS NULL")
    known = sorted((str(r.tdid), str(r.receiveTime)[5:], r.known_model, str(r.model_day)[5:]) for r in found.collect())
    assert known == [
        ("None", "06-05", None, ""),
        ("u1", "06-01", None, ""),
        ("u1", "06-05", "m1", "06-03"),
        ("u1", "06-09", "m2", "06-09"),
        ("u2", "06-05", None, ""),
        ("u2", "06-05", None, ""),
    ]


def test_running_totals_equal_one_window(spark):
    draw = random.Random(2)
    rows = [(draw.choice("aab"), i * 7919 % 500, draw.choice([None, 1, 2])) for i in range(500)]
    table = spark.createDataFrame(rows, "g string, x int, n long").repartition(3)
    whole = Window.partitionBy("g").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    expected = table.withColumn("n_before", F.coalesce(F.sum("n").over(whole), F.lit(0)))
    found = running_totals(table, ["g"], ["x"], ["n"])
    assert sorted(found.select("g", "x", "n_before").collect()) == sorted(expected.select("g", "x", "n_before").collect())


def _planted(spark, n: int = 400):
    """Rows whose label follows their first feature; the second is noise, the third constant."""
    draw = random.Random(3)
    rows = [(f"u{i}", [float(i % 20), draw.random(), 1.0], float(i % 20 > 12)) for i in range(n)]
    return spark.createDataFrame(rows, "tdid string, features array<double>, label double")


def test_grouped_auc_equals_the_whole_curve(spark):
    draw = random.Random(4)
    rows = [(g, draw.choice([0.1, 0.2, 0.5, draw.random()]), float(draw.random() < 0.3)) for g in (1, 2) for _ in range(200)]
    table = spark.createDataFrame(rows + [(3, 0.5, 1.0)], "g int, churn_probability double, label double")
    areas = {r.g: r.auc for r in metrics.grouped_auc(table, ["g"]).collect()}
    for g in (1, 2):
        assert areas[g] == pytest.approx(metrics.probability_auc(table.where(F.col("g") == g)))
    assert areas[3] is None


def test_shuffled_copies_draw_every_value_once(spark):
    rows = spark.createDataFrame([(i, i % 7) for i in range(60)], "i int, x int")
    copies = defaultdict(list)
    for r in shuffled_copies(rows, "x", 3, seed=1).collect():
        copies[r.copy].append((r.i, r.x, r.x_drawn))
    assert sorted(copies) == [0, 1, 2]
    for drawn in copies.values():
        assert sorted(i for i, _, _ in drawn) == list(range(60))
        assert sorted(x for _, x, _ in drawn) == sorted(x for _, _, x in drawn)
        assert any(x != y for _, x, y in drawn)


def test_drivers_find_the_feature_that_labels_follow(spark):
    rows = _planted(spark)
    model = fit_churn_model(rows, rows)
    report = {r.feature: r for r in churn_drivers(model, rows, ["rule", "noise", "constant"], 3, 5).collect()}
    assert report["rule"].driver_rank == 1 and report["rule"].auc_drop > 0.2
    assert report["constant"].auc_drop == 0.0
    single = churn_drivers(model, rows.where("label = 1.0"), ["rule", "noise", "constant"], 3, 5).collect()
    assert [(r.auc_drop, r.driver_rank) for r in single] == [(None, None)] * 3


def test_alerts_are_raised_when_due_and_survive_restarts(spark, scratch):
    landing, target, checkpoint = (os.path.join(scratch, name) for name in ("landing", "alerts", "checkpoint"))
    active = {"u1": [1, 3, 10, 18], "u2": [1, 9], "u3": [2, 2, 9, 16], None: [19]}
    raised = {}
    for day in range(1, 20):
        rows = [(user, "A", d("2026-06-01") + dt.timedelta(days=day)) for user, days in active.items() for x in days if x == day]
        if rows:
            spark.createDataFrame(rows, "tdid string, appKey string, day date").coalesce(1).write.mode("append").parquet(landing)
            start_alert_stream(spark, landing, target, checkpoint).awaitTermination()
            raised[day] = {(r.tdid, r.last_day.day - 1) for r in read_alerts(spark, target).collect()}
    assert raised[3] == set()
    assert raised[9] == {("u2", 1)}
    assert raised[18] == {("u2", 1), ("u1", 10), ("u2", 9)}
    assert raised[19] == raised[18]
    assert read_alerts(spark, target).count() == 3
    assert all((r.alert_day - r.last_day).days == 8 for r in read_alerts(spark, target).collect())


def test_waits_until_return_of_a_worked_case(spark):
    # u1 waits 2 and 3 days and then 4 without coming back; u2 waits 2 and then 7.
    rows = activity_rows(spark, [("u1", "A", "2017-01-01", "m", "06-01:1 06-03:1 06-06:1"), ("u2", "A", "2017-01-01", "m", "06-01:1 06-03:1"), (None, "A", "2017-01-01", "m", "06-10:1")])
    found = {r.days: (r.at_risk, r.returned, round(r.still_away, 9)) for r in retention.days_until_return(rows).collect()}
    assert found == {2: (5, 2, 0.6), 3: (3, 1, 0.4)}


def test_stored_user_sketches_answer_ranges(spark, small_dir, scratch):
    activity = spark.read.parquet(f"{small_dir}/activity_days.parquet")
    path = os.path.join(scratch, "sketches")
    store_user_sketches(activity, path)
    # Extracting a day again replaces its own summaries only.
    store_user_sketches(activity.where("day = '2026-06-10'"), path)
    found = retention.active_users_by_range(spark.read.parquet(path), [1, 7, 12]).collect()
    users = defaultdict(set)
    for r in activity.select("appKey", "day", "tdid").distinct().collect():
        users[r.appKey, r.day] |= {r.tdid} - {None}
    assert len(found) == 3 * len(users)
    for r in found:
        exact = len(set().union(*(users.get((r.appKey, r.day - dt.timedelta(days=i)), set()) for i in range(r.range_days))))
        assert abs(r.users - exact) <= max(1, 0.05 * exact)
