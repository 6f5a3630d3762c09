"""Comparisons of churn models, and refreshed features, against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from builders import activity_rows, d, raw_rows
from dormancy.operators import usage
from dormancy.plans import model_choice
from dormancy.plans.feature_jobs import rolling_labeled_features
from dormancy.plans.refresh import read_labeled_features, refresh_labeled_features
from dormancy.plans.study import DEFAULT_STUDY
from dormancy.sources.sinks import overwrite_days, write_daily


def test_app_switching_equals_sets_of_users(spark):
    draw = random.Random(5)
    w = d("2026-10-15")
    events = []
    for _ in range(400):
        day = w + dt.timedelta(days=draw.randrange(-16, 9))
        events.append((draw.choice(["u1", "u2", "u3", "u4", None]), 0, 1, draw.choice("AaBCDE"), 0, "m", day))
    events.append(("u9", 0, 1, None, 0, "m", w))
    events += [("u7", 0, 1, "A", 0, "m", d("2026-10-01")), ("u7", 0, 1, "b", 0, "m", d("2026-10-21"))]
    # Few events a user and app, so that apps do lose users.
    events = events[::5] + events[-2:]
    found = {(r.from_app, r.to_app): tuple(r)[2:] for r in usage.app_switching(raw_rows(spark, events * 2), w, 14, 7).collect()}

    before, after = ({}, {})
    for user, _, _, app, _, _, day in events:
        if user and app and -14 <= (day - w).days <= 6:
            (before if day < w else after).setdefault(app.upper(), set()).add(user)
    expected = {}
    for a, users in before.items():
        lost = users - after.get(a, set())
        for b in after:
            gone = lost & after[b]
            if gone:
                expected[a, b] = (len(lost), len(gone), len(gone - before.get(b, set())), len(gone) / len(lost))
    assert expected and found == expected


def test_refresh_rebuilds_only_what_changed_days_reach(spark, scratch):
    daily, target = os.path.join(scratch, "daily"), os.path.join(scratch, "features")
    draw = random.Random(6)
    spec = [
        (f"u{i}", "A", "2017-01-01", "m", " ".join(f"{m:02}-{x:02}:{draw.randrange(1, 9)}" for m in (5, 6, 7) for x in range(1, 31) if draw.random() < 0.2))
        for i in range(20)
    ]
    rows = activity_rows(spark, spec).cache()
    overwrite_days(rows.where("day <> '2017-06-10'"), daily, 1, None)
    series = (d("2017-05-20"), 7, 8)

    def refresh():
        return refresh_labeled_features(spark, daily, target, "A", DEFAULT_STUDY, *series)

    def stored():
        whole = rolling_labeled_features(spark.read.parquet(daily), "A", *series, DEFAULT_STUDY)
        found = read_labeled_features(spark, target)
        assert sorted(found.select(whole.columns).collect()) == sorted(whole.collect())
        return {r[0]: r[1] for r in found.groupBy("watch_day").agg(F.sum("fSum")).collect()}

    assert len(refresh()) == 8
    first = stored()
    assert refresh() == []
    write_daily(rows, daily, "2017-06-10", "2017-06-10", None)
    assert refresh() == [d("2017-06-10"), d("2017-06-17"), d("2017-06-24")]
    assert stored() != first and refresh() == []
    # The last watch day loses all its users, and its stored rows with them.
    write_daily(rows.limit(0), daily, "2017-06-24", "2017-07-30", None)
    assert refresh()[-1] == d("2017-07-08")
    assert d("2017-07-08") in first and d("2017-07-08") not in stored()


def test_only_better_models_are_promoted(spark, scratch):
    def week(k, rule):
        draw = random.Random(k)
        day = d("2017-06-01") + dt.timedelta(days=7 * k)
        return [(day, f"u{i}", [float(i % 20), draw.random()], float(rule(i % 20, draw))) for i in range(300)]

    def clear(x, draw):
        return x > 9

    def noise(x, draw):
        return draw.random() < 0.5

    weeks = [week(0, lambda x, _: False), week(1, noise), week(2, clear), week(3, clear), week(4, noise), week(5, clear)]
    rows = spark.createDataFrame([r for rows in weeks for r in rows], "watch_day date, tdid string, features array<double>, label double")
    study = DEFAULT_STUDY.replace(retained_ratio=1.0, num_trees=5)
    days = [rows[0][0] for rows in weeks]
    found = model_choice.promote_weekly(rows, days, study, scratch).collect()
    assert [r.promoted for r in found[:3]] == [False, True, True]
    assert [r.champion_day for r in found[:3]] == [None, None, days[1]]
    assert found[0].challenger_auc is None and found[1].champion_auc is None
    assert found[2].challenger_auc == 1.0 > found[2].champion_auc
    # Trained on noise, the last challenger loses to the model that knows the rule.
    assert found[4].champion_auc > found[4].challenger_auc and not found[4].promoted
    assert model_choice.model_in_use(spark, scratch)[0] in days[2:4]


def test_every_app_is_scored_by_every_apps_model(spark, medium_dir):
    rows = model_choice.run_cross_app_models(spark, medium_dir).collect()
    apps = {r.train_app for r in rows}
    assert len(rows) == len(apps) ** 2 == 9
    for app in apps:
        assert len({(r.test_rows, r.churned_rows) for r in rows if r.test_app == app}) == 1
    assert all(r.auc_probability is None or 0 <= r.auc_probability <= 1 for r in rows)
    assert any(r.auc_probability is not None for r in rows)


def test_periods_are_compared_on_the_same_users(spark, medium_dir):
    rows = model_choice.run_choose_observation_period(spark, medium_dir).collect()
    assert [r.period for r in rows] == [14, 21, 30]
    assert len({r.test_users for r in rows}) == 1
    assert all(r.labeled_users >= max(r.churned_users, r.test_users) for r in rows)
    areas = [r.auc for r in rows if r.auc is not None]
    assert [r.auc for r in rows if r.best] == ([max(areas)] if areas else [])
