"""Hand-derived expected values for extraction, features, labels, parsing and metrics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import FEATURE_EXPECTED, FEATURE_SPEC, activity_rows, d, raw_rows
from dormancy.functions.parsing import os_version_code, parse_decimal
from dormancy.operators import metrics as met
from dormancy.operators.extract import daily_activity
from dormancy.plans.extraction_jobs import extraction_rejects
from dormancy.operators.features import action_features, activity_gaps, user_day_rollup
from dormancy.operators.labels import active_users, label_features
from dormancy.operators.windows import lookahead_window, lookback_window

W = dt.date(2017, 7, 1)


def test_extraction_counts_and_defaults(spark, scratch):
    log = d("2017-06-30")
    raw = raw_rows(
        spark,
        [
            ("u1", 1498780800000, 1, "A", 1496275200000, "m", log),  # first ms of 06-30
            ("u1", 1498867199999, 1, "A", 1496275200000, "m", log),  # last ms of 06-30
            ("u1", 1498867200000, 1, "A", 1496275200000, "m", log),  # next day
            ("u1", 1498780800000, 1, "A", 1496278800000, "m", log),  # installed an hour later
            ("u2", 1498780800000, 1, "Z", 1496275200000, "m", log),  # not tracked
            ("u3", 1498780800000, None, "A", None, "m", log),  # defaults
            (None, 1498780800000, 1, "A", 1496275200000, "m", log),  # no device id
        ],
    )
    out = daily_activity(raw, ["A"], day=None)
    got = sorted(
        (r.tdid, str(r.receiveTime), r.platform, str(r.installTime), r.freq)
        for r in out.collect()
    )
    assert got == [
        ("u1", "2017-06-30", 1, "2017-06-01", 1),
        ("u1", "2017-06-30", 1, "2017-06-01", 2),
        ("u1", "2017-07-01", 1, "2017-06-01", 1),
        ("u3", "2017-06-30", 0, "1970-01-01", 1),
    ]
    assert out.agg(F.sum("freq")).first()[0] == 5
    counts = {r.reason: r.events for r in extraction_rejects(raw, ["A"], f"{scratch}/rejects").collect()}
    assert counts == {"untracked_app": 1, "null_tdid": 1, "kept": 5}


def test_extraction_can_keep_null_install(spark):
    raw = raw_rows(spark, [("u3", 1498780800000, None, "A", None, "m", d("2017-06-30"))])
    row = daily_activity(raw, ["A"], default_install=False).first()
    assert row.installTime is None and row.platform == 0


def _features(spark):
    activity = activity_rows(spark, FEATURE_SPEC)
    window = lookback_window(activity, "A", W, 14)
    feats = action_features(window, W, 14)
    return label_features(feats, active_users(lookahead_window(activity, "A", W, 7)))


def test_features_and_labels_match_hand_derived_values(spark):
    got = {
        (r.tdid, r.standardModel): r
        for r in _features(spark).collect()
    }
    assert set(got) == {(e[0], e[1]) for e in FEATURE_EXPECTED}
    names = [
        "tMean", "tMax", "tMin", "tVar", "fMean", "fMax", "fMin", "fVar", "fSum",
        "fPeriodActive", "fDayActive", "tNearUseDiff", "tAliveTime", "label",
    ]
    for expected in FEATURE_EXPECTED:
        row = got[(expected[0], expected[1])]
        for name, value in zip(names, expected[2:]):
            assert row[name] == pytest.approx(value), (expected[0], name)


def test_same_day_rows_give_zero_gap(spark):
    activity = activity_rows(spark, FEATURE_SPEC)
    gaps = activity_gaps(user_day_rollup(lookback_window(activity, "A", W, 14)))
    u5 = [r.gap for r in gaps.where("tdid = 'u5'").orderBy("receiveTime", "standardModel").collect()]
    assert u5 == [None, 0, 5]


def test_window_excludes_rows_received_on_or_after_watch_day(spark):
    activity = activity_rows(spark, FEATURE_SPEC)
    # A late upload: received on the watch day but written into the last window folder.
    late = activity.where("tdid = 'u1'").limit(1).withColumn("receiveTime", F.lit(W)).withColumn(
        "day", F.lit(d("2017-06-30"))
    )
    before = lookback_window(activity, "A", W, 14).count()
    after = lookback_window(activity.unionByName(late), "A", W, 14).count()
    assert before == after


def test_period_below_one_is_rejected(spark):
    activity = activity_rows(spark, FEATURE_SPEC)
    with pytest.raises(ValueError):
        lookback_window(activity, "A", W, 0)


@pytest.mark.parametrize(
    "text, code",
    [("Android 4.4.2", 4.0), ("iOS 10.3", 1.0), ("unknown", 5.0), ("", 5.0), (None, 5.0), (" android 9 ", 9.0)],
)
def test_os_version_code(spark, text, code):
    df = spark.createDataFrame([(text,)], "s STRING")
    assert df.select(os_version_code("s")).first()[0] == code


@pytest.mark.parametrize(
    "text, value",
    [("2", 2.0), (" 1.5 ", 1.5), ("4GB", None), (None, None), ("", None), ("n/a", None), ("7.0", 7.0), ("NaN", None)],
)
def test_parse_decimal(spark, text, value):
    df = spark.createDataFrame([(text,)], "s STRING")
    assert df.select(parse_decimal("s")).first()[0] == value


def _predictions(spark):
    # 3 true positives, 1 false negative, 2 false positives, 4 true negatives.
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4
    return spark.createDataFrame(rows, "label DOUBLE, prediction DOUBLE")


def test_metrics(spark):
    report = met.model_report(_predictions(spark)).first()
    assert (report.tp, report.fn, report.fp, report.tn, report.rows) == (3, 1, 2, 4, 10)
    assert report.precision == pytest.approx(3 / 5)
    assert report.recall == pytest.approx(3 / 4)
    assert report.f1 == pytest.approx(2 / 3)
    assert report.auc == pytest.approx(17 / 24)
    cells = {(r.label, r.prediction): r.rows for r in met.confusion_matrix(_predictions(spark)).collect()}
    assert cells == {(0.0, 0.0): 4, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 3}


def test_metrics_without_predicted_churn(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0)], "label DOUBLE, prediction DOUBLE")
    r = met.model_report(df).first()
    assert (r.precision, r.recall, r.f1, r.auc) == (0.0, 0.0, 0.0, 0.5)
    single = spark.createDataFrame([(0.0, 0.0)], "label DOUBLE, prediction DOUBLE")
    assert met.hard_auc(single).first().auc is None


def test_calibration_bins(spark):
    rows = [(0.05, 0.0), (0.05, 1.0), (0.95, 1.0), (1.0, 1.0), (0.55, 0.0)]
    df = spark.createDataFrame(rows, "churn_probability DOUBLE, label DOUBLE")
    got = {r.bin: r for r in met.calibration(df).collect()}
    assert sorted(got) == [0, 5, 9]
    assert got[0].rows == 2 and got[0].churn_rate == pytest.approx(0.5)
    assert got[9].rows == 2 and got[9].mean_probability == pytest.approx(0.975)
    assert got[5].low == pytest.approx(0.5) and got[5].high == pytest.approx(0.6)


def test_missing_label_day_fails_the_coverage_check(spark):
    from dormancy.operators.windows import CoverageError, require_label_coverage, window_coverage

    activity = activity_rows(spark, FEATURE_SPEC)
    coverage = {r.day: r for r in window_coverage(activity, "A", W, 14, 7).collect()}
    assert len(coverage) == 21
    assert not coverage[d("2017-07-03")].covered and coverage[d("2017-07-03")].in_label
    assert coverage[d("2017-06-18")].rows == 2 and not coverage[d("2017-06-18")].in_label
    with pytest.raises(CoverageError):
        require_label_coverage(window_coverage(activity, "A", W, 14, 7))
