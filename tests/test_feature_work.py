"""One device with very many profiles gets right values from a bounded window."""

from __future__ import annotations

import datetime as dt

import pytest

from dormancy.operators.features import action_features, user_gap_stats, user_tenure


def test_device_with_many_profiles(spark):
    first = dt.date(2026, 8, 1)
    rows = [
        ("rig", first + dt.timedelta(days=3 * (i % 4)), dt.date(2026, 1, 1) + dt.timedelta(days=i % 150), f"m{i}", 2)
        for i in range(3000)
    ]
    rows += [("one", first, dt.date(2026, 1, 1), None, 1)]
    window = spark.createDataFrame(rows, "tdid STRING, receiveTime DATE, installTime DATE, standardModel STRING, freq INT")
    features = action_features(window, "2026-08-15", 14)
    found = features.collect()
    assert len(found) == 3000
    r = found[0]
    # 2999 gaps: three of 3 days, all others 0.
    assert (r.tMax, r.tMin, r.fPeriodActive, r.tNearUseDiff) == (3.0, 0.0, 3000, 5.0)
    assert r.tMean == pytest.approx(9 / 2999) and r.tVar == pytest.approx(27 / 2999 - (9 / 2999) ** 2)
    assert user_tenure(window).where("tdid = 'rig'").count() == 150
    assert user_gap_stats(window).where("tdid = 'one'").first().tMean is None
