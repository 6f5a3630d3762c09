"""Features from stored day blocks equal those from the daily rows."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import DAILY_SCHEMA, FEATURE_SPEC, activity_rows, d
from dormancy.operators.day_blocks import BLOCK_DAYS, ORIGIN, covering_blocks
from dormancy.operators.features import action_features
from dormancy.operators.windows import lookback_window
from dormancy.plans.block_jobs import block_features, store_day_blocks
from dormancy.plans.study import Study


def _rows(features):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in features.collect()), key=repr)


def _late_rows(spark):
    """A user active most days whose rows partly reach the table up to nine days late, under changing profiles."""
    rows = []
    for i in range(45):
        received = d("2017-05-20") + dt.timedelta(days=i)
        for late in {0, i % 10 if i % 3 == 0 else 0} if i % 7 else {4}:
            install, model = d("2017-05-01") if i % 4 else None, None if i % 5 == 0 else f"m{i % 2}"
            folder = received + dt.timedelta(days=late)
            rows.append(("late", "A", received, 1, install, "b", model, "x", i + late, folder))
    rows += [(None, "A", d("2017-06-20"), 1, None, "b", "m", "x", 1, d("2017-06-20"))]
    rows += [("no date", "A", None, 1, None, "b", "m", "x", 1, d("2017-06-20"))]
    return spark.createDataFrame(rows, DAILY_SCHEMA)


@pytest.fixture(scope="module")
def activity(spark):
    return activity_rows(spark, FEATURE_SPEC).union(_late_rows(spark)).cache()


def test_features_equal_those_from_daily_rows(spark, activity, scratch):
    store_day_blocks(activity, scratch)
    found = 0
    for watch_day, period in [("2017-07-01", 2), ("2017-07-01", 14), ("2017-06-29", 30), ("2017-06-24", 9)]:
        study = Study(watch_day=watch_day, period=period, min_active=0, min_tenure=-10)
        expected = _rows(action_features(lookback_window(activity, "A", watch_day, period), watch_day, period, 0, -10))
        assert _rows(block_features(spark, scratch, "A", study)) == expected
        found += len(expected)
    assert found > 20


def test_empty_table_gives_no_features(spark, activity, scratch):
    store_day_blocks(activity.limit(0), scratch)
    assert block_features(spark, scratch, "A", Study(watch_day="2017-07-01")).count() == 0


@pytest.mark.parametrize("days", [1, 2, 14, 30])
def test_cover_is_gapless_and_short(days):
    for shift in range(8):
        first = at = ORIGIN + dt.timedelta(days=17000 + shift)
        blocks = covering_blocks(first, days)
        for length, start in blocks:
            assert start == at and (start - ORIGIN).days % length == 0
            at += dt.timedelta(days=length)
        assert at == first + dt.timedelta(days=days)
        assert len(blocks) <= days // BLOCK_DAYS[-1] + 6


def test_tasks_follow_the_number_of_rows(spark, activity, scratch):
    store_day_blocks(activity, scratch, rows_per_task=20)
    files = spark.read.parquet(f"{scratch}/summaries").select("_metadata.file_path").distinct().count()
    assert files > 3
    study = Study(watch_day="2017-07-01", period=14, min_active=0, min_tenure=-10)
    expected = action_features(lookback_window(activity, "A", "2017-07-01", 14), "2017-07-01", 14, 0, -10)
    assert _rows(block_features(spark, scratch, "A", study)) == _rows(expected)
