"""Readers, writers and date conversion."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from builders import d, raw_rows
from dormancy.functions.dates import epoch_ms_to_date
from dormancy.sources.raw_events import RAW_EVENT_SCHEMA
from dormancy.sources.sinks import write_report
from dormancy.sources.tables import read_dated_folders, scan_day_range


def test_dated_folders_give_the_upload_day(spark, scratch):
    for day, part in [("2026/09/01", "a"), ("2026/09/02", "b"), ("2026/09/04", "a")]:
        rows = raw_rows(spark, [("u1", 1, 1, "A", 0, "m", None)])
        rows.drop("log_day").write.parquet(os.path.join(scratch, day, part))
    df = read_dated_folders(spark, scratch, "2026-09-01", "2026-09-03", RAW_EVENT_SCHEMA)
    assert sorted(str(r.log_day) for r in df.collect()) == ["2026-09-01", "2026-09-02"]
    assert read_dated_folders(spark, scratch, "2026-09-05", "2026-09-01", RAW_EVENT_SCHEMA).count() == 0


def test_dates_do_not_depend_on_the_session_zone(spark):
    # 2026-03-08 06:30 UTC is 01:30 in New York, just before the clocks move forward.
    df = spark.createDataFrame([(1772951400000,), (-1,), (0,)], "ms LONG")
    exprs = [
        epoch_ms_to_date("ms").alias("utc"),
        epoch_ms_to_date("ms", "America/New_York").alias("ny"),
        epoch_ms_to_date("ms", "Asia/Shanghai").alias("sh"),
    ]
    before = df.select(*exprs).collect()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        after = df.select(*exprs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert [str(v) for v in before[0]] == ["2026-03-08", "2026-03-08", "2026-03-08"]
    assert [str(v) for v in before[1]] == ["1969-12-31", "1969-12-31", "1970-01-01"]


def test_day_range_is_by_folder(spark):
    rows = raw_rows(spark, [("u1", 1, 1, "A", 0, "m", d("2026-06-01"))]).select(
        F.col("log_day").alias("day"), F.lit(d("2026-05-30")).alias("receiveTime")
    )
    assert scan_day_range(rows, "2026-06-01", "2026-06-30").count() == 1
    assert scan_day_range(rows, "2026-06-30", "2026-06-01").count() == 0


def test_report_is_named_json(spark, scratch):
    report = spark.createDataFrame([(0.5, 10)], "auc DOUBLE, rows BIGINT")
    folder = write_report(report, scratch)
    files = [f for f in os.listdir(folder) if f.endswith(".json")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0])) as fh:
        assert json.loads(fh.readline()) == {"auc": 0.5, "rows": 10}


def test_saved_intermediates_are_replaced_on_rerun(spark, small_dir, scratch):
    from dormancy.plans.feature_jobs import run_save_intermediates

    first = run_save_intermediates(spark, small_dir, target=scratch).collect()
    second = run_save_intermediates(spark, small_dir, target=scratch).collect()
    assert sorted(first, key=repr) == sorted(second, key=repr)
    assert spark.read.parquet(os.path.join(scratch, "active_users")).columns == ["tdid", "label"]


def test_daily_table_in_dated_folders_feeds_the_feature_window(spark, scratch):
    from builders import FEATURE_SPEC, activity_rows
    from dormancy.operators.features import action_features
    from dormancy.operators.windows import lookback_window

    activity = activity_rows(spark, FEATURE_SPEC)
    for r in activity.select("day").distinct().collect():
        activity.where(F.col("day") == F.lit(r.day)).drop("day").write.parquet(
            os.path.join(scratch, r.day.strftime("%Y/%m/%d"), "part-0")
        )
    dated = read_dated_folders(spark, scratch, "2017-06-17", "2017-06-30", day_column="day")
    expected = action_features(lookback_window(activity, "A", "2017-07-01", 14), "2017-07-01", 14)
    got = action_features(lookback_window(dated, "A", "2017-07-01", 14), "2017-07-01", 14)
    assert sorted(got.collect(), key=repr) == sorted(expected.collect(), key=repr)
