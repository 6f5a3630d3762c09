"""Backfill replaces exactly the requested days; the stream ends equal to a batch extraction."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from builders import d, raw_rows
from dormancy.operators.extract import DAILY_COLUMNS, daily_activity
from dormancy.plans.backfill import backfill_daily, completed_days, run_key_for
from dormancy.streaming.daily import apply_batch, publish_open_days, read_daily_table, start_daily_stream

DAY_MS = 86_400_000
BASE = 1_788_220_800_000  # 2026-09-01 00:00 UTC


def _raw(spark, days=range(6), skip=()):
    rows = []
    for i in days:
        if i in skip:
            continue
        log_day = d("2026-09-01") + dt.timedelta(days=i)
        for n in range(4):
            rows.append((f"u{n % 3}", BASE + i * DAY_MS + n * 1000, 1, "A", BASE - 10 * DAY_MS, "m", log_day))
        rows.append((f"u{i}", BASE + i * DAY_MS, None, "Z", None, "m", log_day))
    return raw_rows(spark, rows)


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(*DAILY_COLUMNS).collect())


def test_backfill_replaces_only_requested_days(spark, scratch):
    raw_path = os.path.join(scratch, "raw")
    target = os.path.join(scratch, "daily")
    _raw(spark).write.parquet(raw_path)
    # The target starts with rows for days 0-5, as an earlier extraction left it.
    old = daily_activity(_raw(spark), ["A"]).withColumn("freq", F.col("freq") * 100)
    old.write.partitionBy("day").parquet(target)
    # New raw data: day 3 has no tracked events any more.
    raw_path2 = os.path.join(scratch, "raw2")
    _raw(spark, skip=(3,)).write.parquet(raw_path2)

    backfill_daily(spark, raw_path2, target, "2026-09-02", "2026-09-04", ["A"], files_per_day=3)

    table = spark.read.parquet(target)
    by_day = {r.day: r.total for r in table.groupBy("day").agg(F.sum("freq").alias("total")).collect()}
    assert by_day[d("2026-09-01")] == 400  # outside the range: unchanged
    assert by_day[d("2026-09-02")] == 4
    assert d("2026-09-04") not in by_day  # in range, no kept events: emptied
    assert by_day[d("2026-09-03")] == 4
    assert by_day[d("2026-09-05")] == 400
    files = [f for f in os.listdir(os.path.join(target, "day=2026-09-02")) if f.endswith(".parquet")]
    assert 1 <= len(files) <= 3

    before = _rows(table)
    backfill_daily(spark, raw_path2, target, "2026-09-02", "2026-09-04", ["A"], files_per_day=3)
    assert _rows(spark.read.parquet(target)) == before


def test_backfill_rejects_end_before_start(spark, scratch):
    target = os.path.join(scratch, "daily")
    with pytest.raises(ValueError):
        backfill_daily(spark, os.path.join(scratch, "none"), target, "2026-09-05", "2026-09-01", ["A"])
    assert not os.path.exists(target)


def test_interrupted_backfill_resumes(spark, scratch):
    raw_path = os.path.join(scratch, "raw")
    _raw(spark).write.parquet(raw_path)
    once = os.path.join(scratch, "once")
    backfill_daily(spark, raw_path, once, "2026-09-01", "2026-09-06", ["A"], days_per_batch=2)

    target = os.path.join(scratch, "resumed")
    first = backfill_daily(
        spark, raw_path, target, "2026-09-01", "2026-09-06", ["A"], days_per_batch=2, max_batches=1
    )
    assert first.stopped_early and first.days_done == [d("2026-09-01"), d("2026-09-02")]
    # A killed job leaves its staging folder; readers must not see it.
    staging = os.path.join(target, f".spark-staging-{uuid.uuid4()}", "day=2026-09-03")
    daily_activity(_raw(spark, days=[2]), ["A"]).drop("day").write.parquet(staging)
    second = backfill_daily(
        spark, raw_path, target, "2026-09-01", "2026-09-06", ["A"], days_per_batch=2, resume=True
    )
    assert second.days_skipped == first.days_done
    assert _rows(spark.read.parquet(target)) == _rows(spark.read.parquet(once))
    key = run_key_for(d("2026-09-01"), d("2026-09-06"), ["A"], "UTC")
    assert len(completed_days(spark, target, key)) == 6


def test_stream_survives_restart_and_replay(spark, scratch):
    landing = os.path.join(scratch, "landing")
    target = os.path.join(scratch, "daily")
    checkpoint = os.path.join(scratch, "checkpoint")
    raw = _raw(spark)
    for i in range(3):
        raw.where(F.col("log_day") == F.lit(d("2026-09-01") + dt.timedelta(days=i))).write.mode(
            "append"
        ).parquet(landing)
    start_daily_stream(spark, landing, target, checkpoint, ["A"], max_files_per_trigger=2).awaitTermination()
    # Forget the last commit, as if the job died between writing and committing.
    commits = sorted(int(n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit())
    os.remove(os.path.join(checkpoint, "commits", str(commits[-1])))
    crc = os.path.join(checkpoint, "commits", f".{commits[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    for i in range(3, 6):
        raw.where(F.col("log_day") == F.lit(d("2026-09-01") + dt.timedelta(days=i))).write.mode(
            "append"
        ).parquet(landing)
    start_daily_stream(spark, landing, target, checkpoint, ["A"], max_files_per_trigger=2).awaitTermination()
    assert _rows(read_daily_table(spark, target)) == _rows(daily_activity(raw, ["A"]))


def test_backfill_reads_dated_folders(spark, scratch):
    raw_root = os.path.join(scratch, "raw")
    raw = _raw(spark)
    for i in range(3):
        day = d("2026-09-01") + dt.timedelta(days=i)
        raw.where(F.col("log_day") == F.lit(day)).drop("log_day").write.parquet(
            os.path.join(raw_root, day.strftime("%Y/%m/%d"), "part0")
        )
    target = os.path.join(scratch, "daily")
    backfill_daily(spark, raw_root, target, "2026-09-01", "2026-09-03", ["A"], layout="dated")
    expected = daily_activity(raw.where(F.col("log_day") <= F.lit(d("2026-09-03"))), ["A"])
    assert _rows(spark.read.parquet(target)) == _rows(expected)


def test_continuous_stream_picks_up_new_files(spark, scratch):
    landing = os.path.join(scratch, "landing")
    target = os.path.join(scratch, "daily")
    raw = _raw(spark)
    raw.where(F.col("log_day") == F.lit(d("2026-09-01"))).write.parquet(landing)
    query = start_daily_stream(
        spark, landing, target, os.path.join(scratch, "checkpoint"), ["A"],
        available_now=False, trigger_interval="1 second",
    )
    try:
        query.processAllAvailable()
        raw.where(F.col("log_day") > F.lit(d("2026-09-01"))).write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    assert _rows(read_daily_table(spark, target)) == _rows(daily_activity(raw, ["A"]))


def test_stream_publishing_days_on_close(spark, scratch):
    from dormancy.streaming import publish_open_days

    landing = os.path.join(scratch, "landing")
    target = os.path.join(scratch, "daily")
    checkpoint = os.path.join(scratch, "checkpoint")
    raw = _raw(spark)
    for i in range(3):
        raw.where(F.col("log_day") == F.lit(d("2026-09-01") + dt.timedelta(days=i))).write.mode(
            "append"
        ).parquet(landing)
    start_daily_stream(
        spark, landing, target, checkpoint, ["A"], max_files_per_trigger=1, publish="on_close"
    ).awaitTermination()
    shown = {r.day for r in read_daily_table(spark, target).select("day").distinct().collect()}
    assert shown == {d("2026-09-01"), d("2026-09-02")}  # the newest day is still open
    # Forget the last commit, as if the job died between writing and committing.
    commits = sorted(int(n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit())
    os.remove(os.path.join(checkpoint, "commits", str(commits[-1])))
    crc = os.path.join(checkpoint, "commits", f".{commits[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    for i in range(3, 6):
        raw.where(F.col("log_day") == F.lit(d("2026-09-01") + dt.timedelta(days=i))).write.mode(
            "append"
        ).parquet(landing)
    start_daily_stream(
        spark, landing, target, checkpoint, ["A"], max_files_per_trigger=1, publish="on_close"
    ).awaitTermination()
    assert publish_open_days(spark, target) == [d("2026-09-06")]
    assert _rows(read_daily_table(spark, target)) == _rows(daily_activity(raw, ["A"]))
    assert publish_open_days(spark, target) == []


def test_resuming_skips_finished_days_from_the_first_run_on(spark, scratch):
    raw_path, target = os.path.join(scratch, "raw"), os.path.join(scratch, "daily")
    _raw(spark).write.parquet(raw_path)
    run = (spark, raw_path, target, "2026-09-01", "2026-09-04", ["A"])
    first = backfill_daily(*run, days_per_batch=2, max_batches=1, resume=True)
    second = backfill_daily(*run, days_per_batch=2, resume=True)
    assert second.days_skipped == first.days_done == [d("2026-09-01"), d("2026-09-02")]
    assert second.days_done == [d("2026-09-03"), d("2026-09-04")]


def test_batch_replayed_after_a_backfill_counts_once(spark, scratch):
    raw_path, target = os.path.join(scratch, "raw"), os.path.join(scratch, "daily")
    raw = _raw(spark)
    raw.write.parquet(raw_path)
    for batch_id, days in ((0, "log_day <= '2026-09-02'"), (1, "log_day = '2026-09-03'")):
        apply_batch(raw.where(days), batch_id, "s", target, ["A"])
    for _ in range(2):
        backfill_daily(spark, raw_path, target, "2026-09-02", "2026-09-03", ["A"])
    apply_batch(raw.where("log_day = '2026-09-03'"), 1, "s", target, ["A"])
    expected = daily_activity(raw.where("log_day <= '2026-09-03'"), ["A"])
    assert _rows(read_daily_table(spark, target)) == _rows(expected)
    # A new batch comes on top of the backfill.
    apply_batch(raw.where("log_day = '2026-09-03'"), 2, "s", target, ["A"])
    doubled = read_daily_table(spark, target).where("day = '2026-09-03'").agg(F.sum("freq")).first()[0]
    assert doubled == 8


def test_events_of_other_apps_close_a_day(spark, scratch):
    target = os.path.join(scratch, "daily")
    raw = _raw(spark)
    apply_batch(raw.where("log_day = '2026-09-01'"), 0, "s", target, ["A"], publish="on_close")
    assert not os.path.exists(os.path.join(target, "day=2026-09-01"))
    apply_batch(raw.where("log_day = '2026-09-02' AND app.appKey = 'Z'"), 1, "s", target, ["A"], publish="on_close")
    assert _rows(read_daily_table(spark, target)) == _rows(daily_activity(raw.where("log_day = '2026-09-01'"), ["A"]))


def test_repeated_events_count_once_across_batches_and_restarts(spark, scratch):
    landing, target, checkpoint = (os.path.join(scratch, name) for name in ("landing", "daily", "checkpoint"))
    raw = _raw(spark)
    for day in ("2026-09-01", "2026-09-02", "2026-09-03"):
        rows = raw.where(F.col("log_day") == day)
        # Each day comes in two files: all of its rows twice, then some of them again.
        for part in (rows.union(rows), rows.where("tdid <> 'u1'")):
            part.coalesce(1).write.mode("append").parquet(landing)
            start_daily_stream(spark, landing, target, checkpoint, ["A"], distinct_events=True).awaitTermination()
    expected = daily_activity(raw.where("log_day <= '2026-09-03'"), ["A"])
    assert _rows(read_daily_table(spark, target)) == _rows(expected)


def _one_busy_day(spark):
    return raw_rows(spark, [(f"u{i}", BASE + i, 1, "A", None, f"m{i}", d("2026-09-01")) for i in range(400)])


def _data_files(folder):
    return [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def test_stream_spreads_the_events_of_one_app(spark, scratch):
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "daily")
    _one_busy_day(spark).write.parquet(landing)
    # Spark can't tell that this table is short.
    apps = spark.range(3_000_000).selectExpr("'A' AS appKey").distinct()
    start_daily_stream(
        spark, landing, target, os.path.join(scratch, "c"), apps, publish="on_close", distinct_events=True
    ).awaitTermination()
    assert len(_data_files(os.path.join(target, "_deltas", "day=2026-09-01"))) > 1
    publish_open_days(spark, target)
    assert _rows(read_daily_table(spark, target)) == _rows(daily_activity(_one_busy_day(spark), ["A"]))


def test_stream_with_distinct_events_writes_a_busy_day_in_several_tasks(spark, scratch):
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "daily")
    _one_busy_day(spark).write.parquet(landing)
    # Small sizes make these few rows a large day.
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        start_daily_stream(
            spark, landing, target, os.path.join(scratch, "c"), ["A"], distinct_events=True
        ).awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(_data_files(os.path.join(target, "day=2026-09-01"))) > 1
    assert _rows(read_daily_table(spark, target)) == _rows(daily_activity(_one_busy_day(spark), ["A"]))
