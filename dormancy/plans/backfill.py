"""Backfill: re-extract a range of upload days into the day-partitioned activity table.

The raw log is read only for the requested days; the extracted rows replace
exactly those days of the target (dynamic partition overwrite), and a
requested day without kept events is emptied.  Days outside the range are
never touched, so a backfill can be rerun at will.

Long ranges run in batches of days.  After each batch commits, its days are
recorded in a journal beside the table (``_backfill_journal``, which table
readers skip).  So is the start of every fresh run.  A rerun with
``resume=True`` and the same parameters skips the days recorded since then, so
an interrupted backfill continues where it stopped without writing a finished
day twice.  The first run may have ``resume=True`` too.  A batch that died before its commit
left only Spark's hidden staging folder, never a partly written visible day.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.functions.dates import as_date
from dormancy.operators import extract as ext
from dormancy.plans.extraction_jobs import RawInputs
from dormancy.plans.study import BACKFILL_RANGE
from dormancy.sources.raw_events import RAW_EVENT_SCHEMA, read_raw_events
from dormancy.sources.sinks import path_exists, write_daily
from dormancy.sources.tables import read_dated_folders
from dormancy.sources.workspace import new_run_folder
from dormancy.streaming.deltas import store_base

JOURNAL_FOLDER = "_backfill_journal"
JOURNAL_SCHEMA = "run_key STRING, day DATE, rows_written BOOLEAN, finished_at TIMESTAMP"


@dataclasses.dataclass
class BackfillResult:
    run_key: str
    days_done: list[dt.date]
    days_skipped: list[dt.date]
    stopped_early: bool


def run_key_for(start: dt.date, end: dt.date, app_keys: ext.AppKeys, tz: str) -> str:
    """Identifier of a backfill run: its range, zone and allow-list."""
    if isinstance(app_keys, DataFrame):
        apps = str(app_keys.agg(F.count("appKey"), F.bit_xor(F.xxhash64("appKey"))).first())
    else:
        apps = ",".join(sorted(app_keys))
    text = f"{start}|{end}|{tz}|{apps}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def journal_path(target: str) -> str:
    """Folder of the completion journal beside the daily table."""
    return f"{target.rstrip('/')}/{JOURNAL_FOLDER}"


def completed_days(spark: SparkSession, target: str, run_key: str) -> set[dt.date] | None:
    """Days the journal records as finished since the latest fresh run of ``run_key``.

    A fresh run starts with a row without a day; None if there was none yet.
    """
    path = journal_path(target)
    if not path_exists(spark, path):
        return None
    entries = spark.read.schema(JOURNAL_SCHEMA).json(path).where(F.col("run_key") == run_key)
    latest = entries.where("day is null").agg(F.max("finished_at").alias("started_at"))
    since = entries.join(latest, F.col("finished_at") >= F.col("started_at"))
    days = {r["day"] for r in since.select("day").distinct().collect()}
    return days - {None} if days else None


def _record(spark: SparkSession, target: str, run_key: str, days: list[dt.date | None], present: set) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_key, d, d in present, now) for d in days]
    spark.createDataFrame(rows, JOURNAL_SCHEMA).coalesce(1).write.mode("append").json(
        journal_path(target)
    )


def _batches(days: list[dt.date], size: int | None) -> list[list[dt.date]]:
    """Split days into batches of consecutive days, at most ``size`` long."""
    batches: list[list[dt.date]] = []
    for d in days:
        if (
            batches
            and (size is None or len(batches[-1]) < size)
            and (d - batches[-1][-1]).days == 1
        ):
            batches[-1].append(d)
        else:
            batches.append([d])
    return batches


def _read_days(spark: SparkSession, raw_path: str, first, last, layout: str) -> DataFrame:
    if layout == "partitioned":
        return read_raw_events(spark, raw_path, first, last)
    if layout == "dated":
        return read_dated_folders(spark, raw_path, first, last, RAW_EVENT_SCHEMA)
    raise ValueError(f"unknown raw layout {layout!r}")


def backfill_daily(
    spark: SparkSession,
    raw_path: str,
    target: str,
    start: str | dt.date,
    end: str | dt.date,
    app_keys: ext.AppKeys,
    *,
    tz: str = "UTC",
    files_per_day: int | None = 10,
    days_per_batch: int | None = None,
    resume: bool = False,
    run_id: str | None = None,
    max_batches: int | None = None,
    layout: str = "partitioned",
) -> BackfillResult:
    """Re-extract upload days ``[start, end]`` of ``raw_path`` into ``target``.

    ``layout`` is ``"partitioned"`` for a raw log with a ``log_day`` column
    or ``log_day=`` folders, or ``"dated"`` for ``yyyy/MM/dd/<part>/``
    folders; either way only the requested days are listed and read.

    ``days_per_batch=None`` extracts the whole range in one job.  With
    ``resume=True`` days the journal records for the same run are skipped.
    ``max_batches`` stops after that many batches (a bounded run to be
    resumed later).  ``end`` before ``start`` raises before anything is
    read or written.
    """
    first, last = as_date(start), as_date(end)
    if last < first:
        raise ValueError(f"backfill end {last} is before start {first}")
    key = run_id or run_key_for(first, last, app_keys, tz)
    all_days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    finished = completed_days(spark, target, key) if resume else None
    if finished is None:
        _record(spark, target, key, [None], set())
    skipped = sorted(finished or [])
    todo = [d for d in all_days if d not in set(skipped)]
    done: list[dt.date] = []
    for n, batch in enumerate(_batches(todo, days_per_batch)):
        if max_batches is not None and n >= max_batches:
            return BackfillResult(key, done, skipped, True)
        raw = _read_days(spark, raw_path, batch[0], batch[-1], layout)
        counts = ext.daily_counts(raw, app_keys, F.col("log_day"), tz)
        daily = ext.finish_daily(store_base(counts, target, batch), tz)
        written = write_daily(daily, target, batch[0], batch[-1], files_per_day)
        _record(spark, target, key, batch, set(written))
        done.extend(batch)
    return BackfillResult(key, done, skipped, False)


def run_backfill_daily_activity(
    spark,
    tables_dir,
    start: dt.date = BACKFILL_RANGE[0],
    end: dt.date = BACKFILL_RANGE[1],
    target: str | None = None,
) -> DataFrame:
    """Backfill ``[start, end]`` into a daily table and return the rows of those days.

    Without ``target`` the table is a new folder under the checkpoint folder.
    """
    inputs = RawInputs(spark, tables_dir)
    target = target or new_run_folder(spark, "daily_activity")
    backfill_daily(spark, inputs.tables.path("app_events"), target, start, end, inputs.app_keys)
    return read_daily_range(spark, target, start, end)


def read_daily_range(spark: SparkSession, target: str, start, end) -> DataFrame:
    """Rows of a day-partitioned daily table for ``[start, end]``, in table column order."""
    table = spark.read.schema(ext.DAILY_SCHEMA).parquet(target)
    return table.where(
        F.col("day").between(F.lit(as_date(start)), F.lit(as_date(end)))
    ).select(*ext.DAILY_COLUMNS)
