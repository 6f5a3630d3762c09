"""Keep the daily activity table current while raw events arrive as files.

Raw events are read as a stream with the declared raw schema.  Each
micro-batch is reduced to partial counts per day folder and extraction key
and stored as its own delta (see ``dormancy.streaming.deltas``).  The days the
batch touched are then rebuilt from their deltas and swapped into the
day-partitioned table with dynamic partition overwrite.

A batch that is replayed after a crash rewrites the same delta with the same
rows, so a restart from the checkpoint never counts an event twice.  Deltas
carry the stream's id, so a new stream with a new checkpoint adds to what an
earlier one or a backfill stored.  A day is rebuilt only from its own deltas,
so the work per batch stays proportional to the days it touched.

With ``publish="on_close"`` a batch only stores its delta, and a day is
rebuilt once, when an event of a later upload day has arrived, of whatever app
(uploads arrive in upload-day order, late ones only within their own day).  A
marker ``_published/day=D/through=N`` records how many deltas a published day
includes, and ``_published/newest=D`` the newest upload day that has arrived.
Both are written after the rebuild, so a crash between them only repeats the
(idempotent) rebuild.  ``publish_open_days`` publishes the days still open,
for example when an ``availableNow`` run has finished.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dormancy.operators import extract as ext
from dormancy.sources.raw_events import RAW_EVENT_SCHEMA
from dormancy.sources.sinks import folder_names, mark_path, overwrite_days
from dormancy.sources.workspace import stored
from dormancy.streaming.deltas import daily_rows, day_deltas, delta_days, store_batch

PUBLISHED_FOLDER = "_published"


def published_path(target: str) -> str:
    """Folder of the per-day publish markers beside the daily table."""
    return f"{target.rstrip('/')}/{PUBLISHED_FOLDER}"


def rebuild_days(spark: SparkSession, target: str, days: list, tz: str, files_per_day: int | None) -> None:
    """Rebuild the given days of the daily table from all of their deltas."""
    if not days:
        return
    overwrite_days(daily_rows(spark, target, days, tz), target, len(days), files_per_day)


def apply_batch(
    batch: DataFrame,
    batch_id: int,
    stream: str,
    target: str,
    app_keys: ext.AppKeys,
    tz: str = "UTC",
    files_per_day: int | None = None,
    publish: str = "each_batch",
    session: SparkSession | None = None,
) -> None:
    """Store one batch's delta, then publish days (idempotent per batch).

    ``each_batch`` rebuilds every day the batch touched; ``on_close``
    rebuilds only days that a later upload day has closed.

    Days are rebuilt in ``session``, by default that of the batch.  The session
    of a stream that keeps state doesn't adapt its plans, and so would write each
    day in one task.
    """
    if publish not in ("each_batch", "on_close"):
        raise ValueError(f"unknown publish mode {publish!r}")
    counts = ext.daily_counts(batch, app_keys, F.col("log_day"), tz)
    touched = store_batch(counts, target, stream, batch_id)
    spark = session or batch.sparkSession
    if publish == "each_batch":
        rebuild_days(spark, target, touched, tz, files_per_day)
        return
    before = _newest_arrived(spark, target)
    newest = max(filter(None, [before, batch.agg(F.max("log_day")).first()[0]]), default=None)
    if newest:
        # Days before the newest one were published when that one arrived.
        still_open = {day for day in delta_days(spark, target) if before is None or day >= before}
        publish_days(spark, target, [day for day in still_open | set(touched) if day < newest], tz, files_per_day)
        mark_path(spark, f"{published_path(target)}/newest={newest.isoformat()}")


def _newest_arrived(spark: SparkSession, target: str) -> dt.date | None:
    names = folder_names(spark, f"{published_path(target)}/newest=*")
    return max((dt.date.fromisoformat(name.split("=", 1)[1]) for name in names), default=None)


def publish_days(spark: SparkSession, target: str, days: list, tz: str, files_per_day: int | None) -> list:
    """Rebuild those of the days whose deltas are newer than what the table shows."""
    due = {}
    for day in sorted(days):
        marks = folder_names(spark, f"{published_path(target)}/day={day.isoformat()}/through=*")
        through = max((int(name.split("=", 1)[1]) for name in marks), default=0)
        if (deltas := len(day_deltas(spark, target, day))) > through:
            due[day] = deltas
    rebuild_days(spark, target, list(due), tz, files_per_day)
    for day, deltas in due.items():
        mark_path(spark, f"{published_path(target)}/day={day.isoformat()}/through={deltas}")
    return list(due)


def publish_open_days(spark: SparkSession, target: str, tz: str = "UTC", files_per_day: int | None = None) -> list:
    """Publish all days that the table doesn't show yet, the newest included.

    Returns the days rebuilt.
    """
    return publish_days(spark, target, delta_days(spark, target), tz, files_per_day)


def drop_repeated_events(events: DataFrame) -> DataFrame:
    """Let only the first of the events of a stream pass that share an ``eventId``.

    Copies share their upload day.  Upload days come in order, so the ids of a
    day are forgotten when a row of a later one has arrived.
    """
    uploaded = F.timestamp_seconds(F.unix_date("log_day") * 86_400)
    timed = events.withColumn("_uploaded", uploaded).withWatermark("_uploaded", "1 day")
    return timed.dropDuplicates(["eventId", "_uploaded"]).drop("_uploaded")


def start_daily_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    app_keys: ext.AppKeys,
    *,
    tz: str = "UTC",
    files_per_day: int | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    trigger_interval: str | None = None,
    publish: str = "each_batch",
    distinct_events: bool = False,
) -> StreamingQuery:
    """Start the incremental extraction from raw files under ``source``.

    ``checkpoint`` records which files each batch took; restarting with the
    same checkpoint continues after the last committed batch.  With
    ``available_now`` the query processes what is there and stops; otherwise
    it keeps running and picks up new files, every ``trigger_interval``
    (for example ``"15 minutes"``) when given.  ``publish`` chooses when days
    are rebuilt: after every batch that touched them (``each_batch``, the
    table is always current) or once when the next upload day closes them
    (``on_close``, each day rewritten once; call ``publish_open_days`` when
    a finite run ends).

    With ``distinct_events`` rows that are equal in ``eventId`` count once.  The
    ids of a day are kept with the checkpoint until a later upload day has begun,
    so copies may arrive in other batches of their upload day.

    A table of ``app_keys`` is stored once, when the stream starts.  Spark then
    knows its size before each batch, and need not gather the events of an app in
    one task to match a short list.
    """
    if isinstance(app_keys, DataFrame):
        app_keys = stored(app_keys, "tracked_apps")
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    events = reader.parquet(source)
    if distinct_events:
        events = drop_repeated_events(events)

    def add(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint names the stream; a new checkpoint means a new stream.
        stream = spark.read.schema("id STRING").json(f"{checkpoint}/metadata").first()["id"]
        apply_batch(batch, batch_id, stream, target, app_keys, tz, files_per_day, publish, spark)

    writer = events.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_daily_table(spark: SparkSession, target: str) -> DataFrame:
    """The daily table in its column order (bookkeeping folders are skipped)."""
    return spark.read.schema(ext.DAILY_SCHEMA).parquet(target).select(*ext.DAILY_COLUMNS)
