"""Partial counts from which the days of the daily table are rebuilt.

Every run that adds events to a day stores its counts beside the table, as
``_deltas/day=D/stream=S/batch_id=N`` (a folder table readers skip).  A day's
rows are the sums of its deltas.  Counts keep the install time in
milliseconds, so a group split between runs still ends as one row.

A backfill stores a *base*: it names the deltas it replaces, those that the day
had before.  A batch that is replayed later is still replaced, and what a stream
adds later comes on top.  Of several bases only the newest is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.operators import extract as ext
from dormancy.sources.sinks import folder_names

DELTA_FOLDER = "_deltas"
BASE = "base"

GROUP_KEYS = {
    "day": "DATE",
    "tdid": "STRING",
    "appKey": "STRING",
    "receiveTime": "DATE",
    "platform": "INT",
    "installMs": "BIGINT",
    "brand": "STRING",
    "standardModel": "STRING",
    "osStandardVersion": "STRING",
}
_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in GROUP_KEYS.items())
_SCHEMA += ", freq BIGINT, replaces ARRAY<STRING>, stream STRING, batch_id BIGINT"


def delta_path(target: str) -> str:
    """Folder of the partial counts beside the daily table."""
    return f"{target.rstrip('/')}/{DELTA_FOLDER}"


def delta_days(spark: SparkSession, target: str) -> list[dt.date]:
    """Days that have deltas, from the folder names alone."""
    names = folder_names(spark, f"{delta_path(target)}/day=*")
    return sorted(dt.date.fromisoformat(name.split("=", 1)[1]) for name in names)


def day_deltas(spark: SparkSession, target: str, day: dt.date) -> list[tuple[str, int]]:
    """Stream and batch number of each delta of a day, from the folder names alone."""
    deltas = []
    folder = f"{delta_path(target)}/day={day.isoformat()}"
    for name in folder_names(spark, f"{folder}/stream=*"):
        numbers = folder_names(spark, f"{folder}/{name}/batch_id=*")
        deltas += [(name.split("=", 1)[1], int(number.split("=", 1)[1])) for number in numbers]
    return deltas


def _store(counts: DataFrame, target: str, stream: str, batch_id: int) -> None:
    (
        counts.withColumns({"stream": F.lit(stream), "batch_id": F.lit(batch_id).cast("bigint")})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "stream", "batch_id")
        .parquet(delta_path(target))
    )


def store_batch(counts: DataFrame, target: str, stream: str, batch_id: int) -> list[dt.date]:
    """Store one batch's counts; return the days it touched.

    A batch that is replayed replaces its own delta and nothing else.
    """
    _store(counts, target, stream, batch_id)
    spark = counts.sparkSession
    pattern = f"{delta_path(target)}/day=*/stream={stream}/batch_id={batch_id}"
    if not folder_names(spark, pattern):
        return []
    stored = spark.read.schema(_SCHEMA).option("basePath", delta_path(target)).parquet(pattern)
    return [r["day"] for r in stored.select("day").distinct().collect()]


def store_base(counts: DataFrame, target: str, days: list[dt.date]) -> DataFrame:
    """Store the counts of whole days as their new base; return the rows of the days.

    A row without events for each day names the deltas it replaces, and marks
    days that have no events at all.
    """
    spark = counts.sparkSession
    there = {day: day_deltas(spark, target, day) for day in days}
    number = 1 + max((n for deltas in there.values() for stream, n in deltas if stream == BASE), default=0)
    marks = [(day, 0, [f"{stream}/{n}" for stream, n in deltas if stream != BASE]) for day, deltas in there.items()]
    marks = spark.createDataFrame(marks, "day DATE, freq BIGINT, replaces ARRAY<STRING>")
    _store(counts.unionByName(marks, allowMissingColumns=True), target, BASE, number)
    return merged_counts(spark, target, days)


def merged_counts(spark: SparkSession, target: str, days: list[dt.date]) -> DataFrame:
    """Summed counts of some days: each day's newest base and all deltas it doesn't replace."""
    folders = []
    for day in days:
        deltas = day_deltas(spark, target, day)
        newest = max((n for stream, n in deltas if stream == BASE), default=None)
        current = [(stream, n) for stream, n in deltas if stream != BASE or n == newest]
        folders += [f"{delta_path(target)}/day={day.isoformat()}/stream={stream}/batch_id={n}" for stream, n in current]
    deltas = spark.read.schema(_SCHEMA).option("basePath", delta_path(target)).parquet(*folders)
    replaced = deltas.where(F.col("stream") == BASE).select("day", F.explode("replaces").alias("delta"))
    named = deltas.where("freq > 0").withColumn("delta", F.concat_ws("/", "stream", "batch_id"))
    current = named.join(replaced, ["day", "delta"], "left_anti")
    return current.groupBy(*GROUP_KEYS).agg(F.sum("freq").alias("freq"))


def daily_rows(spark: SparkSession, target: str, days: list[dt.date], tz: str) -> DataFrame:
    """The daily table's rows of some days, from their stored counts."""
    return ext.finish_daily(merged_counts(spark, target, days), tz)
