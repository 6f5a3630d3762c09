"""Writers: whole tables, day-partitioned tables and small reports."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.functions.dates import as_date


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def folder_names(spark: SparkSession, pattern: str) -> list[str]:
    """Last parts of the paths that match a Hadoop glob pattern."""
    fs, jpath = _hadoop_path(spark, pattern)
    return [str(found.getPath().getName()) for found in fs.globStatus(jpath) or []]


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """True when a Hadoop glob pattern matches at least one path."""
    return bool(folder_names(spark, pattern))


def mark_path(spark: SparkSession, path: str) -> None:
    """Create an empty file, whose name is the record."""
    fs, jpath = _hadoop_path(spark, path)
    fs.create(jpath, True).close()


def size_output(df: DataFrame, files: int | None) -> DataFrame:
    """Set the number of output files.

    ``None`` lets adaptive execution size the last stage (``rebalance``),
    which is what a large table wants; a number forces that many files.
    """
    if files is None:
        return df.hint("rebalance")
    return df.repartition(files)


def write_table(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    size_output(df, files).write.mode("overwrite").parquet(path)


def write_buckets(df: DataFrame, table: str, path: str, key: str = "tdid", buckets: int | None = None) -> DataFrame:
    """Store rows at ``path`` in buckets of ``key``, register them as ``table`` and return the table.

    Tables with equal keys and numbers of buckets are joined bucket by bucket,
    without a shuffle.  By default there are as many buckets as shuffle
    partitions; give a number to tables that sessions with other settings share.
    A key with very many rows fills one bucket, so keep such tables as they are.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    laid_out.option("path", path).mode("overwrite").saveAsTable(table)
    return spark.table(table)


def overwrite_days(df: DataFrame, root: str, n_days: int, files_per_day: int | None = 10) -> None:
    """Replace the ``day`` partitions of ``root`` that ``df`` has rows for.

    Dynamic partition overwrite: other days are untouched, and each day is
    swapped in whole when the job commits.  Each day is spread over about
    ``files_per_day`` files by a hash of all columns; with ``None`` adaptive
    execution sizes the files instead (one per small day, several for a
    large one).
    """
    if files_per_day is None:
        laid_out = df.hint("rebalance", "day")
    else:
        data_cols = [c for c in df.columns if c != "day"]
        bucket = F.pmod(F.xxhash64(*data_cols), F.lit(files_per_day))
        laid_out = df.repartition(max(n_days, 1) * files_per_day, F.col("day"), bucket)
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(root)
    )


def day_folder_files(spark: SparkSession, root: str, days: list[dt.date]) -> dict[dt.date, frozenset]:
    """Data file names in each ``root/day=D`` folder that exists (metadata only)."""
    out: dict[dt.date, frozenset] = {}
    for day in days:
        fs, jpath = _hadoop_path(spark, f"{root.rstrip('/')}/day={day.isoformat()}")
        if fs.exists(jpath):
            out[day] = frozenset(
                str(st.getPath().getName())
                for st in fs.listStatus(jpath)
                if not str(st.getPath().getName()).startswith(("_", "."))
            )
    return out


def write_daily(
    df: DataFrame,
    root: str,
    start: str | dt.date,
    end: str | dt.date,
    files_per_day: int | None = 10,
) -> list[dt.date]:
    """Replace exactly the days ``[start, end]`` of a ``day``-partitioned table.

    Rows are written with dynamic partition overwrite, so days outside the
    range are never touched and a day is swapped in only when its files are
    complete (Spark stages them and moves whole partitions on commit).
    Each day is spread over about ``files_per_day`` files by hashing all
    columns, so a device holding many rows cannot make one file huge.

    A day in the range with no new rows must end up empty even if it held
    rows before; dynamic overwrite leaves such a day alone.  Those days are
    found from the folder listings alone: a folder whose files are the same
    before and after the write received no rows, and is overwritten with an
    empty frame.  Returns the days that received rows.
    """
    first, last = as_date(start), as_date(end)
    if last < first:
        raise ValueError(f"end {last} is before start {first}")
    n_days = (last - first).days + 1
    days = [first + dt.timedelta(days=i) for i in range(n_days)]
    spark = df.sparkSession
    before = day_folder_files(spark, root, days)
    in_range = df.where(F.col("day").between(F.lit(first), F.lit(last)))
    overwrite_days(in_range, root, n_days, files_per_day)
    after = day_folder_files(spark, root, days)
    written = [day for day in days if day in after and after[day] != before.get(day)]
    stale = [day for day in days if day in before and after.get(day) == before[day] and before[day]]
    empty = in_range.drop("day").limit(0)
    for day in stale:
        empty.write.mode("overwrite").parquet(f"{root.rstrip('/')}/day={day.isoformat()}")
    return written


def report_folder(root: str, run_id: str | None = None) -> str:
    """A report folder named by the run time (UTC), unique per call."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/{run_id or stamp + '-' + uuid.uuid4().hex[:8]}"


def write_report(df: DataFrame, root: str, run_id: str | None = None) -> str:
    """Write a small report (a few rows with named columns) as one JSON file.

    Returns the folder written.  Reports are one aggregation row, so a
    single file is right here; never use this for a table that grows.
    """
    folder = report_folder(root, run_id)
    df.coalesce(1).write.mode("overwrite").json(folder)
    return folder
