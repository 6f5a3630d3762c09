"""Readers for the daily activity table and the dimension tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.functions.dates import as_date, date_literal


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan of a stored table (a file or a folder)."""
    return spark.read.parquet(path)


class TableFolder:
    """A folder holding one ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))


def scan_day_range(
    activity: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Rows of the day folders ``[start, end]``, both inclusive.

    Selection is by the folder column ``day``, never by ``receiveTime``; on a
    day-partitioned table this prunes folders.  ``end`` before ``start``
    gives no rows.
    """
    return activity.where(F.col("day").between(date_literal(start), date_literal(end)))


def day_folder_paths(root: str, start: str | dt.date, end: str | dt.date) -> list[str]:
    """Paths ``root/yyyy/MM/dd/*/`` for a date-named folder layout.

    This is for raw logs stored under dated folders rather than
    ``log_day=`` partitions; the list has one entry per day of the range.
    """
    first, last = as_date(start), as_date(end)
    days = (last - first).days + 1
    base = root.rstrip("/")
    return [
        f"{base}/{(first + dt.timedelta(days=i)).strftime('%Y/%m/%d')}/*/"
        for i in range(max(days, 0))
    ]


def read_dated_folders(
    spark: SparkSession,
    root: str,
    start: str | dt.date,
    end: str | dt.date,
    schema=None,
    day_column: str = "log_day",
) -> DataFrame:
    """Read a ``root/yyyy/MM/dd/<part>/`` layout for the days ``[start, end]``.

    Only the folders of the requested days are listed.  ``day_column``
    (``log_day`` for a raw log, ``day`` for a daily activity table kept in
    dated folders) is taken from each file's folder path, so rows carry the
    day folder they were written into.  Days with no folder are skipped;
    ``end`` before ``start`` reads nothing.
    """
    from dormancy.sources.sinks import glob_matches

    paths = [p for p in day_folder_paths(root, start, end) if glob_matches(spark, p)]
    reader = spark.read if schema is None else spark.read.schema(schema)
    if not paths:
        if schema is None:
            raise ValueError(f"no day folders under {root} for {start}..{end}")
        empty = spark.createDataFrame([], schema)
        return empty if day_column in empty.columns else empty.withColumn(day_column, F.lit(None).cast("date"))
    df = reader.parquet(*paths)
    folder_day = F.to_date(
        F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}/\d{2}/\d{2})/", 1), "yyyy/MM/dd"
    )
    if day_column in df.columns:
        df = df.drop(day_column)
    return df.withColumn(day_column, folder_day)
