"""The raw event log: one row per received event, with nested structs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dormancy.functions.dates import date_literal

# Declared schema of the raw log.  Reading with a declared schema skips
# footer inference on millions of files and pins the nested types.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("tdid", T.StringType()),
        T.StructField("receiveTime", T.LongType()),
        T.StructField("platform", T.IntegerType()),
        T.StructField(
            "app",
            T.StructType(
                [
                    T.StructField("appKey", T.StringType()),
                    T.StructField("installTime", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("brand", T.StringType()),
                    T.StructField("standardModel", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "os", T.StructType([T.StructField("osStandardVersion", T.StringType())])
        ),
        T.StructField("eventId", T.StringType()),
        T.StructField("log_day", T.DateType()),
    ]
)

# The eight fields the extraction keeps, in output order.
FLAT_COLUMNS = [
    "tdid",
    "appKey",
    "receiveTime",
    "platform",
    "installTime",
    "brand",
    "standardModel",
    "osStandardVersion",
]


def read_raw_events(
    spark: SparkSession,
    path: str,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    schema: T.StructType = RAW_EVENT_SCHEMA,
) -> DataFrame:
    """Read the raw log, optionally only the upload days ``[start, end]``.

    The day bounds become a filter on ``log_day``: on a ``log_day=``
    partitioned layout it prunes folders, on plain files it is pushed to the
    Parquet reader as row-group statistics.
    """
    raw = spark.read.schema(schema).parquet(path)
    if start is not None:
        raw = raw.where(F.col("log_day") >= date_literal(start))
    if end is not None:
        raw = raw.where(F.col("log_day") <= date_literal(end))
    return raw


def flatten_events(raw: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Project the nested log to eight flat columns, values unchanged.

    A null struct yields nulls in all of its fields.  Only the nested leaves
    named here are read from Parquet.  ``extra`` columns are carried along.
    """
    return raw.select(
        F.col("tdid"),
        F.col("app.appKey").alias("appKey"),
        F.col("receiveTime"),
        F.col("platform"),
        F.col("app.installTime").alias("installTime"),
        F.col("device.brand").alias("brand"),
        F.col("device.standardModel").alias("standardModel"),
        F.col("os.osStandardVersion").alias("osStandardVersion"),
        *[F.col(c) for c in extra],
    )
