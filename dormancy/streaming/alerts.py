"""Alert on users who fall silent, while daily activity arrives as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SILENT_DAYS = 7
_ACTIVITY = "tdid STRING, appKey STRING, day DATE"
ALERT_SCHEMA = "tdid STRING, appKey STRING, last_day DATE, alert_day DATE"


def silent_users(activity: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """(tdid, appKey, last_day, alert_day) for each time a user falls silent in an app.

    ``activity`` is a stream of rows in order of ``day``.  Active days with at
    most ``silent_days - 1`` silent ones between them form one session, which
    closes when that many have passed after its last day.  The alert is raised by
    the first row, of whatever user, on or after ``alert_day``, the day after these.

    Spark keeps one open session for each user and app, and drops it with the alert.
    """
    # Days as instants that don't depend on the session's time zone.
    at = F.timestamp_seconds(F.unix_date("day") * 86_400)
    timed = activity.withColumn("at", at).withWatermark("at", "0 seconds")
    # Half a day more than the silent ones keeps days that are one too many apart.
    spell = F.session_window("at", f"{24 * silent_days + 12} hours")
    # Rows without a user move the time on too.  A condition on the tdid alone
    # would be applied before their days are seen.
    known = timed.where(F.when(F.col("at").isNotNull(), F.col("tdid")).isNotNull())
    sessions = known.groupBy("tdid", "appKey", spell.alias("active")).count()
    end = F.date_from_unix_date(F.floor(F.unix_seconds("active.end") / 86_400).cast("int"))
    return sessions.select("tdid", "appKey", F.date_sub(end, silent_days).alias("last_day"), F.date_add(end, 1).alias("alert_day"))


def start_alert_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    *,
    silent_days: int = SILENT_DAYS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write alerts for users of the daily rows under ``source`` to the table ``target``.

    Files are taken in the order of their times, which must be that of their
    days.  Restarting with the same ``checkpoint`` neither loses nor repeats an
    alert.  ``available_now`` stops when all files are read.
    """
    reader = spark.readStream.schema(_ACTIVITY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    alerts = silent_users(reader.parquet(source), silent_days)
    writer = alerts.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The alerts raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(target)
