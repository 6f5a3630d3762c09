"""What raw events and daily rows tell about single users: sessions and devices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormancy.operators.extract import AppKeys, keep_apps
from dormancy.sources.raw_events import flatten_events

#: Silence after which the next event starts a new session, in milliseconds.
SESSION_GAP_MS = 30 * 60 * 1000


def app_sessions(raw: DataFrame, app_keys: AppKeys, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each user and app: (tdid, appKey, session_start, session_end, events).

    A session ends where the next event comes ``gap_ms`` or more later.  Rows
    that share an ``eventId`` are one event.

    Events of one stretch of ``gap_ms`` always belong together, so they are first
    reduced to one row.  A device that sends a third of all events then has no
    more rows to put in order than its days have stretches.
    """
    flat = keep_apps(flatten_events(raw, extra=["eventId"]).where("tdid IS NOT NULL"), app_keys)
    events = flat.select("eventId", "tdid", "appKey", "receiveTime").dropDuplicates(["eventId"])
    at = F.col("receiveTime")
    stretches = events.groupBy("tdid", "appKey", ((at - F.pmod(at, F.lit(gap_ms))) / gap_ms).cast("bigint").alias("stretch")).agg(
        F.min("receiveTime").alias("first"), F.max("receiveTime").alias("last"), F.count("*").alias("events")
    )
    order = Window.partitionBy("tdid", "appKey").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) >= gap_ms, F.lit(True))
    numbered = stretches.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(order))
    sessions = numbered.groupBy("tdid", "appKey", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events")
    )
    return sessions.drop("session")


def app_switching(raw: DataFrame, watch_day: dt.date, period: int, label_period: int) -> DataFrame:
    """Where the users that an app lost are active: (from_app, to_app, lost_users,
    users, new_users, share).

    An app loses a user who had events in it in the ``period`` upload days before
    the watch day and has none in the ``label_period`` days from it on.  ``users``
    of them are then active in ``to_app``, ``new_users`` without having been so
    before.  Keys that differ in case are one app; all apps of the log count.

    Events are reduced to one row for each user and app before users meet, so
    neither re-sent events nor busy devices matter.
    """
    day, w = F.col("log_day"), F.lit(watch_day)
    span = day.between(F.date_sub(w, period), F.date_add(w, label_period - 1))
    used = (
        raw.where(span & F.col("tdid").isNotNull() & F.col("app.appKey").isNotNull())
        .groupBy("tdid", F.upper("app.appKey").alias("app"))
        .agg(F.bool_or(day < w).alias("before"), F.bool_or(day >= w).alias("after"))
    )
    lost = used.where("before AND NOT after").select("tdid", F.col("app").alias("from_app"))
    found = used.where("after").select("tdid", F.col("app").alias("to_app"), (~F.col("before")).alias("is_new"))
    moves = lost.join(found, "tdid").groupBy("from_app", "to_app").agg(
        F.count("*").alias("users"), F.count_if("is_new").alias("new_users")
    )
    losses = lost.groupBy("from_app").agg(F.count("*").alias("lost_users"))
    share = (F.col("users") / F.col("lost_users")).alias("share")
    return moves.join(losses, "from_app").select("from_app", "to_app", "lost_users", "users", "new_users", share)


def last_known_device(activity: DataFrame) -> DataFrame:
    """Give daily rows without a device model the user's latest earlier one.

    Adds ``known_model`` and ``model_day``, the receive date that it was reported
    on: a row's own where it has a model, else that of the user's latest row up
    to this row's date that has one, in any app.  Of several models on that date
    the smallest counts.  Both are null if there is none, or no user.

    Only rows without a model are joined, with one row for each user and date.
    """
    named = activity.where("standardModel IS NOT NULL")
    unnamed = activity.where("standardModel IS NULL")
    days = activity.where("tdid IS NOT NULL").groupBy("tdid", "receiveTime").agg(F.min("standardModel").alias("model"))
    reported = F.when(F.col("model").isNotNull(), F.struct("model", "receiveTime"))
    so_far = Window.partitionBy("tdid").orderBy("receiveTime")
    known = days.select("tdid", "receiveTime", F.last(reported, ignorenulls=True).over(so_far).alias("known"))
    looked_up = unnamed.join(known, ["tdid", "receiveTime"], "left")
    return named.select("*", F.col("standardModel").alias("known_model"), F.col("receiveTime").alias("model_day")).unionByName(
        looked_up.select(*activity.columns, F.col("known.model").alias("known_model"), F.col("known.receiveTime").alias("model_day"))
    )
