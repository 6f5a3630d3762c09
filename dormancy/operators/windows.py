"""Observation and label windows over the daily activity table.

The observation window of watch day ``W`` and length ``P`` is the day folders
``[W-P, W-1]``; the label window of length ``L`` is ``[W, W+L-1]``.  Both are
plain range predicates on ``day``, which prune a day-partitioned table.

For many watch days or many window lengths at once, rows are tagged with
every window they belong to (at most a few per row) so one scan and one
aggregation serve all windows instead of one job per window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormancy.functions.dates import as_date, date_literal


def busiest_app(activity: DataFrame) -> str:
    """The app key with the most daily rows (ties: the smaller key)."""
    row = (
        activity.where(F.col("appKey").isNotNull())
        .groupBy("appKey")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("appKey").asc())
        .first()
    )
    if row is None:
        raise ValueError("the activity table has no rows with an app key")
    return row["appKey"]


def _check_period(period: int, what: str) -> None:
    if int(period) < 1:
        raise ValueError(f"{what} must be at least 1 day, got {period}")


def lookback_window(
    activity: DataFrame, app_key: str, watch_day: str | dt.date, period: int
) -> DataFrame:
    """One app's rows of the ``period`` day folders before the watch day.

    Rows must also have been received before the watch day: a late upload
    dated on or after ``W`` would leak the future into the features.  A row
    received before ``W - period`` in a folder of the window is kept.
    """
    _check_period(period, "period")
    w = as_date(watch_day)
    return activity.where(
        (F.col("appKey") == F.lit(app_key))
        & F.col("day").between(F.lit(w - dt.timedelta(days=period)), F.lit(w - dt.timedelta(days=1)))
        & (F.col("receiveTime") < F.lit(w))
    )


def lookahead_window(
    activity: DataFrame, app_key: str, watch_day: str | dt.date, period: int = 7
) -> DataFrame:
    """One app's rows of the ``period`` day folders from the watch day on."""
    _check_period(period, "label period")
    w = as_date(watch_day)
    return activity.where(
        (F.col("appKey") == F.lit(app_key))
        & F.col("day").between(F.lit(w), F.lit(w + dt.timedelta(days=period - 1)))
    )


def watch_day_series(first: str | dt.date, step_days: int, count: int) -> list[dt.date]:
    """The watch days ``first + step_days * k`` for ``k`` below ``count``."""
    start = as_date(first)
    return [start + dt.timedelta(days=step_days * k) for k in range(count)]


def _tag_series(
    df: DataFrame,
    first: dt.date,
    step_days: int,
    count: int,
    lo: int,
    hi: int,
) -> DataFrame:
    """Tag each row with every watch day ``W_k`` with ``W_k+lo <= day <= W_k+hi``.

    ``W_k = first + k * step_days`` for ``k`` in ``[0, count)``.  The
    matching ``k`` form a contiguous range computed from the row's day, so a
    row is copied only into the windows it belongs to.
    """
    offset = F.datediff(F.col("day"), F.lit(first))
    k_min = F.greatest(F.ceil((offset - F.lit(hi)) / F.lit(step_days)), F.lit(0)).cast("int")
    k_max = F.least(F.floor((offset - F.lit(lo)) / F.lit(step_days)), F.lit(count - 1)).cast("int")
    ks = F.when(k_min <= k_max, F.sequence(k_min, k_max)).otherwise(F.array().cast("array<int>"))
    return (
        df.withColumn("_k", F.explode(ks))
        .withColumn("watch_day", F.date_add(F.lit(first), F.col("_k") * F.lit(step_days)))
        .drop("_k")
    )


def lookback_series(
    activity: DataFrame,
    app_key: str,
    first: str | dt.date,
    step_days: int,
    count: int,
    period: int,
) -> DataFrame:
    """Observation-window rows for the watch days ``first + step_days * k``.

    Adds ``watch_day``; a row appears once per window that contains it.
    """
    _check_period(period, "period")
    w0 = as_date(first)
    last = w0 + dt.timedelta(days=step_days * (count - 1))
    rows = activity.where(
        (F.col("appKey") == F.lit(app_key))
        & F.col("day").between(F.lit(w0 - dt.timedelta(days=period)), F.lit(last - dt.timedelta(days=1)))
    )
    tagged = _tag_series(rows, w0, step_days, count, -period, -1)
    return tagged.where(F.col("receiveTime") < F.col("watch_day"))


def lookahead_series(
    activity: DataFrame,
    app_key: str,
    first: str | dt.date,
    step_days: int,
    count: int,
    period: int = 7,
    offset: int = 0,
) -> DataFrame:
    """Label-window rows for a series of watch days, tagged with ``watch_day``.

    With ``offset`` the window starts that many days after the watch day.
    """
    _check_period(period, "label period")
    w0 = as_date(first)
    last = w0 + dt.timedelta(days=step_days * (count - 1))
    rows = activity.where(
        (F.col("appKey") == F.lit(app_key))
        & F.col("day").between(
            F.lit(w0 + dt.timedelta(days=offset)), F.lit(last + dt.timedelta(days=offset + period - 1))
        )
    )
    return _tag_series(rows, w0, step_days, count, offset, offset + period - 1)


def lookback_periods(
    activity: DataFrame, app_key: str, watch_day: str | dt.date, periods: list[int]
) -> DataFrame:
    """Observation-window rows for several window lengths, tagged with ``period``."""
    for p in periods:
        _check_period(p, "period")
    rows = lookback_window(activity, app_key, watch_day, max(periods))
    w = date_literal(watch_day)
    lengths = F.array(*[F.lit(int(p)) for p in sorted(set(periods))])
    fits = F.filter(lengths, lambda p: F.col("day") >= F.date_sub(w, p))
    return rows.withColumn("period", F.explode(fits))


def window_coverage(
    activity: DataFrame,
    app_key: str,
    watch_day: str | dt.date,
    period: int,
    label_period: int = 7,
) -> DataFrame:
    """Rows per day folder over the observation and label windows.

    One row per calendar day of ``[W-P, W+L-1]``, also for days without
    data, so a missing day (which would read as inactivity or churn) shows
    as ``covered = false``.
    """
    _check_period(period, "period")
    _check_period(label_period, "label period")
    w = as_date(watch_day)
    first = w - dt.timedelta(days=period)
    n = period + label_period
    spark = activity.sparkSession
    days = spark.range(n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    counts = (
        activity.where(
            (F.col("appKey") == F.lit(app_key))
            & F.col("day").between(F.lit(first), F.lit(first + dt.timedelta(days=n - 1)))
        )
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # At most P+L rows on either side: a broadcast of a bounded side.
    return (
        days.join(F.broadcast(counts), "day", "left")
        .select(
            "day",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            (F.coalesce(F.col("rows"), F.lit(0)) > 0).alias("covered"),
            (F.col("day") >= F.lit(w)).alias("in_label"),
        )
    )


class CoverageError(RuntimeError):
    """A label-window day has no data, so every user would look churned."""


def require_label_coverage(coverage: DataFrame) -> None:
    """Fail when any label-window day of a coverage table has no rows."""
    missing = [
        r["day"]
        for r in coverage.where(F.col("in_label") & ~F.col("covered")).select("day").collect()
    ]
    if missing:
        raise CoverageError(f"label days without data: {sorted(missing)}")


def column_or_literal(value: str | int | float | dt.date | Column) -> Column:
    """A Column as is, or a literal (dates become DATE literals)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(as_date(value))
    return F.lit(value)
