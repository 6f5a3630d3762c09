"""Per-user churn features over an observation window.

Given the window's daily rows, a user's activity is first rolled up to one
count per (day, install date, model).  Ordered by day, consecutive rows give
the gaps between activity; gap and count statistics, recency and tenure then
describe the user.

Plan shape: the rollup combines a heavy device's rows before the first
shuffle.  Count statistics are plain aggregations by user, combined the same
way.  Only the gaps need a user's days in order, and for those the rows are
first reduced to one per user and receive date, so the ordered window stays
small however many install dates or models a device reports.  The distinct
profiles are joined back by user, which lets adaptive execution split a device
with very many of them.

Every function takes ``by``: extra key columns (such as ``appKey``,
``watch_day`` or ``period``) that split the computation into independent
segments, so many apps, watch days or window lengths run in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormancy.operators.windows import column_or_literal

ROLLUP_KEYS = ["tdid", "receiveTime", "installTime", "standardModel"]

# Column order of the action feature table.
FEATURE_TABLE_COLUMNS = [
    "tdid",
    "tMean",
    "tMax",
    "tMin",
    "tVar",
    "fMean",
    "fMax",
    "fMin",
    "fVar",
    "fSum",
    "fPeriodActive",
    "fDayActive",
    "tNearUseDiff",
    "standardModel",
    "tAliveTime",
]

GAP_STAT_COLUMNS = ["tMean", "tMax", "tMin", "tVar"]
FREQUENCY_STAT_COLUMNS = ["fMean", "fMax", "fMin", "fVar", "fSum", "fPeriodActive", "fDayActive"]

WatchDay = str | dt.date | Column
Period = int | Column


def user_day_rollup(window: DataFrame, by: list[str] = ()) -> DataFrame:
    """One row per user, day, install date and model, with summed ``freq``.

    Rows differing only in platform, brand or OS, and repeated rows, merge.
    Rows without a device id are dropped.  A null model is its own value.
    """
    return (
        window.where(F.col("tdid").isNotNull())
        .groupBy(*by, *ROLLUP_KEYS)
        .agg(F.sum("freq").cast("bigint").alias("freq"))
    )


def activity_gaps(rollup: DataFrame, by: list[str] = ()) -> DataFrame:
    """Adds ``gap``: days since the user's previous rollup row (null for the first).

    A user's rows are ordered by day, then install date, then model, nulls
    first.  Two rows on one day give a gap of 0.  Per user, the gaps add up to
    the last day minus the first.

    Only one row for each date is put in order, so a device that reports very
    many install dates or models doesn't make a long window.
    """
    keys = [*by, "tdid"]
    row = F.struct("installTime", "standardModel")
    days = rollup.groupBy(*keys, "receiveTime").agg(F.min(row).alias("_first"))
    previous = F.lag("receiveTime").over(Window.partitionBy(*keys).orderBy("receiveTime"))
    days = days.withColumn("_gap", F.datediff("receiveTime", previous))
    gap = F.when(row.eqNullSafe(F.col("_first")), F.col("_gap")).otherwise(0)
    return rollup.join(days, [*keys, "receiveTime"]).select(*rollup.columns, gap.alias("gap"))


def _frequency_aggregates() -> list[Column]:
    freq = F.col("freq")
    return [
        F.avg(freq).alias("fMean"),
        F.max(freq).cast("double").alias("fMax"),
        F.min(freq).cast("double").alias("fMin"),
        F.var_pop(freq).alias("fVar"),
        F.sum(freq).cast("double").alias("fSum"),
        F.count(F.lit(1)).alias("fPeriodActive"),
    ]


def action_features(
    window: DataFrame,
    watch_day: WatchDay,
    period: Period,
    min_active: float = 2,
    min_tenure: float = 7,
    by: list[str] = (),
) -> DataFrame:
    """Churn features of established users from observation-window rows.

    Users need more than ``min_active`` rollup rows.  Each of the user's
    (install date, model) profiles whose tenure - days from install to the
    user's last active day - exceeds ``min_tenure`` gets a row carrying the
    user-level statistics.  A 1970-01-01 default install date passes; a
    null install date never does.

    The statistics are made once for each user and joined to the profiles.
    """
    rollup = user_day_rollup(window, by)
    stats = user_stats(rollup, watch_day, period, by)
    profiles = rollup.select(*by, "tdid", "installTime", "standardModel").distinct()
    return profile_features(profiles, stats, min_active, min_tenure, by)


def profile_features(
    profiles: DataFrame, stats: DataFrame, min_active: float, min_tenure: float, by: list[str] = ()
) -> DataFrame:
    """The feature table: each established user's statistics on each of the user's profiles."""
    rows = with_tenure(profiles.join(filter_min_activity(stats, min_active), [*by, "tdid"]))
    return filter_min_tenure(rows, min_tenure).select(*by, *FEATURE_TABLE_COLUMNS)


def day_totals(rollup: DataFrame, by: list[str] = ()) -> DataFrame:
    """One row per user and receive date: rollup rows and sums over their counts."""
    freq = F.col("freq").cast("double")
    return rollup.groupBy(*by, "tdid", "receiveTime").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("freq").alias("freq"),
        F.sum(freq * freq).alias("squares"),
        F.max("freq").alias("most"),
        F.min("freq").alias("least"),
    )


def user_days(rollup: DataFrame, by: list[str] = ()) -> DataFrame:
    """A user's day totals with ``gap``, the days since the previous date (null for the first)."""
    previous = F.lag("receiveTime").over(Window.partitionBy(*by, "tdid").orderBy("receiveTime"))
    return day_totals(rollup, by).withColumn("gap", F.datediff("receiveTime", previous).cast("bigint"))


def gap_columns(total: Column, squares: Column, longest: Column, shortest: Column, crowded: Column) -> dict[str, Column]:
    """Gap statistics of a user from sums over the gaps between the user's dates.

    ``crowded`` tells whether a date has several rows: each further row is one gap of 0.
    """
    n = (F.sum("rows") - 1).cast("double")
    total, squares = F.coalesce(total, F.lit(0)), F.coalesce(squares, F.lit(0))
    columns = {
        "tMean": total / n,
        "tMax": F.coalesce(longest, F.lit(0)).cast("double"),
        "tMin": F.when(crowded, 0).otherwise(shortest).cast("double"),
        "tVar": (n * squares - total * total) / (n * n),
    }
    return {name: F.when(n > 0, column) for name, column in columns.items()}


def _gap_columns() -> dict[str, Column]:
    """Gap statistics from a user's days."""
    gap = F.col("gap")
    return gap_columns(F.sum(gap), F.sum(gap * gap), F.max(gap), F.min(gap), F.max("rows") > 1)


def user_stats(rollup: DataFrame, watch_day: WatchDay, period: Period, by: list[str] = ()) -> DataFrame:
    """One row per user with all statistics, the last active day and the recency.

    Variances are population variances (divisor: number of gaps, number of
    rows); ``fPeriodActive`` counts rollup rows, so two models on one day count
    twice.
    """
    return combined_stats(user_days(rollup, by), _gap_columns(), watch_day, period, by)


def combined_stats(
    days: DataFrame, gaps: dict[str, Column], watch_day: WatchDay, period: Period, by: list[str] = ()
) -> DataFrame:
    """A user's statistics from the totals of single days, or of longer stretches.

    ``receiveTime`` is the last date of a row; ``gaps`` are the gap statistics
    as aggregates over the rows.
    """
    n, total = F.sum("rows"), F.sum("freq").cast("double")
    stats = days.groupBy(*by, "tdid").agg(
        *(column.alias(name) for name, column in gaps.items()),
        (total / n).alias("fMean"),
        F.max("most").cast("double").alias("fMax"),
        F.min("least").cast("double").alias("fMin"),
        F.greatest(F.lit(0.0), (n * F.sum("squares") - total * total) / (n.cast("double") * n)).alias("fVar"),
        total.alias("fSum"),
        n.alias("fPeriodActive"),
        F.max("receiveTime").alias("last_day"),
    )
    return stats.withColumn("fDayActive", F.col("fSum") / column_or_literal(period).cast("double")).withColumn(
        "tNearUseDiff", F.datediff(column_or_literal(watch_day), F.col("last_day")).cast("double")
    )


def filter_min_activity(stats: DataFrame, bound: float = 2) -> DataFrame:
    """Users with more than ``bound`` rollup rows (strict)."""
    return stats.where(F.col("fPeriodActive") > F.lit(bound))


def with_tenure(profiles: DataFrame) -> DataFrame:
    """Adds ``tAliveTime``: days from the install date to the user's last active day."""
    return profiles.withColumn(
        "tAliveTime", F.datediff(F.col("last_day"), F.col("installTime")).cast("double")
    )


def filter_min_tenure(features: DataFrame, days: float = 7) -> DataFrame:
    """Rows with a tenure above ``days`` (strict); null tenure never passes."""
    return features.where(F.col("tAliveTime") > F.lit(days))


def user_gap_stats(rollup: DataFrame, by: list[str] = ()) -> DataFrame:
    """Mean, max, min and population variance of each user's gaps."""
    columns = (column.alias(name) for name, column in _gap_columns().items())
    return user_days(rollup, by).groupBy(*by, "tdid").agg(*columns)


def user_frequency_stats(rollup: DataFrame, period: Period, by: list[str] = ()) -> DataFrame:
    """Count statistics per user; ``fDayActive`` is events per calendar day."""
    p = column_or_literal(period)
    return (
        rollup.groupBy(*by, "tdid")
        .agg(*_frequency_aggregates())
        .withColumn("fDayActive", F.col("fSum") / p.cast("double"))
    )


def user_recency(rollup: DataFrame, watch_day: WatchDay, by: list[str] = ()) -> DataFrame:
    """Last active day and whole days from it to the watch day.

    Takes rollup rows or the window rows themselves: the latest day is the
    same either way.
    """
    w = column_or_literal(watch_day)
    return (
        rollup.groupBy(*by, "tdid")
        .agg(F.max("receiveTime").alias("last_day"))
        .withColumn("tNearUseDiff", F.datediff(w, F.col("last_day")).cast("double"))
    )


def user_tenure(rollup: DataFrame, by: list[str] = ()) -> DataFrame:
    """Days from each reported install date to the user's last active day.

    Negative when the install date is after the last day; very large for a
    1970-01-01 default.  Both are reported as they are.  Takes rollup rows or
    the window rows themselves; they are combined before each shuffle.
    """
    keys = [*by, "tdid"]
    last = rollup.groupBy(*keys).agg(F.max("receiveTime").alias("last_day"))
    installs = rollup.select(*keys, "installTime").distinct()
    return with_tenure(installs.join(last, keys)).select(*keys, "installTime", "tAliveTime")


def window_user_profiles(window: DataFrame, by: list[str] = ()) -> DataFrame:
    """Distinct (install date, model) pairs per user in the window."""
    return (
        window.where(F.col("tdid").isNotNull())
        .select(*by, "tdid", "installTime", "standardModel")
        .distinct()
    )


def user_timelines(rollup: DataFrame, by: list[str] = ()) -> DataFrame:
    """Each user's rollup rows as one ordered list of (day, freq) pairs."""
    ordered = F.sort_array(
        F.collect_list(F.struct("receiveTime", "installTime", "standardModel", "freq"))
    )
    return (
        rollup.groupBy(*by, "tdid")
        .agg(ordered.alias("_rows"))
        .select(
            *by,
            "tdid",
            F.transform(
                "_rows",
                lambda r: F.struct(r["receiveTime"].alias("day"), r["freq"].alias("freq")),
            ).alias("timeline"),
            F.size("_rows").cast("bigint").alias("n"),
        )
    )
