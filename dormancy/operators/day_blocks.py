"""Churn features of any watch day and window length from stored summaries of days.

Every user's activity is summed up once over blocks of 1, 2, 4 and 8 dates.
An observation window is then put together from the few blocks that cover it,
so features for many watch days or window lengths don't read the daily rows
again.

Sums, counts and extremes of blocks merge by themselves.  Gaps between active
dates merge because a summary keeps its first and last date: the gap between
two neighbouring summaries is the first date of one minus the last of the other.

Late uploads need care.  A window takes day folders, while gaps and counts go
by receive date, and one date's rows can lie in several folders, of which a
window may hold only some.  Such *scattered* dates of a user are left out of
the summaries and kept as rows with their folder.  A summary ends before a
scattered date and a new one begins after it, so a block may hold several.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormancy.functions.dates import as_date
from dormancy.operators.features import (
    ROLLUP_KEYS,
    combined_stats,
    day_totals,
    gap_columns,
    profile_features,
    user_day_rollup,
)

BLOCK_DAYS = [1, 2, 4, 8]
LONGEST = BLOCK_DAYS[-1]
#: Blocks of every length start at a multiple of it after this date.
ORIGIN = dt.date(1970, 1, 1)

USER = ["appKey", "tdid"]
SUMS = ["rows", "freq", "squares", "most", "least"]


def folder_counts(activity: DataFrame) -> DataFrame:
    """Rollup rows of each app and day folder, and whether the user's date is ``scattered``.

    It is if any of its rows lies in another folder than that of the date.
    Rows without an app, device, receive date or folder belong to no window.
    """
    known = activity.dropna(subset=["appKey", "tdid", "receiveTime", "day"])
    counts = user_day_rollup(known, by=["appKey", "day"])
    late = known.where(F.col("day") != F.col("receiveTime")).select(*USER, "receiveTime").distinct()
    marked = counts.join(late.withColumn("scattered", F.lit(True)), [*USER, "receiveTime"], "left")
    return marked.withColumn("scattered", F.col("scattered").isNotNull())


def _block_start(date: Column, days: Column) -> Column:
    offset = F.datediff(date, F.lit(ORIGIN))
    return F.date_sub(date, F.pmod(offset, days))


def block_summaries(counts: DataFrame, tasks: int | None = None) -> DataFrame:
    """A user's activity summed up over each block, from ``folder_counts``.

    ``block_days`` and ``block_start`` name the block, ``first`` and
    ``receiveTime`` are the first and last active date.  Only one row for each
    user and date is put in order, however many profiles a device reports.
    Users are spread over ``tasks`` tasks; by default Spark chooses their number.
    """
    totals = day_totals(counts.where(~F.col("scattered")), by=["appKey"]).withColumn("scattered", F.lit(False))
    scattered = counts.where("scattered").select(*USER, "receiveTime", "scattered").distinct()
    ordered = Window.partitionBy(*USER).orderBy("receiveTime")
    dates = totals.unionByName(scattered, allowMissingColumns=True)
    days = (
        (dates.repartition(tasks, *USER) if tasks else dates)
        .withColumn("part", F.count_if("scattered").over(ordered))
        .withColumn("previous", F.when(~F.lag("scattered").over(ordered), F.lag("receiveTime").over(ordered)))
        .where(~F.col("scattered"))
        .withColumn("block_days", F.explode(F.array(*map(F.lit, BLOCK_DAYS))))
        .withColumn("block_start", _block_start(F.col("receiveTime"), F.col("block_days")))
    )
    inside = F.col("previous") >= F.col("block_start")
    gap = F.when(inside, F.datediff("receiveTime", "previous").cast("bigint"))
    return (
        days.withColumn("gap", gap)
        .groupBy(*USER, "block_days", "block_start", "part")
        .agg(
            F.min("receiveTime").alias("first"),
            F.max("receiveTime").alias("receiveTime"),
            *(F.sum(name).alias(name) for name in ("rows", "freq", "squares")),
            F.max("most").alias("most"),
            F.min("least").alias("least"),
            (F.max("rows") > 1).alias("crowded"),
            F.sum(F.col("gap") * F.col("gap")).alias("gap_squares"),
            F.max("gap").alias("longest"),
            F.min("gap").alias("shortest"),
        )
        .drop("part")
    )


def block_profiles(counts: DataFrame) -> DataFrame:
    """Each user's (install date, model) profiles in the longest blocks, from ``folder_counts``.

    ``dates`` has a bit for each date of the block on which the profile was reported.
    """
    start = _block_start(F.col("receiveTime"), F.lit(LONGEST))
    rows = counts.where(~F.col("scattered")).withColumn("block_start", start)
    return rows.groupBy(*USER, "block_start", "installTime", "standardModel").agg(
        F.bit_or(F.expr("shiftleft(1, datediff(receiveTime, block_start))")).alias("dates")
    )


def covering_blocks(first: dt.date, days: int) -> list[tuple[int, dt.date]]:
    """The fewest blocks, as (days, start), that make up the ``days`` dates from ``first`` on."""
    blocks, at, end = [], (first - ORIGIN).days, (first - ORIGIN).days + days
    while at < end:
        length = max(n for n in BLOCK_DAYS if at % n == 0 and at + n <= end)
        blocks.append((length, ORIGIN + dt.timedelta(days=at)))
        at += length
    return blocks


def features_from_blocks(
    summaries: DataFrame,
    profiles: DataFrame,
    scattered: DataFrame,
    app_key: str,
    watch_day: str | dt.date,
    period: int,
    min_active: float = 2,
    min_tenure: float = 7,
) -> DataFrame:
    """The rows of ``action_features`` over ``lookback_window``, made from stored blocks.

    ``scattered`` are the rows of ``folder_counts`` that the blocks leave out.
    """
    end = as_date(watch_day)
    start = end - dt.timedelta(days=period)
    of_app = F.col("appKey") == F.lit(app_key)

    chosen = F.lit(False)
    for length, block_start in covering_blocks(start, period):
        chosen |= (F.col("block_days") == length) & (F.col("block_start") == F.lit(block_start))
    late = scattered.where(
        of_app & (F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)) & (F.col("receiveTime") < F.lit(end))
    )
    late = user_day_rollup(late.select(*ROLLUP_KEYS, "freq"))
    late_days = day_totals(late).select(
        "tdid", "receiveTime", *SUMS, F.col("receiveTime").alias("first"), (F.col("rows") > 1).alias("crowded")
    )
    stretches = summaries.where(of_app & chosen).drop("appKey", "block_days", "block_start")
    stretches = stretches.unionByName(late_days, allowMissingColumns=True)
    previous = F.lag("receiveTime").over(Window.partitionBy("tdid").orderBy("first"))
    stretches = stretches.withColumn("gap", F.datediff("first", previous).cast("bigint"))

    gap, within = F.col("gap"), F.datediff("receiveTime", "first")
    gaps = gap_columns(
        total=F.sum(within + F.coalesce(gap, F.lit(0))),
        squares=F.sum(F.coalesce("gap_squares", F.lit(0)) + F.coalesce(gap * gap, F.lit(0))),
        longest=F.max(F.greatest("longest", gap)),
        shortest=F.min(F.least("shortest", gap)),
        crowded=F.bool_or("crowded"),
    )
    stats = combined_stats(stretches, gaps, end, period)

    # Bits of the block's dates that lie in the window.
    skipped = F.greatest(F.lit(0), F.datediff(F.lit(start), F.col("block_start")))
    reached = F.least(F.lit(LONGEST), F.datediff(F.lit(end), F.col("block_start")))
    bits = F.call_function("shiftleft", F.lit(1), reached) - F.call_function("shiftleft", F.lit(1), skipped)
    overlaps = (F.col("block_start") > F.lit(start - dt.timedelta(days=LONGEST))) & (F.col("block_start") < F.lit(end))
    profile = ["tdid", "installTime", "standardModel"]
    reported = profiles.where(of_app & overlaps & (F.col("dates").bitwiseAND(bits) != 0)).select(*profile)
    return profile_features(reported.union(late.select(*profile)).distinct(), stats, min_active, min_tenure)
