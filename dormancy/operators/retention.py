"""Retention views that sit beside the churn labels.

* Day-by-day retention of established users after the watch day: how fast
  the label window fills, which shows whether seven label days are enough.
* Weekly install cohorts: share of each install week's users active in each
  later week.
* Churn rate per watch day over a series of watch days.
* Time until users return, and how far the model features' distributions move.
* Active users of any range of days, from stored daily summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormancy.functions.dates import as_date
from dormancy.operators.extract import EPOCH_DAY
from dormancy.operators.labels import CHURNED
from dormancy.operators.running import running_totals


def label_window_retention(
    features: DataFrame, label_window: DataFrame, watch_day, label_period: int
) -> DataFrame:
    """Per day of the label window: established users active that day, and their share.

    ``features`` supplies the established users (distinct ``tdid``);
    ``label_window`` the daily rows of the label period.  One row per day,
    also for days nobody was active.
    """
    w = as_date(watch_day)
    spark = features.sparkSession
    users = features.select("tdid").distinct()
    total = users.count()
    active = (
        label_window.where(F.col("tdid").isNotNull())
        .select("tdid", "day")
        .distinct()
        .join(users, "tdid", "left_semi")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    days = spark.range(label_period).select(
        F.col("id").cast("int").alias("day_offset"),
        F.date_add(F.lit(w), F.col("id").cast("int")).alias("day"),
    )
    # Both sides have at most ``label_period`` rows.
    return days.join(F.broadcast(active), "day", "left").select(
        "day_offset",
        "day",
        F.lit(total).cast("bigint").alias("users"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("bigint").alias("active_users"),
        F.when(F.lit(total) > 0, F.coalesce(F.col("active_users"), F.lit(0)) / F.lit(total)).alias(
            "retention"
        ),
    )


def install_cohort_retention(activity: DataFrame, app_key: str) -> DataFrame:
    """Weekly install cohorts of one app and the share active in each later week.

    A user's cohort is the week (Monday) of the earliest install date they
    reported; 1970-01-01 defaults are not install dates and are ignored.
    Activity before the cohort week is ignored.

    One aggregation per user yields both the cohort and the set of active
    weeks (at most one entry per calendar week of the history, whatever the
    user's event volume, and merged map-side first); the counts per cohort
    and week are then plain partial aggregations.
    """
    rows = activity.where((F.col("appKey") == F.lit(app_key)) & F.col("tdid").isNotNull())
    per_user = (
        rows.groupBy("tdid")
        .agg(
            F.min(F.when(F.col("installTime") > F.lit(EPOCH_DAY), F.col("installTime"))).alias("first"),
            F.collect_set(F.date_trunc("week", F.col("receiveTime")).cast("date")).alias("weeks"),
        )
        .where(F.col("first").isNotNull())
        .select("tdid", F.date_trunc("week", F.col("first")).cast("date").alias("cohort_week"), "weeks")
    )
    active = (
        per_user.select("cohort_week", F.explode("weeks").alias("week"))
        .select(
            "cohort_week",
            (F.datediff(F.col("week"), F.col("cohort_week")) / F.lit(7)).cast("int").alias("week_offset"),
        )
        .where(F.col("week_offset") >= 0)
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = per_user.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        F.col("active_users").cast("bigint"),
        F.col("cohort_users").cast("bigint"),
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def churn_rate_by_watch_day(labeled: DataFrame) -> DataFrame:
    """Labeled rows, users, churned users and churn rate per watch day."""
    return labeled.groupBy("watch_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("tdid").cast("bigint").alias("users"),
        F.count_distinct(F.when(F.col("label") == CHURNED, F.col("tdid"))).cast("bigint").alias(
            "churned_users"
        ),
    ).withColumn("churn_rate", F.col("churned_users") / F.col("users"))



def churner_return_rate(churned: DataFrame, later: DataFrame, watch_days: list, weeks: int, label_period: int) -> DataFrame:
    """Share of churned users who come back within one to ``weeks`` weeks, per watch day.

    ``churned`` holds each (watch_day, tdid) once; ``later`` the daily rows
    after the label window, tagged with ``watch_day``.  A user's first day back
    decides all weeks.  Watch days without churned users have a null rate.
    """
    back = later.groupBy("watch_day", "tdid").agg(F.min("day").alias("back"))
    after = F.datediff("back", "watch_day") - F.lit(label_period)
    returned = [F.count_if(after < 7 * n).alias(f"week{n}") for n in range(1, weeks + 1)]
    counts = churned.join(back, ["watch_day", "tdid"], "left").groupBy("watch_day").agg(F.count("*").alias("users"), *returned)
    series = churned.sparkSession.createDataFrame([(d,) for d in watch_days], "watch_day DATE")
    pairs = ", ".join(f"{n}, coalesce(week{n}, 0L)" for n in range(1, weeks + 1))
    long = series.join(counts, "watch_day", "left").select(
        "watch_day",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("churned_users"),
        F.expr(f"stack({weeks}, {pairs}) AS (weeks, returned_users)"),
    )
    rate = F.when(F.col("churned_users") > 0, F.col("returned_users") / F.col("churned_users"))
    return long.select("watch_day", "weeks", "churned_users", "returned_users", rate.alias("return_rate"))


def churn_by_device_segment(labeled: DataFrame, devices: DataFrame) -> DataFrame:
    """Churn rate per device price band and hardware class.

    Each labeled row's model is looked up in the device table (exact name);
    rows without a known device form the segment with null band and class.
    A user with two models can count in two segments.
    """
    dev = devices.select("standard_model", "price_range", "hardware_type")
    rows = labeled.join(dev, labeled["standardModel"] == dev["standard_model"], "left")
    return rows.groupBy("price_range", "hardware_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("tdid").cast("bigint").alias("users"),
        F.count_distinct(F.when(F.col("label") == CHURNED, F.col("tdid"))).cast("bigint").alias(
            "churned_users"
        ),
    ).withColumn("churn_rate", F.col("churned_users") / F.col("users"))


def feature_drift(labeled: DataFrame, names: list[str], by: str = "watch_day") -> DataFrame:
    """Per ``by`` value and feature: rows, mean, population standard deviation, min and max.

    The features are unpivoted with ``stack`` so one aggregation covers them
    all; every group is a partial aggregate, so no group is collected.
    """
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    long = labeled.select(by, F.expr(f"stack({len(names)}, {pairs}) AS (feature, value)"))
    return long.groupBy(by, "feature").agg(
        F.count("value").cast("bigint").alias("rows"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def churn_by_install_cohort(labeled: DataFrame, watch_day) -> DataFrame:
    """Users, churned users and churn rate per week of install.

    A profile's install date follows from its recency and tenure.  A user
    belongs to the week of the earliest one; 1970-01-01 stands for a missing
    date, and users without any other form the cohort with a null week.
    """
    install = F.date_sub(F.lit(watch_day), (F.col("tNearUseDiff") + F.col("tAliveTime")).cast("int"))
    users = labeled.groupBy("tdid").agg(
        F.min(F.when(install != F.lit("1970-01-01").cast("date"), install)).alias("installed"),
        F.max("label").alias("label"),
    )
    return (
        users.groupBy(F.trunc("installed", "week").alias("install_week"))
        .agg(F.count("*").alias("users"), F.count_if(F.col("label") == CHURNED).alias("churned_users"))
        .withColumn("churn_rate", F.col("churned_users") / F.col("users"))
    )


def feature_distribution_shift(labeled: DataFrame, names: list[str], watch_days: list, step_days: int) -> DataFrame:
    """Largest difference between a feature's cumulative distributions at a watch
    day and at the one ``step_days`` before: (watch_day, feature, distance).

    Values are rounded to nine decimals.  Equal ones are counted together, and
    the counts are run over the values, so no task needs all rows of a feature.
    ``distance`` is null if one of both watch days has no rows.
    """
    pairs = ", ".join(f"'{n}', round(CAST(`{n}` AS DOUBLE), 9) + 0.0D" for n in names)
    long = labeled.select("watch_day", F.expr(f"stack({len(names)}, {pairs}) AS (feature, value)"))
    counts = long.groupBy("watch_day", "feature", "value").agg(F.count("*").alias("rows"))
    later = F.date_add("watch_day", step_days)
    none = F.lit(0).cast("long")
    sides = counts.select("watch_day", "feature", "value", F.col("rows").alias("now"), none.alias("before")).unionByName(
        counts.select(later.alias("watch_day"), "feature", "value", none.alias("now"), F.col("rows").alias("before"))
    )
    keys = ["watch_day", "feature"]
    merged = sides.groupBy(*keys, "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    run = running_totals(merged, keys, ["value"], ["now", "before"])
    sizes = merged.groupBy(*keys).agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before"))
    up_to = {c: (F.col(f"{c}_before") + F.col(c)) / F.col(f"all_{c}") for c in ("now", "before")}
    held = run.join(sizes.where("all_now > 0 AND all_before > 0"), keys)
    distances = held.groupBy(*keys).agg(F.max(F.abs(up_to["now"] - up_to["before"])).alias("distance"))
    wanted = labeled.sparkSession.createDataFrame([(d, n) for d in watch_days for n in names], "watch_day DATE, feature STRING")
    return wanted.join(distances, keys, "left")


def days_until_return(activity: DataFrame) -> DataFrame:
    """Share of waits that last longer than each number of days, per app.

    Each active day of a user starts a wait until the next one.  Waits that
    haven't ended by the latest day of the table count as long as they have
    lasted (the product-limit estimate of a survival curve).  Returns (appKey,
    days, at_risk, returned, still_away).
    """
    last = activity.agg(F.max("day").alias("last"))
    active = activity.where("tdid IS NOT NULL").select("appKey", "tdid", "day").distinct()
    following = F.lead("day").over(Window.partitionBy("appKey", "tdid").orderBy("day"))
    waits = active.withColumn("back", following).join(F.broadcast(last))
    counts = waits.groupBy("appKey", F.datediff(F.coalesce("back", "last"), "day").alias("days")).agg(
        F.count("*").alias("waits"), F.count("back").alias("returned")
    )
    # One row for each app and number of days, however many users there are.
    longer = Window.partitionBy("appKey").orderBy(F.col("days").desc())
    shorter = Window.partitionBy("appKey").orderBy("days")
    curve = counts.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0")
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter)
    return curve.select("appKey", "days", "at_risk", "returned", away.alias("still_away"))


#: Accuracy of the stored user sketches: 2 ** 14 registers err by about 0.8 %.
SKETCH_SIZE = 14


def daily_user_sketches(activity: DataFrame) -> DataFrame:
    """One mergeable summary of the users of each app and day: (appKey, users, day)."""
    return activity.groupBy("appKey", "day").agg(F.hll_sketch_agg("tdid", SKETCH_SIZE).alias("users")).select("appKey", "users", "day")


def active_users_by_range(sketches: DataFrame, ranges: list[int]) -> DataFrame:
    """Approximate users of each app in the last ``ranges`` days up to each day.

    Reads the summaries only.  Each goes into the ranges that end on its day or
    up to ``range_days - 1`` days later, where the app has a summary too.
    """
    ends = sketches.select("appKey", "day")
    spread = sketches.withColumn("range_days", F.explode(F.array(*map(F.lit, ranges)))).select(
        "appKey", "range_days", "users", F.explode(F.sequence("day", F.date_add("day", F.col("range_days") - 1))).alias("day")
    )
    merged = spread.join(ends, ["appKey", "day"], "left_semi").groupBy("appKey", "day", "range_days")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
