"""Churn labels: who was active in the label window after the watch day.

Label 1.0 means churned - no activity of the app in the label window;
0.0 means retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHURNED = 1.0
RETAINED = 0.0


def active_users(label_window: DataFrame, by: list[str] = ()) -> DataFrame:
    """Distinct device ids active in the label window, with label 0.0.

    A row of a label folder counts whatever its receive date.  The distinct
    runs as partial plus final aggregation, so a device with many rows is
    reduced before the shuffle.
    """
    return (
        label_window.where(F.col("tdid").isNotNull())
        .select(*by, "tdid")
        .distinct()
        .withColumn("label", F.lit(RETAINED))
    )


def label_features(features: DataFrame, active: DataFrame, by: list[str] = ()) -> DataFrame:
    """Attach the churn label to each feature row.

    Retained when the user is in ``active``, churned otherwise.  ``active``
    must hold each user once (as ``active_users`` does), so every feature
    row appears exactly once; active users without features are ignored.
    Both sides are partitioned by user, so the join adds no extra shuffle
    beyond the one that produced each side.
    """
    keys = [*by, "tdid"]
    joined = features.join(active.select(*keys, "label"), keys, "left")
    return fill_label(joined).select(*features.columns, "label")


def fill_label(df: DataFrame) -> DataFrame:
    """A missing label means no activity in the label window: churned."""
    return df.withColumn("label", F.coalesce(F.col("label"), F.lit(CHURNED)))


def label_balance(labeled: DataFrame) -> DataFrame:
    """Rows and distinct users per class; both classes always present."""
    counts = labeled.agg(
        F.count_if(F.col("label") == RETAINED).alias("rows0"),
        F.count_distinct(F.when(F.col("label") == RETAINED, F.col("tdid"))).alias("users0"),
        F.count_if(F.col("label") == CHURNED).alias("rows1"),
        F.count_distinct(F.when(F.col("label") == CHURNED, F.col("tdid"))).alias("users1"),
    )
    return counts.select(
        F.expr("stack(2, 0.0D, rows0, users0, 1.0D, rows1, users1)").alias("label", "rows", "users")
    ).select(
        F.col("label").cast("double"),
        F.col("rows").cast("bigint"),
        F.col("users").cast("bigint"),
    )


class SingleClassError(ValueError):
    """Training input holds only one label, so no classifier can be fitted."""


def churned_users(labeled: DataFrame, watch_day, by: list[str] = ()) -> DataFrame:
    """Distinct churned users with their last active day and recency.

    The labeled rows already carry the recency ``tNearUseDiff`` (days from
    the last active day to the watch day), so the last day follows from it
    without another pass over the window.
    """
    from dormancy.operators.windows import column_or_literal

    w = column_or_literal(watch_day)
    keys = [*by, "tdid"]
    churned = labeled.where(F.col("label") == CHURNED).select(*keys, "tNearUseDiff").distinct()
    return churned.select(
        *keys,
        F.date_sub(w, F.col("tNearUseDiff").cast("int")).alias("last_day"),
        "tNearUseDiff",
    )
