"""Running totals and ranks over groups of any size.

An ordered window puts each group into one task.  Here rows are dealt into
ranges of the order instead.  Totals are run within each range, and those of the
ranges before are added: one row for each range and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dormancy.sources.workspace import stored


def running_totals(rows: DataFrame, by: list[str], order: list[str], totals: list[str]) -> DataFrame:
    """Add ``<total>_before`` for each column of ``totals``: its sum over the rows
    of the same ``by`` group that come earlier in the ascending order.

    The order must be total within a group, or rows that are equal in it may
    swap.  Nulls count as 0.
    """
    dealt = rows.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    dealt = stored(dealt, "running_totals")
    sums = dealt.groupBy(*by, "_range").agg(*(F.sum(c).alias(f"_{c}") for c in totals))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    moved = sums.select(*by, "_range", *(F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in totals))
    within = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    run = dealt.select("*", *(F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"{c}_before") for c in totals))
    joined = run.join(moved, [*by, "_range"])
    return joined.select(*rows.columns, *((F.col(f"{c}_before") + F.col(f"_{c}")).alias(f"{c}_before") for c in totals))
