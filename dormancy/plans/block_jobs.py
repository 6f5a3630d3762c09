"""Store day blocks of the daily table once, and build features of many windows from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.operators.day_blocks import block_profiles, block_summaries, features_from_blocks, folder_counts
from dormancy.plans.study import DEFAULT_STUDY, STANDARD_PERIODS, Study, StudyInputs
from dormancy.sources.tables import read_table
from dormancy.sources.workspace import new_run_folder, stored


#: A row becomes part of a block of every length, so tasks hold several times as many.
ROWS_PER_TASK = 250_000


def store_day_blocks(activity: DataFrame, target: str, rows_per_task: int = ROWS_PER_TASK) -> None:
    """Write the ``summaries``, ``profiles`` and ``scattered`` tables of all apps under ``target``.

    Rows are laid out by block, or by folder, so that a window's filter skips
    most files and row groups, and by user within one, so that a busy day
    spreads over many files.  Store the blocks anew when day folders change.

    The number of tasks follows that of the rows, so the memory of a task stays
    the same however long the history is.
    """
    counts = stored(folder_counts(activity), "folder_counts")
    tasks = 1 + counts.count() // rows_per_task
    tables = {
        "summaries": (block_summaries(counts, tasks), ["block_days", "block_start", "tdid"]),
        "profiles": (block_profiles(counts), ["block_start", "tdid"]),
        "scattered": (counts.where("scattered"), ["day", "tdid"]),
    }
    for name, (rows, layout) in tables.items():
        laid_out = rows.repartitionByRange(tasks, *layout).sortWithinPartitions(*layout)
        laid_out.write.mode("overwrite").parquet(f"{target}/{name}")


def block_features(spark: SparkSession, blocks: str, app_key: str, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Churn features of one app and study from the blocks stored at ``blocks``."""
    tables = (read_table(spark, f"{blocks}/{name}") for name in ("summaries", "profiles", "scattered"))
    return features_from_blocks(*tables, app_key, study.watch_day, study.period, study.min_active, study.min_tenure)


def run_features_from_day_blocks(
    spark, tables_dir, study: Study = DEFAULT_STUDY, periods: list[int] = STANDARD_PERIODS
) -> DataFrame:
    """Features for several window lengths, tagged with ``period``, all from the same stored blocks."""
    inputs = StudyInputs(spark, tables_dir, study)
    blocks = new_run_folder(spark, "day_blocks")
    store_day_blocks(inputs.activity, blocks)
    features = [
        block_features(spark, blocks, inputs.app_key, study.replace(period=period)).select(
            F.lit(period).alias("period"), "*"
        )
        for period in periods
    ]
    return reduce(DataFrame.unionByName, features)
