"""Down-sampling and train/test assignment by user.

Both decisions are made per user from a hash of the device id, so all rows
of a user go the same way, the result does not depend on partitioning, and
no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.functions.hashing import unit_hash
from dormancy.operators.labels import CHURNED

DOWNSAMPLE_SALT = "retain"
SPLIT_SALT = "split"


def downsample_retained(labeled: DataFrame, ratio: float, seed: int) -> DataFrame:
    """Keep every churned row and each retained user with probability ``ratio``."""
    if not 0.0 <= ratio <= 1.0:
        raise ValueError(f"ratio must be within [0, 1], got {ratio}")
    keep = (F.col("label") == F.lit(CHURNED)) | (
        unit_hash("tdid", DOWNSAMPLE_SALT, seed) < F.lit(ratio)
    )
    return labeled.where(keep)


def split_column(train_share: float, seed: int):
    """``'train'`` for a user with probability ``train_share``, else ``'test'``."""
    if not 0.0 < train_share < 1.0:
        raise ValueError(f"train share must be within (0, 1), got {train_share}")
    return F.when(unit_hash("tdid", SPLIT_SALT, seed) < F.lit(train_share), F.lit("train")).otherwise(
        F.lit("test")
    )


def train_test_split(labeled: DataFrame, train_share: float, seed: int) -> DataFrame:
    """Add ``split``: each user's rows all go to the training or the test side."""
    return labeled.withColumn("split", split_column(train_share, seed))
