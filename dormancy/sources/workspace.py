"""Where jobs keep the tables they write for themselves.

Intermediate tables go into the shared folder the cluster names in
``spark.checkpoint.dir`` (or the one given to ``setCheckpointDir``), so they
survive lost executors and every node can read them.  A session that names
neither gets an error: a folder of one machine would lose data on a cluster.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        chosen = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = chosen.get() if chosen.isDefined() else None
    if not root:
        raise ValueError(
            f"set {CHECKPOINT_CONF} on the session to a folder that the driver and all executors share"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder path, unique to this run, under the checkpoint folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/dormancy/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the checkpoint folder and read it back.

    What follows no longer depends on how the rows were made, so a lost
    executor repeats nothing before this point.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
