"""The command-line entry runs a job with study settings and writes its result."""

from __future__ import annotations

import os

from dormancy.__main__ import jobs, main


def test_every_job_is_reachable():
    names = jobs()
    assert {"label_features", "train_and_evaluate", "backfill_daily_activity"} <= set(names)


def test_cli_writes_the_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "balance")
    main(["label_balance", "--tables", small_dir, "--watch-day", "2026-08-01", "--output", out])
    rows = {r.label: r.rows for r in spark.read.parquet(out).collect()}
    assert set(rows) == {0.0, 1.0}
