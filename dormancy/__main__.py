"""Run a job from the command line.

    spark-submit dormancy/__main__.py label_features --tables /data/churn \
        --watch-day 2026-08-15 --output /data/out/labeled

The job names are the ``run_*`` functions of ``dormancy.plans`` without the
prefix.  The result is written as Parquet to ``--output`` (replacing it),
or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from dormancy.plans import (
    backfill,
    block_jobs,
    enrichment_jobs,
    extraction_jobs,
    feature_jobs,
    forecast_jobs,
    model_choice,
    model_jobs,
    retention_jobs,
    usage_jobs,
)
from dormancy.plans.study import DEFAULT_STUDY

MODULES = [
    extraction_jobs,
    backfill,
    usage_jobs,
    feature_jobs,
    block_jobs,
    enrichment_jobs,
    model_jobs,
    forecast_jobs,
    model_choice,
    retention_jobs,
]


def jobs() -> dict:
    """Every ``run_*`` job of the plan modules, by name without the prefix."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, build the study settings, run the job and write or show its result."""
    registry = jobs()
    parser = argparse.ArgumentParser(prog="dormancy", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--watch-day")
    parser.add_argument("--period", type=int)
    parser.add_argument("--label-period", type=int)
    parser.add_argument("--app-key")
    parser.add_argument("--trees", type=int)
    parser.add_argument("--depth", type=int)
    parser.add_argument("--seed", type=int)
    parser.add_argument("--ratio", type=float, help="share of retained users kept for training")
    parser.add_argument("--start", help="first upload day of a backfill or scan")
    parser.add_argument("--end", help="last upload day of a backfill or scan")
    parser.add_argument("--target", help="table that the job writes, replacing its days or rows")
    parser.add_argument("--features", help="saved feature table to train from")
    parser.add_argument("--usage", help="first-week usage table to join in place of the exported one")
    parser.add_argument("--columns", type=lambda x: tuple(x.split(",")), help="model columns, separated by commas")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    changes = {
        "watch_day": args.watch_day,
        "period": args.period,
        "label_period": args.label_period,
        "app_key": args.app_key,
        "num_trees": args.trees,
        "max_depth": args.depth,
        "seed": args.seed,
        "retained_ratio": args.ratio,
        "model_columns": args.columns,
    }
    study = DEFAULT_STUDY.replace(**{k: v for k, v in changes.items() if v is not None})
    spark = SparkSession.builder.appName(f"dormancy-{args.job}").getOrCreate()
    job = registry[args.job]
    options = {
        "start": args.start,
        "end": args.end,
        "target": args.target,
        "features_path": args.features,
        "usage_path": args.usage,
    }
    options = {k: v for k, v in options.items() if v is not None}
    accepted = inspect.signature(job).parameters
    if unknown := sorted(options.keys() - accepted):
        parser.error(f"{args.job} takes no {', '.join(unknown)}")
    if "study" in accepted:
        options["study"] = study
    result = job(spark, args.tables, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
