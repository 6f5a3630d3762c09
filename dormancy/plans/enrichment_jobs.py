"""Enrichment jobs: features joined with app profiles, devices and first-week usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.functions.parsing import os_version_code
from dormancy.operators import enrich as enr
from dormancy.operators import labels as lab
from dormancy.plans.study import DEFAULT_STUDY, FIRST_WEEK_RANGE, Study, StudyInputs
from dormancy.sources.sinks import write_buckets, write_table
from dormancy.sources.tables import read_table
from dormancy.sources.workspace import new_run_folder


def run_features_with_app_data(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Feature rows of users with an app profile, with the profile's columns added."""
    inputs = StudyInputs(spark, tables_dir, study)
    return enr.join_app_features(inputs.features(), inputs.tables["app_features"])


def run_features_with_device_info(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Feature rows with device attributes by exact model name, complete rows only."""
    inputs = StudyInputs(spark, tables_dir, study)
    joined = enr.join_device_info(inputs.features(), inputs.tables["device_models"])
    return enr.drop_incomplete(joined)


def run_features_with_device_info_lenient(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Feature rows with device attributes where known, model names dropped, repeats removed."""
    inputs = StudyInputs(spark, tables_dir, study)
    return enr.join_device_info_lenient(inputs.features(), inputs.tables["device_models"])


def run_features_with_initial_usage(
    spark, tables_dir, study: Study = DEFAULT_STUDY, usage_path: str | None = None
) -> DataFrame:
    """Feature rows with the first-week usage count as a number (2.0 when missing).

    ``usage_path`` names a table that ``run_build_initial_usage`` wrote, to be
    read in place of the exported one.
    """
    inputs = StudyInputs(spark, tables_dir, study)
    usage = read_table(spark, usage_path) if usage_path else inputs.tables["initial_usage"]
    return enr.join_initial_usage(inputs.features(), usage)


def run_build_initial_usage(
    spark, tables_dir, study: Study = DEFAULT_STUDY, target: str | None = None
) -> DataFrame:
    """Build the first-week usage table from the daily history and store it at ``target``."""
    inputs = StudyInputs(spark, tables_dir, study)
    path = target or new_run_folder(spark, "initial_usage")
    write_table(enr.first_week_usage(inputs.activity, inputs.app_key, *FIRST_WEEK_RANGE), path)
    return read_table(spark, path)


def merged_features(inputs: StudyInputs) -> DataFrame:
    """Action features joined with app profiles and devices, complete rows only."""
    return enr.merge_features(
        inputs.features(), inputs.tables["app_features"], inputs.tables["device_models"]
    )


def run_merge_features(
    spark, tables_dir, study: Study = DEFAULT_STUDY, target: str | None = None
) -> DataFrame:
    """Merge and store the enriched feature table at ``target``; return it read back."""
    path = target or new_run_folder(spark, "merged_features")
    write_table(merged_features(StudyInputs(spark, tables_dir, study)), path)
    return read_table(spark, path)


def run_enriched_training_set(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Merged features plus first-week usage and the churn label."""
    inputs = StudyInputs(spark, tables_dir, study)
    merged = merged_features(inputs)
    with_usage = enr.join_initial_usage(merged, inputs.tables["initial_usage"])
    return lab.label_features(with_usage, lab.active_users(inputs.lookahead()))


def enrich_from_buckets(labeled: DataFrame, apps: DataFrame, usage: DataFrame, devices: DataFrame) -> DataFrame:
    """The rows of ``run_enriched_training_set`` from tables that ``write_buckets`` stored by ``tdid``.

    The joins by user come first, while rows still lie in their buckets, so
    they need no shuffle.  Only then are devices joined, by model.
    """
    by_user = enr.join_app_features(enr.select_features(labeled), apps)
    by_user = enr.join_initial_usage(by_user, usage)
    complete = enr.drop_incomplete(enr.join_device_info(by_user, devices), optional=["initUsefreq"])
    last = ["initUsefreq", "label"]
    return complete.select(*(c for c in complete.columns if c not in last), *last)


def run_enriched_from_buckets(
    spark, tables_dir, study: Study = DEFAULT_STUDY, buckets: int | None = None
) -> DataFrame:
    """The enriched training set, with features, app profiles and first-week usage stored in buckets by user.

    Storing costs one shuffle for each table.  It pays when the profile and
    usage tables are kept and joined again for every watch day.
    """
    inputs = StudyInputs(spark, tables_dir, study)
    folder = new_run_folder(spark, "user_buckets")
    run = folder.rsplit("-", 1)[-1]
    tables = {
        "labeled": inputs.labeled(),
        "apps": inputs.tables["app_features"],
        "usage": inputs.tables["initial_usage"],
    }
    by_user = [
        write_buckets(rows, f"dormancy_{name}_{run}", f"{folder}/{name}", buckets=buckets) for name, rows in tables.items()
    ]
    return enrich_from_buckets(*by_user, inputs.tables["device_models"])


def run_os_version_code(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Numeric OS version code per distinct reported OS string."""
    activity = StudyInputs(spark, tables_dir, study).activity
    return (
        activity.select("osStandardVersion")
        .distinct()
        .withColumn("os_code", os_version_code(F.col("osStandardVersion")))
    )


def run_device_ram_numeric(spark, tables_dir, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Each device model's memory text read as gigabytes."""
    return enr.device_ram_numeric(StudyInputs(spark, tables_dir, study).tables["device_models"])
