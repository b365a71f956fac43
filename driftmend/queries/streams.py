"""Queries that replay full tables through streaming jobs in batches, with a restart in between."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from driftmend.queries.staff import (
    EMPLOYEES_SPEC,
    PAYROLL_SPEC,
    TITLES_SPEC,
    load,
    load_pair,
)
from driftmend.sources.workspace import new_shared_path
from driftmend.streaming.changes import ApplyChanges, LiveDiff, MergeDumps
from driftmend.streaming.job import replay
from driftmend.streaming.loads import (
    ValidateIncomingRows,
    RangeChecksums,
    StreamStreamDiff,
)
from driftmend.streaming.reports import ConsolidateReports, MismatchRates, RunProgress


def stream_report_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported operation for each key."""
    job = ConsolidateReports(spark, new_shared_path(spark, "consolidate-reports"))
    return replay(job, load(spark, data_dir, "report_lines"))


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's progress up to the first gap in its chunk report."""
    job = RunProgress(spark, new_shared_path(spark, "run-progress"))
    return replay(job, load(spark, data_dir, "report_lines"))


def stream_mismatch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compared row count and mismatch rate per table and hourly window."""
    job = MismatchRates(spark, new_shared_path(spark, "mismatch-rates"))
    return replay(job, load(spark, data_dir, "report_lines"))


def stream_check_arriving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming payroll target rows that are missing from the source or differ from it."""
    pair = load_pair(spark, data_dir, "payroll")
    output_dir = new_shared_path(spark, "check-arrivals")
    return replay(
        ValidateIncomingRows(pair.source, PAYROLL_SPEC.keys, output_dir, ["loaded_at"]),
        pair.target,
    )


def stream_two_sided_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff titles as the source and target exports stream in."""
    pair = load_pair(spark, data_dir, "titles")
    job = StreamStreamDiff(
        spark, TITLES_SPEC.keys, new_shared_path(spark, "two-sided-diff")
    )
    to_date_exprs = ["src.to_date AS to_date_src", "tgt.to_date AS to_date_tgt"]
    return replay(job, pair.source, pair.target).selectExpr(
        *TITLES_SPEC.keys, "op", *to_date_exprs
    )


def stream_range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target checksums per title and year while the target is loading."""
    pair = load_pair(spark, data_dir, "titles")
    range_columns = [col("title"), year("from_date").alias("from_year")]
    job = RangeChecksums(
        pair.source, range_columns, new_shared_path(spark, "range-checksums")
    )
    return replay(job, pair.target)


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge source change events into the employees target and return the result."""
    target_df = load(spark, data_dir, "employees_tgt")
    job = ApplyChanges(
        target_df, EMPLOYEES_SPEC.keys, new_shared_path(spark, "apply-changes")
    )
    return replay(job, load(spark, data_dir, "employee_changes"))


def stream_live_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the employees diff up to date as source change events arrive."""
    pair = load_pair(spark, data_dir, "employees")
    job = LiveDiff(pair, EMPLOYEES_SPEC.keys, new_shared_path(spark, "live-diff"))
    return replay(job, load(spark, data_dir, "employee_changes"))


def stream_staging_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid records from all dumps into the employees target and return the result."""
    target_df = load(spark, data_dir, "employees_tgt")
    job = MergeDumps(
        target_df, EMPLOYEES_SPEC.keys, new_shared_path(spark, "merge-dumps")
    )
    return replay(job, load(spark, data_dir, "staging_lines"))
