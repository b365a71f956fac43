"""Row-level diff queries with different comparison options, and analysis of the results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from driftmend.functions.text import normalize_for_collation, truncate_to_seconds
from driftmend.operators import cells, diff, drift
from driftmend.operators.checksums import filter_to_mismatched_ranges
from driftmend.queries.staff import (
    EMPLOYEES_SPEC,
    PAYROLL_SPEC,
    SNAPSHOT_TIMESTAMP,
    RECENT_OR_NO_MIDDLE_NAME,
    TITLES_SPEC,
    load,
    load_pair,
)
from driftmend.spec import CompareSpec


def row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes needed to sync the employees target."""
    return diff.row_diff(load_pair(spark, data_dir, "employees"), EMPLOYEES_SPEC).drop(
        "target_rows"
    )


def row_diff_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff titles, comparing only the key ranges with mismatched checksums."""
    filtered_pair = filter_to_mismatched_ranges(
        load_pair(spark, data_dir, "titles"), TITLES_SPEC
    )
    return diff.row_diff(filtered_pair, TITLES_SPEC).drop("target_rows")


def diff_ignore_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff employees, ignoring first and last names.

    'Notes' and 'badge' match no column, so ignoring them has no effect.
    """
    spec = replace(EMPLOYEES_SPEC, ignore=["first_name", "last_name", "Notes", "badge"])
    return diff.row_diff(load_pair(spark, data_dir, "employees"), spec).drop(
        "target_rows"
    )


def diff_filtered(
    spark: SparkSession, data_dir: str, where: str = RECENT_OR_NO_MIDDLE_NAME
) -> DataFrame:
    """Diff the employees matching a filter, and flag differences caused by the filter itself."""
    pair = load_pair(spark, data_dir, "employees")
    spec = replace(EMPLOYEES_SPEC, where=where)
    return diff.flag_hidden_by_filter(
        diff.row_diff(pair, spec).select("emp_no", "op"), pair, spec
    )


def diff_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff titles from a (title, from_date) lower bound that uses a timestamp with a UTC offset."""
    spec = CompareSpec.from_text(
        TITLES_SPEC.keys, key_sequence="2,3", lower="Courier,1999-12-31T19:00:00-05:00"
    )
    return diff.row_diff(load_pair(spark, data_dir, "titles"), spec).select(
        *spec.keys, "op"
    )


def diff_upper_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatched payroll keys up to an upper bound inside the largest department."""
    spec = CompareSpec.from_text(
        PAYROLL_SPEC.keys, key_sequence="1,3", upper="d128,2024-09-01 00:00:00"
    )
    return diff.row_diff(load_pair(spark, data_dir, "payroll"), spec).select(
        *spec.keys, "op"
    )


def diff_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full payroll rows whose occurrence counts differ between source and target."""
    return diff.multiset_diff(load_pair(spark, data_dir, "payroll"))


def diff_collated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff titles using a collation that ignores case and trailing spaces."""
    pair = load_pair(spark, data_dir, "titles")
    diff_df = diff.diff_with_tolerance(
        pair, TITLES_SPEC, {"title": normalize_for_collation(col("title"))}
    )
    return diff_df.withColumnRenamed("title", "folded_title")


def diff_reduced_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff payroll, tolerating timestamps truncated to seconds and single-precision rounding."""
    diff_df = diff.diff_with_tolerance(
        load_pair(spark, data_dir, "payroll"),
        PAYROLL_SPEC,
        {"posted_at": truncate_to_seconds(col("posted_at"))},
        tolerances={"hours_worked": 0.0001},
        target_may_repeat=True,
    )
    return diff_df.withColumnRenamed("posted_at", "posted_second")


def cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and target values of each employees cell that an update would change."""
    return cells.cell_diff(load_pair(spark, data_dir, "employees"), EMPLOYEES_SPEC)


def column_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per payroll column to help decide which columns to ignore."""
    return cells.column_mismatch_counts(
        load_pair(spark, data_dir, "payroll"), PAYROLL_SPEC
    )


def rekeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with a different key in the target and at most one other mismatched column."""
    rekeyed_df = cells.find_rekeyed_rows(
        load_pair(spark, data_dir, "employees"), EMPLOYEES_SPEC, min_agreeing=3
    )
    key_exprs = [
        "source_key.emp_no AS source_emp_no",
        "target_key.emp_no AS target_emp_no",
    ]
    return rekeyed_df.selectExpr(*key_exprs, "differing_column")


def diff_lag_or_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff employees and classify each difference as replication lag or drift."""
    changes_df = load(spark, data_dir, "employee_changes").filter(
        f"changed_at < {SNAPSHOT_TIMESTAMP}"
    )
    return drift.classify_lag_or_drift(
        load_pair(spark, data_dir, "employees"), EMPLOYEES_SPEC, changes_df
    )


def delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles and payroll rows that reference each employee a sync would delete."""
    titles = load_pair(spark, data_dir, "titles")
    payroll = load_pair(spark, data_dir, "payroll")
    referencing_tables = {
        "title_rows": [titles.target],
        "payroll_rows": [payroll.target],
        "orphans_after_sync": [titles.source, payroll.source],
    }
    return drift.compute_delete_impact(
        load_pair(spark, data_dir, "employees"), EMPLOYEES_SPEC, referencing_tables
    )


def drift_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mismatched employees into contiguous key ranges, usable as comparison bounds."""
    ranges_df = drift.find_drift_ranges(
        load_pair(spark, data_dir, "employees"), EMPLOYEES_SPEC
    )
    bound_exprs = ["lower.emp_no AS lower_key", "upper.emp_no AS upper_key"]
    return ranges_df.selectExpr(*bound_exprs, "inserts", "updates", "deletes")


def drift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up source and target payroll row counts and amounts by department and month."""
    rollup_columns = {
        "dept_no": col("dept_no"),
        "pay_month": expr("trunc(date(posted_at), 'month')"),
    }
    pair = load_pair(spark, data_dir, "payroll")
    return drift.compute_drift_totals(
        pair, rollup_columns, ["total", "department", "month"], "amount"
    )
