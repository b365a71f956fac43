"""Queries over the archived reports of previous comparison runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from driftmend.operators import models, reports
from driftmend.operators.drift import recheck_ranges
from driftmend.queries.staff import EMPLOYEES_SPEC, load, load_pair
from driftmend.spec import DEFAULT_CHUNK_SIZE


def report_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reported keys per run and operation."""
    return reports.consolidate_listed_keys(load(spark, data_dir, "report_lines"))


def report_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's totals and the boundary to resume it from."""
    return reports.summarize_runs(load(spark, data_dir, "report_lines"))


def report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines showing that a report is incomplete or inconsistent with its paired report."""
    return reports.audit_reports(load(spark, data_dir, "report_lines"))


def progress_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reported chunk as a log line with bounds that can be copied and pasted."""
    return reports.build_progress_lines(load(spark, data_dir, "report_lines"))


def rerun_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run's consecutive mismatched chunks into ranges with lower and upper bounds."""
    return reports.build_rerun_ranges(load(spark, data_dir, "report_lines"))


def recurring_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys reported as mismatched in two or more runs."""
    return reports.find_recurring_keys(load(spark, data_dir, "report_lines"))


def recheck_reported_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck every previously mismatched employees chunk against the current data."""
    chunks_df = reports.get_integer_key_chunks(
        load(spark, data_dir, "report_lines"), "employees", "is_match"
    )
    ranges_df = chunks_df.filter("NOT is_match").drop("is_match")
    rechecked_df = recheck_ranges(
        load_pair(spark, data_dir, "employees"), EMPLOYEES_SPEC, ranges_df
    )
    return rechecked_df.withColumnsRenamed({"lower": "lower_key", "upper": "upper_key"})


def chunk_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-chunk and per-row costs to the reported timings for each table and side."""
    return models.fit_chunk_times(
        load(spark, data_dir, "report_lines"), DEFAULT_CHUNK_SIZE
    )


def mismatch_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest employees chunks for mismatch risk with a model trained on earlier ones."""
    cutoff = expr("TIMESTAMP_NTZ '2025-03-10 00:00:00'")
    scored_df = models.backtest_risk(
        load(spark, data_dir, "report_lines"), "employees", cutoff
    )
    return scored_df.select("run_id", "line_no", "mismatched", "risk")
