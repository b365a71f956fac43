"""End-to-end comparison jobs that write reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, sort_array, when

from driftmend.jobs.compare import (
    compare_tables,
    reported_differences,
    resume_comparison,
)
from driftmend.jobs.database import compare_database, report_differences
from driftmend.jobs.exchange import resolve_reply, write_reply, write_summary
from driftmend.jobs.progress import compare_with_progress, rerun_from_log
from driftmend.operators.profile import adjust_chunk_size_for_ties
from driftmend.operators.requests import count_diffs_per_request
from driftmend.plans.rounds import count_rounds
from driftmend.queries.staff import (
    COURIER_TO_LOADER_SPEC,
    EMPLOYEES_SPEC,
    PAYROLL_SPEC,
    SOURCE_SCHEMA,
    SPECS,
    TITLES_SPEC,
    load,
    load_pair,
)
from driftmend.sources.reports import (
    DIFF_LISTS,
    ROWLEVEL,
    explode_listed_keys,
    read_report_by_chunk,
)
from driftmend.sources.workspace import new_shared_path

# Emulate an in-database checksum comparison: cover the source's ranges and match on CRCs only.
_CHECKSUM_OPTIONS = {"coverage": "source", "match_on": "hash"}

_CHECKSUM_COLUMNS = ["rowcnt_src", "rowcnt_tgt", "hash_src", "hash_tgt", "is_match"]


def diff_job_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare employees in chunks of 1000, write both reports and return one row per chunk."""
    pair = load_pair(spark, data_dir, "employees")
    spec = replace(EMPLOYEES_SPEC, **_CHECKSUM_OPTIONS)
    chunks = compare_tables(
        pair, spec, new_shared_path(spark, "compare-employees")
    ).chunks
    return chunks.selectExpr(
        "chunk_idx", "lower AS lower_key", "upper AS upper_key", *_CHECKSUM_COLUMNS
    )


def diff_job_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare employees and read each mismatched chunk's key lists from the row-level report."""
    pair = load_pair(spark, data_dir, "employees")
    spec = replace(EMPLOYEES_SPEC, **_CHECKSUM_OPTIONS)
    output_dir = new_shared_path(spark, "compare-employees")
    compare_tables(pair, spec, output_dir)
    entry = expr("named_struct('emp_no', bigint(key[0]), 'row_hash', row_hash)")
    key_lists = [
        sort_array(collect_list(when(col("op") == op, entry))).alias(f"{op}s")
        for op in DIFF_LISTS
    ]
    bounds = [
        expr("bigint(lower[0]) AS lower_key"),
        expr("bigint(last_upper) AS upper_key"),
    ]
    reported_keys = explode_listed_keys(
        read_report_by_chunk(spark, f"{output_dir}/{ROWLEVEL}", ROWLEVEL)
    )
    return reported_keys.groupBy("chunk_idx", *bounds).agg(*key_lists)


def diff_job_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare titles with a date range per employee and title, and write both reports."""
    pair = load_pair(spark, data_dir, "titles")
    spec = replace(TITLES_SPEC, **_CHECKSUM_OPTIONS)
    chunks = compare_tables(pair, spec, new_shared_path(spark, "compare-titles")).chunks
    bounds = ["lower AS lower_date", "upper AS upper_date"]
    return chunks.selectExpr(
        "chunk_idx", "emp_no", "title", *bounds, *_CHECKSUM_COLUMNS
    )


def diff_job_key_sequence(
    spark: SparkSession, data_dir: str, chunk_size: int | None = None
) -> DataFrame:
    """Compare a range of titles chunked by (title, from_date) and return the reported keys.

    ``chunk_size`` is rejected unless it exceeds the largest group of tied rows. It defaults to the
    smallest valid size of at least 1000. Either way, the size is recorded alongside the reports.
    """
    pair = load_pair(spark, data_dir, "titles")
    output_dir = new_shared_path(spark, "compare-titles")
    if chunk_size is None:
        spec = adjust_chunk_size_for_ties(COURIER_TO_LOADER_SPEC, pair.source)
    else:
        spec = replace(COURIER_TO_LOADER_SPEC, chunk_size=chunk_size)
    compare_tables(pair, spec, output_dir)
    return reported_differences(pair, spec, output_dir).select(
        *spec.keys, "op", "row_hash"
    )


def diff_job_four_column_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payroll against a target with no primary key and a different column order."""
    pair = load_pair(spark, data_dir, "payroll")
    return report_differences(
        pair, PAYROLL_SPEC, new_shared_path(spark, "compare-payroll")
    )


def diff_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare half of employees, stop, and resume from the report.

    Returns each differing key with the attempt that reported it.
    """
    pair = load_pair(spark, data_dir, "employees")
    spec = replace(EMPLOYEES_SPEC, **_CHECKSUM_OPTIONS)
    output_dir = new_shared_path(spark, "compare-employees")
    first_attempt_rounds = count_rounds(pair.source.count(), spec.chunk_size) // 2
    compare_tables(pair, spec, output_dir, max_rounds=first_attempt_rounds)
    resume_comparison(pair, spec, output_dir)
    return reported_differences(pair, spec, output_dir).select(
        "emp_no", "op", "chunk_idx", "attempt"
    )


def diff_job_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every table on its key from the catalog and return one row of counts per table."""
    pairs = [load_pair(spark, data_dir, name) for name in SPECS]
    indexes = load(spark, data_dir, "catalog_indexes")
    return compare_database(
        pairs, indexes, SOURCE_SCHEMA, new_shared_path(spark, "compare-database")
    )


def diff_job_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all requests on employees in one batch, each with its own bounds and ignored fields."""
    requests = load(spark, data_dir, "diff_requests")
    return count_diffs_per_request(
        requests, load_pair(spark, data_dir, "employees"), "emp_no"
    )


def diff_job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payroll, publishing rounds as they finish, and return the published rounds."""
    pair = load_pair(spark, data_dir, "payroll")
    output_dir = new_shared_path(spark, "watch-payroll")
    return compare_with_progress(pair, PAYROLL_SPEC, output_dir).drop("progress_line")


def diff_job_rerun_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a comparison of titles, then rerun it from the log text alone to find differing keys."""
    pair = load_pair(spark, data_dir, "titles")
    output_dir = new_shared_path(spark, "rerun-titles")
    spec = replace(TITLES_SPEC, key_sequence=[2, 3, 1])
    progress_log = compare_with_progress(pair, spec, output_dir, publications=1).select(
        "progress_line"
    )
    return rerun_from_log(progress_log, pair, spec, output_dir)


def diff_job_two_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the differing employees in three steps, none of which reads both source and target."""
    pair = load_pair(spark, data_dir, "employees")
    exchange_dir = new_shared_path(spark, "exchange-employees")
    write_summary(pair.source, EMPLOYEES_SPEC, exchange_dir)
    write_reply(pair.target, EMPLOYEES_SPEC, exchange_dir)
    return resolve_reply(pair.source, EMPLOYEES_SPEC, exchange_dir)


def diff_job_timed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare employees and return each chunk with its hashing start time and duration per side."""
    pair = load_pair(spark, data_dir, "employees")
    output_dir = new_shared_path(spark, "compare-employees")
    timings = [
        timing
        for side in ("src", "tgt")
        for timing in (
            f"timestamp_millis(started_{side}) AS started_at_{side}",
            f"zeroifnull(nanos_{side}) / 1e6 AS elapsed_ms_{side}",
        )
    ]
    chunks = compare_tables(pair, EMPLOYEES_SPEC, output_dir, timed=True).chunks
    bounds = ["lower AS lower_key", "upper AS upper_key"]
    return chunks.selectExpr("chunk_idx", *bounds, *_CHECKSUM_COLUMNS, *timings)
