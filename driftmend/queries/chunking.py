"""Queries that build chunk plans and evaluate their coverage and sizing."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from driftmend.operators import coverage, profile
from driftmend.operators.requests import find_first_chunks
from driftmend.plans.chunks import plan_chunks
from driftmend.plans.ties import TiedGroups
from driftmend.queries.staff import (
    EMPLOYEES_SPEC,
    PAYROLL_SPEC,
    TITLES_SPEC,
    load,
    load_pair,
)

_BY_TITLE_SPEC = replace(TITLES_SPEC, key_sequence=[2, 3])


def chunk_plan_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan chunks of 1000 keys for employees, with adjacent chunks sharing a boundary key."""
    plan = plan_chunks(load(spark, data_dir, "employees_src"), EMPLOYEES_SPEC)
    return plan.selectExpr(
        "chunk_idx", "lower AS lower_key", "upper AS upper_key", "row_count"
    )


def chunk_plan_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan chunks for titles in primary key order: a date range per employee and title."""
    plan = plan_chunks(load(spark, data_dir, "titles_src"), TITLES_SPEC)
    return plan.withColumnsRenamed({"lower": "lower_date", "upper": "upper_date"})


def chunk_plan_reordered_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan chunks for payroll with the line number as the leading key column."""
    spec = replace(PAYROLL_SPEC, key_sequence=[4, 1, 2, 3])
    plan = plan_chunks(load(spark, data_dir, "payroll_src"), spec)
    return plan.withColumnsRenamed({"lower": "lower_time", "upper": "upper_time"})


def chunk_plan_tied_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split titles into rounds by (title, from_date), a working key with many ties."""
    groups = TiedGroups(load(spark, data_dir, "titles_src"), _BY_TITLE_SPEC.working_key)
    chunk_size = max(_BY_TITLE_SPEC.chunk_size, groups.largest + 1)
    return groups.rounds(chunk_size).selectExpr(
        "round_no",
        f"bigint({chunk_size}) AS chunk_size",
        "lower.title AS lower_title",
        "lower.from_date AS lower_date",
        "upper.title AS upper_title",
        "upper.from_date AS upper_date",
        "row_count",
    )


def next_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first chunk's upper bound for each comparison request on employees."""
    requests = load(spark, data_dir, "diff_requests").filter("table_name = 'employees'")
    return find_first_chunks(
        requests, load(spark, data_dir, "employees_src"), EMPLOYEES_SPEC
    ).selectExpr(
        "request_id", "emp_no AS lower_key", "row_count", "upper.emp_no AS upper_key"
    )


def next_boundary_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first round's upper bound for each titles request starting at a title and date."""
    request_filter = "table_name = 'titles' AND key_sequence = '2,3'"
    requests = load(spark, data_dir, "diff_requests").filter(request_filter)
    return find_first_chunks(
        requests, load(spark, data_dir, "titles_src"), _BY_TITLE_SPEC
    ).selectExpr(
        "request_id",
        "title AS lower_title",
        "from_date AS lower_date",
        "row_count",
        "upper.title AS upper_title",
        "upper.from_date AS upper_date",
    )


def chunk_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each target key of payroll to the source chunk that contains it."""
    return coverage.assign_target_keys(
        load_pair(spark, data_dir, "payroll"), PAYROLL_SPEC
    )


def uncovered_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the target keys of titles that fall outside every source chunk."""
    return coverage.uncovered_target_rows(
        load_pair(spark, data_dir, "titles"), TITLES_SPEC
    )


def chunk_size_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which partial key sequences of payroll are valid at the default chunk size."""
    source = load(spark, data_dir, "payroll_src")
    return profile.chunk_size_guard(source, PAYROLL_SPEC.keys, PAYROLL_SPEC.chunk_size)


def chunk_size_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mismatched chunks of employees and the rows they contain at three chunk sizes."""
    pair = load_pair(spark, data_dir, "employees")
    return coverage.chunk_size_tradeoff(pair, EMPLOYEES_SPEC, [100, 1000, 10000])
