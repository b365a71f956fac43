"""Row hashes and checksums."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from driftmend.frames import union_with_label
from driftmend.functions.hashes import row_hash
from driftmend.operators import cells, checksums
from driftmend.queries.staff import (
    EMPLOYEES_SPEC,
    PAYROLL_SPEC,
    SPECS,
    TITLES_SPEC,
    load,
    load_pair,
)


def row_hash_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payroll row's CRC-32, covering decimal, timestamp, binary and nested columns."""
    payroll_df = load(spark, data_dir, "payroll_src")
    return payroll_df.select(
        *PAYROLL_SPEC.keys,
        row_hash(payroll_df.schema, payroll_df.columns).alias("row_hash")
    )


def strict_row_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare employee SHA-256 digests, with nulls and separators encoded unambiguously."""
    return checksums.compare_row_digests(
        load_pair(spark, data_dir, "employees"), EMPLOYEES_SPEC
    )


def hash_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose source and target rows differ but have the same CRC-32."""
    return cells.find_hash_collisions(
        load_pair(spark, data_dir, "employees"), EMPLOYEES_SPEC
    )


def key_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source and target keys and row hashes for a single title and date range."""
    lower = ["Dispatcher", "1968-01-01"]
    upper = ["Dispatcher", "2015-01-01"]
    spec = replace(TITLES_SPEC, key_sequence=[2, 3], lower=lower, upper=upper)
    return checksums.compute_row_hashes(load_pair(spark, data_dir, "titles"), spec)


def table_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's source and target checksums in one scan, without a row-level join."""
    checksums_by_table = {
        table_name: checksums.table_checksums(
            load_pair(spark, data_dir, table_name), spec
        )
        for table_name, spec in SPECS.items()
    }
    return union_with_label("table_name", checksums_by_table)


def chunk_checksum_order_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and XOR of row hashes for gap-free chunks of titles."""
    return checksums.compute_gap_free_checksums(
        load_pair(spark, data_dir, "titles"), TITLES_SPEC
    )


def bucket_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched hash buckets of employees (about 25 rows each) and the keys that differ."""
    pair = load_pair(spark, data_dir, "employees")
    spec = replace(EMPLOYEES_SPEC, match_on="hash")
    return checksums.find_mismatched_buckets(pair, spec, rows_per_bucket=25)


def checksum_tree_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse a checksum tree over ``emp_no`` top-down and return the mismatched nodes."""
    return checksums.descend_checksum_tree(
        load_pair(spark, data_dir, "employees"), EMPLOYEES_SPEC
    )
