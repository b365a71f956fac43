"""Approximate queries that are much cheaper than their exact equivalents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from driftmend.frames import union_by_name
from driftmend.operators import sketches
from driftmend.queries.staff import (
    PAYROLL_SPEC,
    TITLES_SPEC,
    load,
    load_pair,
    tables_by_schema,
)
from driftmend.sources.workspace import run_concurrently, new_shared_path, write_table


def approx_chunk_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 63 keys that split payroll into 64 ranges of roughly equal size."""
    return sketches.estimate_split_keys(
        load(spark, data_dir, "payroll_src"), PAYROLL_SPEC.keys, parts=64
    )


def approx_diff_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the diff sizes of employees and titles from a stored summary of each side."""
    output_dir = new_shared_path(spark, "row-summaries")

    def estimate_table_diff(table_name: str) -> DataFrame:
        pair = load_pair(spark, data_dir, table_name)
        summaries = tables_by_schema(
            pair.map(partial(sketches.summarize_rows, columns=pair.source.columns))
        )
        write_tasks = [
            partial(write_table, summary_df, output_dir, f"{table_name}_{side}")
            for side, summary_df in summaries.items()
        ]
        estimate_df = sketches.estimate_diff_size(
            *run_concurrently(spark, *write_tasks)
        )
        return estimate_df.select(lit(table_name).alias("table_name"), "*")

    return union_by_name(
        *run_concurrently(
            spark,
            partial(estimate_table_diff, "employees"),
            partial(estimate_table_diff, "titles"),
        )
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each partial key sequence of payroll."""
    return sketches.estimate_group_counts(
        load(spark, data_dir, "payroll_src"), PAYROLL_SPEC.keys
    )


def approx_heavy_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the departments and employees that account for at least 1% of payroll rows."""
    key_sequences = {"1": ["dept_no"], "2": ["emp_no"], "1,2": ["dept_no", "emp_no"]}
    return sketches.find_heavy_hitters(
        load(spark, data_dir, "payroll_src"), key_sequences, share=0.01
    )


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payroll keys missing from the target, using a stored Bloom filter of its keys.

    False positives in the filter can hide a few missing keys.
    """
    pair = load_pair(spark, data_dir, "payroll")
    output_dir = new_shared_path(spark, "key-summaries")
    bloom_filter_df = write_table(
        sketches.build_key_bloom_filter(pair.target, PAYROLL_SPEC.keys),
        output_dir,
        "payroll",
    )
    return sketches.find_missing_keys(pair.source, PAYROLL_SPEC.keys, bloom_filter_df)


def sampled_diff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate insert, update and delete counts for titles from a 10% sample of keys."""
    return sketches.estimate_diff_counts(
        load_pair(spark, data_dir, "titles"), TITLES_SPEC, one_in=10
    )
