"""Pre-comparison queries: key profiling, schema checks and request validation."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftmend.frames import union_with_label
from driftmend.functions.literals import key_values, format_sql_row
from driftmend.operators import catalog, profile, requests
from driftmend.operators.diff import row_diff
from driftmend.queries.staff import (
    PAYROLL_SPEC,
    SOURCE_SCHEMA,
    SPECS,
    TARGET_SCHEMA,
    load,
    load_catalog,
    load_pair,
    tables_by_schema,
)
from driftmend.spec import DELETE


def table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source table's columns in table order and its primary key in key order."""
    definitions_df = catalog.get_table_definitions(
        *load_catalog(spark, data_dir), SOURCE_SCHEMA
    )
    return definitions_df.withColumnRenamed("columns", "column_names")


def primary_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each base table's primary key columns, classified by type."""
    return catalog.discover_primary_keys(*load_catalog(spark, data_dir))


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source and target schema differences that would invalidate a row comparison."""
    columns_df = load(spark, data_dir, "catalog_columns")
    return catalog.diff_schemas(columns_df, SOURCE_SCHEMA, TARGET_SCHEMA)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and apply defaults, using only the request's options."""
    return requests.validate_requests(load(spark, data_dir, "diff_requests"))


def request_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's effective key and compared columns from the source catalog."""
    definitions_df = catalog.get_table_definitions(
        *load_catalog(spark, data_dir), SOURCE_SCHEMA
    )
    return requests.resolve_columns(
        load(spark, data_dir, "diff_requests"), definitions_df
    )


def boundary_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each requested boundary value as an integer, a timestamp and a date."""
    return requests.parse_boundaries(load(spark, data_dir, "diff_requests"))


def pair_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the minimum and maximum key of each source and target table."""

    def compute_key_spans(table_name: str) -> DataFrame:
        compute_span = partial(profile.key_span, keys=SPECS[table_name].keys)
        return union_with_label(
            "side",
            tables_by_schema(load_pair(spark, data_dir, table_name).map(compute_span)),
        )

    return union_with_label(
        "table_name",
        {table_name: compute_key_spans(table_name) for table_name in SPECS},
    )


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the payroll key and its prefixes are unique in the source and target."""
    pair = load_pair(spark, data_dir, "payroll")
    return union_with_label(
        "side",
        tables_by_schema(
            pair.map(partial(profile.key_profile, keys=PAYROLL_SPEC.keys))
        ),
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the payroll target, classified as harmless reloads or conflicts."""
    return profile.find_duplicate_keys(
        load(spark, data_dir, "payroll_tgt"), PAYROLL_SPEC.keys, "loaded_at"
    )


def minimal_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal unique keys among six candidate payroll columns."""
    candidate_columns = [*PAYROLL_SPEC.keys, "pay_code", "amount"]
    return profile.find_minimal_keys(
        load(spark, data_dir, "payroll_src"), candidate_columns
    )


def key_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payroll keys to delete, each with its SQL row literal."""
    pair = load_pair(spark, data_dir, "payroll")
    keys_only_spec = replace(PAYROLL_SPEC, ignore=pair.source.columns)
    deletes_df = (
        row_diff(pair, keys_only_spec)
        .filter(col("op") == DELETE)
        .select(*PAYROLL_SPEC.keys)
    )
    return deletes_df.withColumn(
        "key_literal", format_sql_row(key_values(deletes_df.schema, PAYROLL_SPEC.keys))
    )
