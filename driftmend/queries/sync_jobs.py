"""Queries that run the staging, SQL script generation, sync and repair jobs."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from driftmend.frames import union_by_name, union_with_label, total, sum_columns
from driftmend.functions.hashes import row_hash
from driftmend.jobs.catch_up import sync_incrementally
from driftmend.jobs.compare import compare_tables
from driftmend.jobs.partitions import PartitionedCopy
from driftmend.jobs.patch import sync_from_reports
from driftmend.jobs.recovery import sync_in_phases, sync_with_undo
from driftmend.jobs.release import sync_database
from driftmend.jobs.repair import repair_copy
from driftmend.jobs.scripts import write_scripts
from driftmend.jobs.staging import (
    load_dumps,
    stage_differences,
    stage_from_reports,
    transfer_staging,
)
from driftmend.jobs.sync import sync_tables
from driftmend.operators.catalog import build_table_definition, get_table_definitions
from driftmend.operators.diff import op_counts, row_diff
from driftmend.queries.staff import (
    COURIER_TO_LOADER_SPEC,
    EMPLOYEE_SCHEMA,
    EMPLOYEES_SPEC,
    PAYROLL_SPEC,
    SNAPSHOT_TIMESTAMP,
    RECENT_OR_NO_MIDDLE_NAME,
    SOURCE_SCHEMA,
    SPECS,
    TITLES_SPEC,
    load,
    load_catalog,
    load_pair,
)
from driftmend.sources.reports import ROWLEVEL, read_report_by_chunk
from driftmend.sources.workspace import new_shared_path
from driftmend.spec import DELETE, INSERT, UPDATE, CompareSpec


def _run_sync(
    spark: SparkSession, data_dir: str, name: str, spec: CompareSpec, **options
) -> DataFrame:
    """Run ``sync_tables`` on a staff table and return the target with an ``action`` column."""
    pair = load_pair(spark, data_dir, name)
    output_dir = new_shared_path(spark, f"sync-{name}")
    return sync_tables(pair, spec, output_dir, action_column="action", **options).target


def _load_timestamp_columns() -> dict[str, Column]:
    now = datetime.now(UTC).replace(tzinfo=None)
    return {"loaded_at": lit(now.isoformat()).cast("timestamp_ntz")}


def sync_script_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SQL from each run's row-level report and return one row per batch of 1000 keys."""
    definitions_df = get_table_definitions(
        *load_catalog(spark, data_dir), SOURCE_SCHEMA
    )
    report_df = load(spark, data_dir, "report_lines")
    return write_scripts(
        report_df, definitions_df, new_shared_path(spark, "scripts")
    ).drop("target_name")


def sync_script_renamed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare employees with a renamed target table and generate SQL from the resulting report."""
    pair = replace(load_pair(spark, data_dir, "employees"), target_name="staff")
    output_dir = new_shared_path(spark, "script-employees")
    compare_tables(pair, EMPLOYEES_SPEC, output_dir)
    report_df = read_report_by_chunk(spark, f"{output_dir}/{ROWLEVEL}", ROWLEVEL)
    definition_df = build_table_definition(
        pair.source, pair.source_name, EMPLOYEES_SPEC.keys
    )
    batches_df = write_scripts(report_df, definition_df, output_dir)
    return batches_df.select(
        "table_name", "target_name", "op", "batch_no", "key_count", "key_rows"
    )


def staging_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the titles that any report lists as an insert or an update."""
    report_df = load(spark, data_dir, "report_lines")
    source_df = load(spark, data_dir, "titles_src")
    output_dir = new_shared_path(spark, "stage-titles")
    return union_with_label(
        "op",
        stage_from_reports(
            report_df, source_df, "titles", TITLES_SPEC.keys, output_dir
        ),
    )


def staging_transfer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the mismatched employees, transfer them as CSV and return the loaded rows."""
    pair = load_pair(spark, data_dir, "employees")
    output_dir = new_shared_path(spark, "transfer-employees")
    diff_df = row_diff(pair, EMPLOYEES_SPEC)
    staging_tables = stage_differences(
        pair.source, "employees", diff_df, EMPLOYEES_SPEC.keys, f"{output_dir}/source"
    )
    loaded_tables = transfer_staging(
        staging_tables, "employees", f"{output_dir}/dumps", f"{output_dir}/target"
    )
    return union_with_label("op", loaded_tables)


def staging_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw employees dumps and return each record's status and, if loaded, its values."""
    records_df = load(spark, data_dir, "staging_lines")
    schema = StructType.fromDDL(EMPLOYEE_SCHEMA)
    return load_dumps(
        records_df,
        "employees",
        schema,
        EMPLOYEES_SPEC.keys,
        new_shared_path(spark, "load-dumps"),
    )


def sync_job_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync employees starting at a lower bound: report, stage, apply and verify the changes."""
    spec = replace(EMPLOYEES_SPEC, lower=[479950])
    return _run_sync(spark, data_dir, "employees", spec, find_by="chunks")


def sync_job_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the titles within a (title, from_date) key range, leaving other rows unchanged."""
    return _run_sync(spark, data_dir, "titles", COURIER_TO_LOADER_SPEC)


def sync_job_four_column_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the corrupted payroll target and summarize the changes per department."""
    pair = load_pair(spark, data_dir, "payroll")
    output_dir = new_shared_path(spark, "repair-payroll")
    target_df, diff_df = repair_copy(
        pair, PAYROLL_SPEC.keys, output_dir, _load_timestamp_columns()
    )
    return (
        union_by_name(
            diff_df, target_df.selectExpr("dept_no", "amount", "1 AS rows_after")
        )
        .groupBy("dept_no")
        .agg(
            *op_counts(),
            total(expr("source_rows * greatest(target_rows - 1, 0)")).alias(
                "surplus_rows"
            ),
            *sum_columns("rows_after"),
            total(col("amount").cast("decimal(28,2)")).alias("amount_after"),
        )
        .selectExpr(
            "dept_no",
            "deletes AS deleted_keys",
            "inserts AS inserted_keys",
            "updates AS updated_keys",
            "surplus_rows",
            "rows_after",
            "amount_after",
        )
    )


def sync_job_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply stored employees reports to the current target and return each listed key's outcome."""
    report_df = load(spark, data_dir, "report_lines")
    pair = load_pair(spark, data_dir, "employees")
    output_dir = new_shared_path(spark, "sync-employees")
    return sync_from_reports(
        report_df, pair, EMPLOYEES_SPEC.keys, output_dir
    ).differences


def sync_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a titles sync after its inserts, resume it and summarize the changes per title."""
    pair = load_pair(spark, data_dir, "titles")
    output_dir = new_shared_path(spark, "sync-titles")
    sync_in_phases(pair, TITLES_SPEC.keys, output_dir, interrupt_after=INSERT)
    target_df, diff_df = sync_in_phases(pair, TITLES_SPEC.keys, output_dir)
    before_df = pair.target.selectExpr("title", "1 AS rows_before")
    return (
        union_by_name(
            before_df, diff_df, target_df.selectExpr("title", "1 AS rows_after")
        )
        .groupBy("title")
        .agg(*sum_columns("rows_before", "rows_after"), *op_counts())
        .selectExpr(
            "title",
            "rows_before",
            "deletes AS deleted",
            "inserts AS inserted",
            "updates AS updated",
            "rows_after",
        )
    )


def sync_job_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all tables on their catalog keys, publish them together and return counts per table."""
    pairs = [load_pair(spark, data_dir, table_name) for table_name in SPECS]
    indexes_df = load(spark, data_dir, "catalog_indexes")
    output_dir = new_shared_path(spark, "sync-database")
    return sync_database(
        pairs, indexes_df, SOURCE_SCHEMA, output_dir, _load_timestamp_columns()
    )


def sync_job_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a titles target partitioned by title in place, and return each partition's outcome."""
    pair = load_pair(spark, data_dir, "titles")
    partitioned_target = PartitionedCopy(pair.target, "title")
    actions_df = partitioned_target.sync(pair.source, TITLES_SPEC.keys)
    hash_column = (
        row_hash(pair.source.schema, pair.source.columns)
        .cast("decimal(28,0)")
        .alias("hash")
    )
    return (
        union_by_name(
            actions_df, partitioned_target.read().select("title", hash_column)
        )
        .groupBy("title")
        .agg(
            F.max("action").alias("action"),
            *sum_columns("rows_before"),
            count("hash").alias("rows_after"),
            total("hash").alias("hash_sum_after"),
        )
    )


def apply_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the titles missing from the target, leaving existing rows unchanged."""
    target_df = _run_sync(spark, data_dir, "titles", TITLES_SPEC, ops=[INSERT])
    return target_df.selectExpr("* EXCEPT (action)", "action = 'inserted' AS inserted")


def apply_update_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update mismatched employees. First and last names are not compared but are overwritten."""
    spec = replace(EMPLOYEES_SPEC, ignore=["first_name", "last_name"])
    target_df = _run_sync(spark, data_dir, "employees", spec, ops=[UPDATE])
    return target_df.selectExpr("* EXCEPT (action)", "action = 'updated' AS updated")


def apply_delete_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the payroll rows whose keys are no longer in the source, including duplicates."""
    pair = load_pair(spark, data_dir, "payroll")
    output_dir = new_shared_path(spark, "sync-payroll")
    target_df = sync_tables(pair, PAYROLL_SPEC, output_dir, ops=[DELETE]).target
    return target_df.select(*pair.source.columns, "loaded_at")


def upsert_keep_ignored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert employees, preserving the target's existing ``notes`` values."""
    spec = replace(EMPLOYEES_SPEC, ignore=["notes"])
    return _run_sync(
        spark, data_dir, "employees", spec, ops=[INSERT, UPDATE], keep_ignored=True
    )


def sync_filtered(
    spark: SparkSession, data_dir: str, where: str = RECENT_OR_NO_MIDDLE_NAME
) -> DataFrame:
    """Sync employees matching a filter, skipping inserts that conflict with filtered-out rows."""
    return _run_sync(spark, data_dir, "employees", replace(EMPLOYEES_SPEC, where=where))


def sync_undo_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undo set for a full titles sync, verified by rolling the sync back."""
    pair = load_pair(spark, data_dir, "titles")
    undo_df = sync_with_undo(
        pair, TITLES_SPEC.keys, new_shared_path(spark, "sync-titles")
    )
    return undo_df.withColumnRenamed("to_date", "old_to_date")


def catch_up_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync employees, then sync each day's post-snapshot changes, and summarize each round."""
    post_snapshot_df = load(spark, data_dir, "employee_changes").filter(
        f"changed_at >= {SNAPSHOT_TIMESTAMP}"
    )
    changes_df = post_snapshot_df.withColumn(
        "change_date", col("changed_at").cast("date")
    )
    pair = load_pair(spark, data_dir, "employees")
    return sync_incrementally(
        pair,
        EMPLOYEES_SPEC.keys,
        changes_df,
        new_shared_path(spark, "catch-up-employees"),
    )
