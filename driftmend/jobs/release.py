"""Repair all tables of a database replica and publish them atomically.

Each run writes its tables into a new *release* folder. One marker file, created only after every
table has been verified, publishes the release, so readers see all its tables or none.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from driftmend.frames import create_literal_df, total
from driftmend.jobs.database import resolve_catalog_keys
from driftmend.jobs.repair import repair_copy
from driftmend.operators.diff import op_counts
from driftmend.sources.workspace import list_child_names, run_concurrently, touch
from driftmend.spec import CompareSpec, TablePair

_AUDIT_SCHEMA = """table_name string, rows_before bigint, null_key_rows bigint, repeated_rows bigint,
    deleted bigint, inserted bigint, updated bigint, rows_after bigint"""


def sync_database(
    pairs: Sequence[TablePair],
    indexes: DataFrame,
    schema: str,
    output: str,
    stamps: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run ``repair_copy`` on multiple tables concurrently, using keys from the source catalog.

    A table without a usable key is listed in ``skipped`` and left out of the release. If any other
    table fails, nothing is published and the previous release stays current. ``stamps`` populates
    audit columns in the targets that have them. Returns one row of counts per published table.
    """
    spark = indexes.sparkSession
    releases_dir = f"{output}/releases"
    existing_ids = list_child_names(spark, releases_dir) + list_child_names(
        spark, f"{output}/published"
    )
    release_id = f"{int(max(existing_ids, default=0)) + 1:09d}"
    repair_tasks = [
        partial(
            _repair,
            pair,
            spec,
            f"{releases_dir}/{release_id}/{pair.source_name}",
            stamps or {},
        )
        for pair, spec in resolve_catalog_keys(pairs, indexes, schema, output)
    ]
    audit_rows = run_concurrently(spark, *repair_tasks)
    touch(spark, f"{output}/published/{release_id}")
    return create_literal_df(spark, audit_rows, _AUDIT_SCHEMA)


def published_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Return the latest published release's tables by name, or an empty dict if there is none."""
    return {
        name: spark.read.parquet(f"{output}/releases/{release_id}/{name}/target")
        for release_id in list_child_names(spark, f"{output}/published")[-1:]
        for name in list_child_names(spark, f"{output}/releases/{release_id}")
    }


def _repair(
    pair: TablePair, spec: CompareSpec, folder: str, stamps: Mapping[str, Column]
) -> dict:
    target_only_columns = set(pair.target.columns) - set(pair.source.columns)
    audit_columns = {
        column: stamps[column] for column in target_only_columns & stamps.keys()
    }
    target, differences = repair_copy(pair, spec.keys, folder, audit_columns)
    duplicate_count = total(expr("greatest(target_rows - 1, 0)")).alias("repeats")
    change_counts = differences.agg(*op_counts(), duplicate_count).first()
    return {
        "table_name": pair.source_name,
        "rows_before": pair.target.count(),
        "null_key_rows": target.sparkSession.read.parquet(
            f"{folder}/quarantine"
        ).count(),
        "repeated_rows": change_counts.repeats,
        "deleted": change_counts.deletes,
        "inserted": change_counts.inserts,
        "updated": change_counts.updates,
        "rows_after": target.count(),
    }
