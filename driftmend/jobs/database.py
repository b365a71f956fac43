"""Row-level comparison for targets that may have key violations or schema drift."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from driftmend.errors import DriftmendError, KeyViolation, OptionError
from driftmend.frames import (
    find_min_row,
    create_literal_df,
    union_by_name,
    total,
    sum_columns,
)
from driftmend.functions.keys import key_is_not_null
from driftmend.functions.text import JSON_TIMES
from driftmend.operators.catalog import describe_tables, get_primary_keys, diff_schemas
from driftmend.operators.diff import union_sides, op_counts, compare_by_key
from driftmend.sources.workspace import (
    run_concurrently,
    materialize,
    create_output_writer,
    write_table,
)
from driftmend.spec import CompareSpec, TablePair

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "table_name: string, source_rows: bigint, target_rows: bigint, null_key_rows: bigint, "
    "inserts: bigint, deletes: bigint, updates: bigint"
)


def report_differences(pair: TablePair, spec: CompareSpec, output: str) -> DataFrame:
    """Compare a source with a target that may have duplicate keys, null keys or schema drift.

    Writes to ``output``: ``schema``, the schema differences; ``quarantine``, the target rows
    with a null key column; and ``differences``, as JSON Lines. Returns the differing keys with
    ``op`` and ``target_rows``. Raises ``KeyViolation`` if the source has null or duplicate keys.
    """
    keys_to_repair, *_ = run_concurrently(
        pair.source.sparkSession,
        lambda: find_keys_to_repair(pair, spec),
        lambda: _write_json(_diff_schemas(pair), output, "schema"),
        lambda: quarantine_null_keys(pair.target, spec.keys, output),
    )
    differences = keys_to_repair.filter("op IS NOT NULL").select(
        *spec.keys, "op", "target_rows"
    )
    _write_json(differences, output, "differences")
    return differences


def find_keys_to_repair(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Validate the source key and return the keys that differ or are duplicated in the target.

    The comparison already counts rows per key, so the uniqueness check needs no extra shuffle.
    """
    spec.check(pair)
    compared = compare_by_key(pair, spec).select(
        *spec.keys, "op", "source_rows", "target_rows"
    )
    null_key, keys_to_repair = run_concurrently(
        pair.source.sparkSession,
        lambda: find_min_row(
            pair.source.filter(~key_is_not_null(spec.keys)).select(*spec.keys)
        ),
        lambda: materialize(
            compared.filter("op IS NOT NULL OR source_rows > 1 OR target_rows > 1")
        ),
    )
    if null_key:
        raise KeyViolation(
            f"{pair.source_name} has a null in the key {null_key.asDict()}"
        )
    if duplicate_key := find_min_row(
        keys_to_repair.filter("source_rows > 1").select(*spec.keys)
    ):
        raise KeyViolation(
            f"{pair.source_name} repeats the key {duplicate_key.asDict()}"
        )
    return keys_to_repair


def quarantine_null_keys(df: DataFrame, keys: Sequence[str], output: str) -> DataFrame:
    """Write rows with a null key column to ``quarantine``."""
    return write_table(df.filter(~key_is_not_null(keys)), output, "quarantine")


def compare_database(
    pairs: Sequence[TablePair], indexes: DataFrame, schema: str, output: str
) -> DataFrame:
    """Compare multiple tables concurrently, using the primary keys from the source catalog.

    Each table's differences are written to ``tables/<name>/differences``. Tables without a usable
    key are logged and listed in ``skipped`` without failing the job. Returns one row of counts per
    compared table, with an ``in_sync`` flag.
    """
    spark = indexes.sparkSession
    comparisons = [
        partial(_summarize, pair, spec, f"{output}/tables/{pair.source_name}")
        for pair, spec in resolve_catalog_keys(pairs, indexes, schema, output)
    ]
    summaries = run_concurrently(spark, *comparisons)
    in_sync = (
        "null_key_rows + inserts + deletes + updates = 0 AND source_rows = target_rows"
    )
    return create_literal_df(spark, summaries, _SUMMARY_SCHEMA).withColumn(
        "in_sync", expr(in_sync)
    )


def resolve_catalog_keys(
    pairs: Sequence[TablePair], indexes: DataFrame, schema: str, output: str
) -> list[tuple[TablePair, CompareSpec]]:
    """Return pairs with a usable primary key, with their specs; list the rest in ``skipped``."""
    is_requested = col("table_name").isin([pair.source_name for pair in pairs])
    primary_keys = dict(
        get_primary_keys(indexes.filter(is_requested), schema).collect()
    )
    resolved, skipped = [], []
    for pair in pairs:
        try:
            resolved.append(
                (pair, _spec_from_catalog(pair, primary_keys.get(pair.source_name)))
            )
        except DriftmendError as error:
            logger.warning("skipping %s: %s", pair.source_name, error)
            skipped.append({"table_name": pair.source_name, "reason": str(error)})
    skip_reasons = create_literal_df(
        indexes.sparkSession, skipped, "table_name: string, reason: string"
    )
    _write_json(skip_reasons, output, "skipped")
    return resolved


def _spec_from_catalog(
    pair: TablePair, primary_key: list[str | None] | None
) -> CompareSpec:
    if not primary_key or None in primary_key:
        raise OptionError("the catalog names no primary key made of columns")
    spec = CompareSpec(primary_key)
    spec.check(pair)
    return spec


def _summarize(pair: TablePair, spec: CompareSpec, folder: str) -> dict:
    differing_keys = (
        compare_by_key(pair, spec)
        .filter("op IS NOT NULL")
        .select(*spec.keys, "op", "target_rows")
    )
    differences = write_table(differing_keys, folder, "differences")
    combined = union_sides(pair.source, pair.target, spec.keys)
    null_key_rows = when(~key_is_not_null(spec.keys), col("target_rows"))
    counts = union_by_name(combined, differences.select("op")).agg(
        *sum_columns("source_rows", "target_rows"),
        total(null_key_rows).alias("null_key_rows"),
        *op_counts(),
    )
    return {"table_name": pair.source_name, **counts.first().asDict()}


def _diff_schemas(pair: TablePair) -> DataFrame:
    columns = union_by_name(
        describe_tables("source", {pair.source_name: pair.source}),
        describe_tables("target", {pair.source_name: pair.target}),
    )
    return diff_schemas(columns, "source", "target")


def _write_json(df: DataFrame, folder: str, name: str) -> None:
    create_output_writer(df, folder, name).save(format="json", **JSON_TIMES)
