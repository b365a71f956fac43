"""Drift analysis: affected key ranges, reconciliation totals and root causes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, posexplode, struct, when

from driftmend.frames import latest, create_literal_df, union_by_name, sum_columns
from driftmend.functions.hashes import fingerprint
from driftmend.operators.diff import (
    union_sides,
    op_counts,
    compare_by_key,
    compare_by_key_with_rank,
    row_diff,
)
from driftmend.plans.intervals import add_range_totals
from driftmend.plans.ordering import add_running_totals
from driftmend.sources.workspace import materialize
from driftmend.spec import DELETE, CompareSpec, TablePair


def find_drift_ranges(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Find contiguous ranges of differing keys, with ``lower``/``upper`` structs and op counts.

    This is a gaps-and-islands grouping. Only a matching key ends a range, so all keys in a range
    have the same number of matching keys before them: the running count of source keys minus the
    running count of differing source keys.
    """
    order_by = spec.key_order
    comparison = compare_by_key_with_rank(pair, spec)
    diff_df = comparison.rows.filter("op IS NOT NULL").drop("hash_src", "hash_tgt")
    scan = add_running_totals(
        materialize(diff_df),
        order_by,
        {"differing_rank": "source_rows"},
        ranges=comparison.ranges,
    )
    key = struct(*order_by)
    return (
        scan.rows.groupBy(F.expr("source_rank - differing_rank AS equal_keys"))
        .agg(F.min(key).alias("lower"), F.max(key).alias("upper"), *op_counts())
        .drop("equal_keys")
    )


def recheck_ranges(pair: TablePair, spec: CompareSpec, ranges: DataFrame) -> DataFrame:
    """Add the current ``rowcnt_src``, ``rowcnt_tgt`` and ``differing_keys`` to each range.

    ``lower`` and ``upper`` bound the first working key column; ranges may overlap.
    """
    key = spec.working_key[0]
    weights = {
        "rowcnt_src": col("source_rows"),
        "rowcnt_tgt": col("target_rows"),
        "differing_keys": isnotnull("op").cast("int"),
    }
    key_counts_df = materialize(
        compare_by_key(pair, spec).withColumns(weights).select(key, *weights)
    )
    return add_range_totals(key_counts_df, materialize(ranges), key, list(weights))


def compute_drift_totals(
    pair: TablePair,
    levels: Mapping[str, Column],
    grains: Sequence[str],
    amount_column: str,
) -> DataFrame:
    """Roll up both sides' row counts and exact sums of the decimal ``amount_column``.

    ``levels`` are the grouping columns from coarse to fine. ``grains`` labels the grand total and
    then each level, to distinguish subtotals from null-valued groups. No rows are filtered out.
    """
    measures = ["rows_src", "rows_tgt", "amount_src", "amount_tgt"]
    widened_amount = f"CAST(`{amount_column}` AS decimal(28, {pair.source.schema[amount_column].dataType.scale}))"
    base_totals_df = (
        union_sides(pair.source, pair.target, pair.source.columns)
        .groupBy(*(expr.alias(name) for name, expr in levels.items()))
        .agg(
            F.expr("sum(source_rows) AS rows_src"),
            F.expr("sum(target_rows) AS rows_tgt"),
            F.expr(f"sum(IF(source_rows > 0, {widened_amount}, NULL)) AS amount_src"),
            F.expr(f"sum(IF(target_rows > 0, {widened_amount}, NULL)) AS amount_tgt"),
        )
    )
    rollup_df = base_totals_df.select(
        "*", posexplode(lit(list(grains))).alias("depth", "grain")
    )
    rollup_df = rollup_df.withColumns(
        {name: when(col("depth") > i, col(name)) for i, name in enumerate(levels)}
    )
    grand_total_df = create_literal_df(
        base_totals_df.sparkSession, [{"grain": grains[0]}], "grain: string"
    )
    return (
        union_by_name(rollup_df, grand_total_df)
        .groupBy("grain", *levels)
        .agg(*sum_columns(*measures))
        .withColumn(
            "is_match", F.expr("rows_src = rows_tgt AND amount_src = amount_tgt")
        )
    )


def classify_lag_or_drift(
    pair: TablePair, spec: CompareSpec, changes: DataFrame
) -> DataFrame:
    """Return each differing key with its latest ``change_id`` and a ``cause``, 'lag' or 'drift'.

    ``changes`` is the source's change feed up to read time: key, ``change_id``, ``op`` and the
    after-image. If the latest change matches the source's state exactly, replication will
    resolve the difference; otherwise it needs repair.
    """
    fingerprint_a, fingerprint_b = fingerprint(
        pair.source.schema, spec.value_columns(pair)
    )
    hashed_changes = changes.select(
        *spec.keys,
        "change_id",
        (col("op") == DELETE).alias("deletes"),
        fingerprint_a.alias("written_a"),
        fingerprint_b.alias("written_b"),
    )
    cause = F.expr(f"""
        IF(IF(deletes, op = '{DELETE}', written_a = a_src AND written_b = b_src), 'lag', 'drift')
    """)
    return (
        row_diff(pair, spec, a=fingerprint_a, b=fingerprint_b)
        .join(latest(hashed_changes, spec.keys, "change_id"), list(spec.keys), "left")
        .select(*spec.keys, "op", "change_id", cause.alias("cause"))
    )


def compute_delete_impact(
    pair: TablePair, spec: CompareSpec, child_tables: Mapping[str, Sequence[DataFrame]]
) -> DataFrame:
    """For each key that a sync would delete, count the rows in other tables that reference it.

    ``child_tables`` maps each output column to the tables it counts, which must use the same key
    column names. All tables share one aggregation, so hot keys are reduced before the shuffle.
    """
    parent_keys = union_sides(
        spec.restrict(pair.source), spec.restrict(pair.target), spec.keys
    )
    reference_dfs = [
        table.select(*spec.keys, lit(1).alias(name))
        for name, tables in child_tables.items()
        for table in tables
    ]
    return (
        union_by_name(parent_keys, *reference_dfs)
        .groupBy(*spec.keys)
        .agg(*sum_columns("source_rows", "target_rows", *child_tables))
        .filter("source_rows = 0 AND target_rows > 0")
        .select(*spec.keys, *child_tables)
    )
