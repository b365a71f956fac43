"""Row-level diffs: find the keys that need an insert, an update or a delete.

Both sides are unioned, projected to key and fingerprint, and grouped by key. This takes a single
shuffle whose row size is independent of the table's width. Because it is an aggregation rather
than a join, even a heavily duplicated key in a corrupt replica is reduced before the shuffle.
Tables that are bucketed identically by key need no shuffle at all.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnan,
    isnotnull,
    lit,
    when,
)

from driftmend.frames import sum_columns
from driftmend.functions.hashes import fingerprint, row_hash
from driftmend.joins.bloom import KeyPrefilter
from driftmend.plans.ordering import OrderedScan, add_running_totals
from driftmend.sources.workspace import materialize
from driftmend.spec import DELETE, INSERT, OPS, UPDATE, CompareSpec, TablePair

AMBIGUOUS = "ambiguous"

# True when a key's rows, across both sides, are not all identical.
_DIFF_CONDITIONS = {
    "values": "min(print_a) <> max(print_a) OR min(print_b) <> max(print_b)",
    "hash": "min(row_hash) <> max(row_hash)",
}


def union_sides(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union ``columns`` from the source and target, widening them to common types.

    ``source_rows`` and ``target_rows`` are 1 for rows from that side and 0 otherwise.
    """
    # Spark needs fresh aliases to recognize when both sides are bucketed identically.
    aliased_columns = [f"`{column}` AS `{column}`" for column in dict.fromkeys(columns)]
    source = source.selectExpr(*aliased_columns, "1 AS source_rows", "0 AS target_rows")
    target = target.selectExpr(*aliased_columns, "0 AS source_rows", "1 AS target_rows")
    return source.unionByName(target)


def union_rows_in_scope(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Apply ``union_sides`` to the rows and columns selected by the spec."""
    columns = [*spec.compared_columns(pair), *spec.keys]
    return union_sides(spec.restrict(pair.source), spec.restrict(pair.target), columns)


def hashed_rows(
    pair: TablePair, spec: CompareSpec, *carried: Column | str
) -> DataFrame:
    """Project ``union_rows_in_scope`` to key, ``row_hash``, fingerprint and ``carried`` columns.

    Unused hash columns are pruned from the query plan and never computed.
    """
    df = union_rows_in_scope(pair, spec)
    fingerprint_a, fingerprint_b = fingerprint(df.schema, spec.value_columns(pair))
    return df.select(
        *spec.keys,
        "source_rows",
        "target_rows",
        row_hash(df.schema, spec.compared_columns(pair)).alias("row_hash"),
        fingerprint_a.alias("print_a"),
        fingerprint_b.alias("print_b"),
        *carried,
    )


def timed_rows(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Hash rows as in ``hashed_rows``, measuring each row's hashing time on the executor.

    Adds ``started_<side>`` (epoch milliseconds) and ``nanos_<side>`` for the row's side.
    """

    def read_clock(method: str) -> Column:
        return F.expr(f"bigint(java_method('java.lang.System', '{method}'))")

    df = union_rows_in_scope(pair, spec)
    hashes = [row_hash(df.schema, spec.compared_columns(pair))]
    hashes += fingerprint(df.schema, spec.value_columns(pair))
    # Array elements are evaluated in order, and the clock calls stop Spark from splitting it up.
    timed_hashes = array(
        read_clock("currentTimeMillis"),
        read_clock("nanoTime"),
        *hashes,
        read_clock("nanoTime"),
    )
    timing_columns = [
        F.expr(f"IF({side}_rows > 0, {value}, NULL) AS {name}_{suffix}")
        for side, suffix in (("source", "src"), ("target", "tgt"))
        for name, value in (("started", "_read[0]"), ("nanos", "_read[5] - _read[1]"))
    ]
    return df.withColumn("_read", timed_hashes).select(
        *spec.keys,
        "source_rows",
        "target_rows",
        *map(
            F.expr,
            ["_read[2] AS row_hash", "_read[3] AS print_a", "_read[4] AS print_b"],
        ),
        *timing_columns,
    )


def _per_side_aggregates(column: str, prefix: str) -> list[Column]:
    """Build aggregates for a column's value on each side: ``<prefix>_src`` and ``<prefix>_tgt``."""
    return [
        F.expr(f"min(IF(source_rows > 0, {column}, NULL)) AS {prefix}_src"),
        F.expr(f"min(IF(target_rows > 0, {column}, NULL)) AS {prefix}_tgt"),
    ]


def key_comparison_aggregates(spec: CompareSpec) -> list[Column]:
    """Build the aggregates that reduce a key's ``hashed_rows`` to a comparison result.

    They produce ``source_rows``, ``target_rows``, ``hash_src``, ``hash_tgt`` and ``op``, which is
    null when the sides match.
    """
    counts = sum_columns("source_rows", "target_rows")
    return [
        *counts,
        *_per_side_aggregates("row_hash", "hash"),
        diff_op_aggregate(spec.match_on),
    ]


def diff_op_aggregate(match_on: str) -> Column:
    """Build the aggregate that derives a key's ``op``, which is null when the sides match."""
    return F.expr(f"""
        CASE WHEN sum(target_rows) = 0 THEN '{INSERT}'
             WHEN sum(source_rows) = 0 THEN '{DELETE}'
             WHEN {_DIFF_CONDITIONS[match_on]} THEN '{UPDATE}' END AS op
    """)


def derive_sync_op(desired: str, current: str) -> Column:
    """Derive the ``op`` that turns the ``current`` struct into ``desired``; null means no row."""
    return F.expr(f"""
        CASE WHEN {desired} <=> {current} THEN NULL
             WHEN {current} IS NULL THEN '{INSERT}'
             WHEN {desired} IS NULL THEN '{DELETE}'
             ELSE '{UPDATE}' END AS op
    """)


def compare_by_key(pair: TablePair, spec: CompareSpec, **measures: Column) -> DataFrame:
    """Return one row per key on either side, with the ``key_comparison_aggregates`` columns.

    Each measure is a row-level expression, returned as ``<name>_src`` and ``<name>_tgt``.
    """
    hashed_df = hashed_rows(
        pair, spec, *(expr.alias(name) for name, expr in measures.items())
    )
    measure_aggs = [
        column for name in measures for column in _per_side_aggregates(name, name)
    ]
    return hashed_df.groupBy(*spec.keys).agg(
        *key_comparison_aggregates(spec), *measure_aggs
    )


def compare_by_key_with_rank(pair: TablePair, spec: CompareSpec) -> OrderedScan:
    """Compare as in ``compare_by_key`` and add ``source_rank``, still in a single shuffle.

    ``source_rank`` is the running count of source rows in key order.
    """
    weights = {"source_rank": "source_rows"}
    return add_running_totals(
        hashed_rows(pair, spec),
        spec.key_order,
        weights,
        merge=key_comparison_aggregates(spec),
    )


def row_diff(pair: TablePair, spec: CompareSpec, **measures: Column) -> DataFrame:
    """Return one row per differing key, with ``op``, ``row_hash``, ``target_rows`` and measures.

    ``op`` is 'insert' for source-only keys, 'delete' for target-only keys, and 'update' if any
    target row for the key differs from the source row. ``row_hash`` comes from the source row,
    or from the target row for a delete. Rows with a null key column are excluded.
    """
    return (
        compare_by_key(pair, spec, **measures)
        .filter("op IS NOT NULL")
        .withColumn("row_hash", coalesce("hash_src", "hash_tgt"))
        .drop("source_rows", "hash_src", "hash_tgt")
    )


def prefilter_to_differences(
    pair: TablePair, spec: CompareSpec, ops: Sequence[str] = OPS
) -> TablePair:
    """Filter to in-scope rows whose keys need one of ``ops``, allowing a few false positives.

    Operators that compare values call this first to avoid shuffling full rows for matching keys.
    """
    diff_keys = (
        compare_by_key(pair, spec).filter(col("op").isin(*ops)).select(*spec.keys)
    )
    prefilter = KeyPrefilter(materialize(diff_keys), spec.keys)
    return pair.map(lambda df: prefilter.split(spec.restrict(df)).near)


def op_counts() -> list[Column]:
    """Build aggregates that count ``op`` values as ``inserts``, ``updates`` and ``deletes``."""
    return [
        F.expr(f"count_if(op = '{op}') AS {op}s") for op in (INSERT, UPDATE, DELETE)
    ]


def flag_hidden_by_filter(
    diff_df: DataFrame, pair: TablePair, spec: CompareSpec
) -> DataFrame:
    """Add ``hidden_by_filter``, true if the key exists on the other side but is filtered out.

    Inserting such a key would conflict with a row that was excluded from the comparison.
    """
    negated_spec = replace(spec, where=f"({spec.where or 'true'}\n) IS NOT TRUE")
    hidden_keys = (
        union_rows_in_scope(pair, negated_spec)
        .groupBy(*spec.keys)
        .agg(lit(True).alias("_hidden"))
    )
    return (
        diff_df.join(hidden_keys, list(spec.keys), "left")
        .withColumn(
            "hidden_by_filter", F.expr(f"_hidden IS NOT NULL AND op <> '{UPDATE}'")
        )
        .drop("_hidden")
    )


def diff_with_tolerance(
    pair: TablePair,
    spec: CompareSpec,
    normalized_keys: Mapping[str, Column],
    *,
    tolerances: Mapping[str, float] | None = None,
    target_may_repeat: bool = False,
) -> DataFrame:
    """Compare against a lower-precision copy without reporting the precision loss as drift.

    Returns each differing normalized key with its ``op``, which is 'ambiguous' when multiple rows
    on one side map to that key.

    Args:
        normalized_keys: Expressions that normalize key columns, such as case-folding a title or
            truncating a timestamp to seconds.
        tolerances: Maximum absolute difference allowed for each numeric column.
        target_may_repeat: Compare every target row of a duplicate key instead of marking the key
            ambiguous.
    """
    tolerances = tolerances or {}
    numeric_columns = {
        f"_number_{i}": col(column) for i, column in enumerate(tolerances)
    }
    # Null and NaN match only themselves, so fingerprint whether a value is null, NaN or a number.
    nan_flags = {
        column: when(isnotnull(column), isnan(column)) for column in tolerances
    }
    df = union_rows_in_scope(pair, spec).withColumns(
        {**normalized_keys, **numeric_columns, **nan_flags}
    )
    fingerprint_a, fingerprint_b = fingerprint(df.schema, spec.value_columns(pair))

    is_ambiguous = (
        "source_rows > 1" if target_may_repeat else "source_rows > 1 OR target_rows > 1"
    )
    out_of_tolerance = reduce(
        or_, map(_exceeds_tolerance, numeric_columns, tolerances.values()), lit(False)
    )
    op_expr = f"IF({is_ambiguous}, '{AMBIGUOUS}', coalesce(op, IF(_apart, '{UPDATE}', NULL))) AS op"
    return (
        df.withColumns({"print_a": fingerprint_a, "print_b": fingerprint_b})
        .groupBy(*spec.keys)
        .agg(
            *sum_columns("source_rows", "target_rows"),
            diff_op_aggregate("values"),
            out_of_tolerance.alias("_apart"),
        )
        .select(*spec.keys, F.expr(op_expr))
        .filter("op IS NOT NULL")
    )


def _exceeds_tolerance(number: str, limit: float) -> Column:
    """Check whether any of a key's values differs from the source value by more than ``limit``."""
    expected = F.expr(f"min(IF(source_rows > 0, {number}, NULL))")
    max_deviation = greatest(F.max(number) - expected, expected - F.min(number))
    return (F.min(number) != F.max(number)) & (max_deviation > limit)


def multiset_diff(pair: TablePair) -> DataFrame:
    """Compare without a key, returning each distinct row whose source and target counts differ.

    Rows are counted by fingerprint first, so full rows are shuffled only where the counts differ.
    """

    def find_count_mismatches(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
        counts_df = df.groupBy(*group_columns).agg(
            *sum_columns("source_rows", "target_rows")
        )
        return counts_df.filter("source_rows <> target_rows")

    columns = CompareSpec(pair.source.columns).compared_columns(pair)
    fingerprint_columns = ["_a", "_b"]
    combined_df = union_sides(pair.source, pair.target, columns)
    combined_df = combined_df.withColumns(
        dict(zip(fingerprint_columns, fingerprint(combined_df.schema, columns)))
    )
    prefilter = KeyPrefilter(
        materialize(find_count_mismatches(combined_df, fingerprint_columns)),
        fingerprint_columns,
    )
    return find_count_mismatches(prefilter.split(combined_df).near, columns)
