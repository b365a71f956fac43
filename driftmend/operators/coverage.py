"""Chunk coverage: how target keys map to source chunks, and which keys are left uncovered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from driftmend.frames import create_literal_df, union_by_name, total, sum_columns
from driftmend.joins.skew import skew_join
from driftmend.operators.diff import union_sides, compare_by_key_with_rank
from driftmend.plans.chunks import gap_free_chunk_index
from driftmend.plans.ordering import add_running_totals
from driftmend.spec import CompareSpec, TablePair


def assign_target_keys(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Return each distinct target key with its gap-free ``chunk_idx`` and ``target_rows`` count.

    The chunk index is derived from the running count of source keys. This avoids a join against
    the chunk bounds, which are too large to broadcast at scale.
    """
    keys_df = union_sides(
        spec.restrict(pair.source), spec.restrict(pair.target), spec.keys
    )
    counts = sum_columns("source_rows", "target_rows")
    scan = add_running_totals(
        keys_df, spec.key_order, {"source_rank": "source_rows"}, merge=counts
    )
    chunk_idx = gap_free_chunk_index("source_rank", spec.chunk_size).alias("chunk_idx")
    return scan.rows.filter("target_rows > 0").select(
        *spec.keys, chunk_idx, "target_rows"
    )


def uncovered_target_rows(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Return the target keys not covered by any source chunk, with a ``reason`` for each.

    A comparison with ``coverage="source"`` skips these rows.
    """
    *prefix_columns, last_key_column = spec.working_key
    source, target = (
        spec.restrict(df).select(*spec.keys) for df in (pair.source, pair.target)
    )
    key = struct(*spec.working_key)
    source_bounds = source.agg(
        struct(F.min(key).alias("first"), F.max(key).alias("last"))
    ).scalar()
    reason = when(isnull("_span.first") | (key < col("_span.first")), "before_first")
    reason = reason.when(key > col("_span.last"), "after_last")
    if prefix_columns:
        group_upper_bounds = source.groupBy(*prefix_columns).agg(
            F.max(last_key_column).alias("_end")
        )
        target = skew_join(target, group_upper_bounds, prefix_columns)
        reason = reason.when(isnull("_end"), "unknown_prefix")
        reason = reason.when(col(last_key_column) > col("_end"), "after_group_end")
    classified_df = target.withColumn("_span", source_bounds).select(
        *spec.keys, reason.alias("reason")
    )
    return classified_df.filter("reason IS NOT NULL")


def chunk_size_tradeoff(
    pair: TablePair, spec: CompareSpec, chunk_sizes: Sequence[int]
) -> DataFrame:
    """Count the chunks, mismatched chunks and rows in mismatched chunks for each chunk size.

    The sides are ranked and compared once for all sizes.
    """
    chunks = (
        compare_by_key_with_rank(pair, spec)
        .rows.withColumn("chunk_size", explode(lit(list(chunk_sizes))))
        .groupBy(
            "chunk_size",
            gap_free_chunk_index("source_rank", "chunk_size").alias("chunk_idx"),
        )
        .agg(
            expr("count(op) > 0 AS mismatches"),
            expr("sum(source_rows + target_rows) AS size"),
        )
    )
    size_rows = [{"chunk_size": size} for size in chunk_sizes]
    return (
        union_by_name(
            chunks, create_literal_df(chunks.sparkSession, size_rows, "chunk_size: int")
        )
        .groupBy("chunk_size")
        .agg(
            count("chunk_idx").alias("chunks"),
            count_if("mismatches").alias("mismatching_chunks"),
            total(expr("IF(mismatches, size, 0)")).alias("rows_to_reread"),
        )
    )
