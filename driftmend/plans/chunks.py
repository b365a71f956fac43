"""Chunks: the key ranges in which a table is compared and reported.

A round (see ``driftmend.plans.rounds``) is split into one chunk per *group*, a distinct value of
the working key's leading columns. A chunk is therefore always a fixed key prefix plus a range on
the last column, which a database can serve with an index range scan.

Each new round and each new group starts a chunk, so a chunk's index is its round number plus the
number of groups that ended before it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, struct, when

from driftmend.frames import sum_columns
from driftmend.functions.keys import key_between
from driftmend.functions.parsing import boundary_literal
from driftmend.plans.ordering import RANGE, offset_of_range
from driftmend.plans.rounds import Rounds, split_source_into_rounds
from driftmend.sources.workspace import materialize
from driftmend.spec import CompareSpec


def gap_free_chunk_index(source_rank_col: str, chunk_size: int | str) -> Column:
    """Return a key's chunk index for contiguous, non-overlapping chunks.

    ``source_rank_col`` holds the count of source keys up to the key. Keys before the first source
    key fall into chunk 1. ``chunk_size`` is a number or a column name.
    """
    return F.expr(f"greatest({source_rank_col} - 1, 0) div {chunk_size} + 1")


def plan_chunks(source: DataFrame, spec: CompareSpec) -> DataFrame:
    """Split the source into chunks without running a comparison.

    Returns ``chunk_idx``, ``round_no``, the leading working key columns, the ``lower`` and
    ``upper`` bounds of the last one, and ``row_count``. ``lower`` is null, meaning unbounded,
    unless the chunk is the first in its round.

    Raises ``OptionError`` unless the chunk size exceeds the largest group of tied rows.
    """
    *prefix, last_col = spec.working_key
    chunk_cols = ["chunk_idx", "round_no", *prefix]
    chunk_aggs = [
        F.min("lower").alias("lower"),
        F.max("upper").alias("upper"),
        *sum_columns("row_count"),
    ]
    rounds = split_source_into_rounds(source, spec)
    partial_chunks = assign_rows_to_chunks(rounds, spec).withColumns(
        {
            "lower": when(col("_opens_round"), col(last_col)),
            "upper": col(last_col),
            "row_count": col("source_rows"),
        }
    )
    if prefix:
        partial_chunks = partial_chunks.groupBy(RANGE, *chunk_cols).agg(
            *chunk_aggs, *sum_columns("_ends_group")
        )
        partial_chunks = assign_global_chunk_indexes(
            materialize(partial_chunks), rounds, spec
        )
    return extend_to_boundaries(
        partial_chunks.groupBy(*chunk_cols).agg(*chunk_aggs), rounds, spec
    )


def assign_rows_to_chunks(rounds: Rounds, spec: CompareSpec) -> DataFrame:
    """Return each row of ``rounds`` once per chunk that contains it, without another shuffle.

    ``chunk_idx`` counts only the groups that end in the row's own range. To make it global,
    aggregate the rows by range and chunk, summing ``_ends_group``, then call
    ``assign_global_chunk_indexes``.
    """
    prefix = spec.working_key[:-1]
    if prefix:
        rows = _mark_groups(rounds, prefix)
    else:
        single_group_exprs = [
            f"{rounds.last_round > 0} AS _has_group",
            "0 AS _ends_group",
            "0 AS _ended",
        ]
        rows = rounds.rows.selectExpr("*", *single_group_exprs)
    if spec.coverage == "source":
        is_covered = F.expr(
            "NOT _behind" if spec.lower else "NOT _behind AND _reached > 0"
        )
        if spec.upper:
            is_covered |= col("_has_group") & _in_boundary_group(
                spec.upper, rows, prefix
            )
        rows = rows.filter(is_covered)
    chunk_exprs = {
        "chunk_idx": "round_no + _ended",
        "_ends_group": "IF(_repeat = 0, _ends_group, 0)",
    }
    round_rows = rounds._replace(rows=rows).members()
    return round_rows.withColumns(
        {name: F.expr(expr) for name, expr in chunk_exprs.items()}
    )


def _mark_groups(rounds: Rounds, prefix: Sequence[str]) -> DataFrame:
    """Flag each row's position relative to the last source key of its group.

    That key is in the same partition unless the group spans a range split. The last keys of those
    groups, at most one per range, are computed separately and broadcast, so a very large group
    stays distributed across tasks.
    """
    last_col, *other_cols = rounds.ranges.key_type.names[len(prefix) :]
    key = struct(last_col, *other_cols)
    source_key = when(col("source_rows") > 0, key)
    splits = rounds.ranges.split_keys(rounds.rows.sparkSession)
    split_group_ends = (
        rounds.source_keys.join(broadcast(splits), list(prefix), "left_semi")
        .groupBy(*prefix)
        .agg(F.max(source_key).alias("_far_end"))
    )
    local_group_end = F.max(source_key).over(Window.partitionBy(RANGE, *prefix))
    # From a group's last source key until the next group begins, rows stay in its last chunk.
    in_last_chunk = coalesce(key >= col("_end"), col("_reached") > 0).cast("int")
    running_window = rounds.ranges.window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        rounds.rows.join(broadcast(split_group_ends), list(prefix), "left")
        .withColumn("_end", coalesce("_far_end", local_group_end))
        .withColumns(
            {
                "_has_group": isnotnull("_end"),
                "_behind": F.expr(f"_end IS NULL OR `{last_col}` > _end.`{last_col}`"),
                "_ends_group": when(source_key == col("_end"), 1).otherwise(0),
            }
        )
        .withColumn("_ended", F.sum("_ends_group").over(running_window) - in_last_chunk)
    )


def assign_global_chunk_indexes(
    partial_chunks: DataFrame, rounds: Rounds, spec: CompareSpec
) -> DataFrame:
    """Offset ``chunk_idx`` by the number of groups that end in earlier ranges.

    ``partial_chunks`` must be materialized.
    """
    if len(spec.working_key) == 1:
        return partial_chunks
    group_offsets = rounds.ranges.offsets(partial_chunks, ["_ends_group"])[
        "_ends_group"
    ]
    return partial_chunks.withColumn(
        "chunk_idx", col("chunk_idx") + offset_of_range(group_offsets)
    )


def extend_to_boundaries(
    chunks: DataFrame, rounds: Rounds, spec: CompareSpec
) -> DataFrame:
    """Extend the first and last chunks to the spec's bounds, which need not exist in the source."""
    *prefix, last_col = spec.working_key

    def build_bound(boundary: Sequence) -> Column:
        value = boundary_literal(boundary[-1], rounds.ranges.key_type[last_col])
        return when(_in_boundary_group(boundary, chunks, prefix), value)

    if spec.lower:
        extended_bound = when(col("round_no") == 1, build_bound(spec.lower))
        chunks = chunks.withColumn("lower", extended_bound.otherwise(col("lower")))
    if spec.upper:
        extended_bound = when(
            col("round_no") == rounds.last_round, build_bound(spec.upper)
        )
        chunks = chunks.withColumn("upper", coalesce(extended_bound, "upper"))
    return chunks


def _in_boundary_group(
    boundary: Sequence, rows: DataFrame, prefix: Sequence[str]
) -> Column:
    return key_between(rows.schema, prefix, boundary[:-1], boundary[:-1])
