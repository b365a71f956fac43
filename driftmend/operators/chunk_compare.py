"""Chunk-by-chunk comparison of two tables.

Both sides' keys and hashes are sorted together in a single shuffle, which yields each chunk's
bounds, checksums and differing keys. No chunk is read twice.

The chunk size limits only source rows: the target may have any number of rows between two source
keys. Rows are therefore aggregated in *segments* of bounded size (the ``_piece`` column). Most
chunks have a single segment. For the rest, the segment CRCs are combined arithmetically into the
chunk's hash, so segmentation does not affect the result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    flatten,
    isnotnull,
    lead,
    row_number,
    struct,
    when,
)

from driftmend.frames import sum_columns
from driftmend.functions.crc import advance_crc
from driftmend.operators.diff import hashed_rows, key_comparison_aggregates, timed_rows
from driftmend.plans.chunks import (
    assign_global_chunk_indexes,
    assign_rows_to_chunks,
    extend_to_boundaries,
)
from driftmend.plans.ordering import RANGE
from driftmend.plans.rounds import Rounds, split_into_rounds
from driftmend.sources.workspace import materialize
from driftmend.spec import CompareSpec, TablePair

PIECE_ROWS = 1 << 15

SIDES = ("src", "tgt")

_SEGMENT_KEYS = ["chunk_idx", RANGE, "_piece"]
_CHUNK_COLUMNS = [
    "chunk_idx",
    "round_no",
    "lower",
    "upper",
    "rowcnt_src",
    "rowcnt_tgt",
    "hash_src",
    "hash_tgt",
    "differing_keys",
]

# Maps each timing column to its aggregate function. Per side: when the chunk's first row was
# hashed (epoch milliseconds), and the total hashing time across all tasks (nanoseconds).
TIMING_AGGREGATES = {
    "started_src": "min",
    "started_tgt": "min",
    "nanos_src": "sum",
    "nanos_tgt": "sum",
}


class ChunkComparison(NamedTuple):
    """The result of a chunked comparison.

    Attributes:
        chunks: ``chunk_idx``, ``round_no``, the bounds as in ``plan_chunks``, ``rowcnt_src``,
            ``rowcnt_tgt``, ``hash_src``, ``hash_tgt``, ``differing_keys`` and ``is_match``.
            A timed comparison adds the ``TIMING_AGGREGATES`` columns.
        mismatches: The mismatched chunks with ``entries``, a list of ``key``, ``op`` and
            ``row_hash`` in key order.
    """

    chunks: DataFrame
    mismatches: DataFrame


def compare_chunks(
    pair: TablePair, spec: CompareSpec, timed: bool = False
) -> ChunkComparison:
    """Split the source into chunks, then count, hash and compare both sides' rows in each.

    A chunk's hash is the CRC-32 of its comma-separated decimal row hashes in key order,
    or 0 if it is empty.
    """
    hashed_df = (timed_rows if timed else hashed_rows)(pair, spec)
    chunk_columns = [*_CHUNK_COLUMNS, *TIMING_AGGREGATES] if timed else _CHUNK_COLUMNS
    timing_aggs = [
        _aggregate_timing(name).alias(name) for name in TIMING_AGGREGATES if timed
    ]
    rounds = split_into_rounds(
        hashed_df, spec, merge=[*key_comparison_aggregates(spec), *timing_aggs]
    )
    segments = assign_global_chunk_indexes(
        materialize(_aggregate_segments(rounds, spec, timing_aggs)), rounds, spec
    )
    interior_df = segments.filter("NOT _at_border")
    boundary_df = segments.filter("_at_border")
    combined_df = materialize(_combine_segments(boundary_df.drop("entries")))
    chunks = interior_df.select(*chunk_columns).union(
        combined_df.filter("_is_first").select(*chunk_columns)
    )

    merged_entries_df = (
        combined_df.join(boundary_df.select(*_SEGMENT_KEYS, "entries"), _SEGMENT_KEYS)
        .groupBy(*chunk_columns)
        .agg(flatten(collect_list("entries")).alias("entries"))
    )
    chunks_with_entries = interior_df.select(*chunk_columns, "entries").union(
        merged_entries_df
    )
    return ChunkComparison(
        _add_bounds_and_match_flag(chunks, rounds, spec),
        _add_bounds_and_match_flag(
            chunks_with_entries, rounds, spec, ["sort_array(entries) AS entries"]
        ).filter("NOT is_match"),
    )


def _aggregate_timing(column: str) -> Column:
    return F.expr(f"{TIMING_AGGREGATES[column]}({column})")


def _aggregate_segments(
    rounds: Rounds, spec: CompareSpec, timing_aggs: Sequence[Column]
) -> DataFrame:
    """Aggregate chunks in segments of at most ``PIECE_ROWS`` keys, in the task that sorted them.

    Only a boundary segment can be part of a multi-segment chunk. Its hashes need a leading comma
    unless they come first in the chunk. That is not known yet, so both CRCs are computed.
    """
    range_window = rounds.ranges.window
    numbered_df = rounds.rows.withColumns(
        {
            "_position": row_number().over(range_window) - 1,
            "_is_last": lead(RANGE).over(range_window).isNull(),
        }
    )
    entry_hash = coalesce("hash_src", "hash_tgt").alias("row_hash")
    entry = struct(struct(*spec.keys).alias("key"), "op", entry_hash)
    segments = (
        assign_rows_to_chunks(rounds._replace(rows=numbered_df), spec)
        .withColumn("_piece", F.expr(f"_position div {PIECE_ROWS}"))
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            F.expr("max(round_no) AS round_no"),
            F.expr(f"min(IF(_opens_round, `{spec.working_key[-1]}`, NULL)) AS lower"),
            F.max(when(col("source_rows") > 0, struct(*spec.working_key))).alias(
                "upper"
            ),
            F.expr("sum(source_rows) AS rowcnt_src"),
            F.expr("sum(target_rows) AS rowcnt_tgt"),
            F.expr(
                "sort_array(collect_list(struct(_position, hash_src, hash_tgt))) AS hashes"
            ),
            collect_list(when(isnotnull("op"), entry)).alias("entries"),
            F.expr(
                f"bool_or(_is_last OR (_position + 1) % {PIECE_ROWS} <= 1) AS _at_border"
            ),
            *sum_columns("_ends_group"),
            *timing_aggs,
        )
    )
    text_exprs = [
        f"array_join(CAST(hashes.hash_{s} AS array<string>), ',') AS text_{s}"
        for s in SIDES
    ]
    checksum_exprs = [
        expr
        for s in SIDES
        for expr in (
            f"crc32(text_{s}) AS hash_{s}",
            f"IF(_at_border AND text_{s} <> '', crc32(',' || text_{s}), 0) AS later_hash_{s}",
            f"IF(_at_border AND text_{s} <> '', octet_length(text_{s}) + 1, 0) AS bytes_{s}",
        )
    ]
    return (
        segments.selectExpr("*", *text_exprs)
        .selectExpr("*", "bigint(size(entries)) AS differing_keys", *checksum_exprs)
        .drop("hashes", "text_src", "text_tgt")
    )


def _combine_segments(segments: DataFrame) -> DataFrame:
    """Replace each segment's bounds, counts, hashes and timings with the chunk-level values."""
    ordered_window = Window.partitionBy("chunk_idx").orderBy(RANGE, "_piece")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    chunk_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_columns = {"_is_first": row_number().over(ordered_window) == 1}
    aggregates = {"lower": F.min("lower"), "upper": F.max("upper")}
    aggregates |= {
        column: F.sum(column)
        for column in ("rowcnt_src", "rowcnt_tgt", "differing_keys")
    }
    aggregates |= {
        name: _aggregate_timing(name)
        for name in TIMING_AGGREGATES
        if name in segments.columns
    }
    for s in SIDES:
        cumulative_bytes = F.sum(f"bytes_{s}").over(running_window)
        crc_if_first = when(cumulative_bytes == col(f"bytes_{s}"), col(f"hash_{s}"))
        segment_columns[f"crc_{s}"] = crc_if_first.otherwise(col(f"later_hash_{s}"))
        segment_columns[f"after_{s}"] = (
            F.sum(f"bytes_{s}").over(chunk_window) - cumulative_bytes
        )
        aggregates[f"hash_{s}"] = bit_xor(advance_crc(f"crc_{s}", f"after_{s}"))
    chunk_columns = {
        name: aggregate.over(chunk_window) for name, aggregate in aggregates.items()
    }
    return segments.withColumns(segment_columns).withColumns(chunk_columns)


def _add_bounds_and_match_flag(
    chunks: DataFrame,
    rounds: Rounds,
    spec: CompareSpec,
    extra_exprs: Sequence[str] = (),
) -> DataFrame:
    """Add each chunk's full key bounds and ``is_match`` flag."""
    *prefix_columns, last_key_column = spec.working_key
    match_condition = "rowcnt_src = rowcnt_tgt AND hash_src = hash_tgt"
    if spec.match_on == "values":
        match_condition += " AND differing_keys = 0"
    flagged_df = chunks.selectExpr(
        *(
            f"upper.`{last_key_column}` AS upper" if column == "upper" else column
            for column in _CHUNK_COLUMNS
        ),
        *(f"upper.`{column}` AS `{column}`" for column in prefix_columns),
        *(name for name in TIMING_AGGREGATES if name in chunks.columns),
        f"{match_condition} AS is_match",
        *extra_exprs,
    )
    return extend_to_boundaries(flagged_df, rounds, spec)
