"""Order-independent checksums by key range, by hash bucket and as a checksum tree.

Counts, sums and XORs are partially aggregated before the shuffle, so these comparisons shuffle
one row per group and input split rather than one per table row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    shiftright,
    sort_array,
    struct,
    when,
)

from driftmend.frames import union_by_name, sum_columns
from driftmend.functions.hashes import fingerprint, row_hash, strict_digest
from driftmend.functions.keys import key_is_not_null
from driftmend.joins.bloom import KeyPrefilter
from driftmend.operators.diff import union_sides, hashed_rows, key_comparison_aggregates
from driftmend.plans.chunks import gap_free_chunk_index
from driftmend.plans.ordering import RANGE, KeyRanges, add_running_totals
from driftmend.plans.rounds import split_into_rounds
from driftmend.sources.scratch import store
from driftmend.sources.workspace import materialize
from driftmend.spec import CompareSpec, TablePair

TREE_DEPTH = 7
TREE_BITS_PER_LEVEL = 8

_MISMATCH_CONDITION = "rowcnt_src <> rowcnt_tgt OR sum_src <> sum_tgt"

# Identical rows cancel out under XOR, so a signed sum is needed to detect duplicates. It uses
# 22 bits of each fingerprint so that two trillion rows do not overflow it.
_SIGNED_FINGERPRINT = (
    "(source_rows - target_rows) * (shiftrightunsigned(print_a, 42) + 1)"
)
_FINGERPRINTS_MATCH = f"""(
    bit_xor(print_a) = 0 AND bit_xor(print_b) = 0 AND sum({_SIGNED_FINGERPRINT}) = 0
) IS NOT FALSE"""


def _count_and_sum(sum_type: str = "bigint") -> list[Column]:
    """Build aggregates over ``hashed_rows`` for each side's row count and sum of row hashes."""
    return [
        expr("sum(source_rows) AS rowcnt_src"),
        expr("sum(target_rows) AS rowcnt_tgt"),
        expr(f"sum(CAST(source_rows * row_hash AS {sum_type})) AS sum_src"),
        expr(f"sum(CAST(target_rows * row_hash AS {sum_type})) AS sum_tgt"),
    ]


def compute_row_hashes(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Return ``side`` ('src' or 'tgt'), the key and ``row_hash`` for every row in scope."""
    side = expr("IF(source_rows > 0, 'src', 'tgt') AS side")
    return hashed_rows(pair, spec).select(side, *spec.keys, "row_hash")


def compare_row_digests(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Return each side's strict digest per key; ``is_same`` is true if both exist and match."""
    columns = spec.compared_columns(pair)

    def compute_digests(df: DataFrame, alias: str) -> DataFrame:
        digest = strict_digest(df.schema, columns).alias(alias)
        return spec.restrict(df).select(*spec.keys, digest)

    source = compute_digests(pair.source, "digest_src")
    target = compute_digests(pair.target, "digest_tgt")
    joined_df = source.join(target, list(spec.keys), "full")
    return joined_df.withColumn("is_same", expr("digest_src <=> digest_tgt"))


def compute_gap_free_checksums(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Compute each side's count, sum and XOR of row hashes, in chunks that cover every row."""
    # Sort each source row before the target row with the same key so both land in the same chunk.
    order_by = [*spec.key_order, "target_rows"]
    scan = add_running_totals(
        hashed_rows(pair, spec), order_by, {"source_rank": "source_rows"}
    )
    return (
        scan.rows.groupBy(
            gap_free_chunk_index("source_rank", spec.chunk_size).alias("chunk_idx")
        )
        .agg(
            *_count_and_sum(),
            expr("bit_xor(source_rows * row_hash) AS xor_src"),
            expr("bit_xor(target_rows * row_hash) AS xor_tgt"),
        )
        .withColumn(
            "is_match", expr(f"NOT ({_MISMATCH_CONDITION}) AND xor_src = xor_tgt")
        )
    )


def find_mismatched_buckets(
    pair: TablePair, spec: CompareSpec, rows_per_bucket: int
) -> DataFrame:
    """Compare rows bucketed by the key's CRC-32, for sides that sort their keys differently.

    Returns the buckets whose counts or hash sums differ, with their ``differing_keys``. Checksums
    are computed first, so only mismatched buckets are compared key by key.
    """
    num_buckets = max(
        1, math.ceil(spec.restrict(pair.source).count() / rows_per_bucket)
    )
    df = hashed_rows(pair, spec)
    df = df.withColumn("bucket", row_hash(df.schema, spec.keys) % num_buckets)
    checksums_df = df.groupBy("bucket").agg(*_count_and_sum())
    mismatched_buckets = store(
        checksums_df.filter(_MISMATCH_CONDITION).drop("sum_src", "sum_tgt"), "buckets"
    )

    key = col(spec.keys[0]) if len(spec.keys) == 1 else struct(*spec.keys)
    return (
        KeyPrefilter(mismatched_buckets, ["bucket"], before_join=True)
        .split(df)
        .near.join(mismatched_buckets, "bucket")
        .groupBy(*mismatched_buckets.columns, *spec.keys)
        .agg(*key_comparison_aggregates(spec))
        .groupBy(*mismatched_buckets.columns)
        .agg(
            sort_array(collect_list(when(isnotnull("op"), key))).alias("differing_keys")
        )
    )


def _fingerprint_rows(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Fingerprint the key and values of both sides' in-scope rows, including null-key rows."""
    columns = [*spec.keys, *spec.value_columns(pair)]
    df = union_sides(spec.in_scope(pair.source), spec.in_scope(pair.target), columns)
    fingerprint_a, fingerprint_b = fingerprint(df.schema, columns)
    fingerprint_columns = [
        fingerprint_a.alias("print_a"),
        fingerprint_b.alias("print_b"),
    ]
    return df.select(*spec.keys, "source_rows", "target_rows", *fingerprint_columns)


def table_checksums(
    pair: TablePair, spec: CompareSpec, excluded_keys: DataFrame | None = None
) -> DataFrame:
    """Return one row: ``source_rows``, ``target_rows``, total ``null_key_rows`` and ``is_match``.

    The sides match if they contain the same rows and no key column is null. Keys in
    ``excluded_keys`` are ignored. Without exclusions, each task shuffles a single row.
    """
    df = _fingerprint_rows(pair, spec)
    if excluded_keys is not None:
        df = df.join(excluded_keys, list(spec.keys), "left_anti")
    return df.agg(*_checksum_aggregates(spec))


def compare_checksums_by(
    pair: TablePair, spec: CompareSpec, key_columns: Sequence[str]
) -> DataFrame:
    """Compare checksums as in ``table_checksums``, grouped by ``key_columns``."""
    return (
        _fingerprint_rows(pair, spec)
        .groupBy(*key_columns)
        .agg(*_checksum_aggregates(spec))
    )


def _checksum_aggregates(spec: CompareSpec) -> list[Column]:
    null_key_rows = count_if(~key_is_not_null(spec.keys))
    is_match = expr(_FINGERPRINTS_MATCH) & (null_key_rows == 0)
    counts = sum_columns("source_rows", "target_rows")
    return [*counts, null_key_rows.alias("null_key_rows"), is_match.alias("is_match")]


def compare_round_checksums(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Return the ``lower`` and ``upper`` keys, row counts and ``is_match`` per source ``round_no``.

    The target may contain duplicate keys. Target rows outside the source's key range are ignored.
    """
    signed_fingerprint = expr(f"{_SIGNED_FINGERPRINT} AS signed")
    df = (
        _fingerprint_rows(pair, spec)
        .filter(key_is_not_null(spec.keys))
        .select("*", signed_fingerprint)
    )
    aggregates = [
        *sum_columns("source_rows", "target_rows", "signed"),
        *(bit_xor(column).alias(column) for column in ("print_a", "print_b")),
    ]
    source_key = when(col("source_rows") > 0, struct(*spec.working_key))
    return (
        split_into_rounds(df, spec, merge=aggregates)
        .members()
        .filter("_reached > 0 AND NOT _behind")
        .groupBy("round_no")
        .agg(
            F.min(source_key).alias("lower"),
            F.max(source_key).alias("upper"),
            *aggregates,
        )
        .selectExpr(
            "round_no",
            "lower",
            "upper",
            "source_rows AS rowcnt_src",
            "target_rows AS rowcnt_tgt",
            "source_rows = target_rows AND signed = 0 AND print_a = 0 AND print_b = 0 AS is_match",
        )
    )


def filter_to_mismatched_ranges(
    pair: TablePair, spec: CompareSpec, range_count: int = 4096
) -> TablePair:
    """Filter out the key ranges where both sides match, preserving all differences.

    This costs a second scan but avoids most of a comparison's shuffle. It is worthwhile when
    differences are few or clustered, such as after an outage or a bad load. Only range IDs are
    broadcast, and there are at most ``range_count`` of them.
    """
    df = _fingerprint_rows(pair, spec).filter(key_is_not_null(spec.keys))
    ranges = KeyRanges.sample(
        df, spec.key_order, count=range_count, samples_per_range=8
    )
    range_results = (
        ranges.assign(df).groupBy(RANGE).agg(expr(f"{_FINGERPRINTS_MATCH} AS is_match"))
    )
    mismatched_ranges = broadcast(
        materialize(range_results.filter("NOT is_match").select(RANGE))
    )
    return pair.map(
        lambda table: ranges.assign(table).join(mismatched_ranges, RANGE).drop(RANGE)
    )


def descend_checksum_tree(pair: TablePair, spec: CompareSpec) -> DataFrame:
    """Traverse a 256-way checksum tree over an integer key and return the mismatched nodes.

    The tables are scanned once to compute leaf checksums, which are rolled up to every level. A
    node is checked only if its parent mismatches. A parent has at most 256 children, so that join
    has no skew.
    """
    key = spec.working_key[0]
    leaf_bits = 64 - TREE_DEPTH * TREE_BITS_PER_LEVEL
    leaf = shiftright(col(key).cast("bigint"), leaf_bits).alias("leaf")
    node = expr(
        f"shiftright(leaf, ({TREE_DEPTH} - depth) * {TREE_BITS_PER_LEVEL}) AS node"
    )
    mismatched_nodes = materialize(
        hashed_rows(pair, spec)
        .groupBy(leaf)
        .agg(*_count_and_sum("decimal(28,0)"))
        .withColumn("depth", expr(f"explode(sequence(1, {TREE_DEPTH}))"))
        .groupBy("depth", node)
        .agg(*sum_columns("rowcnt_src", "rowcnt_tgt", "sum_src", "sum_tgt"))
        .filter(_MISMATCH_CONDITION)
    )
    levels = [mismatched_nodes.filter("depth = 1")]
    is_child = expr(f"shiftright(node, {TREE_BITS_PER_LEVEL}) = parent")
    for depth in range(2, TREE_DEPTH + 1):
        parents = levels[-1].selectExpr("node AS parent")
        levels.append(
            mismatched_nodes.filter(f"depth = {depth}").join(
                parents, is_child, "left_semi"
            )
        )
    return union_by_name(*levels)


def compute_group_checksums(
    df: DataFrame, group_columns: Sequence[Column]
) -> DataFrame:
    """Compute ``rowcnt`` and ``checksum`` per group for a batch or streaming DataFrame."""
    checksum = F.sum(row_hash(df.schema, df.columns)).alias("checksum")
    return df.groupBy(*group_columns).agg(count("*").alias("rowcnt"), checksum)


def compare_group_checksums(source: DataFrame, target: DataFrame) -> DataFrame:
    """Combine two ``compute_group_checksums`` results by group and add ``is_match``."""
    *group_columns, _, _ = source.columns
    combined_df = union_by_name(
        source.toDF(*group_columns, "rowcnt_src", "sum_src"),
        target.toDF(*group_columns, "rowcnt_tgt", "sum_tgt"),
    )
    return (
        combined_df.groupBy(*group_columns)
        .agg(*sum_columns("rowcnt_src", "rowcnt_tgt", "sum_src", "sum_tgt"))
        .withColumn("is_match", expr(f"NOT ({_MISMATCH_CONDITION})"))
    )
