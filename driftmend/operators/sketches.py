"""Low-cost estimates from sketches and samples, for sizing a comparison before running it."""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    xxhash64,
)

from driftmend.frames import create_literal_df, union_by_name, total
from driftmend.functions.hashes import fingerprint
from driftmend.functions.keys import key_is_not_null
from driftmend.functions.text import serialize_row
from driftmend.joins.bloom import BloomFilter
from driftmend.operators.diff import row_diff
from driftmend.operators.profile import enumerate_key_subsets
from driftmend.plans.ordering import KeyRanges
from driftmend.spec import OPS, CompareSpec, TablePair

# Number of tasks that pre-merge per-partition sketches before the final single-task merge.
MERGE_LANES = 256

CANDIDATES_PER_SPLIT = 64

# 2^15 HyperLogLog registers give a standard error of 0.6%.
CARDINALITY_PRECISION = 15

# 64 theta sketches of about 2,048 hashes each, 1 to 2 MB in total. At 128 groups or more, Spark
# would fall back from hash-based to sort-based aggregation.
ROW_SET_SHARDS = 64
ROW_SET_PRECISION = 11


def _merge_lane() -> Column:
    return spark_partition_id() % MERGE_LANES


def estimate_split_keys(table: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """Return keys (``split_no`` 1 to ``parts - 1``) that split the table into near-equal ranges.

    No rows are sorted or shuffled: one pass samples candidate keys and another counts the rows
    between them, which gives each candidate its exact rank. Each split key is the last candidate
    at or before the ideal rank, with an error of about 1/64 of a part.
    """
    ranges = KeyRanges.sample(
        table, keys, count=parts * CANDIDATES_PER_SPLIT, samples_per_range=4
    )
    assigned_rows = ranges.assign(table).withColumn("_one", lit(1))
    *offsets, row_count = ranges.offsets(assigned_rows, ["_one"])["_one"]
    range_indices = [
        bisect_right(offsets, i * row_count / parts - 1) - 1
        for i in range(1, parts)
        if row_count
    ]
    split_keys = ranges.constant(
        [ranges.splits[max(index - 1, 0)] for index in range_indices]
    )
    indexed_splits = table.sparkSession.range(1).select(
        posexplode(split_keys).alias("position", "key")
    )
    return indexed_splits.selectExpr("position + 1 AS split_no", "key.*")


def estimate_group_counts(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the cardinality of each proper key subset using HyperLogLog."""
    sequences = enumerate_key_subsets(keys)
    sketches = [
        hll_sketch_agg(xxhash64(*columns), CARDINALITY_PRECISION).alias(sequence)
        for sequence, columns in sequences.items()
    ]
    estimates = [
        expr(f"hll_sketch_estimate(hll_union_agg(`{s}`)) AS `{s}`") for s in sequences
    ]
    return (
        table.withColumn("_lane", _merge_lane())
        .groupBy("_lane")
        .agg(count("*").alias("row_count"), *sketches)
        .agg(total("row_count").alias("row_count"), *estimates)
        .unpivot("row_count", None, "key_sequence", "estimate")
        .selectExpr(
            "key_sequence", "row_count", "least(estimate, row_count) AS est_groups"
        )
    )


def find_heavy_hitters(
    table: DataFrame, sequences: Mapping[str, Sequence[str]], share: float
) -> DataFrame:
    """Find the groups that hold at least ``share`` of the rows for each key sequence.

    Smaller groups may be included, but none below half of ``share``. The frequent-items sketch
    is sized to keep its count error below a tenth of ``share``, in a single pass and regardless
    of cardinality.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(30 / share)
    group_keys = [
        struct(
            lit(sequence).alias("key_sequence"),
            serialize_row(table.schema, columns, ",").alias("group_key"),
        )
        for sequence, columns in sequences.items()
    ]
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        table.select(_merge_lane().alias("lane"), inline(array(*group_keys)))
        .groupBy("key_sequence", "lane")
        .agg(
            expr("count(*) AS size"),
            expr(f"approx_top_k_accumulate(group_key, {max_tracked}) AS sketch"),
        )
        .groupBy("key_sequence")
        .agg(expr("sum(size) AS size"), expr(f"{top_k_sql} AS top"))
        .selectExpr("key_sequence", "size", "inline(top) AS (group_key, est_rows)")
        .filter(col("est_rows") >= col("size") * (0.75 * share))
        .drop("size")
    )


def summarize_rows(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize the table's set of rows as theta sketches, under 2 MB regardless of table size.

    Rows are sharded by hash, with one sketch per shard, so no single task merges all sketches.
    """
    shard_hash, item_hash = fingerprint(table.schema, columns)
    return table.groupBy(pmod(shard_hash, lit(ROW_SET_SHARDS)).alias("shard")).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(item_hash, ROW_SET_PRECISION).alias("sketch"),
    )


def estimate_diff_size(
    source_summary: DataFrame, target_summary: DataFrame
) -> DataFrame:
    """Estimate source-only and target-only row counts from two ``summarize_rows`` results.

    Also returns the exact row count of each side.
    """

    def estimate_only_in(side: str, other_side: str) -> Column:
        difference_sql = f"coalesce(theta_difference({side}.sketch, {other_side}.sketch), {side}.sketch)"
        return total(expr(f"theta_sketch_estimate({difference_sql})")).alias(
            f"est_{side}_only"
        )

    shards = source_summary.alias("source").join(
        target_summary.alias("target"), "shard", "full"
    )
    return shards.agg(
        total("source.row_count").alias("source_rows"),
        total("target.row_count").alias("target_rows"),
        estimate_only_in("source", "target"),
        estimate_only_in("target", "source"),
    )


def build_key_bloom_filter(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the non-null keys, as a table of about 3.3 bytes per distinct key."""
    non_null_keys = table.filter(key_is_not_null(keys)).select(*keys)
    [cardinality] = non_null_keys.agg(
        hll_sketch_estimate(hll_sketch_agg(xxhash64(*keys)))
    ).first()
    return BloomFilter.build(non_null_keys, cardinality).to_table()


def find_missing_keys(
    table: DataFrame, keys: Sequence[str], bloom_table: DataFrame
) -> DataFrame:
    """Return the table's keys that are definitely absent from a ``build_key_bloom_filter`` result.

    False positives may hide a few missing keys. The key columns must have the same types as
    those used to build the filter.
    """
    non_null_keys = table.filter(key_is_not_null(keys)).select(*keys)
    probed_keys = BloomFilter.from_table(bloom_table, non_null_keys.schema).probe(
        non_null_keys, "_present"
    )
    return probed_keys.filter("NOT _present").select(*keys)


def estimate_diff_counts(pair: TablePair, spec: CompareSpec, one_in: int) -> DataFrame:
    """Estimate diff counts by hash-sampling one in ``one_in`` keys on both sides and scaling up."""

    def sample(df: DataFrame) -> DataFrame:
        return df.filter(xxhash64(serialize_row(df.schema, spec.keys)) % one_in == 0)

    sampled_diffs = row_diff(pair.map(sample), spec).select("op", lit(1).alias("found"))
    all_ops = create_literal_df(
        sampled_diffs.sparkSession, [{"op": op} for op in OPS], "op: string"
    )
    return (
        union_by_name(sampled_diffs, all_ops)
        .groupBy("op")
        .agg(count("found").alias("sampled_keys"))
        .withColumn("estimate", col("sampled_keys") * one_in)
    )
