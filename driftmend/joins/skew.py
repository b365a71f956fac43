"""Joins for skewed tables, where one key may account for a large share of all rows.

Most operators aggregate, which reduces a hot key's rows before the shuffle. These joins are for
the few that must match every row of a key against the other side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    pmod,
    xxhash64,
)

from driftmend.functions.hashes import key_hash
from driftmend.sources.workspace import materialize

# A key is hot if its row count, estimated from a sample, reaches this threshold.
HOT_KEY_ROWS = 10_000
SAMPLE_FRACTION = 0.001

# Approximate number of rows per key that a grid join task receives from each side.
GRID_ROWS = 2_000


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have unique keys, without shuffling hot keys.

    Hot keys use a broadcast join. Their number is capped at the shuffle partition count, since any
    further key has fewer rows than an average partition. ``how`` is 'inner', 'left', 'left_semi'
    or 'left_anti'.
    """
    hashed_key = key_hash(rows.select(*on).schema)
    hot_keys = (
        rows.select(*on)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(hashed_key.alias("key"))
        .count()
        .filter(col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .take(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    if not hot_keys:
        return rows.join(lookup_df, list(on), how)

    is_hot = hashed_key.isin([row.key for row in hot_keys])
    hot_joined_df = rows.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), list(on), how
    )
    return rows.filter(~is_hot).join(lookup_df, list(on), how).union(hot_joined_df)


def grid_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may both be skewed. Both are scanned several times.

    Each side's rows are salted into buckets per key, so each pair of buckets can be joined in a
    separate task.
    """

    def count_buckets(df: DataFrame, salt_column: str) -> DataFrame:
        return df.groupBy(*on).agg(
            ceil(count("*") / GRID_ROWS).alias(f"{salt_column}_count")
        )

    bucket_counts = materialize(
        count_buckets(left, "_row").join(count_buckets(right, "_column"), list(on))
    )

    def salt_and_replicate(
        df: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        return skew_join(df, bucket_counts, on, "inner").select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(f"{salt_column}_count")).alias(salt_column),
            expr(
                f"explode(sequence(0, {other_salt_column}_count - 1)) AS {other_salt_column}"
            ),
        )

    salts = ["_row", "_column"]
    return (
        salt_and_replicate(left, *salts)
        .join(salt_and_replicate(right, *salts[::-1]), [*on, *salts])
        .drop(*salts)
    )
