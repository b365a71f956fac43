"""Global ranks and running totals without a single-partition sort.

The rows are read three times. The first two passes read only the sort and weight columns: one
samples the split keys for range partitioning, and one sums each range. The third sorts every range
in its own task and adds the total of the preceding ranges. Larger tables get more ranges rather
than larger ones. As in Spark's own sort, a task holds one split and one offset per range. These
are literals in the plan, so a task retried after executor loss produces the same result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from driftmend.errors import OptionError
from driftmend.frames import union_by_name, sum_columns
from driftmend.functions.text import JSON_TIMES
from driftmend.sources.workspace import materialize

RANGE = "_range"

# Each range is sorted by one task. Small tables get smaller ranges to keep all cores busy.
MIN_ROWS_PER_RANGE = 2_000
TARGET_ROWS_PER_RANGE = 4_000_000

SAMPLES_PER_RANGE = 256

# When the table size is unknown, each partition is sampled in batches of this many rows at rates
# of 1, 1/2, 1/3 and so on, down to the rate needed for ranges of the target size.
ROWS_PER_SAMPLING_RATE = 1024

# A sample larger than this is itself range-partitioned for ranking.
SAMPLES_PER_TASK = 1 << 17


@dataclass(frozen=True)
class KeyRanges:
    """A range partitioning over the columns in ``key_type``.

    ``splits`` holds the JSON-encoded start key of every range after the first. ``has_hot_key``
    is true if the rows of a single key would fill a range.
    """

    key_type: StructType
    splits: Sequence[str]
    has_hot_key: bool = False

    @classmethod
    def sample(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        *,
        size: int | None = None,
        count: int | None = None,
        samples_per_range: int = SAMPLES_PER_RANGE,
    ) -> Self:
        """Build roughly equal-sized ranges from a sample; pass the row count as ``size`` if known.

        Rows that tie in ``columns`` share a range, so a large group needs an additional
        tie-breaker column. Sampling affects only partition balance, never the results.
        """
        if count is not None and count < 2:
            raise OptionError("there must be at least two key ranges")
        keys = rows.select(*columns)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        if size is None and count is None:
            sample_hash = xxhash64(monotonically_increasing_id())
            uncapped_interval = f"(monotonically_increasing_id() % {1 << 33}) div {ROWS_PER_SAMPLING_RATE} + 1"
            sample_interval = expr(
                f"least({uncapped_interval}, {TARGET_ROWS_PER_RANGE // samples_per_range + 1})"
            )
        else:
            size = keys.count() if size is None else size
            # Seed the hash with the size so that resampling a sample is independent of the first.
            sample_hash = xxhash64(lit(size), *columns)
            target_samples = (
                count or _choose_range_count(size, parallelism)
            ) * samples_per_range
            sample_interval = lit(max(1, math.ceil(size / target_samples)))
        candidates = keys.select(struct(*columns), sample_interval, sample_hash).toDF(
            "key", "weight", "draw"
        )
        sample = materialize(
            candidates.filter("draw % weight = 0")
            .groupBy("key")
            .agg(*sum_columns("weight"))
        )

        sample_size, total_weight, max_weight = sample.selectExpr(
            "count(*)", "zeroifnull(sum(weight))", "zeroifnull(max(weight))"
        ).first()
        count = count or _choose_range_count(total_weight, parallelism)
        splits = (
            _weighted_quantiles(sample, sample_size, total_weight / count)
            if sample_size
            else []
        )
        key_type = StructType([StructField(f.name, f.dataType) for f in keys.schema])
        has_hot_key = max_weight > max(total_weight / count, MIN_ROWS_PER_RANGE)
        return cls(key_type, splits[: count - 1] or ["null"], has_hot_key)

    @property
    def count(self) -> int:
        """The number of ranges."""
        return len(self.splits) + 1

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by range and ordered by key."""
        return Window.partitionBy(RANGE).orderBy(*self.key_type.names)

    def constant(self, splits: Sequence[str]) -> Column:
        """Return the given splits as a constant array of keys."""
        return from_json(
            lit(f"[{','.join(splits)}]"), ArrayType(self.key_type), JSON_TIMES
        )

    def split_keys(self, spark: SparkSession) -> DataFrame:
        """Return the splits as a DataFrame, small enough to broadcast at one row per sort task."""
        return spark.range(0, 1, numPartitions=1).select(
            inline(self.constant(self.splits))
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's range number, using a binary search unrolled for code generation.

        Each step includes only the splits it can compare against, so each split appears in the
        plan once. Select ranges with an inner join: a filter would be pushed down through the
        steps and double in size at each one.
        """
        key = struct(*self.key_type.names).cast(self.key_type)
        next_bit = expr(f"2 * {RANGE} + IF(get(_splits, {RANGE}) <= _key, 1, 0)")
        rows = rows.withColumns({"_key": key, RANGE: lit(0)})
        for stride in (
            1 << bit for bit in reversed(range(len(self.splits).bit_length()))
        ):
            rows = rows.withColumn(
                "_splits", self.constant(self.splits[stride - 1 :: 2 * stride])
            )
            rows = rows.withColumn(RANGE, next_bit)
        return rows.drop("_key", "_splits")

    def offsets(
        self, assigned_rows: DataFrame, weights: Sequence[str]
    ) -> dict[str, list[int]]:
        """Return each weight's cumulative total before every range, followed by its grand total."""
        # The filter lets Spark prune union inputs that have no weights.
        weighted_rows = assigned_rows.filter(
            " OR ".join(f"{weight} <> 0" for weight in weights)
        )
        range_totals = {weight: [0] * self.count for weight in weights}
        for row in weighted_rows.groupBy(RANGE).agg(*sum_columns(*weights)).collect():
            for weight in weights:
                range_totals[weight][row[RANGE]] = row[weight]
        return {weight: [0, *accumulate(range_totals[weight])] for weight in weights}


def offset_of_range(offsets: Sequence[int]) -> Column:
    """Look up the offset for a row's range in a list returned by ``KeyRanges.offsets``."""
    return expr(f"get(from_json('{list(offsets)}', 'array<bigint>'), {RANGE})")


def _choose_range_count(size: int, parallelism: int) -> int:
    ranges_for_parallelism = min(parallelism, size // MIN_ROWS_PER_RANGE)
    return max(2, ranges_for_parallelism, math.ceil(size / TARGET_ROWS_PER_RANGE))


def _weighted_quantiles(sample: DataFrame, size: int, step: float) -> list[str]:
    """Return the sorted keys, as JSON, where the running weight crosses a multiple of ``step``."""
    if size > SAMPLES_PER_TASK:
        ranges = KeyRanges.sample(
            sample, ["key"], size=size, count=1 + size // SAMPLES_PER_TASK
        )
        ranked = add_running_totals(
            sample, ["key"], {"through": "weight"}, ranges=ranges
        ).rows
    else:
        coalesced = sample.coalesce(1).withColumn(RANGE, spark_partition_id())
        key_window = Window.partitionBy(RANGE).orderBy("key")
        ranked = coalesced.withColumn("through", F.sum("weight").over(key_window))
    crosses_step = (
        f"ceil(through / {step}D) > greatest(ceil((through - weight) / {step}D), 1)"
    )
    quantiles = ranked.filter(crosses_step).select(
        "through", to_json("key", JSON_TIMES)
    )
    return [key for _, key in sorted(quantiles.collect())]


class OrderedScan(NamedTuple):
    """Rows with running totals, partitioned by ``RANGE``, plus the grand totals and key ranges."""

    rows: DataFrame
    grand_totals: dict[str, int]
    ranges: KeyRanges


def add_running_totals(
    rows: DataFrame,
    order_by: Sequence[str],
    weights: Mapping[str, str],
    *,
    merge: Sequence[Column] = (),
    ranges: KeyRanges | None = None,
) -> OrderedScan:
    """Add running totals in ``order_by`` order, inclusive of the current row.

    Args:
        rows: Read more than once, so materialize anything more expensive than a scan.
        order_by: The sort columns, ascending with nulls first.
        weights: Maps each output column to the integer column that it sums. Nulls count as 0.
        merge: Aggregates that first combine rows with equal ``order_by`` values, in the same
            shuffle unless there is a hot key. They must sum each weight under its own name.
        ranges: Existing ranges over leading columns of ``order_by``, used instead of sampling.
    """
    ranges = ranges or KeyRanges.sample(rows, order_by)
    rows = ranges.assign(rows)
    offsets = ranges.offsets(rows, list(weights.values()))

    if merge and ranges.has_hot_key:
        rows = (
            rows.groupBy(RANGE, *order_by)
            .agg(*merge)
            .repartitionById(ranges.count, RANGE)
        )
    elif merge:
        rows = (
            rows.repartitionById(ranges.count, RANGE)
            .groupBy(RANGE, *order_by)
            .agg(*merge)
        )
    else:
        rows = rows.repartitionById(ranges.count, RANGE)
    running_window = (
        Window.partitionBy(RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: offset_of_range(offsets[weight])
        + expr(f"sum(zeroifnull({weight}))").over(running_window)
        for name, weight in weights.items()
    }
    grand_totals = {name: offsets[weight][-1] for name, weight in weights.items()}
    return OrderedScan(rows.withColumns(running_totals), grand_totals, ranges)


def rank_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    rank_col: str,
    *,
    ranges: KeyRanges | None = None,
) -> OrderedScan:
    """Add a global 1-based row number in ``order_by`` order."""
    scan = add_running_totals(
        rows.withColumn("_one", lit(1)), order_by, {rank_col: "_one"}, ranges=ranges
    )
    return scan._replace(rows=scan.rows.drop("_one"))


def rank_within_groups(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, distributing large groups across tasks.

    A sentinel row at the end of each group has the negated group size as its weight, which
    resets the global running count to zero.
    """
    data_rows = rows.selectExpr("*", "false AS _closes", "1 AS _weight")
    sentinel_rows = rows.groupBy(*group_cols).agg(
        expr("true AS _closes"), expr("-count(*) AS _weight")
    )
    full_order = [*group_cols, "_closes", *order_by]
    ranges = KeyRanges.sample(data_rows, full_order)
    scan = add_running_totals(
        union_by_name(data_rows, sentinel_rows),
        full_order,
        {rank_col: "_weight"},
        ranges=ranges,
    )
    return scan.rows.filter("NOT _closes").drop("_closes", "_weight", RANGE)
