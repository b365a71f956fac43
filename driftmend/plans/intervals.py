"""Batch aggregation over many, possibly overlapping, key ranges.

A BETWEEN join does work for every row in every range. Instead, the range bounds are sorted
together with the rows and the running totals are read at each bound, so the cost scales with rows
plus ranges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from driftmend.frames import union_by_name, total
from driftmend.joins.skew import skew_join
from driftmend.plans.ordering import add_running_totals
from driftmend.sources.workspace import materialize
from driftmend.spec import CompareSpec

# Sort position of a range's bounds relative to rows with the same key, making both inclusive.
EDGE = "_edge"
BEFORE, AMONG, AFTER = -1, 0, 1


def add_cumulative_totals_at_bounds(
    points: DataFrame,
    ranges: DataFrame,
    key: str,
    weights: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``w_below`` and ``w_through`` to each range for every weight column ``w`` of ``points``.

    They sum ``w`` over the points with ``key < lower`` and ``key <= upper``, respectively. The
    rows of ``ranges`` must be distinct. ``group_cols`` are columns of both inputs that precede
    the key in the sort order.
    """
    passthrough_cols = [column for column in ranges.columns if column not in group_cols]
    bounds = ranges.withColumn(EDGE, explode(lit([BEFORE, AFTER]))).withColumn(
        key, expr(f"IF({EDGE} = {BEFORE}, lower, upper)")
    )
    rows = union_by_name(
        points.select(*group_cols, key, *weights).withColumn(EDGE, lit(AMONG)), bounds
    )
    # Also sort by the passthrough columns to avoid skew when many ranges share a bound.
    scan = add_running_totals(
        rows, [*group_cols, key, EDGE, *passthrough_cols], {f"_{w}": w for w in weights}
    )
    bound_totals = [
        total(when(col(EDGE) == edge, col(f"_{weight}"))).alias(f"{weight}_{suffix}")
        for weight in weights
        for edge, suffix in ((BEFORE, "below"), (AFTER, "through"))
    ]
    return (
        scan.rows.filter(col(EDGE) != AMONG).groupBy(*ranges.columns).agg(*bound_totals)
    )


def add_range_totals(
    points: DataFrame,
    ranges: DataFrame,
    key: str,
    weights: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add to each range the summed weights of its group's points in ``[lower, upper]``.

    A range with ``lower > upper`` is empty.
    """
    range_totals = [
        expr(f"IF(lower <= upper, {w}_through - {w}_below, 0) AS {w}") for w in weights
    ]
    return add_cumulative_totals_at_bounds(
        points, ranges, key, weights, group_cols
    ).select(*ranges.columns, *range_totals)


def find_chunk_ends(
    table: DataFrame, starts: DataFrame, spec: CompareSpec
) -> DataFrame:
    """Find the end of each chunk in ``starts``, given its starting working key and ``size``.

    Adds ``row_count``, the actual number of rows in the chunk, and ``upper``, their maximum
    working key as a struct, or null if there are none.
    """
    rows = union_by_name(
        spec.restrict(table).select(
            *spec.keys, lit(AMONG).alias(EDGE), lit(1).alias("_rows")
        ),
        starts.withColumn(EDGE, lit(BEFORE)),
    )
    # Also sort by the non-key columns to avoid skew when many chunks start at the same key.
    non_key_cols = [column for column in starts.columns if column not in spec.keys]
    order_by = [*spec.working_key, EDGE, *spec.tie_breakers, *non_key_cols]
    scan = add_running_totals(rows, order_by, {"_rank": "_rows"})
    ranked = materialize(scan.rows)
    upper = struct(*spec.working_key).alias("upper")
    keys = ranked.filter(col(EDGE) == AMONG).select("_rank", upper)
    last_ranks = (
        ranked.filter(col(EDGE) == BEFORE)
        .withColumn(
            "row_count", expr(f"least(size, {scan.grand_totals['_rank']} - _rank)")
        )
        .withColumn("_rank", expr("IF(row_count > 0, _rank + row_count, NULL)"))
    )
    return skew_join(last_ranks, keys, ["_rank"]).select(
        *starts.columns, "row_count", "upper"
    )
