"""Split the source into *rounds* of ``chunk_size`` rows, ordered by the working key.

Both bounds of a round are inclusive, and each round starts at the *boundary* key where the
previous one ended, so a reported upper bound is always a valid resume point.

No range join is needed. The rows are sorted once, and the number of boundaries up to a row
determines its round, for both source and target rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from driftmend.frames import union_by_name, sum_columns
from driftmend.plans.intervals import AFTER, AMONG, BEFORE, EDGE
from driftmend.plans.ordering import KeyRanges, add_running_totals
from driftmend.plans.ties import TiedGroups, count_rounds_from_boundaries
from driftmend.sources.workspace import run_concurrently
from driftmend.spec import CompareSpec


class Rounds(NamedTuple):
    """Rows annotated with their position relative to the round boundaries.

    Attributes:
        rows: Sorted within ``ranges``. ``_passed`` counts the boundaries below a row's working
            key and ``_reached`` those at or below it. ``_behind`` flags rows after the last
            source key.
        ranges: The key ranges by which the rows are partitioned.
        last_round: The number of rounds.
        source_keys: The source rows before sorting.
    """

    rows: DataFrame
    ranges: KeyRanges
    last_round: int
    source_keys: DataFrame

    def members(self) -> DataFrame:
        """Return each row once per round that contains it, with ``round_no`` and ``_opens_round``.

        Rows outside all rounds are assigned to the first or last round.
        """
        first_round, last_round = (
            f"greatest(least({count_col}, {self.last_round}), 1)"
            for count_col in ("_passed", "_reached")
        )
        return self.rows.selectExpr(
            "*",
            f"posexplode(sequence({first_round}, {last_round})) AS (_repeat, round_no)",
        ).selectExpr("*", "_passed < _reached AND round_no = _reached AS _opens_round")

    def rows_at_end_of(self, round_no: int) -> DataFrame:
        """Return the boundary rows shared by a round and the next one."""
        return self.rows.filter(f"_passed = {round_no} AND _reached = {round_no + 1}")


def count_rounds(rows: int, chunk_size: int) -> int:
    """Return the number of rounds needed to cover ``rows`` rows with distinct working keys."""
    return min(rows, 1) if rows < 2 else (rows - 2) // (chunk_size - 1) + 1


def split_into_rounds(
    rows: DataFrame, spec: CompareSpec, merge: Sequence[Column] = ()
) -> Rounds:
    """Sort ``rows`` and assign rounds; ``source_rows`` marks the rows that count toward the size.

    ``merge`` holds aggregates that first combine rows with the same key, in the same shuffle.
    Raises ``OptionError`` unless the chunk size exceeds the largest group of tied rows.
    """
    return (
        _split_rounds_with_ties if spec.tie_breakers else _split_rounds_without_ties
    )(rows, spec, merge)


def split_source_into_rounds(source: DataFrame, spec: CompareSpec) -> Rounds:
    """Apply ``split_into_rounds`` to the source only."""
    return split_into_rounds(
        spec.restrict(source).select(*spec.keys, lit(1).alias("source_rows")), spec
    )


def _split_rounds_without_ties(
    rows: DataFrame, spec: CompareSpec, merge: Sequence[Column]
) -> Rounds:
    """Derive rounds from ranks: without ties, every (chunk_size - 1)th source key is a boundary."""
    scan = add_running_totals(
        rows, spec.working_key, {"_rank": "source_rows"}, merge=merge
    )
    source_count = scan.grand_totals["_rank"]
    step = spec.chunk_size - 1
    annotated_rows = scan.rows.selectExpr(
        "*",
        f"(_rank - source_rows + {step - 1}) div {step} AS _passed",
        f"(_rank + {step - 1}) div {step} AS _reached",
        f"_rank - source_rows >= {source_count} AS _behind",
    )
    last_round = count_rounds(source_count, spec.chunk_size)
    return Rounds(
        annotated_rows, scan.ranges, last_round, rows.filter("source_rows > 0")
    )


def _split_rounds_with_ties(
    rows: DataFrame, spec: CompareSpec, merge: Sequence[Column]
) -> Rounds:
    """Compute the boundaries, then sort marker rows before and after each boundary's tied rows."""
    rows = rows.withColumn(EDGE, lit(AMONG))
    source_keys = rows.filter("source_rows > 0")
    order_by = [*spec.working_key, EDGE, *spec.tie_breakers]
    boundaries, ranges = run_concurrently(
        rows.sparkSession,
        lambda: TiedGroups(source_keys, spec.working_key).boundaries(spec.chunk_size),
        lambda: KeyRanges.sample(rows, order_by),
    )
    boundary_markers = boundaries.select(*spec.working_key).selectExpr(
        "*", f"stack(2, {BEFORE}, 1, 0, {AFTER}, 0, 1) AS ({EDGE}, _before, _after)"
    )
    scan = add_running_totals(
        union_by_name(rows, boundary_markers),
        order_by,
        {"_reached": "_before", "_passed": "_after"},
        merge=[*merge, *sum_columns("_before", "_after")] if merge else (),
        ranges=ranges,
    )
    boundary_count = scan.grand_totals["_passed"]
    annotated_rows = scan.rows.filter(f"{EDGE} = {AMONG}").selectExpr(
        "*", f"_passed = {boundary_count} AS _behind"
    )
    return Rounds(
        annotated_rows,
        ranges,
        count_rounds_from_boundaries(boundary_count),
        source_keys,
    )
