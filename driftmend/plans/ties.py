"""Round boundaries for a non-unique working key.

A round takes ``chunk_size`` rows and ends at their maximum key. The next starts at the first row
of that key, so each boundary depends on the previous one and has no closed form. However, for
every group of tied rows, the end of a round starting there can be computed independently. These
links form a chain, which ``follow_chain`` traverses in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from driftmend.errors import OptionError
from driftmend.frames import union_by_name
from driftmend.plans.chains import follow_chain
from driftmend.plans.ordering import KeyRanges, rank_rows, add_running_totals
from driftmend.sources.workspace import materialize

# Number of ranks per window partition when looking up the group that contains a rank.
RANK_LOOKUP_SPAN = 1 << 14


def count_rounds_from_boundaries(boundary_count: int) -> int:
    """Return the number of rounds between the boundaries; a single boundary forms one round."""
    return boundary_count - 1 if boundary_count > 1 else boundary_count


class TiedGroups:
    """A table's rows grouped by working key. ``largest`` is the size of the largest group."""

    def __init__(self, table: DataFrame, working_key: Sequence[str]) -> None:
        self._key = list(working_key)
        self._groups = materialize(
            table.groupBy(*self._key).agg(count("*").alias("_size"))
        )
        group_stats = self._groups.selectExpr("count(*)", "zeroifnull(max(_size))")
        self._count, self.largest = group_stats.first()
        self._ranges = KeyRanges.sample(self._groups, self._key, size=self._count)

    def boundaries(self, chunk_size: int) -> DataFrame:
        """Return the working keys at the round boundaries, with ``_first_rank`` and ``_last_rank``.

        Raises ``OptionError`` if one group would fill a round, which then could not advance.
        """
        if chunk_size <= self.largest:
            raise OptionError(
                f"chunk size {chunk_size} must exceed the {self.largest} rows that share one "
                f"value of ({', '.join(self._key)})"
            )
        weights = {"_node": "_one", "_last_rank": "_size"}
        groups = self._groups.withColumn("_one", lit(1))
        scan = add_running_totals(groups, self._key, weights, ranges=self._ranges)
        first_rank = expr("_last_rank - _size + 1 AS _first_rank")
        ranked_groups = materialize(
            scan.rows.select(*self._key, "_node", first_rank, "_last_rank")
        )

        links = _build_round_links(ranked_groups, self._count, chunk_size)
        # Two consecutive rounds advance by at least chunk_size rows, which bounds the chain length.
        max_length = 2 * (scan.grand_totals["_last_rank"] // chunk_size + 2)
        chain = follow_chain(links, self._count, chunk_size, max_length)
        return materialize(
            ranked_groups.join(chain.toDF("_node"), "_node", "left_semi").drop("_node")
        )

    def rounds(self, chunk_size: int) -> DataFrame:
        """Return ``round_no``, the ``lower`` and ``upper`` structs, and ``row_count`` per round.

        Ties at the upper bound can make the row count exceed the chunk size.
        """
        scan = rank_rows(
            self.boundaries(chunk_size), self._key, "_boundary", ranges=self._ranges
        )
        return (
            scan.rows.withColumn(
                "round_no", expr("explode(array(_boundary - 1, _boundary))")
            )
            .filter(
                col("round_no").between(
                    1, count_rounds_from_boundaries(scan.grand_totals["_boundary"])
                )
            )
            .groupBy("round_no")
            .agg(
                F.min(struct(*self._key)).alias("lower"),
                F.max(struct(*self._key)).alias("upper"),
                expr("max(_last_rank) - min(_first_rank) + 1 AS row_count"),
            )
        )


def _build_round_links(
    ranked_groups: DataFrame, group_count: int, chunk_size: int
) -> DataFrame:
    """Link each group to the group in which a round starting there would end.

    A round that runs out of rows ends in the last group, whose own successor lies past the end.
    """
    span = RANK_LOOKUP_SPAN
    group_starts = ranked_groups.selectExpr(
        f"explode(sequence(_first_rank div {span}, _last_rank div {span})) AS block",
        "_first_rank AS rank",
        "_node AS holder",
    )
    round_ends = ranked_groups.selectExpr(
        "_node AS node", f"_first_rank + {chunk_size - 1} AS rank"
    )
    containing_group = F.max("holder").over(Window.partitionBy("block").orderBy("rank"))
    return (
        union_by_name(
            group_starts, round_ends.withColumn("block", expr(f"rank div {span}"))
        )
        .withColumn("holder", coalesce(containing_group, lit(group_count)))
        .filter("node IS NOT NULL")
        .selectExpr("node", "greatest(holder, node + 1) AS successor")
    )
