"""Parallel traversal of a linked list, in which each step depends on the previous one.

This is list ranking by block contraction and pointer doubling. For each block of consecutive
nodes, the exit node is computed for every possible entry node. Pointer doubling over this much
smaller graph finds the chain's actual entry node in each block, and the blocks are then
traversed independently.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from driftmend.frames import create_literal_df
from driftmend.sources.workspace import materialize

# Number of consecutive nodes per block. A block's links are stored in a single array.
BLOCK_SPAN = 1 << 17


def follow_chain(
    links: DataFrame, size: int, max_step: int, max_length: int
) -> DataFrame:
    """Return the ``node`` numbers visited by following the links from node 1.

    Args:
        links: One row per ``node`` from 1 to ``size``, with a ``successor`` greater than the
            node. The chain ends at a successor that is not a node.
        size: The number of nodes.
        max_step: The maximum distance between a node and its successor.
        max_length: The maximum number of nodes in the chain.
    """
    doubling_steps = f"sequence(1, {min(BLOCK_SPAN, max_length).bit_length()})"
    blocks = _group_into_blocks(links)
    entry_nodes = create_literal_df(links.sparkSession, [{"node": 1}], "node: bigint")
    hop_count = min(math.ceil(size / BLOCK_SPAN), max_length) - 1
    if hop_count > 0:
        blocks = materialize(blocks)
        entry_nodes = _find_reachable_nodes(
            entry_nodes, _find_block_exits(blocks, max_step, doubling_steps), hop_count
        )
    entry_nodes = entry_nodes.filter(f"node <= {size}").selectExpr(
        "node", _block_start()
    )
    return _traverse_blocks(blocks.join(entry_nodes, "start"), doubling_steps)


def _block_start() -> str:
    return f"node - (node - 1) % {BLOCK_SPAN} AS start"


def _group_into_blocks(links: DataFrame) -> DataFrame:
    """Group the links into one row per block, with ``successors`` and ``jumps`` arrays.

    ``jumps`` holds each successor's index within the block, or the node's own index if its
    successor is outside the block.
    """
    return (
        links.groupBy(expr(_block_start()))
        .agg(
            expr(
                "sort_array(collect_list(struct(node, successor))).successor AS successors"
            )
        )
        .selectExpr(
            "*",
            """transform(successors, (successor, place) ->
                   IF(successor - start < size(successors), int(successor - start), place)
               ) AS jumps""",
        )
    )


def _find_block_exits(
    blocks: DataFrame, max_step: int, doubling_steps: str
) -> DataFrame:
    """Return the first ``successor`` outside the block for each possible entry node."""
    last_in_block = f"aggregate({doubling_steps}, jumps, (far, _) -> transform(far, place -> far[place]))"
    last_per_entry = f"slice({last_in_block}, 1, {min(max_step, BLOCK_SPAN)})"
    exits = f"posexplode(transform({last_per_entry}, place -> successors[place])) AS (place, successor)"
    return blocks.selectExpr("start", exits).selectExpr(
        "start + place AS node", "successor"
    )


def _traverse_blocks(blocks: DataFrame, doubling_steps: str) -> DataFrame:
    """Return the nodes that the chain visits in each block, starting at its entry ``node``."""
    path = f"""
        aggregate({doubling_steps}, struct(array(int(node - start)) AS path, jumps), (walk, _) -> struct(
            array_union(walk.path, transform(walk.path, place -> walk.jumps[place])) AS path,
            transform(walk.jumps, place -> walk.jumps[place]) AS jumps
        )).path
    """
    visited = blocks.selectExpr("start", f"explode({path}) AS place")
    return visited.selectExpr("start + place AS node")


def _find_reachable_nodes(
    visited: DataFrame, hops: DataFrame, hop_count: int
) -> DataFrame:
    """Return the nodes reachable within ``hop_count`` hops, using pointer doubling."""

    def expand_visited() -> DataFrame:
        next_nodes = hops.join(visited, "node", "left_semi").select(
            col("successor").alias("node")
        )
        return visited.unionByName(next_nodes)

    for _ in range(hop_count.bit_length() - 1):
        hops = materialize(hops)
        visited = materialize(expand_visited())
        next_hops = hops.toDF("via", "successor")
        hops = (
            hops.toDF("node", "via").join(next_hops, "via").select("node", "successor")
        )
    return expand_visited()
