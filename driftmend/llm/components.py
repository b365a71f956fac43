"""Distributed connected components for graphs too large for a single machine.

Each task runs union-find over its partition of the edges and keeps one edge per node, pointing to
the smallest reachable node. Between passes, pointer jumping moves every edge one step towards the
root. The edge count never grows, and the depth of the forest roughly halves with each iteration.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from driftmend.sources.scratch import ScratchDirectory

EDGE_SCHEMA = "node bigint, parent bigint"

# Number of Arrow batches of edges that a task passes to union-find at a time.
_BATCHES_PER_MERGE = 100


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component.

    Both the input and the result use ``EDGE_SCHEMA``.
    """
    forest = scratch.store(_contract_edges(edges))
    while not _is_star_forest(forest):
        grandparents = forest.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        joined_df = forest.join(scratch.store(grandparents), "parent", "left")
        forest = scratch.store(
            _contract_edges(joined_df.selectExpr("node", "nvl(above, parent) parent"))
        )
    return forest


def union_find(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Map each non-root node to the smallest node connected to it, as ``EDGE_SCHEMA`` rows."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(compressed := parents[parents], parents):
            parents = compressed
        endpoints = parents[endpoints]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents[is_child]]}
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_MERGE)):
            yield union_find(chunk["node"].to_numpy(), chunk["parent"].to_numpy())

    return (
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, EDGE_SCHEMA)
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether no node has multiple parents, or both a parent and a child."""
    endpoints = forest.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    node_flags = endpoints.groupBy("id").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS is_tangled")
    )
    return node_flags.filter("is_tangled").count() == 0
