"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.llm.arrays import mix64, iter_group_chunks
from millrace.operators.skew import lookup
from millrace.storage import Folder, materialize, scratch_folder

_MAX_EDGES_IN_MEMORY = 1_000_000
_MERGED_SCHEMA = "node long, parent long, moved boolean"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for undirected ``edges``, given as two non-null long columns.

    Each component has one deterministic root, and the result has a row for each non-root node.

    Each iteration repartitions the edges by node and applies star contraction within each
    partition. A task emits one parent per node, so even high-degree nodes have few rows in the
    next iteration. Once no node has multiple parents, the edges form a forest, which is flattened
    by pointer jumping. Nodes are ranked by hash, which keeps the iteration count logarithmic even
    on long chains. Every iteration is materialized in the shared folder.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        forest, changed = (
            edges.mapInArrow(_contract_partition, _MERGED_SCHEMA).drop("moved"),
            True,
        )
        while changed:
            by_node = forest.repartition("node").sortWithinPartitions("node")
            forest, changed = _store(
                by_node.mapInArrow(_contract_partition, _MERGED_SCHEMA), scratch
            )
        changed = True
        while changed:
            grandparents = forest.selectExpr("node AS parent", "parent AS grandparent")
            compressed = lookup(forest, grandparents, "parent").selectExpr(
                "node",
                "coalesce(grandparent, parent) AS parent",
                "isnotnull(grandparent) AS moved",
            )
            forest, changed = _store(compressed, scratch)
        return materialize(forest.withColumnRenamed("parent", "root"))


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, as arrays of nodes and their roots."""
    endpoints = np.concatenate([src, dst])
    _, first_indices, ranks = np.unique(
        mix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = np.arange(len(first_indices))
    edges = ranks.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = roots != np.arange(len(roots))
    return nodes[is_child], nodes[roots[is_child]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition to stars. ``moved`` flags nodes that may have a parent elsewhere too."""
    for children, parents in iter_group_chunks(batches, _MAX_EDGES_IN_MEMORY):
        nodes, roots = contract_to_stars(children, parents)
        yield pa.record_batch(
            {"node": nodes, "parent": roots, "moved": ~np.isin(nodes, children)}
        )


def _store(edges: DataFrame, folder: Folder) -> tuple[DataFrame, bool]:
    observation = Observation()
    observed = edges.observe(observation, F.count_if("moved").alias("moved"))
    return materialize(observed.drop("moved"), folder), observation.get["moved"] > 0
