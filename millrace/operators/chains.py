"""Resolve parent links to their root nodes with an iterative self-join."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.operators.skew import lookup
from millrace.storage import materialize


def trace_roots(
    edges: DataFrame, node_col: str, parent_col: str, branching: bool = True
) -> DataFrame:
    """Return ``node_col``, ``root`` and ``depth`` for each row of ``edges``. Nodes must be unique.

    A node is a root if its parent is null or is not a known node. Root and depth are null if the
    chain leads to a cycle. With ``branching=False``, no two nodes may share a parent, which lets
    each iteration skip hot key detection.

    Uses pointer jumping: each node tracks its farthest known ancestor and that ancestor's parent,
    ``next``. Each join on ``next`` doubles the distance covered, so a chain of length n takes
    log2(n) iterations. Only unresolved nodes are rewritten to the shared folder. The shortest
    unresolved chain always resolves in the next iteration, so if none does, only cycles remain.
    """
    frontier = edges.selectExpr(
        f"{node_col} AS node",
        f"{node_col} AS root",
        "0L AS depth",
        f"{parent_col} next",
    )
    resolved: list[DataFrame] = []
    join = lookup if branching else DataFrame.join
    while True:
        all_nodes = reduce(DataFrame.unionByName, resolved, frontier)
        resolved.append(frontier.filter("next IS NULL"))
        ancestors = all_nodes.selectExpr(
            "node AS next", "root _root", "depth _depth", "next _next"
        )
        next_frontier = join(
            frontier.filter("next IS NOT NULL"), ancestors, "next", "left"
        ).selectExpr(
            "node",
            "coalesce(_root, root) AS root",
            "depth + coalesce(_depth + 1, 0) AS depth",
            "_next AS next",
        )
        observation = Observation()
        metrics = [F.count("*").alias("moved"), F.count("next").alias("unfinished")]
        frontier = materialize(next_frontier.observe(observation, *metrics))
        if observation.get["unfinished"] in (0, observation.get["moved"]):
            break
    return reduce(DataFrame.unionByName, resolved, frontier).selectExpr(
        f"node AS {node_col}",
        "IF(next IS NULL, root, NULL) AS root",
        "IF(next IS NULL, depth, NULL) AS depth",
    )
