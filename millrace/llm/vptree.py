"""A vantage-point tree for batched maximum inner product search (MIPS).

The inner product is not a metric, so vectors are augmented with an extra coordinate that gives
them all the same norm; queries use 0 for that coordinate. In the augmented space, the nearest
neighbors are the points with the largest inner product, and the triangle inequality holds.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

# Tolerances well above the rounding error of a cosine or of a distance between unit vectors.
_COSINE_SLACK = 1e-12
_DISTANCE_SLACK = 1e-6
_MAX_BATCH_ELEMENTS = 1 << 20


@dataclass(frozen=True, eq=False)
class VantageTree:
    """An array-backed complete binary tree. Node i has children 2i + 1 (inside) and 2i + 2.

    Attributes:
        points: the distinct vectors, ordered by leaf.
        leaf_bounds: leaf j holds the points ``leaf_bounds[j]:leaf_bounds[j + 1]``.
        ids, id_bounds: the sorted ids of each point, in the same offset layout. Duplicate vectors
            share one point.
        vantages, radii: the augmented vantage point and median distance of each internal node.
        scale: the largest vector norm, as a single-element array.
    """

    points: np.ndarray
    leaf_bounds: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray
    scale: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
        """Build a tree from finite, non-zero vectors. The result is independent of input order."""
        points, point_indices = np.unique(vectors, axis=0, return_inverse=True)
        scale = _lengths(points).max(keepdims=True)
        scaled = points / scale
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )
        partitions = [np.arange(len(points))]
        vantages = []
        radii = []
        while len(partitions[-1]) > max(2, leaf_size):
            child_partitions = []
            for indices in partitions:
                # A peripheral vantage point gives a better split than a central one.
                vantage = augmented[
                    indices[
                        (augmented[indices] @ augmented[indices].mean(axis=0)).argmin()
                    ]
                ]
                distances = _cosine_to_euclidean(augmented[indices] @ vantage)
                order = distances.argsort(kind="stable")
                mid = len(indices) // 2
                child_partitions += [indices[order[:mid]], indices[order[mid:]]]
                vantages.append(vantage)
                radii.append(distances[order[mid]])
            partitions = child_partitions
        order = np.concatenate(partitions)
        point_positions = order.argsort()[point_indices.ravel()]
        return cls(
            points=points[order],
            leaf_bounds=np.cumsum([0, *map(len, partitions)]),
            ids=ids[np.lexsort([ids, point_positions])],
            id_bounds=np.append(0, np.bincount(point_positions).cumsum()),
            vantages=np.array(vantages).reshape(len(radii), augmented.shape[1]),
            radii=np.array(radii),
            scale=scale,
        )

    def extent(self, node: int) -> tuple[int, int]:
        """Return the start and stop indices of the points in a node's subtree."""
        first = last = node
        while first < len(self.radii):
            first, last = 2 * first + 1, 2 * last + 2
        return tuple(
            self.leaf_bounds[[first - len(self.radii), last + 1 - len(self.radii)]]
        )

    def padded(self, dim: int) -> VantageTree:
        """Return a copy of the tree with its vectors zero-padded to ``dim`` dimensions."""
        vantages = np.column_stack(
            [_pad_vectors(self.vantages[:, :-1], dim), self.vantages[:, -1]]
        )
        return replace(self, points=_pad_vectors(self.points, dim), vantages=vantages)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        factor: float,
        min_scores: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, ids and inner products for the top ``k`` results of each query.

        A branch is pruned if it can't contain a point ``factor`` times closer than the current
        k-th best, with distances measured among vectors of the tree's minimum norm. A factor of 1
        gives an exact search. Ties go to the smaller id. Inner products below a query's entry in
        ``min_scores`` are not considered.
        """
        state = _SearchState(self, queries, k, factor, min_scores)
        state.run()
        query_idx, ranks = np.nonzero(state.best_points >= 0)
        points = state.best_points[query_idx, ranks]
        scores = state.best_scores[query_idx, ranks]
        id_counts = np.minimum(np.diff(self.id_bounds)[points], k - ranks)
        ids = self.ids[
            np.repeat(self.id_bounds[points], id_counts)
            + _positions_within_groups(id_counts)
        ]
        return _top_k_per_query(
            np.repeat(query_idx, id_counts), ids, np.repeat(scores, id_counts), k
        )


def search_forest(
    trees: Iterable[VantageTree], queries: np.ndarray, k: int, factor: float
) -> tuple[np.ndarray, ...]:
    """Run :meth:`VantageTree.search` over trees of any dimension, holding one tree at a time.

    Once a query has ``k`` results, its k-th best score is the minimum score for the next tree.
    """
    results = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    min_scores = np.full(len(queries), -np.inf)
    for tree in trees:
        dim = max(queries.shape[1], tree.points.shape[1])
        tree_results = tree.padded(dim).search(
            _pad_vectors(queries, dim), k, factor, min_scores
        )
        query_idx, _, scores = results = _top_k_per_query(
            *map(np.append, results, tree_results), k
        )
        is_kth = _positions_within_groups(np.bincount(query_idx)) == k - 1
        min_scores[query_idx[is_kth]] = scores[is_kth]
    return results


class _SearchState:
    """Tree traversal state for a batch of queries. Empty result slots have point index -1."""

    def __init__(
        self,
        tree: VantageTree,
        queries: np.ndarray,
        k: int,
        factor: float,
        min_scores: np.ndarray | float,
    ):
        self._tree = tree
        self._queries = queries
        self._factor = factor
        norms = _lengths(queries)
        self._directions = queries / norms[:, None]
        self._score_units = norms * tree.scale
        self._shortest = _lengths(tree.points).min() / tree.scale
        self._least_ids = np.append(
            tree.ids[tree.id_bounds[:-1]], np.iinfo(np.int64).max
        )
        self.best_scores = np.full((len(queries), k), np.reshape(min_scores, (-1, 1)))
        self.best_points = np.full((len(queries), k), -1)

    def run(self) -> None:
        """Seed each query's bound from the subtree it falls in, then scan all leaves in range."""
        tree = self._tree
        num_internal_nodes = len(self._tree.radii)
        query_idx = np.arange(len(self._queries))
        seed_nodes = np.zeros(len(query_idx), int)
        # The seed subtree must contain more than k points to provide a bound.
        max_depth = (len(tree.points) // (4 * self.best_points.shape[1])).bit_length()
        for _ in range(min(max_depth, num_internal_nodes.bit_length())):
            cosines = (self._directions * tree.vantages[seed_nodes, :-1]).sum(axis=1)
            seed_nodes = (
                2 * seed_nodes
                + 1
                + (_cosine_to_euclidean(cosines) >= tree.radii[seed_nodes])
            )
        for node in np.unique(seed_nodes):
            self._scan(node, query_idx[seed_nodes == node])

        stack = [(0, query_idx, np.zeros(len(query_idx)))]
        while stack:
            node, active, lower_bounds = stack.pop()
            search_radii = (
                _cosine_to_euclidean(self._wanted_cosine(active)) + _DISTANCE_SLACK
            )
            should_visit = (lower_bounds <= search_radii) & (seed_nodes[active] != node)
            active = active[should_visit]
            lower_bounds = lower_bounds[should_visit]
            if node >= num_internal_nodes:
                self._scan(node, active)
            elif len(active):
                cosines = self._directions[active] @ tree.vantages[node, :-1]
                margins = _cosine_to_euclidean(cosines) - tree.radii[node]
                stack.append((2 * node + 2, active, np.maximum(lower_bounds, -margins)))
                stack.append((2 * node + 1, active, np.maximum(lower_bounds, margins)))

    def _worst_cosine(self, active: np.ndarray) -> np.ndarray:
        return self.best_scores[active, -1] / self._score_units[active]

    def _wanted_cosine(self, active: np.ndarray) -> np.ndarray:
        """Return the minimum cosine a branch must be able to reach to avoid being pruned.

        The approximation factor shrinks only the gap (a squared distance) between the k-th best
        score and the best possible score of the minimum-norm vector. The rest of the augmented
        distance comes from the maximum norm and is unrelated to match quality.
        """
        kth_cosine = self._worst_cosine(active)
        return np.maximum(
            kth_cosine, self._shortest - (self._shortest - kth_cosine) / self._factor**2
        )

    def _scan(self, node: int, active: np.ndarray) -> None:
        start, stop = self._tree.extent(node)
        cosines = (
            self._directions[active]
            @ (self._tree.points[start:stop] / self._tree.scale).T
        )
        rows, columns = np.nonzero(
            cosines >= self._worst_cosine(active)[:, None] - _COSINE_SLACK
        )
        if len(rows):
            self._offer(active[rows], start + columns)

    def _offer(self, query_idx: np.ndarray, points: np.ndarray) -> None:
        """Merge candidate points into each query's top-k results."""
        k = self.best_points.shape[1]
        affected = np.unique(query_idx)
        scores = np.append(
            self._exact_scores(query_idx, points), self.best_scores[affected]
        )
        points = np.append(points, self.best_points[affected])
        query_idx = np.append(query_idx, np.repeat(affected, k))
        order = np.lexsort([self._least_ids[points], -scores, query_idx])
        top_k = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self.best_scores[affected], self.best_points[affected] = (
            scores[top_k],
            points[top_k],
        )

    def _exact_scores(self, query_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute inner products by summing from left to right.

        Rounding in a matrix product depends on position, which would make tied scores differ.
        """
        scores = np.empty(len(query_idx))
        batch_size = max(1, _MAX_BATCH_ELEMENTS // self._queries.shape[1])
        for start in range(0, len(query_idx), batch_size):
            chunk = slice(start, start + batch_size)
            products = (
                self._queries[query_idx[chunk]] * self._tree.points[points[chunk]]
            )
            scores[chunk] = products.cumsum(axis=1)[:, -1]
        return scores


def _top_k_per_query(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort([ids, -scores, query_idx])
    order = order[_positions_within_groups(np.bincount(query_idx)) < k]
    return query_idx[order], ids[order], scores[order]


def _pad_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    return np.pad(vectors, [(0, 0), (0, dim - vectors.shape[1])])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def _positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)
