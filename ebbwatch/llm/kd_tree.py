"""A kd-tree over projected points, and batched top-k inner product search over a point block."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LEAF_SIZE = 64
# Allows for rounding error in matrix products, relative to a query's maximum possible score.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree in heap order: the root is 1, and node n has children 2n and 2n + 1.

    Attributes:
        axes, cuts: each node's split axis and value. Points above the value go to the right child.
        low, high: the corners of each node's bounding box.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, depth: int) -> KdTree:
        """Build a tree of ``depth`` levels, splitting at the median of the highest-variance axis."""
        axes = np.zeros(1 << depth, np.int64)
        cuts = np.zeros(1 << depth)
        high = np.full((2 << depth, points.shape[1]), np.inf)
        low, points_by_node = -high, {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node)
            children = [2 * node, 2 * node + 1]
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                cuts[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > cuts[node]
            points_by_node.update(
                zip(
                    children,
                    (node_points[~is_right], node_points[is_right]),
                    strict=True,
                )
            )
            low[children], high[children] = low[node], high[node]
            high[children[0], axes[node]] = low[children[1], axes[node]] = cuts[node]
        return cls(depth, axes, cuts, low, high)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        node = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + (points[rows, self.axes[node]] > self.cuts[node])
        return node

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return point indices (ascending), leaves and squared distances for all pairs in range."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        sq_dists = np.zeros(len(points))
        for _ in range(self.depth):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            coords = points[rows]
            sq_dists = np.square(
                coords - np.clip(coords, self.low[nodes], self.high[nodes])
            ).sum(axis=1)
            in_range = sq_dists <= squared_radii[rows]
            rows = rows[in_range]
            nodes = nodes[in_range]
            sq_dists = sq_dists[in_range]
        return rows, nodes, sq_dists


@dataclass(frozen=True)
class Projection:
    """Reduces maximum inner product search to nearest-neighbour search in a few dimensions.

    Points are divided by ``largest_norm`` and mapped onto the unit sphere using an extra
    coordinate, which is 0 for queries (Neyshabur and Srebro, 2015). ``matrix`` is Gaussian, so
    projection multiplies a squared distance by a chi-square variable. ``quantile`` is the value of
    that variable which a true neighbour is assumed not to exceed.
    """

    matrix: np.ndarray
    largest_norm: float
    quantile: float

    def of_points(self, vectors: np.ndarray) -> np.ndarray:
        """Project indexed vectors into the low-dimensional space."""
        scaled = vectors / self.largest_norm
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coord]) @ self.matrix

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Project query vectors into the low-dimensional space."""
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum possible score: its inner product at distance 0."""
        return np.linalg.norm(queries, axis=1) * self.largest_norm

    def squared_radii(self, scores: np.ndarray, best_scores: np.ndarray) -> np.ndarray:
        """Return the squared search radii beyond which points are unlikely to reach ``scores``."""
        return self.quantile * (2 - 2 * scores / best_scores + _TOLERANCE)


def search_block(
    projection: Projection,
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and ids of each query's top ``k`` points, padding scores with ``-inf``.

    Each query visits leaves in order of projected distance and scores their points on the original
    vectors, until the next leaf is outside the search radius for its k-th or minimum score.
    All queries advance together, and the number of leaves visited doubles each round.
    """
    projected = projection.of_points(points)
    tree = KdTree.grow(projected, ((len(points) - 1) // _LEAF_SIZE).bit_length())
    points_by_leaf = _group_by_key(tree.leaf_of(projected), np.arange(len(points)))
    max_scores = projection.best_scores(queries)
    top_scores = np.full((len(queries), k), -np.inf)
    top_ids = np.zeros((len(queries), k), np.int64)

    def update_top_k(query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        cutoff = (
            np.maximum(min_scores[query_idx], top_scores[query_idx, -1])
            - _TOLERANCE * max_scores[query_idx]
        )
        is_candidate = queries[query_idx] @ points[point_idx].T >= cutoff[:, None]
        is_candidate &= query_ids[query_idx, None] != ids[point_idx]
        query_idx = query_idx[is_candidate.any(axis=1)]
        is_candidate = is_candidate[is_candidate.any(axis=1)]
        # Sum in a fixed order so identical vectors get identical scores regardless of position.
        row, column = np.nonzero(is_candidate)
        exact_scores = np.full(is_candidate.shape, -np.inf)
        exact_scores[row, column] = (
            queries[query_idx[row]] * points[point_idx[column]]
        ).cumsum(axis=1)[:, -1]
        all_scores = np.hstack([top_scores[query_idx], exact_scores])
        all_ids = np.hstack(
            [top_ids[query_idx], np.broadcast_to(ids[point_idx], exact_scores.shape)]
        )
        top_idx = np.lexsort((all_ids, -all_scores))[:, :k]
        top_scores[query_idx] = np.take_along_axis(all_scores, top_idx, axis=1)
        top_ids[query_idx] = np.take_along_axis(all_ids, top_idx, axis=1)

    sq_radii = projection.squared_radii(min_scores, max_scores)
    rows, leaves, sq_dists = tree.leaves_within(
        projection.of_queries(queries), sq_radii
    )
    nearest_first = np.lexsort((sq_dists, rows))
    leaves = leaves[nearest_first]
    sq_dists = sq_dists[nearest_first]
    rounds = np.log2(np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(
        np.int64
    )
    for visits in _group_by_key(rounds, np.arange(len(rows))).values():
        sq_radii = projection.squared_radii(
            np.maximum(min_scores, top_scores[:, -1]), max_scores
        )
        visits = visits[sq_dists[visits] <= sq_radii[rows[visits]]]
        for leaf, query_idx in _group_by_key(leaves[visits], rows[visits]).items():
            # Duplicate vectors cannot be split, so a leaf may exceed _LEAF_SIZE.
            for start in range(0, len(points_by_leaf.get(leaf, ())), _LEAF_SIZE):
                update_top_k(
                    query_idx, points_by_leaf[leaf][start : start + _LEAF_SIZE]
                )
    return top_scores, top_ids


def _group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """Group values by key, in ascending key order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(
        zip(unique_keys.tolist(), np.split(values[order], starts)[1:], strict=True)
    )
