"""A balanced kd-tree in flat arrays. Node 1 is the root, and the children of node n are 2n and 2n + 1."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np


class KdTree:
    """A kd-tree that splits points ``depth`` times at the median of the highest-variance axis.

    Equal coordinates are ordered by ``tie_breakers``, so the tree stays balanced even with duplicate points.
    The nodes' bounding boxes cover the entire space, so unseen points can also be assigned to a leaf.
    """

    def __init__(self, points: np.ndarray, tie_breakers: np.ndarray, depth: int):
        self.depth, self.first_leaf = depth, 1 << depth
        self.axes = np.zeros(self.first_leaf, int)
        self.cuts = np.zeros(self.first_leaf)
        self.tie_cuts = np.zeros(self.first_leaf, np.int64)
        self.low = np.full((2 * self.first_leaf, points.shape[1]), -np.inf)
        self.high = -self.low
        self.members = {1: np.arange(len(points))}
        for node in range(1, self.first_leaf):
            indices = self.members.pop(node)
            children = slice(2 * node, 2 * node + 2)
            axis = self.axes[node] = points[indices].var(axis=0).argmax()
            indices = indices[
                np.lexsort((tie_breakers[indices], points[indices, axis]))
            ]
            mid = len(indices) // 2
            self.cuts[node], self.tie_cuts[node] = (
                points[indices[mid], axis],
                tie_breakers[indices[mid]],
            )
            self.members[2 * node], self.members[2 * node + 1] = (
                indices[:mid],
                indices[mid:],
            )
            self.low[children], self.high[children] = self.low[node], self.high[node]
            self.high[2 * node, axis] = self.low[2 * node + 1, axis] = self.cuts[node]

    def _gaps(self, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the squared distances from points to the nodes' bounding boxes."""
        return np.square(
            points - np.clip(points, self.low[nodes], self.high[nodes])
        ).sum(axis=-1)

    def leaf_of(self, points: np.ndarray, tie_breakers: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            values = points[np.arange(len(points)), self.axes[nodes]]
            split_values = self.cuts[nodes]
            nodes = 2 * nodes + np.where(
                values == split_values,
                tie_breakers >= self.tie_cuts[nodes],
                values > split_values,
            )
        return nodes

    def leaves_within(self, query: np.ndarray, squared_radius: float) -> np.ndarray:
        """Return the leaves whose squared distance to ``query`` is at most ``squared_radius``."""
        nodes = np.ones(1, int)
        for _ in range(self.depth):
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            nodes = nodes[self._gaps(nodes, query) <= squared_radius]
        return nodes

    def leaves_by_distance(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield each leaf's point indices, nearest leaf first, with a squared-distance lower bound for the rest."""
        frontier = [(0.0, 1)]
        while frontier:
            _, node = heappop(frontier)
            if node >= self.first_leaf:
                yield self.members[node], frontier[0][0] if frontier else np.inf
            else:
                children = [2 * node, 2 * node + 1]
                for entry in zip(self._gaps(children, query).tolist(), children):
                    heappush(frontier, entry)


def nearest_first(
    tree: KdTree, points: np.ndarray, query: np.ndarray, run: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Incrementally yield point indices in order of distance from ``query``, in batches of at most ``run``.

    Each batch is paired with a lower bound on the squared distance to any remaining point.
    """
    indices, distances = np.empty(0, int), np.empty(0)
    for leaf_point_indices, lower_bound in tree.leaves_by_distance(query):
        offsets = points[leaf_point_indices] - query
        indices = np.concatenate([indices, leaf_point_indices])
        distances = np.concatenate([distances, np.einsum("ij,ij->i", offsets, offsets)])
        within_bound = distances <= lower_bound
        order = np.flatnonzero(within_bound)[np.argsort(distances[within_bound])]
        for end in range(run, max(len(order), 1) + run, run):
            yield indices[order[end - run : end]], (
                distances[order[end]] if end < len(order) else lower_bound
            )
        indices = indices[~within_bound]
        distances = distances[~within_bound]
