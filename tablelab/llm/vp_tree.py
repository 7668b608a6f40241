"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

Each node partitions its points into those inside and outside a radius around its vantage point
(Yianilos, 1993). By the triangle inequality, a query's distance to that boundary is a lower bound
on its distance to every point on the other side.

Over all 64 bits nearly every fingerprint is close to the boundary, so that bound alone prunes
little. Each level therefore measures distance on its own bit field. The fields are disjoint, so the
lower bounds of the boundaries that a query crosses are additive. The search radius limits the
number of crossings, so the number of leaves visited is polynomial in tree depth, not in tree size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 32
_VANTAGE_POINT_CANDIDATES = 4
_VISITS_PER_BATCH = 2**13


def bit_field_masks(n_points: int) -> list[int]:
    """Return the widest disjoint bit masks for a tree of ``n_points``. Odd widths split evenly."""
    depth = math.ceil(math.log2(max(n_points / LEAF_SIZE, 1))) + 2
    width = max(64 // depth - 1 | 1, 1)
    return [
        (1 << min(start + width, 64)) - (1 << start) for start in range(0, 64, width)
    ]


class NodeVisits(NamedTuple):
    """Traversal state for a batch of (query, node) pairs.

    ``bound`` is a lower bound on the distance from the query to any point in the node's subtree.
    ``crossed`` indicates whether the query has left its own insertion path.
    """

    query: np.ndarray
    node: np.ndarray
    bound: np.ndarray
    crossed: np.ndarray

    def take(self, indices: np.ndarray | slice) -> NodeVisits:
        """Return the visits selected by ``indices``."""
        return NodeVisits(*(column[indices] for column in self))


class VantagePointTree:
    """A tree over distinct unsigned ``points``. For a subtree, pass its root's ``depth``."""

    def __init__(
        self,
        points: np.ndarray,
        fields: list[int],
        leaf_size: int = LEAF_SIZE,
        depth: int = 0,
    ):
        self._points = points
        self._fields = fields
        self._leaf_size = leaf_size
        self.leaf_depths: list[int] = []
        nodes, leaves = [], []
        self._root = self._grow(np.arange(len(points)), depth, nodes, leaves)
        columns = list(zip(*nodes)) or [()] * 5
        self._field, self._vantage = np.array(columns[:2], np.uint64)
        self._radius, self._adds_up = np.array(columns[2:4], np.int16)
        self._children = np.array(columns[4], np.int64).ravel()
        self._members = np.full((len(leaves), max(map(len, leaves))), -1)
        for row, members in zip(self._members, leaves):
            row[: len(members)] = members
        self._leaf_points = np.append(points, np.uint64(0))[self._members]

    def leaves_near(
        self, queries: np.ndarray, max_distance: int, bounds: np.ndarray | None = None
    ) -> Iterator[NodeVisits]:
        """Yield visits, by leaf index, to each query's own leaf and any others it must search.

        For two points on opposite sides of a boundary, only the inner one searches for the other.
        Passing ``bounds`` means the queries have already crossed a boundary above this tree.
        """
        n, crossed = len(queries), bounds is not None
        bounds = bounds if crossed else np.zeros(n, np.int16)
        stack = [
            NodeVisits(
                np.arange(n), np.full(n, self._root), bounds, np.full(n, crossed)
            )
        ]
        while stack:
            visits = stack.pop()
            if len(visits.query) > _VISITS_PER_BATCH:
                mid = len(visits.query) // 2
                stack += [visits.take(slice(mid)), visits.take(slice(mid, None))]
                continue
            if len(leaf_visit_idx := np.flatnonzero(visits.node < 0)):
                leaf_visits = visits.take(leaf_visit_idx)
                yield leaf_visits._replace(node=~leaf_visits.node)
                visits = visits.take(np.flatnonzero(visits.node >= 0))
            if len(visits.query):
                stack.append(self._descend(visits, queries, max_distance))

    def pairs(
        self, queries: np.ndarray, max_distance: int, bounds: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, point) indices of ``leaves_near`` candidates within ``max_distance``."""
        for query_idx, leaf_idx, _, _ in self.leaves_near(
            queries, max_distance, bounds
        ):
            diff_bits = self._leaf_points.take(leaf_idx, axis=0)
            diff_bits ^= queries[query_idx, None]
            if len(
                matches := np.flatnonzero(np.bitwise_count(diff_bits) <= max_distance)
            ):
                visit_idx, slot = np.divmod(matches, diff_bits.shape[1])
                point_idx = self._members[leaf_idx[visit_idx], slot]
                yield query_idx[visit_idx[point_idx >= 0]], point_idx[point_idx >= 0]

    def _descend(
        self, visits: NodeVisits, queries: np.ndarray, max_distance: int
    ) -> NodeVisits:
        query_idx, node, bound, crossed = visits
        distance = np.bitwise_count(
            (queries[query_idx] ^ self._vantage[node]) & self._field[node]
        )
        margin = distance - self._radius[node]
        is_outside = margin > 0
        bound = bound * self._adds_up[node]
        far_bound = bound + np.maximum(margin, 1 - margin)
        crossing_idx = np.flatnonzero(
            (far_bound <= max_distance) & (crossed | ~is_outside)
        )
        branch = 2 * node + is_outside
        return NodeVisits(
            np.concatenate([query_idx, query_idx[crossing_idx]]),
            self._children[np.concatenate([branch, branch[crossing_idx] ^ 1])],
            np.concatenate([bound, far_bound[crossing_idx]]),
            np.concatenate([crossed, np.ones(len(crossing_idx), bool)]),
        )

    def _grow(self, members: np.ndarray, depth: int, nodes: list, leaves: list) -> int:
        """Build the subtree for ``members``; return its root index, bitwise inverted for a leaf."""
        if len(members) <= self._leaf_size:
            leaves.append(members)
            self.leaf_depths.append(depth)
            return ~(len(leaves) - 1)
        # A branch that exhausts the bit fields reuses them, and its lower bounds are reset.
        level = depth % len(self._fields)
        field_mask = np.uint64(self._fields[level])
        vantage, radius, is_outside = _find_balanced_split(
            self._points[members] & field_mask
        )
        subsets = members[~is_outside], members[is_outside]
        children = [self._grow(subset, depth + 1, nodes, leaves) for subset in subsets]
        nodes.append((field_mask, vantage, radius, level > 0, children))
        return len(nodes) - 1


def _find_balanced_split(points: np.ndarray) -> tuple[np.uint64, int, np.ndarray]:
    """Return the vantage point, radius and outside mask of the most balanced sampled split."""
    candidates = points[:: -(-len(points) // _VANTAGE_POINT_CANDIDATES)]
    distances = np.bitwise_count(points ^ candidates[:, None])
    n_inside = np.array([np.bincount(row, minlength=65) for row in distances]).cumsum(
        axis=1
    )
    best_idx, radius = np.unravel_index(
        np.abs(2 * n_inside - len(points)).argmin(), n_inside.shape
    )
    return candidates[best_idx], radius, distances[best_idx] > radius
