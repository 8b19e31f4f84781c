"""A geometric near-neighbour access tree (GNAT) over a small set of integer points, searched for many queries at once.

A node has a few split points; every other point hangs below its nearest one. The node stores, for each two split
points i and j, the smallest and largest distance from i to the points below j. If a query is at distance d from i and
has a point within r already, the triangle inequality rules out all of j's points where [d - r, d + r] misses that range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bounds are widened by this share, far above the rounding errors of square roots, so that rounding rules out no point.
SLACK = 2.0**-40


@dataclass
class Node:
    """Split points with their indices, the distance ranges [from split point, to subtree], and the subtrees."""

    points: np.ndarray
    indices: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    below: list[Node | None]


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances between integer rows."""
    total = np.zeros((len(queries), len(points)), np.int64)
    for q, p in zip(queries.T, points.T):
        gap = q[:, None] - p
        total += gap * gap
    return total


def build(points: np.ndarray, indices: np.ndarray | None = None, splits: int = 8) -> Node:
    """The tree over integer ``points``. Split points are chosen far apart, each the farthest from those before it."""
    indices = np.arange(len(points)) if indices is None else indices
    own = points[indices]
    if len(indices) <= splits:
        return Node(own, indices, np.zeros((0, 0)), np.zeros((0, 0)), [])
    chosen = [0]
    gap = squared_distances(own, own[:1])[:, 0]
    while len(chosen) < splits:
        gap[chosen] = -1
        chosen.append(int(np.argmax(gap)))
        gap = np.minimum(gap, squared_distances(own, own[chosen[-1:]])[:, 0])
    rest = np.setdiff1d(np.arange(len(own)), chosen)
    distance = np.sqrt(squared_distances(own[rest], own[chosen]))
    home = np.argmin(distance, axis=1)
    nearest, farthest, below = np.zeros((splits, splits)), np.zeros((splits, splits)), []
    for j in range(splits):
        members = home == j
        below.append(build(points, indices[rest[members]], splits) if members.any() else None)
        if members.any():
            nearest[:, j], farthest[:, j] = distance[members].min(axis=0), distance[members].max(axis=0)
    return Node(own[chosen], indices[chosen], nearest, farthest, below)


def search(tree: Node, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each query's nearest point (the lowest of equally near ones) and the squared distance to it.

    A subtree is left out only where all its points are strictly farther than the best so far, and the best is
    compared in integers, so ties are decided exactly.
    """
    best = np.full(len(queries), np.iinfo(np.int64).max)
    found = np.full(len(queries), np.iinfo(np.int64).max)

    def visit(node: Node, rows: np.ndarray) -> None:
        squares = squared_distances(queries[rows], node.points)
        least = squares.min(axis=1)
        index = np.where(squares == least[:, None], node.indices, np.iinfo(np.int64).max).min(axis=1)
        better = (least < best[rows]) | ((least == best[rows]) & (index < found[rows]))
        best[rows[better]], found[rows[better]] = least[better], index[better]
        if not node.below:
            return
        distance = np.sqrt(squares)
        for j, child in enumerate(node.below):
            if child is not None:
                radius = np.sqrt(best[rows])[:, None]
                slack = SLACK * (distance + radius + node.farthest[:, j])
                outside = (distance - node.farthest[:, j] > radius + slack) | (node.nearest[:, j] - distance > radius + slack)
                inside = ~outside.any(axis=1)
                if inside.any():
                    visit(child, rows[inside])

    if len(queries) and len(tree.indices):
        visit(tree, np.arange(len(queries)))
    return found, best
