"""Cover trees over unit vectors, with a dual-tree traversal that finds all pairs meeting a cosine similarity threshold.

See Beygelzimer, Kakade and Langford, ICML 2006, and Curtin et al., ICML 2013. Each tree indexes one size-bounded cell
of the dataset; ``vector_dedup`` partitions the vectors into cells and selects the cell pairs to compare.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np

from keyflow.llm.arrays import (
    lengths_to_offsets,
    split_by_cost,
    concat_ranges,
    run_starts,
)

NET_BATCH = 256
PAIRS_AT_ONCE = 500_000
# Numerical tolerance: distances derived from dot products have this much error near 0. Bounds apply only beyond it.
MARGIN = 1e-6


def chord_distance(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def build_ancestors(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the index of each vector's centre at every tree level.

    The root covers all vectors within radius 2, and the radius halves at each level until it is well below the search
    radius. A centre remains a centre at all deeper levels, and at the leaf level every vector is its own centre.
    """
    levels = [np.zeros(len(vectors), np.int32)]
    for depth in range(ceil(log2(4 / max(chord_distance(threshold), 1e-3))) + 1):
        order = np.argsort(levels[-1], kind="stable")
        centres = levels[-1].copy()
        for members in np.split(order, np.flatnonzero(run_starts(centres[order]))[1:]):
            if len(members) > 1:
                members = members[
                    np.argsort(members != centres[members], kind="stable")
                ]
                centres[members] = members[
                    _build_greedy_net(vectors[members], 0.5**depth)
                ]
        levels.append(centres)
    return np.column_stack([*levels, np.arange(len(vectors), dtype=np.int32)])


def _build_greedy_net(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Greedily select centres more than ``radius`` apart, in input order, and return a covering centre per vector."""
    centres = np.arange(len(vectors))
    uncovered = np.arange(len(vectors))
    while len(uncovered):
        batch = uncovered[:NET_BATCH]
        covers = vectors[batch] @ vectors[uncovered].T >= 1 - radius**2 / 2
        covers[:, : len(batch)] = np.triu(covers[:, : len(batch)]) | np.eye(
            len(batch), dtype=bool
        )
        is_centre = np.ones(len(batch), bool)
        for i in np.flatnonzero(covers[:, : len(batch)].sum(axis=1) > 1):
            if is_centre[i]:
                is_centre[i + 1 :] &= ~covers[i, i + 1 : len(batch)]
        is_covered = covers[is_centre].any(axis=0)
        centres[uncovered[is_covered]] = batch[is_centre][
            covers[is_centre][:, is_covered].argmax(axis=0)
        ]
        uncovered = uncovered[~is_covered]
    return centres


@dataclass(frozen=True)
class Level:
    """The nodes of one tree level. Node ``n`` contains the vectors ``members[offsets[n]:offsets[n + 1]]``."""

    members: np.ndarray
    offsets: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    weight: np.ndarray
    is_single: np.ndarray
    # For each node in the parent level, the index of its first child in this level.
    child_offsets: np.ndarray

    def children_of(self, parents: np.ndarray) -> np.ndarray:
        return concat_ranges(
            self.child_offsets[parents],
            self.child_offsets[parents + 1] - self.child_offsets[parents],
        )


class CoverTree:
    """A cover tree built from unit ``vectors`` and their ``ancestors``. ``weights`` counts each vector's occurrences."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, ancestors: np.ndarray):
        self.vectors, self.levels = vectors, []
        members = np.lexsort(ancestors.T[::-1])
        parent_offsets = np.array([0, len(vectors)])
        for centres in ancestors[members].T:
            offsets = np.append(np.flatnonzero(run_starts(centres)), len(members))
            distances = np.linalg.norm(vectors[members] - vectors[centres], axis=1)
            level = Level(
                members=members,
                offsets=offsets,
                centre=centres[offsets[:-1]],
                radius=np.maximum.reduceat(distances, offsets[:-1]),
                weight=np.diff(lengths_to_offsets(weights[members])[offsets]),
                is_single=np.diff(offsets) == 1,
                child_offsets=np.searchsorted(offsets, parent_offsets),
            )
            self.levels.append(level)
            parent_offsets = offsets


class DualTraversal:
    """Dual-tree range search that avoids materializing all matching pairs. Left vectors are indexed before right.

    ``links`` is the total weight of each vector's neighbours in the other tree, and ``labels`` identifies connected
    components. A node pair is pruned if its covering radii rule out any match, and counted in bulk if they guarantee
    that all its vectors match. In a self-join (both trees are the same object), every vector also matches itself.
    """

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        self._left = left
        self._right = right
        self._threshold = threshold
        self._shift = 0 if right is left else len(left.vectors)
        self.links = np.zeros(self._shift + len(right.vectors), np.int64)
        self.labels = np.arange(len(self.links))
        self.distances_computed = 0

        frontier = [(np.array([0]), np.array([0]))]
        for l_level, r_level in zip(left.levels, right.levels):
            counts = np.zeros(len(l_level.centre), np.int64), np.zeros(
                len(r_level.centre), np.int64
            )
            parent_pairs, frontier = frontier, []
            for l_parent, r_parents in parent_pairs:
                l_ids = l_level.children_of(l_parent)
                r_ids = r_level.children_of(r_parents)
                for chunk in split_by_cost(
                    np.full(len(l_ids), len(r_ids)), PAIRS_AT_ONCE
                ):
                    frontier += self._compare(
                        l_level, l_ids[chunk], r_level, r_ids, counts
                    )
            self._hand_down(l_level, counts[0], 0)
            if right is not left:
                self._hand_down(r_level, counts[1], self._shift)

    def _compare(
        self,
        l_level: Level,
        l_ids: np.ndarray,
        r_level: Level,
        r_ids: np.ndarray,
        counts: tuple[np.ndarray, np.ndarray],
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Prune or accept node pairs by distance bounds. Return each unresolved left node with its right candidates."""
        cosines = (
            self._left.vectors[l_level.centre[l_ids]]
            @ self._right.vectors[r_level.centre[r_ids]].T
        )
        self.distances_computed += cosines.size
        max_dist = chord_distance(self._threshold)
        distances = chord_distance(cosines)
        pairs = np.nonzero(
            distances - r_level.radius[r_ids]
            <= (l_level.radius[l_ids] + max_dist + MARGIN)[:, None]
        )
        l_node, r_node = l_ids[pairs[0]], r_ids[pairs[1]]

        is_leaf_pair = l_level.is_single[l_node] & r_level.is_single[r_node]
        is_similar = (cosines[pairs] >= self._threshold) | (
            (l_node == r_node) & (self._left is self._right)
        )
        all_similar = (
            distances[pairs] + l_level.radius[l_node] + r_level.radius[r_node]
            <= max_dist - MARGIN
        )
        is_match = np.where(is_leaf_pair, is_similar, all_similar)
        np.add.at(counts[0], l_node[is_match], r_level.weight[r_node[is_match]])
        np.add.at(counts[1], r_node[is_match], l_level.weight[l_node[is_match]])
        self._connect(
            l_level.centre[l_node[is_match]],
            r_level.centre[r_node[is_match]] + self._shift,
        )

        l_node = l_node[~(is_match | is_leaf_pair)]
        r_node = r_node[~(is_match | is_leaf_pair)]
        starts = np.flatnonzero(run_starts(l_node))
        return list(zip(l_node[starts, None], np.split(r_node, starts[1:])))

    def _hand_down(self, level: Level, counts: np.ndarray, offset: int) -> None:
        """Propagate each node's match count to its vectors and, if nonzero, merge them into one component."""
        sizes = np.diff(level.offsets)
        members = level.members + offset
        member_counts = np.repeat(counts, sizes)
        self.links[members] += member_counts
        self._connect(
            members[member_counts > 0],
            np.repeat(level.centre, sizes)[member_counts > 0] + offset,
        )

    def _connect(self, src: np.ndarray, dst: np.ndarray) -> None:
        labels = self.labels
        while (needs_merge := labels[src] != labels[dst]).any():
            src = labels[src[needs_merge]]
            dst = labels[dst[needs_merge]]
            np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
            while (labels[labels] != labels).any():
                labels[:] = labels[labels]
