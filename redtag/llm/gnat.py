"""A geometric near-neighbour access tree (GNAT; Brin, 1995) for inner product range queries.

An extra coordinate lifts all vectors onto a sphere, where distance decreases as the inner product
increases. A score range then maps to an annulus around the query. Each node assigns its points to
the nearest of several split points, and stores the distance range from each split point to each
subtree. A subtree is pruned if its range from any split point cannot intersect the annulus.

Distances are used only for pruning, with a rounding tolerance. Leaves compare exact integer scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# Exclusive bound on the absolute value of scores and squared norms.
SCORE_LIMIT = 1 << 62

_NO_SCORE = -SCORE_LIMIT - 1
_TOLERANCE = 1e-5


class Sphere(NamedTuple):
    """Maps vectors of dimension ``width`` and norm at most ``radius`` onto the unit sphere."""

    width: int
    radius: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Map indexed vectors to points on the sphere."""
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def aim(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized query points and each query's score at distance zero."""
        norms = np.maximum(np.linalg.norm(queries.astype(float), axis=1), 1)
        return np.pad(queries / norms[:, None], [(0, 0), (0, 1)]), norms * self.radius


def compute_annuli(
    points: np.ndarray, max_scores: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each query point's score range to the inner and outer radii of an annulus."""
    squared_norm_sums = 1 + (points**2).sum(axis=1)
    inner, outer = (
        np.sqrt(np.maximum(squared_norm_sums - s / max_scores * 2, 0))
        for s in (high, low)
    )
    return inner - _TOLERANCE, outer + _TOLERANCE


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between ``points`` and ``others``."""
    squared_dists = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def choose_split_points(candidates: np.ndarray, arity: int) -> np.ndarray:
    """Select up to ``arity`` distinct candidates by farthest-first traversal."""
    dists = distances(candidates, candidates)
    selected = [0]
    while (
        len(selected) < arity
        and (min_dists := dists[selected].min(axis=0)).max() > _TOLERANCE
    ):
        selected.append(min_dists.argmax())
    return candidates[selected]


@dataclass
class Node:
    """Split points, with the ``nearest`` and ``farthest`` distance per (subtree, split point)."""

    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    subtrees: list[Node | np.ndarray] = field(default_factory=list)

    def reachable(
        self, points: np.ndarray, inner: np.ndarray, outer: np.ndarray
    ) -> np.ndarray:
        """Return a (query, subtree) mask of subtrees that may intersect each query's annulus."""
        dists = distances(points, self.splits)
        lower_bounds = np.maximum(dists - outer[:, None], inner[:, None] - dists)[
            :, None
        ]
        upper_bounds = (dists + outer[:, None])[:, None]
        return ((self.farthest >= lower_bounds) & (self.nearest <= upper_bounds)).all(
            axis=2
        )


class LabelledVectors(NamedTuple):
    """Integer vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Tree:
    """An in-memory GNAT over rows that fit in one task. Leaves hold row indices, sorted by id."""

    def __init__(
        self,
        rows: LabelledVectors,
        sphere: Sphere,
        arity: int = 8,
        leaf_size: int = 256,
    ):
        self._rows, self._sphere = rows, sphere
        # Doubles are much faster to multiply, and exact as long as no sum exceeds 2**53.
        self._exact = float if sphere.radius < 1 << 26 else np.int64
        points, roots = sphere.lift(rows.vectors), []
        stack = [(roots, np.argsort(rows.ids))]
        while stack:
            siblings, row_idx = stack.pop()
            sample_idx = row_idx[
                np.linspace(0, len(row_idx) - 1, 3 * arity).astype(int)
            ]
            splits = (
                choose_split_points(points[sample_idx], arity)
                if len(row_idx) > leaf_size
                else ()
            )
            if len(splits) < 2:
                siblings.append(row_idx)
                continue
            dists = distances(points[row_idx], splits)
            subtree_masks = [dists.argmin(axis=1) == i for i in range(len(splits))]
            ranges = (
                np.array([agg(dists[mask], axis=0) for mask in subtree_masks])
                for agg in (np.min, np.max)
            )
            siblings.append(node := Node(splits, *ranges))
            stack += [
                (node.subtrees, row_idx[mask]) for mask in reversed(subtree_masks)
            ]
        self._root, self._leaf_size = roots[0], leaf_size
        self.scores_computed = 0

    def search(
        self,
        queries: LabelledVectors,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        same_label: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, ids and scores for the top ``k`` rows in each query's score range.

        Rows must have the query's label if ``same_label`` is set, and a different label otherwise.
        Self-matches are excluded, and ties go to the smallest id. The nearest leaf is searched
        first, and a query's lower bound is tightened as soon as it has ``k`` matches.
        """
        points, max_scores = self._sphere.aim(queries.vectors)
        low, all_query_idx = low.copy(), np.arange(len(points))

        def route_to_nearest(node: Node, query_idx: np.ndarray) -> np.ndarray:
            nearest_splits = distances(points[query_idx], node.splits).argmin(axis=1)
            return nearest_splits[:, None] == np.arange(len(node.splits))

        def route_to_reachable(node: Node, query_idx: np.ndarray) -> np.ndarray:
            radii = compute_annuli(
                points[query_idx],
                max_scores[query_idx],
                low[query_idx],
                high[query_idx],
            )
            return node.reachable(points[query_idx], *radii)

        for route in (route_to_nearest, route_to_reachable):
            best_scores = np.full((len(points), k), _NO_SCORE)
            best_ids = np.zeros_like(best_scores)
            for leaf, query_idx in self._leaves(route, all_query_idx):
                ids, labels, vectors = (column[leaf] for column in self._rows)
                scores = queries.vectors[query_idx].astype(
                    self._exact
                ) @ vectors.T.astype(self._exact)
                scores = scores.astype(np.int64)
                self.scores_computed += scores.size
                is_match = (scores >= low[query_idx, None]) & (
                    scores <= high[query_idx, None]
                )
                is_match &= (queries.labels[query_idx, None] == labels) == same_label
                is_match &= queries.ids[query_idx, None] != ids
                has_match = is_match.any(axis=1)
                query_idx, scores = query_idx[has_match], np.where(
                    is_match[has_match], scores[has_match], _NO_SCORE
                )
                best_scores[query_idx], best_ids[query_idx] = _merge_top_k(
                    best_scores[query_idx], best_ids[query_idx], scores, ids
                )
                low[query_idx] = np.maximum(low[query_idx], best_scores[query_idx, -1])
        has_score = best_scores > _NO_SCORE
        return has_score.nonzero()[0], best_ids[has_score], best_scores[has_score]

    def _leaves(
        self, route, query_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf with the indices of the queries routed to it.

        Oversized leaves, caused by duplicate vectors, are yielded in chunks.
        """
        stack = [(self._root, query_idx)]
        while stack:
            node, query_idx = stack.pop()
            if isinstance(node, Node):
                assignments = zip(node.subtrees, route(node, query_idx).T)
                stack += [
                    (subtree, query_idx[mask])
                    for subtree, mask in assignments
                    if mask.any()
                ]
            else:
                for start in range(0, len(node), self._leaf_size):
                    yield node[start : start + self._leaf_size], query_idx


def _merge_top_k(
    best_scores: np.ndarray, best_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a leaf's scores and ids into the running top k. Modifies ``scores`` in place."""
    k = best_scores.shape[1]
    row_idx = np.arange(len(best_scores))
    for _ in range(k):
        max_idx = scores.argmax(axis=1)
        best_scores = np.column_stack([best_scores, scores[row_idx, max_idx]])
        best_ids = np.column_stack([best_ids, ids[max_idx]])
        scores[row_idx, max_idx] = _NO_SCORE
    order = np.lexsort((best_ids, -best_scores))[:, :k]
    return np.take_along_axis(best_scores, order, 1), np.take_along_axis(
        best_ids, order, 1
    )
