"""Cover trees over one block of integer vectors, and dual-tree maximum inner product search.

The bounds follow Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

import io
from typing import NamedTuple

import numpy as np

from drainsift.llm.arrays import split_by_size, concat_ranges

SCORE_SENTINEL = np.iinfo(np.int64).min

# Minimum factor by which the covering radius shrinks from one level to the next.
_BASE = 1.3
_LEAF_POINTS = 64
_SCAN_POINTS = 1024
_ROUNDING_TOLERANCE = 1e-9


class CoverTree(NamedTuple):
    """Node ``n`` covers ``size[n]`` points starting at ``start[n]``, all within ``radius[n]`` of point ``centre[n]``.

    Its ``children[n]`` children are numbered from ``first_child[n]``. The first shares its parent's centre, and sibling
    centres are further apart than any of their radii. ``labels`` has one row per point, with the id in the first column.
    """

    labels: np.ndarray
    points: np.ndarray
    radius: np.ndarray
    centre: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, labels: np.ndarray, points: np.ndarray, leaf_points: int = _LEAF_POINTS
    ) -> "CoverTree":
        """Index one or more points. A node is a leaf if it has at most ``leaf_points`` points or all are identical."""
        coordinates = points.astype(np.float64)
        order = np.arange(len(points))
        nodes = [
            (
                np.linalg.norm(coordinates - coordinates[0], axis=1).max(),
                0,
                0,
                len(points),
            )
        ]
        child_ranges = []
        for radius, centre, start, size in nodes:
            first_child = len(nodes)
            if size > leaf_points and radius > 0:
                members = order[start : start + size]
                centres, nearest, distances = _select_cover_centres(
                    coordinates[members], coordinates[centre], radius / _BASE
                )
                centres, sizes, radii = (
                    [centre, *members[centres]],
                    np.bincount(nearest),
                    np.zeros(len(centres) + 1),
                )
                np.maximum.at(radii, nearest, distances)
                members[:] = members[np.argsort(nearest, kind="stable")]
                nodes.extend(
                    zip(radii, centres, start + np.cumsum(sizes) - sizes, sizes)
                )
            child_ranges.append((first_child, len(nodes) - first_child))
        radius, centre, start, size = map(np.array, zip(*nodes))
        return cls(
            labels[order],
            points[order],
            radius,
            np.argsort(order)[centre],
            start,
            size,
            *np.array(child_ranges).T,
        )

    def to_bytes(self) -> bytes:
        """Serialise the tree for a binary column, downcasting its points to the smallest dtype that fits."""
        min_dtype = np.min_scalar_type(
            min(self.points.min(initial=0), -1 - self.points.max(initial=0))
        )
        np.savez(
            buffer := io.BytesIO(),
            **self._replace(points=self.points.astype(min_dtype))._asdict(),
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialise a tree written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))


def _select_cover_centres(
    points: np.ndarray, first_centre: np.ndarray, radius: float
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Add centres by farthest-first traversal from ``first_centre`` until they cover all points within ``radius``.

    Returns the point indices of the added centres, the index of each point's nearest centre, and the distance to it.
    """
    distances = np.linalg.norm(points - first_centre, axis=1)
    nearest = np.zeros(len(points), np.int64)
    centres = []
    while distances[farthest := int(distances.argmax())] > radius:
        centres.append(farthest)
        offsets = points - points[farthest]
        new_distances = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
        nearest[new_distances < distances] = len(centres)
        np.minimum(distances, new_distances, out=distances)
    return centres, nearest, distances


class DualTreeSearch:
    """Find the top ``k`` points of ``data`` by inner product for each point of ``queries``, excluding its own id.

    ``scores`` and ``ids`` have one row per query, sorted by descending score then id and padded with
    :data:`SCORE_SENTINEL`. ``scored`` counts the point pairs that could not be pruned. Pass an ``earlier`` search of
    the same queries over other data to resume from its results and use them as the initial pruning bounds.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        earlier: "DualTreeSearch | None" = None,
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._query_points = queries.points.astype(np.float64)
        self._data_points = data.points.astype(np.float64)
        self._query_norms = np.linalg.norm(self._query_points, axis=1)
        self._data_norms = np.linalg.norm(self._data_points, axis=1)
        self.scores = (
            earlier.scores.copy()
            if earlier
            else np.full((len(queries.points), k), SCORE_SENTINEL)
        )
        self.ids = earlier.ids.copy() if earlier else np.zeros_like(self.scores)
        self._kth_at_least = self.scores[:, -1].copy()
        self.scored = 0

        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            node, cover_set = stack.pop()
            query_slice = slice(
                queries.start[node], queries.start[node] + queries.size[node]
            )
            cover_set, bounds = self._descend(node, query_slice, cover_set)
            if not queries.children[node]:
                self._scan(query_slice, cover_set, bounds)
            elif len(cover_set):
                stack.extend(
                    (queries.first_child[node] + child, cover_set)
                    for child in range(queries.children[node])
                )

    def _descend(
        self, node: int, query_slice: slice, cover_set: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand data nodes whose radius is at least the query node's, pruning those that cannot reach any query's top k."""
        queries, data = self._queries, self._data
        centre = queries.centre[node]
        query_radius = queries.radius[node]
        frontier, frontier_bounds = [], []
        while len(cover_set):
            centres = data.centre[cover_set]
            radii = data.radius[cover_set]
            products = self._data_points[centres] @ self._query_points[centre]
            if len(cover_set) > self._k:
                top_scores = self._exact(
                    query_slice,
                    centres[np.argpartition(-products, self._k)[: self._k + 1]],
                )
                self._raise_kth(query_slice, np.sort(top_scores, axis=1)[:, -self._k])
            norm = self._query_norms[centre]
            norms = self._data_norms[centres]
            bounds = (
                products
                + query_radius * norms
                + radii * (norm + query_radius)
                + _ROUNDING_TOLERANCE * (norm + query_radius) * (norms + radii)
            )
            is_candidate = bounds >= self._kth_at_least[query_slice].min()
            expandable = (data.children[cover_set] > 0) & (
                (radii >= query_radius) | (queries.children[node] == 0)
            )
            frontier.append(cover_set[is_candidate & ~expandable])
            frontier_bounds.append(bounds[is_candidate & ~expandable])
            cover_set = concat_ranges(
                data.first_child[cover_set[is_candidate & expandable]],
                data.children[cover_set[is_candidate & expandable]],
            )
        return np.concatenate(frontier), np.concatenate(frontier_bounds)

    def _scan(self, query_slice: slice, leaves: np.ndarray, bounds: np.ndarray) -> None:
        """Score a query leaf against data leaves in descending order of upper bound, until the rest can be pruned."""
        order = np.argsort(-bounds)
        for start, end in split_by_size(self._data.size[leaves[order]], _SCAN_POINTS):
            batch = order[start:end]
            candidates = leaves[
                batch[bounds[batch] >= self._kth_at_least[query_slice].min()]
            ]
            if not len(candidates):
                break
            point_idx = concat_ranges(
                self._data.start[candidates], self._data.size[candidates]
            )
            scores = self._exact(query_slice, point_idx)
            meets_bound = (scores >= self._kth_at_least[query_slice, None]).any(axis=0)
            scores = np.hstack([self.scores[query_slice], scores[:, meets_bound]])
            ids = np.hstack(
                [
                    self.ids[query_slice],
                    np.tile(
                        self._data.labels[point_idx[meets_bound], 0], (len(scores), 1)
                    ),
                ]
            )
            top_k = np.lexsort((ids, ~scores))[:, : self._k]
            self.scores[query_slice], self.ids[query_slice] = np.take_along_axis(
                scores, top_k, 1
            ), np.take_along_axis(ids, top_k, 1)
            self._raise_kth(query_slice, self.scores[query_slice, -1])

    def _raise_kth(self, query_slice: slice, scores: np.ndarray) -> None:
        self._kth_at_least[query_slice] = np.maximum(
            self._kth_at_least[query_slice], scores
        )

    def _exact(self, query_slice: slice, point_idx: np.ndarray) -> np.ndarray:
        """Compute integer inner products, using doubles where they are exact and arbitrary precision otherwise."""
        if (
            self._query_norms[query_slice].max() * self._data_norms[point_idx].max()
            < 2.0**52
        ):
            products = self._query_points[query_slice] @ self._data_points[point_idx].T
        else:
            products = (
                self._queries.points[query_slice].astype(object)
                @ self._data.points[point_idx].astype(object).T
            )
            products = np.clip(products, SCORE_SENTINEL + 1, -(SCORE_SENTINEL + 1))
        self.scored += products.size
        is_self_match = (
            self._queries.labels[query_slice, :1] == self._data.labels[point_idx, 0]
        )
        return np.where(is_self_match, SCORE_SENTINEL, products.astype(np.int64))
