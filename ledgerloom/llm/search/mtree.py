"""An M-tree over integer vectors, with best-first maximum inner product search.

Based on Ciaccia, Patella and Zezula, "M-tree" (1997). The inner product is not a metric, so each vector
is augmented with one component that places it on a sphere of squared radius R. A query q, augmented with 0,
then has squared distance |q|^2 + R - 2 dot(q, x) to x, so the nearest neighbours have the highest scores.
Distances are used only for pruning. Scoring and tie-breaking use exact integer values.
"""

import heapq
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_NO_SCORE = np.iinfo(np.int64).min
_FAN_OUT = 16
# Relative to the vector norms; much larger than the floating-point error of a distance.
_DISTANCE_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Each entry holds a vector and its distance to the page's routing vector.

    In a leaf, `links` are vector ids. In an internal node they are child page numbers, and all vectors
    in an entry's subtree lie within its covering radius.
    """

    is_leaf: bool
    links: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Build a tree and return its pages, root first. Leaves hold up to `page_size` vectors."""
    squared_norms = _squared_norms(vectors)
    augmented = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages = []
    pending = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
    while pending:
        members, parent_distances = pending.popleft()
        if len(members) <= page_size:
            pages.append(
                Page(
                    True,
                    ids[members],
                    vectors[members],
                    np.zeros(len(members)),
                    parent_distances,
                )
            )
            continue
        first_child = len(pages) + 1 + len(pending)
        pivots, radii = [], []
        for pivot, ball, distances in _partition_into_balls(
            augmented[members], min(_FAN_OUT, len(members) // page_size + 1)
        ):
            pivots.append(pivot)
            radii.append(distances.max())
            pending.append((members[ball], distances))
        children = first_child + np.arange(len(pivots))
        pages.append(
            Page(
                False,
                children,
                vectors[members[pivots]],
                np.array(radii),
                parent_distances[pivots],
            )
        )
    return pages


def _partition_into_balls(
    points: np.ndarray, num_pivots: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Select pivots by farthest-first traversal and yield each with its assigned points and their distances.

    A ball holding most of the points is split in half, so the tree stays shallow even with duplicate vectors.
    """
    nearest_pivot = np.zeros(len(points), int)
    distances = np.full(len(points), np.inf)
    for _ in range(num_pivots):
        pivot = distances.argmax()
        pivot_distances = np.sqrt(_squared_norms(points - points[pivot]))
        nearest_pivot[pivot_distances < distances] = pivot
        distances = np.minimum(distances, pivot_distances)
    for pivot in np.unique(nearest_pivot):
        ball = np.flatnonzero(nearest_pivot == pivot)
        num_splits = 2 if len(ball) > 0.75 * len(points) else 1
        for part in np.array_split(
            ball[np.argsort(distances[ball], kind="stable")], num_splits
        ):
            yield pivot, part, distances[part]


class TopKSearch:
    """Find the top `k` vectors in a tree for each query, excluding the vector with the query's own id.

    Queries nearest to the same root entry are batched and share one priority queue of pages, so a page
    is scored against the batch in one matrix multiplication. Each query prunes by its own k-th score.
    """

    def __init__(
        self, pages: Sequence[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self._pages, self._query_ids = pages, query_ids
        max_squared_norm = max(_squared_norms(page.vectors).max() for page in pages)
        self._offsets = _squared_norms(queries) + max_squared_norm
        self._queries = queries.astype(
            float if self._offsets.max() < 2**53 else np.int64
        )
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.products_computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, vector id and score of every hit."""
        batch_ids = self._products(
            np.arange(len(self._queries)), self._pages[0].vectors
        ).argmax(axis=1)
        for batch_id in np.unique(batch_ids):
            self._best_first(np.flatnonzero(batch_ids == batch_id))
        query_idx, rank = np.nonzero(self._scores != _NO_SCORE)
        return (
            self._query_ids[query_idx],
            self._ids[query_idx, rank],
            self._scores[query_idx, rank],
        )

    def _best_first(self, batch: np.ndarray) -> None:
        queue = [(0.0, 0, batch, np.zeros(len(batch)))]
        while queue:
            _, page_number, active, parent_distances = heapq.heappop(queue)
            page = self._pages[page_number]
            search_radii = self._reach(active)[:, None]
            is_candidate = (
                np.abs(parent_distances[:, None] - page.parent_distances) - page.radii
                <= search_radii
            )
            query_mask = is_candidate.any(axis=1)
            entry_mask = is_candidate.any(axis=0)
            if not query_mask.any():
                continue
            active = active[query_mask]
            links = page.links[entry_mask]
            scores = self._products(active, page.vectors[entry_mask])
            if page.is_leaf:
                self._offer(active, links, scores)
                continue
            distances = _scores_to_distances(self._offsets[active, None], scores)
            lower_bounds = distances - page.radii[entry_mask]
            for entry, in_range in enumerate(
                (lower_bounds <= search_radii[query_mask]).T
            ):
                if in_range.any():
                    priority = lower_bounds[in_range, entry].mean()
                    heapq.heappush(
                        queue,
                        (
                            priority,
                            links[entry],
                            active[in_range],
                            distances[in_range, entry],
                        ),
                    )

    def _reach(self, active: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the maximum distance that can still beat or tie its k-th hit."""
        kth_scores = self._scores[active, -1]
        offsets = self._offsets[active]
        return np.where(
            kth_scores == _NO_SCORE,
            np.inf,
            _scores_to_distances(offsets, kth_scores)
            + _DISTANCE_TOLERANCE * np.sqrt(offsets),
        )

    def _products(self, active: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        self.products_computed += len(active) * len(vectors)
        return (self._queries[active] @ vectors.T.astype(self._queries.dtype)).astype(
            np.int64
        )

    def _offer(self, active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self._query_ids[active, None] == ids] = _NO_SCORE
        may_improve = scores.max(axis=1) >= self._scores[active, -1]
        active = active[may_improve]
        scores = scores[may_improve]
        all_ids = np.hstack([self._ids[active], np.broadcast_to(ids, scores.shape)])
        all_scores = np.hstack([self._scores[active], scores])
        top_indices = np.lexsort((all_ids, ~all_scores))[:, : self._scores.shape[1]]
        self._ids[active] = np.take_along_axis(all_ids, top_indices, axis=1)
        self._scores[active] = np.take_along_axis(all_scores, top_indices, axis=1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    float_vectors = vectors.astype(float, copy=False)
    return np.einsum("ij,ij->i", float_vectors, float_vectors)


def _scores_to_distances(offsets: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(offsets - 2.0 * scores, 0))
