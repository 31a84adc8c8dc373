"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact maximum inner product search.

An extra coordinate gives all indexed vectors the same norm, so a higher inner product with a query
corresponds to a shorter Euclidean distance (Bachrach et al., 2014). Distances are used only for pruning,
with a tolerance for rounding error; the scores themselves are always exact.
"""

from __future__ import annotations

import numpy as np

PAGE_SIZE = 32
# Number of queries that traverse the tree together, each with its own priority queue.
QUERY_BATCH_SIZE = 256

_NONE = -1
_MIN_SCORE = -np.iinfo(np.int64).max
_ROUNDING_TOLERANCE = 1e-6


class MTree:
    """A bulk-loaded tree of pages. Entry ``[page, slot]`` stores a vector's row index and the distance to its
    parent entry. Non-leaf entries also store a child page and the covering radius of that subtree.
    """

    def __init__(self, vectors: np.ndarray, page_size: int = PAGE_SIZE):
        self._vectors = vectors
        self._page_size = page_size
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        self._square = float(sq_norms.max())
        self._points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        self._pages: list[tuple[np.ndarray, ...]] = []
        self._root_row, self._root_page, _ = self._load(np.arange(len(vectors)))
        self._rows, self._children, self._radii, self._parent_distances = map(
            np.array, zip(*self._pages)
        )
        self.computations = 0

    def search(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of each query's top ``k`` vectors, breaking ties by lower row index.

        Row indices are padded with -1 when there are fewer than ``k`` matches.
        ``excluded_rows`` holds one row index to exclude per query, or -1 for none.
        """
        # No partial sum of a score exceeds the largest squared norm, so a dtype that can represent it is exact.
        max_sq_norm = max(self._square, np.einsum("ij,ij->i", queries, queries).max())
        vectors = self._vectors.astype(np.float32 if max_sq_norm < 2**24 else np.int64)
        batches = [
            slice(start, start + QUERY_BATCH_SIZE)
            for start in range(0, len(queries), QUERY_BATCH_SIZE)
        ]
        rows, scores = zip(
            *[
                self._best_first(vectors, queries[batch], k, excluded_rows[batch])
                for batch in batches
            ]
        )
        return np.concatenate(rows), np.concatenate(scores)

    def _best_first(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        k: int,
        excluded_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each query, visit the page with the smallest lower bound until it exceeds the k-th best distance."""
        sq_norms = np.einsum("ij,ij->i", queries, queries) + self._square
        cast_queries = queries.astype(vectors.dtype)

        def to_distance(query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(sq_norms[query_idx] - 2.0 * scores, 0))

        active = np.arange(len(queries))
        best_rows = np.full((len(queries), k), _NONE)
        best_scores = np.full((len(queries), k), _MIN_SCORE)
        search_radii = np.full(len(queries), np.finfo(float).max)
        page_bounds, to_parent = np.full((2, len(queries), len(self._rows)), np.inf)
        page_bounds[:, self._root_page] = 0
        to_parent[:, self._root_page] = to_distance(
            active, queries @ self._vectors[self._root_row]
        )
        while len(active):
            pages = page_bounds[active].argmin(axis=1)
            in_range = page_bounds[active, pages] <= search_radii[active]
            active, pages = active[in_range], pages[in_range]
            page_bounds[active, pages] = np.inf

            # The triangle inequality gives a lower bound for each entry using only stored distances.
            entry_bounds = (
                np.abs(to_parent[active, pages, None] - self._parent_distances[pages])
                - self._radii[pages]
            )
            active_idx, slots = np.nonzero(
                (self._rows[pages] != _NONE)
                & (entry_bounds <= search_radii[active, None])
            )
            query_idx, entry = active[active_idx], (pages[active_idx], slots)
            rows = self._rows[entry]
            children = self._children[entry]
            scores = np.einsum(
                "ij,ij->i",
                cast_queries.take(query_idx, axis=0),
                vectors.take(rows, axis=0),
            ).astype(np.int64)
            self.computations += len(scores)

            routing = children != _NONE
            queued = (query_idx[routing], children[routing])
            distances = to_distance(query_idx[routing], scores[routing])
            to_parent[queued], page_bounds[queued] = (
                distances,
                distances - self._radii[entry][routing],
            )

            eligible = (
                ~routing
                & (scores >= best_scores[query_idx, -1])
                & (rows != excluded_rows[query_idx])
            )
            updated, inverse = np.unique(query_idx[eligible], return_inverse=True)
            pad_width = ((0, 0), (0, self._page_size))
            all_rows = np.pad(best_rows[updated], pad_width, constant_values=_NONE)
            all_scores = np.pad(
                best_scores[updated], pad_width, constant_values=_MIN_SCORE
            )
            (
                all_rows[inverse, k + slots[eligible]],
                all_scores[inverse, k + slots[eligible]],
            ) = (rows[eligible], scores[eligible])
            top_k = np.lexsort((all_rows, -all_scores))[:, :k]
            best_rows[updated] = np.take_along_axis(all_rows, top_k, axis=1)
            best_scores[updated] = np.take_along_axis(all_scores, top_k, axis=1)
            search_radii[updated] = to_distance(
                updated, best_scores[updated, -1]
            ) + _ROUNDING_TOLERANCE * np.sqrt(sq_norms[updated])
        return best_rows, best_scores

    def _load(self, rows: np.ndarray) -> tuple[int, int, float]:
        """Bulk-load the subtree for ``rows`` and return its most central row, page index and covering radius."""
        points, capacity = self._points[rows], 1
        center_row = rows[np.linalg.norm(points - points.mean(axis=0), axis=1).argmin()]
        while capacity * self._page_size < len(rows):
            capacity *= self._page_size
        if capacity == 1:
            entries = [(row, _NONE, 0.0) for row in rows]
        else:
            entries = [
                self._load(partition) for partition in self._divide(rows, capacity)
            ]
        entries += [(_NONE, _NONE, 0.0)] * (self._page_size - len(entries))
        entry_rows, children, radii = map(np.array, zip(*entries))
        parent_distances = np.linalg.norm(
            self._points[entry_rows] - self._points[center_row], axis=1
        )
        self._pages.append((entry_rows, children, radii, parent_distances))
        return (
            center_row,
            len(self._pages) - 1,
            np.linalg.norm(points - self._points[center_row], axis=1).max(),
        )

    def _divide(self, rows: np.ndarray, capacity: int) -> list[np.ndarray]:
        """Recursively bisect ``rows`` between two distant pivots until each partition fits in ``capacity``.

        Duplicate vectors are split like any others.
        """
        if len(rows) <= capacity:
            return [rows]
        points = self._points[rows]
        pivot_a = points[(points @ points[0]).argmin()]
        pivot_b = points[(points @ pivot_a).argmin()]
        rows = rows[np.argsort(points @ (pivot_a - pivot_b), kind="stable")]
        split_idx = -(-len(rows) // capacity) // 2 * capacity
        return self._divide(rows[:split_idx], capacity) + self._divide(
            rows[split_idx:], capacity
        )
