"""A pivot-permutation index (Amato and Savino, 2008; Tellez, Chavez and Navarro, 2011).

A vector's *signature* lists its nearest pivots, nearest first. The vector is added to the posting lists of the
first few. Two vectors are a candidate pair if they share a posting list and their signatures share enough pivots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from chalkline.llm.arrays import concat_ranges

_ROW_BATCH_SIZE = 64


@dataclass(frozen=True)
class PivotIndex:
    """Index configuration. Increasing ``lists`` or lowering ``min_shared`` raises both recall and cost."""

    signature: int = 16
    lists: int = 8
    min_shared: int = 4
    # Caps the sample that pivots are chosen from, and therefore the broadcast size.
    max_pivots: int = 16_384
    # Longer posting lists are split into chunks of about this size; each pair of chunks is compared in one task.
    part_rows: int = 2048

    def n_pivots(self, n_vectors: int) -> int:
        """Return the pivot count, which scales with ``sqrt(n_vectors)`` to balance signature and posting list costs."""
        return max(min(int(4 * n_vectors**0.5), self.max_pivots), 4 * self.signature)

    def signatures(self, unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return one row of pivot indices per unit vector, nearest first."""
        batches = []
        for offset in range(0, len(unit_vectors), _ROW_BATCH_SIZE):
            distances = (
                -unit_vectors[offset : offset + _ROW_BATCH_SIZE].astype(pivots.dtype)
                @ pivots.T
            )
            nearest = np.argpartition(distances, self.signature, axis=1)[
                :, : self.signature
            ]
            batches.append(
                np.take_along_axis(
                    nearest,
                    np.take_along_axis(distances, nearest, 1).argsort(axis=1),
                    1,
                )
            )
        return np.concatenate(batches).astype(np.int32)

    def candidates(
        self, pivot: int, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row index pairs from the posting list of ``pivot`` whose signatures share enough pivots.

        Shared pivots are counted using an inverted index of ``right``. A pair that appears in several
        posting lists is emitted only for the one with the lowest pivot index.
        """
        order = np.argsort(right, axis=None, kind="stable")
        posting_pivots, (posting_rows, posting_ranks) = right.ravel()[order], np.divmod(
            order, self.signature
        )
        in_lower_list = (posting_ranks < self.lists) & (posting_pivots < pivot)
        for offset in range(0, len(left), _ROW_BATCH_SIZE):
            query_pivots = left[offset : offset + _ROW_BATCH_SIZE].ravel()
            starts = np.searchsorted(posting_pivots, query_pivots)
            sizes = np.searchsorted(posting_pivots, query_pivots, side="right") - starts
            hits, (rows, ranks) = concat_ranges(starts, sizes), np.divmod(
                np.arange(len(query_pivots)), self.signature
            )
            pair_ids = np.repeat(rows * len(right), sizes) + posting_rows[hits]
            shared_counts = np.bincount(pair_ids)
            shared_counts[
                pair_ids[np.repeat(ranks < self.lists, sizes) & in_lower_list[hits]]
            ] = 0
            left_rows, right_rows = np.divmod(
                np.flatnonzero(shared_counts >= max(self.min_shared, 1)), len(right)
            )
            yield offset + left_rows, right_rows


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. Zero rows stay zero."""
    tiny = np.finfo(float).smallest_subnormal
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def choose_pivots(sample: np.ndarray, n_pivots: int, threshold: float) -> np.ndarray:
    """Select sampled vectors over three times the threshold angle apart, padded to ``n_pivots`` with random directions.

    Pivots from the same near-duplicate cluster would be ranked by noise, so the duplicates would not share
    a posting list.
    """
    unit_vectors = normalize_rows(sample).astype(np.float32)
    max_cosine = np.cos(min(3 * np.arccos(threshold), np.pi))
    pivots = normalize_rows(
        np.random.default_rng(0).normal(size=(n_pivots, max(sample.shape[1], 1)))
    ).astype(np.float32)
    n_selected = 0
    for candidate in unit_vectors[:n_pivots]:
        if (pivots[:n_selected] @ candidate < max_cosine).all():
            pivots[n_selected] = candidate
            n_selected += 1
    return pivots
