"""A hierarchical index of 64-bit fingerprints for search by Hamming distance (Tang et al., 2015).

In Gray code order, adjacent fingerprints differ in few bits. Each node covers a contiguous range and stores
a mask and pattern for the shared bits not already stored by an ancestor. A search accumulates the distance
as it descends, so it compares each bit once and prunes a subtree as soon as the distance exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from chalkline.llm.arrays import parent_indices, concat_ranges, find_runs

FAN_OUT = 4
# Maximum number of (fingerprint, node) pairs processed in one search step.
FRONTIER = 1 << 16


def gray_ranks(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's rank in reflected Gray code order."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


@dataclass
class _TreeLevel:
    mask: np.ndarray
    pattern: np.ndarray
    last_leaf: np.ndarray
    first_child: np.ndarray | None = None
    n_children: np.ndarray | None = None


class GrayIndex:
    """Hamming distance index with one tree per value of ``groups``. All trees are built and searched together."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        self._order = np.lexsort((gray_ranks(fingerprints), groups))
        self._leaves = fingerprints[self._order]
        _, sizes = find_runs(groups[self._order])
        self._roots = parent_indices(sizes)
        self._levels = [
            _TreeLevel(
                ~np.zeros_like(self._leaves), self._leaves, np.arange(len(fingerprints))
            )
        ]
        while sizes.max(initial=0) > 1:
            self._levels.append(
                self._factor_out(
                    self._levels[-1],
                    np.flatnonzero(concat_ranges(0, sizes) % FAN_OUT == 0),
                )
            )
            sizes = -(-sizes // FAN_OUT)
        self.comparisons = 0

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for same-group fingerprints that differ in at most ``max_distance`` bits."""
        queries = np.arange(len(self._leaves))
        stack = [
            (
                len(self._levels) - 1,
                queries,
                self._roots,
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            height, *frontier = stack.pop()
            if len(frontier[0]) > FRONTIER:
                stack.append((height, *[column[FRONTIER:] for column in frontier]))
            queries, nodes, distances = (column[:FRONTIER] for column in frontier)
            level = self._levels[height]
            distances = distances + np.bitwise_count(
                (self._leaves[queries] ^ level.pattern[nodes]) & level.mask[nodes]
            )
            self.comparisons += len(queries)
            is_candidate = (distances <= max_distance) & (
                level.last_leaf[nodes] > queries
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if height == 0:
                yield self._order[queries], self._order[nodes]
            elif len(nodes):
                n_children = level.n_children[nodes]
                children = concat_ranges(level.first_child[nodes], n_children)
                stack.append(
                    (
                        height - 1,
                        np.repeat(queries, n_children),
                        children,
                        np.repeat(distances, n_children),
                    )
                )

    @staticmethod
    def _factor_out(child_level: _TreeLevel, starts: np.ndarray) -> _TreeLevel:
        """Build parent nodes for the child ranges beginning at ``starts`` and move the shared bits into them."""
        n_children = np.diff(starts, append=len(child_level.mask))
        ones = np.bitwise_and.reduceat(child_level.pattern & child_level.mask, starts)
        zeros = np.bitwise_and.reduceat(~child_level.pattern & child_level.mask, starts)
        child_level.mask &= ~np.repeat(ones | zeros, n_children)
        return _TreeLevel(
            ones | zeros,
            ones,
            child_level.last_leaf[starts + n_children - 1],
            starts,
            n_children,
        )
