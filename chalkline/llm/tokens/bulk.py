"""A BPE codec that vectorizes merges across short pieces, for operators that only need token ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from chalkline.llm.arrays import (
    parent_indices,
    pack_column,
    run_start_mask,
    find_runs,
    unpack_column,
)
from chalkline.llm.tokens.bpe import Codec

# Each iteration applies only one merge per piece, so longer pieces fall back to the heap-based algorithm.
MAX_SHORT_PIECE_LENGTH = 48


class BulkCodec(Codec):
    """Vectorized equivalent of ``Codec``. Each iteration applies every active piece's leftmost lowest-rank merge."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        merges_by_rank = sorted(
            (*merge, *pair) for pair, merge in self.vocabulary.merges.items()
        )
        _, self._results, left_ids, right_ids = np.array(merges_by_rank).T
        self._pairs = pd.Index(left_ids << 32 | right_ids)

    def merge_pieces(self, pieces: np.ndarray) -> np.ndarray:
        ids = np.empty(len(pieces), object)
        is_short = np.fromiter(map(len, pieces), int) <= MAX_SHORT_PIECE_LENGTH
        ids[is_short], ids[~is_short] = self._merge_together(
            pieces[is_short]
        ), super().merge_pieces(pieces[~is_short])
        return ids

    def _merge_together(self, pieces: np.ndarray) -> np.ndarray:
        data, lengths = unpack_column(pa.array(pieces, pa.string()), np.uint8)
        piece_ids = parent_indices(lengths)
        last_indices = np.cumsum(lengths) - 1
        symbols = np.take(self.inner_ids, data)
        symbols[last_indices] = np.take(self.last_ids, data[last_indices])
        # No merge starts with the last symbol of a piece, so merges cannot cross piece boundaries.
        active = np.arange(len(data))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            starts, sizes = find_runs(piece_ids[active])
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            keep_mask = min_ranks < len(self._results)
            merge_indices = np.flatnonzero(keep_mask & (ranks == min_ranks))
            merge_indices = merge_indices[
                run_start_mask(piece_ids[active[merge_indices]])
            ]
            symbols[active[merge_indices]] = merged = self._results[
                ranks[merge_indices]
            ]
            symbols[active[merge_indices + 1]], keep_mask[merge_indices + 1] = -1, False
            ranks[merge_indices - 1] = self._ranks(
                symbols[active[merge_indices - 1]], merged
            )
            ranks[merge_indices] = self._ranks(
                merged, symbols[active.take(merge_indices + 2, mode="wrap")]
            )
            keep_indices = np.flatnonzero(keep_mask)
            active = active[keep_indices]
            ranks = ranks[keep_indices]
        valid = np.flatnonzero(symbols >= 0)
        return pack_column(
            symbols[valid].astype(np.int32), np.bincount(piece_ids[valid])
        ).to_numpy(zero_copy_only=False)

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Ranks are unsigned so that pairs without a merge sort last."""
        return self._pairs.get_indexer(left_ids << 32 | right_ids).astype(np.uint32)
