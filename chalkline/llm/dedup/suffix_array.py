"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), and longest common prefix (LCP) arrays.

Only *S-type* suffixes, those smaller than their successors, are sorted by comparison. Every other (*L-type*)
suffix is one byte followed by a smaller suffix, so their order is induced in a single scan over the buckets.
"""

from __future__ import annotations

import numpy as np

from chalkline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
)

# A sort key packs a rank (high bits) and a four-symbol word (low bits). Each symbol is a byte plus its S-type flag.
_WORD_SYMBOLS, _SYMBOL_BITS = 4, 9
_WORD_BITS = _WORD_SYMBOLS * _SYMBOL_BITS
MAX_BYTES = 1 << (63 - _WORD_BITS)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    if len(data) > MAX_BYTES:
        raise ValueError(
            f"Cannot sort the suffixes of {len(data)} bytes at once; the limit is {MAX_BYTES}."
        )
    if not len(data):
        return np.empty(0, np.int64)
    starts, lengths = find_runs(data)
    is_s_type = np.repeat(
        np.append(data[starts[:-1]] < data[starts[1:]], False), lengths
    )
    return _induced_sort(
        data,
        _sort_s_type_suffixes(data, is_s_type),
        concat_ranges(0, lengths).astype(np.int32),
    )


def _sort_s_type_suffixes(data: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Stage one: sort the S-type suffixes by prefix doubling, breaking ties on the label at ``next_pos``.

    If another S-type suffix starts there, its rank represents its entire prefix compared so far, so
    the compared length doubles and long repeats take few iterations.
    """
    size = len(data)
    # Byte 255 is never S-type, so symbols fit in _SYMBOL_BITS with 0 reserved as the end-of-data sentinel.
    symbols = np.concatenate(
        [data.astype(np.int16) * 2 + is_s_type + 1, np.zeros(_WORD_SYMBOLS, np.int16)]
    )
    padded_s_type = np.concatenate([is_s_type, np.zeros(_WORD_SYMBOLS, bool)])
    labels = np.zeros(size + 1, np.int64)
    steps = np.full(size + 1, _WORD_SYMBOLS - 1, np.int32)
    for lookahead in range(_WORD_SYMBOLS):
        labels <<= _SYMBOL_BITS
        labels |= symbols[lookahead : lookahead + size + 1]
        if lookahead:
            steps = np.where(
                padded_s_type[lookahead : lookahead + size + 1], lookahead, steps
            )
    next_pos = np.minimum(np.arange(size + 1, dtype=np.int32) + steps, size)

    order = np.flatnonzero(is_s_type)
    slots = np.arange(len(order))
    tied = order
    keys = labels[order]
    while len(tied):
        key_order = np.argsort(keys)
        tied = tied[key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks = np.maximum.accumulate(slots * is_run_start)
        order[slots], labels[tied] = tied, ranks
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots, tied = slots[unresolved], tied[unresolved]
        lookahead = next_pos[tied]
        keys = ranks[unresolved] << _WORD_BITS | labels[lookahead]
        next_pos[tied] = next_pos[lookahead]
    return order


def _induced_sort(
    data: np.ndarray, s_type_order: np.ndarray, run_offsets: np.ndarray
) -> np.ndarray:
    """Stage two: place S-type suffixes at the bucket tails, then scan each bucket to fill the heads of later ones."""
    bounds = lengths_to_offsets(np.bincount(data, minlength=256))
    n_s_type = np.bincount(data[s_type_order], minlength=256)
    order = np.empty(len(data), np.int64)
    order[concat_ranges(bounds[1:] - n_s_type, n_s_type)] = s_type_order
    next_slot = bounds[:-1].copy()
    order[next_slot[data[-1]]] = len(data) - 1
    next_slot[data[-1]] += 1
    for byte in np.flatnonzero(np.diff(bounds)):
        # Each suffix induced so far starts at the end of a run of this byte. Those earlier in their run sort later.
        run_ends = order[bounds[byte] : next_slot[byte]]
        run_lengths = run_offsets[run_ends] + 1
        distances = concat_ranges(0, run_lengths)
        run_positions = np.repeat(run_ends, run_lengths) - distances
        order[bounds[byte] : bounds[byte] + len(distances)] = run_positions[
            np.argsort(distances, kind="stable")
        ]

        predecessors = order[bounds[byte] : bounds[byte + 1]] - 1
        predecessors = predecessors[(predecessors >= 0) & (data[predecessors] > byte)]
        leading_bytes = data[predecessors]
        counts = np.bincount(leading_bytes, minlength=256)
        order[concat_ranges(next_slot, counts)] = predecessors[
            np.argsort(leading_bytes, kind="stable")
        ]
        next_slot += counts
    return order


def lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the length in bytes of the longest common prefix of each suffix in ``order`` and the previous one.

    If two adjacent suffixes are preceded by the same byte, their LCP is one less than that of the pair starting
    at that byte. Only the remaining (irreducible) pairs are compared, eight bytes at a time
    (Kaerkkaeinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    words = np.ndarray(
        size + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    preceding_bytes = np.where(order > 0, data[order - 1].astype(np.int16), -1)
    irreducible = np.flatnonzero(preceding_bytes[1:] != preceding_bytes[:-1])
    starts = curr_pos = order[irreducible + 1]
    prev_pos = order[irreducible]
    ends = np.arange(size)
    while len(starts):
        difference = words[curr_pos] ^ words[prev_pos]
        n_matched = np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
        n_matched = np.minimum(n_matched, size - np.maximum(curr_pos, prev_pos))
        ends[starts] = curr_pos + n_matched
        active = n_matched == 8
        starts = starts[active]
        curr_pos = curr_pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(ends)[order] - order
