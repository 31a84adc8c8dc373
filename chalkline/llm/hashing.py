"""Vectorized 64-bit hashing of words and other spans over batches of text."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh64_intdigest

from chalkline.llm.arrays import lengths_to_offsets, find_runs

# Two odd multipliers: 2**64 divided by the golden ratio, and the first SplitMix64 multiplier.
BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

# The five XXH64 primes, and the input length at which XXH64 switches to striped processing.
_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32


def _fold_case(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


# Maps each Basic Multilingual Plane (BMP) code point to its lowercase form, or to 0 for non-word characters.
_WORD_CHARACTERS = np.array(
    [_fold_case(chr(code)) for code in range(1 << 16)], np.uint16
)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix each hash so that every input bit affects the high bits of the result."""
    return (hashes ^ (hashes >> np.uint64(32))) * _MIX_MULTIPLIER


def combine_hashes(first: np.ndarray, second: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash ordered pairs of hashes, using ``salt`` to distinguish pair types."""
    return mix_hashes((first + np.uint64(salt)) * BASE + second)


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the bucket index of each hash in a table of ``2 ** bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def xxh64_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the XXH64 hash of each byte span ``data[start:end]``. Short spans are batched by length."""
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    hashes = np.empty(len(starts), np.uint64)
    padded = data.tobytes() + bytes(_STRIPE_BYTES)
    windows = sliding_window_view(np.frombuffer(padded, np.uint8), _STRIPE_BYTES)
    for run_start, run_length in zip(*find_runs(lengths[order])):
        indices = order[run_start : run_start + run_length]
        if (length := int(lengths[indices[0]])) < _STRIPE_BYTES:
            hashes[indices] = _short_xxh64(windows[starts[indices]], length, seed)
        else:
            spans = zip(starts[indices].tolist(), ends[indices].tolist())
            hashes[indices] = np.array(
                [xxh64_intdigest(padded[start:end], seed) for start, end in spans],
                np.uint64,
            )
    return hashes


def _short_xxh64(rows: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Compute the XXH64 hash of each row's first ``length`` bytes. ``length`` must be less than one stripe."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    hashes = np.full(len(rows), seed + length, np.uint64) + prime5
    for word in rows.view("<u8").T[: length // 8]:
        hashes = (
            rotate_left(hashes ^ rotate_left(word * prime2, 31) * prime1, 27) * prime1
            + prime4
        )
    if length & 4:
        hashes = (
            rotate_left(hashes ^ rows.view("<u4")[:, length // 8 * 2] * prime1, 23)
            * prime2
            + prime3
        )
    for byte in rows.T[length // 4 * 4 : length]:
        hashes = rotate_left(hashes ^ byte * prime5, 11) * prime1
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return hashes ^ hashes >> 32


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by a space, and return the code point array and the text offsets."""
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )


class SpanHasher:
    """Polynomial span hasher based on prefix sums. Equal spans have equal hashes regardless of position."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def spans(
        self, symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each span ``symbols[start:end]``."""
        size = len(symbols)
        if size >= len(self._powers):
            self._powers = np.cumprod(np.full(size + 1, BASE))
            self._inverses = np.cumprod(np.full(size + 1, _BASE_INVERSE))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            np.multiply(symbols, self._powers[:size], out=prefix_sums[1:]),
            out=prefix_sums[1:],
        )
        return mix_hashes(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]
        )

    def words(
        self, texts: pa.Array, stem_length: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all word hashes in order, and the word count of each text.

        A word is a lowercased run of BMP letters, marks and digits. If ``stem_length`` is set, a second
        row of hashes covers only the first ``stem_length`` characters of each word.
        """
        codes, offsets = code_points(texts.to_pylist())
        symbols = _WORD_CHARACTERS.take(codes, mode="clip")
        boundaries = np.flatnonzero(np.diff(symbols != 0, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        if stem_length:
            ends = np.stack([ends, np.minimum(ends, starts + stem_length)])
        return self.spans(symbols, starts, ends), np.diff(
            np.searchsorted(starts, offsets)
        )
