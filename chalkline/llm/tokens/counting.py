"""Exact token counting without materializing tokens, using a compiled transducer over chunks of text.

The texts in a slice are split into fixed-length chunks, which run through the transducer in lockstep.
A chunk's start state is not known in advance, so each chunk gets a *transition map* from candidate start
states to the resulting end state and token count. Map composition is associative, so a parallel prefix
scan yields each chunk's actual start state and the number of tokens before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chalkline.llm.arrays import lengths_to_offsets
from chalkline.llm.tasks import WorkerSingleton, map_texts
from chalkline.llm.tokens.transducer import SPECIAL, START_STATE, CountingTransducer
from chalkline.llm.tokens.vocabulary import read_tokenizer

CHUNK_LENGTH = 128
SLICE_BYTES = 2 << 20
# A worker resets its transducer once the number of compiled states exceeds this limit.
KEPT_STATES = 1_000_000

_STATE_BITS = 32
_STATE_MASK = (1 << _STATE_BITS) - 1


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, matching the ``tokenizers`` library's counts.

    Produces one row per input row, regardless of ``doc_id``. Null text is treated as empty, and each special
    token in the text counts as one token. ``chunk_length`` does not affect the result.
    """
    transducer = WorkerSingleton(
        docs.sparkSession, CountingTransducer, read_tokenizer(tokenizer)
    )

    def count_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        return [
            pc.binary_length(texts).cast(pa.int64()),
            count_tokens_batch(transducer.get(), texts.to_pylist(), chunk_length),
        ]

    return map_texts(docs, count_batch, "n_bytes long, n_tokens long", SLICE_BYTES)


def count_tokens_batch(
    transducer: CountingTransducer, texts: list[str], chunk_length: int = CHUNK_LENGTH
) -> np.ndarray:
    """Count the tokens in each text of a non-empty batch."""
    if len(transducer) > KEPT_STATES:
        transducer.forget()
    vocabulary = transducer.vocabulary
    composed = [vocabulary.compose_around_specials(text, SPECIAL) for text in texts]
    # Pad each text with at least one space. This ends its last piece, so no state leaks into the next text.
    chunk_counts = [len(text) // chunk_length + 1 for text in composed]
    padded = "".join(
        [
            text.ljust(n_chunks * chunk_length)
            for text, n_chunks in zip(composed, chunk_counts)
        ]
    )
    chunks = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<u4").reshape(
        -1, chunk_length
    )
    totals = prefix_counts(*build_transition_maps(transducer, chunks))
    return np.diff(totals[lengths_to_offsets(chunk_counts)[1:] - 1], prepend=0)


def build_transition_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the chunks' transition maps as parallel arrays of sorted ``entries``, ``exits`` and token ``counts``.

    An entry packs a chunk index (high bits) and a state (low bits); an exit is an entry of the next chunk. Each map
    covers its chunk's predicted start state and every exit of the previous map, so it includes the actual start state.
    """
    pending = np.arange(len(chunks)) << _STATE_BITS | _predict_start_states(
        transducer, chunks
    )
    visited, partial_maps = set(pending.tolist()), []
    while len(pending):
        chunk_indices = pending >> _STATE_BITS
        states = pending & _STATE_MASK
        counts = np.zeros(len(pending), np.int64)
        for codes in np.ascontiguousarray(chunks[chunk_indices].T):
            states, emitted = transducer.step(states, codes)
            counts += emitted
        exits = (chunk_indices + 1) << _STATE_BITS | states
        partial_maps.append(np.stack([pending, exits, counts]))
        unvisited = set(exits[chunk_indices + 1 < len(chunks)].tolist()) - visited
        visited |= unvisited
        pending = np.fromiter(unvisited, np.int64)
    maps = np.hstack(partial_maps)
    return tuple(maps[:, np.argsort(maps[0])])


def prefix_counts(
    entries: np.ndarray, exits: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk, starting from the first entry.

    Uses pointer jumping, which takes log2(chunks) iterations. Each one applies the current maps to double the
    number of known prefixes, then composes every map with its successor to double the chunks it spans.
    """
    n_chunks = (entries[-1] >> _STATE_BITS) + 1
    sentinel = len(entries)
    targets = np.append(np.searchsorted(entries, exits), sentinel)
    counts = np.append(counts, 0)
    path = np.zeros(1, np.int64)
    totals = np.zeros(1, np.int64)
    while len(path) <= n_chunks:
        path, totals = np.append(path, targets[path]), np.append(
            totals, totals + counts[path]
        )
        targets, counts = targets[targets], counts + counts[targets]
    return totals[1 : n_chunks + 1]


def _predict_start_states(
    transducer: CountingTransducer, chunks: np.ndarray
) -> np.ndarray:
    """Predict each start state from the text after the previous chunk's last space. Exact if that chunk has a space."""
    prev_chunks = chunks[:-1]
    is_space = prev_chunks[:, ::-1] == ord(" ")
    suffix_lengths = np.where(
        is_space.any(axis=1), is_space.argmax(axis=1), chunks.shape[1]
    )
    states = np.full(len(prev_chunks), START_STATE)
    for lookback in range(suffix_lengths.max(initial=0), 0, -1):
        active = np.flatnonzero(suffix_lengths >= lookback)
        states[active], _ = transducer.step(
            states[active], prev_chunks[active, -lookback]
        )
    return np.append(START_STATE, states)
