"""Byte-pair encoding (BPE) and decoding that match the output of the ``tokenizers`` library.

Each transform returns one row per input row, regardless of ``doc_id``. Null text is treated as empty and yields no
ids. Special tokens in the text map to their own ids; none are added, and there is no truncation or padding.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from chalkline.llm.arrays import (
    to_list_column,
    lengths_to_offsets,
    pack_column,
    unpack_column,
)
from chalkline.llm.tasks import WorkerSingleton, map_texts
from chalkline.llm.tokens.vocabulary import Vocabulary, read_tokenizer

# Words are deduplicated within each slice before encoding, so larger slices repeat less work.
SLICE_BYTES = 4 << 20
# Limits of the per-worker piece cache: approximate number of entries, and maximum piece length.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 600_000, 64

_DELETED = -1


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply BPE merges, lowest rank first, then leftmost. ``merges`` maps each pair to its rank and merged id.

    Symbols are stored in a doubly linked list and candidate pairs in a min-heap, so a piece of n
    symbols takes O(n log n). The heap uses lazy deletion: a merge leaves stale entries for adjacent
    pairs, which are skipped when popped.
    """
    size = len(symbols)
    symbols = [*symbols, _DELETED]
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 2))
    get_merge = merges.get
    heap = [
        (merge, i, pair)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if (merge := get_merge(pair))
    ]
    heapify(heap)
    while heap:
        (_, merged), left, pair = heappop(heap)
        right = next_index[left]
        if (symbols[left], symbols[right]) != pair:
            continue
        symbols[left], symbols[right] = merged, _DELETED
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if merge := get_merge(pair := (symbols[predecessor], merged)):
            heappush(heap, (merge, predecessor, pair))
        if merge := get_merge(pair := (merged, symbols[successor])):
            heappush(heap, (merge, left, pair))
    return [symbol for symbol in symbols if symbol != _DELETED]


class Codec:
    """BPE codec for Arrow columns. Pieces never span whitespace, so each distinct word is pre-tokenized once."""

    def __init__(self, tokenizer_json: str):
        self.vocabulary = vocabulary = Vocabulary(tokenizer_json)
        self.inner_ids = [
            vocabulary.ids[byte_char] for byte_char in vocabulary.spellings
        ]
        self.last_ids = [
            vocabulary.ids[byte_char + vocabulary.word_end]
            for byte_char in vocabulary.spellings
        ]
        self._strings = pa.array(vocabulary.strings(), pa.string())
        special_tokens = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in vocabulary.special_ids.items()
        }
        self._remembered = {"": b"", **special_tokens}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        packed = _map_distinct_words(
            texts,
            lambda words: _map_distinct_words(
                self.vocabulary.spaced(words), self._recall
            ),
        )
        return to_list_column(*unpack_column(packed, np.int32))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list to space-separated tokens, skipping null and out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._strings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._strings)))
        )
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        if tokens.null_count:
            null_token_rows = np.searchsorted(
                np.cumsum(lengths), np.flatnonzero(tokens.is_null()), side="right"
            )
            tokens = tokens.drop_null()
            lengths = lengths - np.bincount(null_token_rows, minlength=len(lengths))
        return pc.binary_join(to_list_column(tokens, lengths), " ")

    def merge_pieces(self, pieces: np.ndarray) -> np.ndarray:
        """Return the token ids of each piece, packed into bytes as 32-bit integers."""
        merges = self.vocabulary.merges
        get_inner_id = self.inner_ids.__getitem__
        last_ids = self.last_ids
        unmerged = (
            [*map(get_inner_id, inner), last_ids[last]]
            for *inner, last in map(str.encode, pieces)
        )
        return np.array(
            [
                array("i", merge_symbols(symbols, merges)).tobytes()
                for symbols in unmerged
            ],
            object,
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        keys = pieces.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._remembered.get, keys)), pa.binary())
        misses = keys[cached.is_null().to_numpy(zero_copy_only=False)]
        merged = self.merge_pieces(misses)
        # No eviction: frequent pieces appear early, so those first seen after the cache fills are not worth caching.
        if len(self._remembered) < REMEMBERED_PIECES:
            self._remembered.update(
                (piece, ids)
                for piece, ids in zip(misses, merged)
                if len(piece) <= REMEMBERED_LENGTH
            )
        return pc.replace_with_mask(
            cached, cached.is_null(), pa.array(merged, pa.binary())
        )


def _map_distinct_words(
    texts: pa.Array, func: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``func`` to the deduplicated words, then concatenate the resulting bytes for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    data, sizes = unpack_column(
        func(dict_encoded.dictionary).take(dict_encoded.indices), np.uint8
    )
    return pack_column(
        data, np.diff(lengths_to_offsets(sizes)[words.offsets.to_numpy()])
    )


def _broadcast_codec(
    spark: SparkSession, tokenizer: str | None
) -> WorkerSingleton[Codec]:
    return WorkerSingleton(spark, Codec, read_tokenizer(tokenizer))


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize the full text of each document, returning ``doc_id`` and ``ids``."""
    codec = _broadcast_codec(docs.sparkSession, tokenizer)
    return map_texts(
        docs, lambda texts: [codec.get().encode(texts)], "ids array<int>", SLICE_BYTES
    )


def decode(encoded_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode ``ids``, including special tokens, returning ``doc_id`` and ``text``. A null list yields empty text.

    This tokenizer format defines no decoder, so tokens appear in their raw vocabulary form.
    """
    codec = _broadcast_codec(encoded_df.sparkSession, tokenizer)
    decode_udf = arrow_udf(lambda ids: codec.get().decode(ids), "string")
    return encoded_df.select("doc_id", decode_udf("ids").alias("text"))


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode each document in one pass, returning ``doc_id``, ``ids`` and ``decoded``."""
    codec = _broadcast_codec(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.get().encode(texts)
        return [ids, codec.get().decode(ids)]

    return map_texts(
        docs, encode_and_decode, "ids array<int>, decoded string", SLICE_BYTES
    )
