"""Near-duplicate detection with SimHash: group documents whose fingerprints are within a small Hamming distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from chalkline.llm.arrays import lengths_to_offsets, concat_ranges
from chalkline.llm.components import connected_components, union_roots
from chalkline.llm.dedup.hamming import GrayIndex
from chalkline.llm.hashing import xxh64_spans
from chalkline.llm.tasks import map_texts
from chalkline.operators.keyed import get_latest_records, join_lookup
from chalkline.workspace import materialize_table

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 3, 42
# Maximum fingerprints per bucket, and the approximate number indexed by each task.
BUCKET_ROWS = 32_768

_SHINGLE_BATCH_SIZE = 1 << 15
_MIN_SURROGATE_ID = 1 << 62
# For texts up to this many bytes, per-bit counts fit in 16-bit counters, packed four per uint64.
_SHORT_TEXT = 128_000
_FOUR_COUNTERS = 0x0001_0001_0001_0001


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a lowercased text: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace. A text shorter than a shingle counts as a single shingle, and a
    text with no words returns 0.
    """
    words = text.split()
    normalized = b" ".join(words)
    if len(words) <= shingle_words:
        return xxh64_intdigest(normalized, SEED) if words else 0
    separators = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")),
            [len(normalized)],
        ]
    )
    starts = separators[:-shingle_words] + 1
    ends = separators[shingle_words:]
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        spans = zip(
            *(
                bounds[offset : offset + _SHINGLE_BATCH_SIZE].tolist()
                for bounds in (starts, ends)
            )
        )
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], SEED) for start, end in spans],
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > len(starts)), "little")


def fingerprint_batch(
    texts: list[bytes], shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Return the ``fingerprint`` of each text. Short texts are processed in one vectorized pass."""
    short_texts = [text if len(text) <= _SHORT_TEXT else b"" for text in texts]
    data = np.frombuffer(b" ".join([*short_texts, b""]), np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    after_word = np.roll(in_word, 1) & ~in_word
    normalized = (data * in_word + np.uint8(ord(" ")) * after_word)[
        in_word | after_word
    ]
    word_starts = np.append(0, np.flatnonzero(normalized == ord(" ")) + 1)
    word_offsets = np.searchsorted(
        np.flatnonzero(after_word),
        lengths_to_offsets([len(text) + 1 for text in short_texts]),
    )
    non_empty = np.flatnonzero(n_words := np.diff(word_offsets))
    widths = np.minimum(n_words[non_empty], shingle_words)
    n_shingles = n_words[non_empty] - widths + 1
    first_words = concat_ranges(word_offsets[non_empty], n_shingles)
    offsets = lengths_to_offsets(n_shingles)[:-1]
    hashes = xxh64_spans(
        normalized,
        word_starts[first_words],
        word_starts[first_words + np.repeat(widths, n_shingles)] - 1,
        SEED,
    )

    counters = np.stack(
        [np.add.reduceat(hashes >> bit & _FOUR_COUNTERS, offsets) for bit in range(16)],
        axis=1,
    )
    bit_counts = (
        counters.astype("<u8")
        .view("<u2")
        .reshape(-1, 16, 4)
        .swapaxes(1, 2)
        .reshape(-1, 64)
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    fingerprints[non_empty] = np.packbits(
        bit_counts > n_shingles[:, None] // 2, bitorder="little"
    ).view("<u8")
    for index, text in enumerate(texts):
        if len(text) > _SHORT_TEXT:
            fingerprints[index] = fingerprint(text, shingle_words)
    return fingerprints


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the full-text ``fingerprint`` as a signed long. Only ASCII letters are lowercased."""

    def compute_batch(texts: pa.Array) -> list[np.ndarray]:
        lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
        return [fingerprint_batch(lowercased, shingle_words).view(np.int64)]

    return map_texts(docs, compute_batch, "fingerprint long", slice_bytes=1 << 19)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's minimum ``doc_id``).

    Null, empty and blank texts all have fingerprint 0 and so form one group. Repeated rows are treated like
    any other duplicate. Rows with a null ``doc_id`` are returned, but add no edges and have a null component.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            f"Shingles of {shingle_words} words cannot be compared at {max_distance} bits."
        )
    return fingerprint_groups(
        materialize_table(compute_fingerprints(docs, shingle_words)), max_distance
    )


def fingerprint_groups(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``component_id`` to materialized fingerprints. Duplicates are searched once, under their minimum ``doc_id``."""
    rows_with_id = fingerprints.filter(col("doc_id").isNotNull())
    nodes = materialize_table(
        rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        _find_near_duplicate_edges(nodes, max_distance, bucket_rows)
    )
    groups = nodes.join(components, "node", "left")
    labelled = join_lookup(
        fingerprints.select("doc_id", "fingerprint"), groups, ["fingerprint"]
    )
    component = when(col("doc_id").isNotNull(), coalesce("component_id", "node"))
    return labelled.select("doc_id", "fingerprint", component.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum ``doc_id`` in each near-duplicate group.

    A row with a null ``doc_id`` gets a surrogate key (a text hash, 2**62 or above), so it is kept unless it is
    a duplicate. Rows sharing a ``doc_id`` count as one document, whose text is chosen deterministically.
    """
    text_hash = xxhash64("text")
    doc_key = coalesce(
        col("doc_id").cast("long"), _MIN_SURROGATE_ID + shiftrightunsigned(text_hash, 2)
    )
    rows = docs.select(
        doc_key.alias("doc_id"), text_hash.alias("lot"), struct("*").alias("document")
    )
    groups = simhash_groups(
        rows.select("doc_id", "document.text"), shingle_words, max_distance
    )
    canonical_ids = (
        groups.filter(col("doc_id") == col("component_id")).select("doc_id").distinct()
    )
    # Both inputs are deduplicated map-side, and the join reuses their partitioning.
    return (
        get_latest_records(rows, ["doc_id"], ["lot"])
        .join(canonical_ids, "doc_id", "left_semi")
        .select("document.*")
    )


def _find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance``.

    Fingerprints are split into ``max_distance + 1`` bit blocks. Near duplicates match on at least one block,
    so they share that block's bucket. Oversized buckets are split recursively on the remaining bits, which
    does not lose any pair.
    """
    n_blocks = max_distance + 1
    rows = nodes.withColumns(
        {"bucket": lit(0).cast("long"), "free": col("fingerprint")}
    )
    n_rows = nodes.count()
    free_bits = 64
    edges = nodes.sparkSession.range(0).selectExpr("id left", "id right")
    while n_rows:
        width = free_bits // n_blocks
        rows = _explode_bit_blocks(rows, n_blocks, width)
        free_bits = free_bits - width
        bucket_sizes = rows.groupBy("bucket").count()
        oversized = materialize_table(
            bucket_sizes.filter(
                (col("count") > bucket_rows) & lit(free_bits >= n_blocks)
            )
        )
        shard = pmod("bucket", lit(n_rows * n_blocks // bucket_rows + 1)).alias("shard")
        searchable = rows.join(oversized, "bucket", "left_anti").select(
            "node", "fingerprint", "bucket", shard
        )
        edges = edges.union(
            searchable.groupBy("shard").applyInArrow(
                lambda table: _search_shard(table, max_distance),
                "left long, right long",
            )
        )
        n_rows = oversized.agg(F.sum("count")).first()[0]
        if n_rows:
            rows = materialize_table(rows.join(oversized, "bucket", "left_semi"))
    return edges


def _explode_bit_blocks(rows: DataFrame, n_blocks: int, width: int) -> DataFrame:
    """Emit one row per block of ``free`` bits, hashing the block into ``bucket`` and removing it from ``free``."""
    free, block_structs = col("free"), []
    for block in range(n_blocks):
        offset = block * width
        value = shiftrightunsigned(shiftleft(free, 64 - offset - width), 64 - width)
        high_bits = shiftrightunsigned(shiftrightunsigned(free, offset), width)
        remaining = free.bitwiseAND((1 << offset) - 1).bitwiseOR(
            shiftleft(high_bits, offset)
        )
        block_structs.append(
            struct(
                xxhash64("bucket", lit(block), value).alias("bucket"),
                remaining.alias("free"),
            )
        )
    return rows.select("node", "fingerprint", inline(array(*block_structs)))


def _search_shard(shard: pa.Table, max_distance: int) -> pa.Table:
    """Find near duplicates in a shard, returning at most one edge per row regardless of how many pairs match."""
    nodes = shard["node"].to_numpy()
    roots = np.arange(len(shard))
    index = GrayIndex(
        shard["fingerprint"].to_numpy().view(np.uint64), shard["bucket"].to_numpy()
    )
    for left, right in index.close_pairs(max_distance):
        union_roots(roots, left, right)
    non_root = nodes != nodes[roots]
    return pa.table({"left": nodes[roots][non_root], "right": nodes[non_root]})
