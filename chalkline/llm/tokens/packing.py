"""Retrieval-based sequence packing, which groups lexically similar documents into the same training sequence.

Documents are range-partitioned by topic into equal-sized shards, each with its own BM25 index. The first
document in a sequence is its *seed*, and the seed's highest-scoring unused neighbours fill the rest. A document
that overflows is split and seeds the next sequence, so only a shard's last sequence can be partially filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from chalkline.llm.arrays import lengths_to_offsets, pack_column, sorted_distinct
from chalkline.llm.hashing import SpanHasher
from chalkline.llm.tasks import WorkerSingleton, slice_batches, select_clean_texts
from chalkline.llm.tokens.bulk import BulkCodec
from chalkline.llm.tokens.retrieval import (
    CorpusStatistics,
    InvertedIndex,
    compute_corpus_statistics,
    term_counts,
    minhash_topics,
)
from chalkline.llm.tokens.vocabulary import read_tokenizer

SHARD_BYTES = 6 << 20
# Fixed per-document overhead used when sizing shards. It also caps the number of empty documents in a shard.
DOCUMENT_BYTES = 256

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    window: int,
    separator_id: int,
    tokenizer: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and split it into pieces that fill ``window``-token sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and the ``ids`` as little-endian 32-bit integers. Sequence
    ids are unique but not consecutive. Null or empty text yields only the separator; duplicate rows and rows
    with a null ``doc_id`` are packed normally. The result is independent of the input partitioning.
    """
    if window < 1:
        raise ValueError(f"A sequence must hold at least one id, not {window}.")
    codec = WorkerSingleton(docs.sparkSession, BulkCodec, read_tokenizer(tokenizer))
    stats = compute_corpus_statistics(docs)
    broadcast_stats = WorkerSingleton(
        docs.sparkSession, lambda fields: CorpusStatistics(**fields), vars(stats)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign shards by hashing each document into its topic's byte range. Large topics span multiple shards."""
        hasher = SpanHasher()
        topic_sizes = (
            broadcast_stats.get().topic_bytes
            + broadcast_stats.get().topic_documents * DOCUMENT_BYTES
        )
        topic_offsets = lengths_to_offsets(topic_sizes)
        for batch in slice_batches(batches, "text"):
            topics = minhash_topics(*hasher.words(batch["text"]))
            positions = topic_offsets[topics] + batch["lot"].to_numpy() % np.maximum(
                topic_sizes[topics], 1
            )
            yield batch.append_column("shard", pa.array(positions // shard_bytes))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("doc_id", "ascending"), ("lot", "ascending")]
        ).combine_chunks()
        encoded = codec.get().encode(shard["text"].chunk(0))
        lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        order = compute_packing_order(
            build_shard_index(shard, broadcast_stats.get()), lengths, window
        )
        lengths = lengths[order]
        ids = np.insert(
            encoded.take(order).flatten().to_numpy(),
            np.cumsum(lengths - 1),
            separator_id,
        )
        return _split_into_pieces(
            shard["doc_id"].take(order),
            ids,
            lengths,
            window,
            shard["shard"][0].as_py() << 32,
        )

    texts_df = select_clean_texts(docs).withColumn("lot", xxhash64("doc_id", "text"))
    sharded_df = texts_df.mapInArrow(
        assign_shards, "doc_id long, text string, lot long, shard long"
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, PIECE_SCHEMA)


def compute_packing_order(
    index: InvertedIndex, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return a shard's document indices in packing order, breaking score ties by lowest index."""
    used_mask = np.zeros(len(lengths))
    order, used_mask[0], packed_tokens = [0], -np.inf, lengths[0]
    while len(order) < len(lengths):
        scores = index.scores(order[-1]) + used_mask
        sequence_end = packed_tokens + window - packed_tokens % window
        while packed_tokens < sequence_end and len(order) < len(lengths):
            best_doc = scores.argmax()
            order.append(best_doc)
            scores[best_doc] = used_mask[best_doc] = -np.inf
            packed_tokens += lengths[best_doc]
    return np.array(order)


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``lengths`` for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return pieces_df.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def build_shard_index(shard: pa.Table, stats: CorpusStatistics) -> InvertedIndex:
    """Build an inverted index of a shard's texts, with BM25 weights from corpus-wide statistics."""
    hasher, batch_results = SpanHasher(), []
    for batch in slice_batches(shard.to_batches(), "text"):
        word_hashes, n_words = hasher.words(batch["text"])
        terms, term_freqs, n_terms = term_counts(word_hashes, n_words)
        weights = stats.idf[terms] * stats.saturation(
            term_freqs, np.repeat(n_words, n_terms)
        )
        batch_results.append((terms, weights, n_terms))
    return InvertedIndex(*map(np.concatenate, zip(*batch_results)))


def _split_into_pieces(
    doc_ids: pa.ChunkedArray,
    ids: np.ndarray,
    lengths: np.ndarray,
    window: int,
    first_seq_id: int,
) -> pa.Table:
    """Split a shard's token ids at every document and sequence boundary."""
    offsets = lengths_to_offsets(lengths)
    boundaries = sorted_distinct(
        np.concatenate([offsets, np.arange(0, offsets[-1], window)])
    )
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": sizes,
            "doc_tokens": lengths[doc_indices],
            "sequence_id": first_seq_id + starts // window,
            "offset": starts % window,
            "ids": pack_column(ids.astype("<i4", copy=False), sizes),
        }
    )
