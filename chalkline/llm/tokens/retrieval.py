"""BM25 retrieval: corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from chalkline.llm.hashing import SpanHasher, buckets, combine_hashes, mix_hashes
from chalkline.llm.tasks import slice_batches, select_clean_texts

# Words are hashed into term buckets and documents into topic buckets, so the statistics have a fixed size.
TERM_BITS, TOPIC_BITS = 20, 16
# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# All counters share one array: document frequency per term, bytes per topic, documents per topic, then total words.
_SECTION_OFFSETS = np.cumsum([1 << TERM_BITS, 1 << TOPIC_BITS, 1 << TOPIC_BITS])
_NUM_COUNTERS = _SECTION_OFFSETS[-1] + 1
_COMMON_TERM_FRACTION = 1 / 12


def term_counts(
    word_hashes: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's distinct terms, their term frequencies, and its distinct term count."""
    keys = np.sort(
        parent_indices(n_words) << TERM_BITS | buckets(word_hashes, TERM_BITS)
    )
    starts, term_freqs = find_runs(keys)
    keys = keys[starts]
    terms = (keys & ((1 << TERM_BITS) - 1)).astype(np.int32)
    return terms, term_freqs, np.bincount(keys >> TERM_BITS, minlength=len(n_words))


def minhash_topics(word_hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Bucket documents by the MinHash of their word bigrams. Collision probability approximates Jaccard similarity."""
    offsets = lengths_to_offsets(n_words)
    has_words = n_words > 0
    next_hashes = np.roll(word_hashes, -1)
    next_hashes[offsets[1:][has_words] - 1] = 0
    min_hashes = np.zeros(len(n_words), np.uint64)
    min_hashes[has_words] = np.minimum.reduceat(
        combine_hashes(word_hashes, next_hashes), offsets[:-1][has_words]
    )
    return buckets(mix_hashes(min_hashes), TOPIC_BITS)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics for BM25 scoring and shard assignment (about 5 MB)."""

    idf: np.ndarray
    mean_words: float
    topic_bytes: np.ndarray
    topic_documents: np.ndarray

    def saturation(self, term_freqs: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the BM25 term frequency weights, before ``idf``, for documents of length ``n_words``."""
        return (
            term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * n_words / self.mean_words))
        )


def compute_corpus_statistics(docs: DataFrame) -> CorpusStatistics:
    """Compute statistics over the full corpus. Each task pre-aggregates, emitting one row per nonzero counter."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        counters = np.zeros(_NUM_COUNTERS, np.int64)
        doc_freqs, topic_bytes, topic_documents, total_words = np.split(
            counters, _SECTION_OFFSETS
        )
        for batch in slice_batches(batches, "text"):
            word_hashes, n_words = hasher.words(batch["text"])
            topics = minhash_topics(word_hashes, n_words)
            np.add.at(doc_freqs, term_counts(word_hashes, n_words)[0], 1)
            np.add.at(topic_bytes, topics, pc.binary_length(batch["text"]).to_numpy())
            np.add.at(topic_documents, topics, 1)
            total_words += len(word_hashes)
        slots = np.flatnonzero(counters)
        yield pa.record_batch({"slot": slots, "amount": counters[slots]})

    partial_counts_df = (
        select_clean_texts(docs)
        .select("text")
        .mapInArrow(aggregate_partition, "slot long, amount long")
    )
    totals = (
        partial_counts_df.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    )
    counters = np.zeros(_NUM_COUNTERS, np.int64)
    counters[totals["slot"].to_numpy()] = totals["amount"].to_numpy()
    doc_freqs, topic_bytes, topic_documents, (total_words,) = np.split(
        counters, _SECTION_OFFSETS
    )
    n_documents = topic_documents.sum()
    idf = np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
        np.float32
    )
    return CorpusStatistics(
        idf, max(total_words, 1) / max(n_documents, 1), topic_bytes, topic_documents
    )


class InvertedIndex:
    """Per-shard index from each term to a posting list of documents and their BM25 weights.

    Posting lists of common terms are stored as dense rows with one weight per document, which are faster to sum.
    """

    def __init__(self, terms: np.ndarray, weights: np.ndarray, n_terms: np.ndarray):
        keys = np.sort(terms.astype(np.int64) << 32 | np.arange(len(terms)))
        order = keys & 0xFFFFFFFF
        self._offsets = lengths_to_offsets(n_terms)
        self._documents = parent_indices(n_terms)[order]
        self._weights = weights[order]
        self._starts, self._sizes = find_runs(keys >> 32)
        self._list_of = np.empty(len(terms), np.int32)
        self._list_of[order] = parent_indices(self._sizes)

        common_terms = np.flatnonzero(
            self._sizes > len(n_terms) * _COMMON_TERM_FRACTION
        )
        postings = concat_ranges(self._starts[common_terms], self._sizes[common_terms])
        self._rows = np.zeros((len(common_terms), len(n_terms)), np.float32)
        self._rows[
            parent_indices(self._sizes[common_terms]), self._documents[postings]
        ] = self._weights[postings]
        self._starts[common_terms], self._sizes[common_terms] = (
            np.arange(len(common_terms)),
            0,
        )

    def scores(self, doc_index: int) -> np.ndarray:
        """Return the BM25 score of every document, using all terms of document ``doc_index`` as the query."""
        list_indices = self._list_of[
            self._offsets[doc_index] : self._offsets[doc_index + 1]
        ]
        starts = self._starts[list_indices]
        sizes = self._sizes[list_indices]
        postings = concat_ranges(starts, sizes)
        common_scores = self._rows[starts[sizes == 0]].sum(axis=0)
        return common_scores + np.bincount(
            self._documents[postings], self._weights[postings], len(common_scores)
        )
