"""Tests for retrieval packing: lossless round trips, fully packed sequences and BM25 scoring."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chalkline.llm.tokens.jobs import retrieval_packing
from chalkline.llm.tokens.packing import (
    assemble_sequences,
    pack_documents,
    build_shard_index,
)
from chalkline.llm.tokens.retrieval import compute_corpus_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import read_rows


def ids_by_group(pieces, group_col, offset_col):
    """Concatenate each group's token IDs in offset order, asserting that its pieces are contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == len(groups[piece[group_col]])
        groups[piece[group_col]] += np.frombuffer(piece.ids, "<u4").tolist()
    return groups


@pytest.mark.parametrize("window", [1, 64, 4096])
def test_packing_is_lossless_and_fills_all_but_last_sequence_per_shard(
    spark, library_ids, window
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 5000),
        *[generate_text(seed % 40, 30) for seed in range(60)],
    ]
    doc_ids = [None, *range(1, len(texts))]
    packed_df = pack_documents(
        make_documents(spark, texts, doc_ids), window, 2, shard_bytes=12_000
    )
    pieces = packed_df.collect()
    assert ids_by_group(pieces, "doc_id", "start") == {
        id_: [*library_ids(text), 2] for id_, text in zip(doc_ids, texts)
    }
    sequences = ids_by_group(pieces, "sequence_id", "offset")
    assert len({seq_id >> 32 for seq_id in sequences}) > 2
    assert all(
        len(ids) == window or len(ids) < window and seq_id + 1 not in sequences
        for seq_id, ids in sequences.items()
    )
    assembled = assemble_sequences(packed_df).collect()
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    } == sequences


def test_bm25_scores_use_global_corpus_statistics(spark):
    texts = [generate_text(seed, 5 + 3 * seed, ("a", "b", "c")) for seed in range(20)]
    index = build_shard_index(
        pa.table({"text": texts[:8]}),
        compute_corpus_statistics(make_documents(spark, texts)),
    )
    term_freqs = [Counter(text.split()) for text in texts]
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def score_term(term, tf):
        doc_freq = sum(term in doc_tf for doc_tf in term_freqs)
        idf = math.log(1 + (len(term_freqs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
        )

    assert index.scores(3) == pytest.approx(
        [sum(score_term(term, tf) for term in term_freqs[3]) for tf in term_freqs[:8]],
        1e-5,
    )


def test_sequence_stays_on_seed_topic_until_exhausted(spark):
    topic_syllables = [("ka", "lo"), ("mi", "ne"), ("ru", "ti")]
    texts = [generate_text(seed, 40, topic_syllables[seed % 3]) for seed in range(45)]
    pieces = (
        pack_documents(make_documents(spark, texts), 256, 2)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    seed_topics = {
        piece.sequence_id: piece.doc_id % 3 for piece in pieces if piece.offset == 0
    }
    last_index_by_topic = {piece.doc_id % 3: i for i, piece in enumerate(pieces)}
    for i, piece in enumerate(pieces):
        topic = seed_topics[piece.sequence_id]
        assert piece.doc_id % 3 == topic or i > last_index_by_topic[topic]


def test_duplicates_spread_across_shards_independently_of_partitioning(spark):
    texts = [generate_text(0, 50)] * 300
    single_partition_df, multi_partition_df = (
        pack_documents(
            make_documents(spark, texts, partitions=n), 512, 2, shard_bytes=20_000
        )
        for n in (1, 7)
    )
    pieces = single_partition_df.collect()
    assert sorted(pieces) == sorted(multi_partition_df.collect())
    assert (
        max(
            Counter(
                piece.sequence_id >> 32 for piece in pieces if piece.start == 0
            ).values()
        )
        < 60
    )


def test_packing_keeps_duplicate_rows_and_handles_empty_input(spark, library_ids):
    pieces = pack_documents(
        make_documents(spark, ["same row"] * 3, [7] * 3), 64, 2
    ).collect()
    assert [(piece.doc_id, piece.length) for piece in pieces] == [
        (7, len(library_ids("same row")) + 1)
    ] * 3
    assert pack_documents(make_documents(spark, []), 64, 2).collect() == []


def test_retrieval_packing_job_on_sample_data(spark, sample, library_ids):
    token_ids = {
        doc["doc_id"]: np.array([*library_ids(doc["text"]), 2], "<u4")
        for doc in read_rows(sample, "documents")
    }
    pieces = retrieval_packing(spark, sample).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) == math.ceil(
        total_tokens / 4096
    )
