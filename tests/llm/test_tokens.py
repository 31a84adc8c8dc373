"""Tests for token encoding, decoding and counting, using the ``tokenizers`` library as the reference."""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm.tokens import bpe, jobs
from chalkline.llm.tokens.bulk import BulkCodec
from chalkline.llm.tokens.counting import (
    count_tokens_batch,
    count_tokens,
    build_transition_maps,
)
from chalkline.llm.tokens.transducer import CountingTransducer
from chalkline.llm.tokens.vocabulary import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support import read_rows

FRAGMENTS = st.sampled_from(
    [*"'''srevlldtm aaeE!.1½\n\N{COMBINING ACUTE ACCENT}İΣé", "<|endoftext|>", "ing"]
)
TEXTS = st.lists(
    st.text(max_size=30) | st.lists(FRAGMENTS, max_size=40).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module", params=[bpe.Codec, BulkCodec])
def codec(request):
    return request.param(read_tokenizer())


@pytest.fixture(scope="module")
def machine():
    return CountingTransducer(read_tokenizer())


def test_merges_apply_by_rank_then_position_and_skip_stale_pairs():
    assert bpe.merge_symbols([1, 1, 1], {(1, 1): (0, 5)}) == [5, 1]
    assert bpe.merge_symbols([1, 2, 3], {(1, 2): (1, 5), (2, 3): (0, 6)}) == [1, 6]
    assert bpe.merge_symbols(
        [1, 2, 3], {(1, 2): (1, 5), (2, 3): (0, 6), (1, 6): (2, 7)}
    ) == [7]


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.sampled_from([1, 3, 16]))
def test_encode_decode_and_count_match_reference(
    codec, machine, library, library_ids, texts, chunk_size
):
    expected = [library_ids(text) for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == library.decode_batch(
        expected, skip_special_tokens=False
    )
    assert count_tokens_batch(machine, texts, chunk_size).tolist() == [
        len(ids) for ids in expected
    ]


def test_tokenization_matches_reference_across_unicode_scripts(
    codec, machine, library_ids
):
    code_points = [
        *range(0x3100),
        *range(0xA000, 0xD800, 7),
        *range(0xF900, 0x1FC00, 5),
    ]
    texts = [
        " ".join(f"a{chr(cp)}! {chr(cp)}" for cp in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    expected = [library_ids(text) for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected
    assert count_tokens_batch(machine, texts).tolist() == [len(ids) for ids in expected]


def test_repeated_character_chunks_have_multi_state_transition_maps(
    machine, library_ids
):
    entries, _, _ = build_transition_maps(
        machine, np.full((50, 7), ord("a"), np.uint32)
    )
    assert len(entries) > 100
    assert count_tokens_batch(machine, ["a" * 349], 7).tolist() == [
        len(library_ids("a" * 349))
    ]


def test_cache_size_limits_do_not_affect_results(
    monkeypatch, codec, machine, library_ids
):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 3)
    monkeypatch.setattr("chalkline.llm.tokens.counting.KEPT_STATES", 3)
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert codec.encode(pa.array([text])).to_pylist() == [library_ids(text)]
        assert count_tokens_batch(machine, [text]).tolist() == [len(library_ids(text))]


def test_edge_case_rows_match_reference(spark, library, library_ids):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000), "twice", "twice", "no id"]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    docs = make_documents(spark, texts, doc_ids)
    expected = {id_: library_ids(text) for id_, text in zip(doc_ids, texts)}
    encoded_df = bpe.encode(docs)
    counts = count_tokens(docs).collect()
    assert {row.doc_id: row.ids for row in encoded_df.collect()} == expected
    assert len(counts) == len(texts)
    assert {row.doc_id: row.n_tokens for row in counts} == {
        id_: len(ids) for id_, ids in expected.items()
    }
    assert {row.doc_id: row.n_bytes for row in counts} == {
        i: len((t or "").encode()) for i, t in zip(doc_ids, texts)
    }
    for row in bpe.decode(encoded_df).collect():
        assert row.text == library.decode(
            expected[row.doc_id], skip_special_tokens=False
        )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, library_ids):
    # Synthetic text with deliberately malformed UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'6FFF6B' AS STRING) AS text")
    assert bpe.encode(docs).first().ids == library_ids("o�k")


def test_decode_skips_invalid_token_ids(spark, library):
    encoded_df = spark.createDataFrame(
        [(0, None), (1, [-1, 320, None, 10**6, 321])], "doc_id long, ids array<int>"
    )
    assert [row.text for row in bpe.decode(encoded_df).orderBy("doc_id").collect()] == [
        "",
        library.decode([320, 321]),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert count_tokens(docs).collect() == bpe.round_trip(docs).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte_bpe_50k.json"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_jobs_on_sample_data(spark, sample, library, library_ids):
    counts = collect_by_id(jobs.token_counts(spark, sample))
    digests = collect_by_id(jobs.bpe_digests(spark, sample))
    for doc in read_rows(sample, "documents"):
        doc_id = doc["doc_id"]
        token_ids = library_ids(doc["text"])
        texts = [
            " ".join(map(str, token_ids)),
            library.decode(token_ids, skip_special_tokens=False),
        ]
        assert counts[doc_id] == (
            doc_id,
            len(doc["text"].encode()),
            len(token_ids),
            len(token_ids) > 2048,
        )
        assert digests[doc_id] == (
            doc_id,
            len(token_ids),
            *[sha256(text.encode()).hexdigest() for text in texts],
        )
