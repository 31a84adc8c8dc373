"""Tests for suffix arrays and repeated passage removal against brute-force references."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from chalkline.llm.dedup.jobs import repeated_passages
from chalkline.llm.dedup.passages import (
    remove_repeated_passages,
    strip_repeated_passages,
)
from chalkline.llm.dedup.suffix_array import lcp_array, suffix_array
from chalkline.llm.tasks import SLICE_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support import final_plan, read_rows


def reference_passage_removal(texts, length):
    """Yield the maximal removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if ngram_counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def assert_matches_brute_force(spark, texts, length, ids=None, **size_options):
    expected = dict(zip(texts, reference_passage_removal(texts, length)))
    rows = remove_repeated_passages(
        make_documents(spark, texts, ids), length, **size_options
    ).collect()
    assert Counter(row.document.text for row in rows) == Counter(texts)
    for row in rows:
        assert (row.spans, b"".join(row.kept)) == expected[row.document.text]


@settings(max_examples=300, deadline=None)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from(b"\0aazzzzz\xff"), max_size=90).map(bytes),
    st.integers(1, 4),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, repeats):
    text *= repeats
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected], expected)
    ]
    assert lcp_array(data, suffix_order).tolist() == expected_lcp


def test_matches_respect_min_length_and_document_boundaries(spark):
    shared, near_miss, split_passage = (
        generate_text(seed, 200, "abcdefgh") for seed in (1, 2, 3)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{shared[:400]}>",
        f"({shared[:400]})",
        f"<{near_miss[:399]}>",
        f"({near_miss[:399]})",
        split_passage[:250],
        split_passage[250:500],
        split_passage[:500],
        "x" * 400,
        "y" * 401,
        f"{generate_text(4, 100)} | {generate_text(5, 100)} | {generate_text(4, 100)}",
        f"{generate_text(6, 60_000, 'abcdefgh')[: SLICE_BYTES - 700]} {generate_text(7, 300)} {generate_text(8, 30_000)} {generate_text(4, 100)}",
        generate_text(7, 300),
    ]
    assert_matches_brute_force(spark, texts, 400, block_bytes=3000)


@pytest.mark.parametrize("length", [1, 12])
def test_handles_highly_repetitive_texts(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 60))) for _ in range(40)]
    assert_matches_brute_force(
        spark, [*texts, "q"], length, block_bytes=500, anchor_segments=4
    )


def test_splitting_skewed_anchors_preserves_all_matches(spark):
    line = generate_text(1, 25)
    passage = generate_text(2, 90)
    texts = [
        f"{generate_text(n, 60)}\n{line}\n{generate_text(n // 2 + 500, 50)} {passage} {generate_text(-n, 70)}"
        for n in range(10, 70)
    ]
    assert_matches_brute_force(
        spark, [*texts, *texts[:3]], 400, block_bytes=20_000, anchor_segments=5
    )


def test_handles_duplicates_null_ids_and_empty_input(spark):
    texts = [
        generate_text(1, 99),
        generate_text(1, 99),
        generate_text(2, 99),
        f"{generate_text(3, 99)} {generate_text(4, 99)}",
        generate_text(4, 99),
        generate_text(5, 99),
    ]
    assert_matches_brute_force(spark, texts, 400, ids=[1, 1, 2, 2, None, None])
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_stripping_preserves_schema_and_character_boundaries(spark):
    passage = generate_text(1, 99, "abcdefgh") * 2
    texts = [
        f"one {passage}é end",
        f"two,{passage}è end",
        f"\n{passage}",
        None,
        "",
        "alone",
    ]
    docs = make_documents(spark, texts).withColumn("n_chars", lit(-1).cast("long"))
    stripped_df = strip_repeated_passages(docs)
    assert stripped_df.dtypes == docs.dtypes
    assert {
        id_: (row.text, row.n_chars, row.spans)
        for id_, row in collect_by_id(stripped_df).items()
    } == {
        0: ("one  end", 8, "extra"),
        1: ("two, end", 8, "extra"),
        3: (None, -1, "extra"),
        4: ("", -1, "extra"),
        5: ("alone", -1, "extra"),
    }


def test_reassembly_avoids_python_udfs_and_drops_only_invalid_utf8(spark):
    # Synthetic texts with deliberately malformed UTF-8.
    fragments = [
        *map(str.encode, "ab\x01\ufffdé€😀"),
        *map(bytes.fromhex, "80 a0 bf c0 c3 e0 ed ef f0 f4".split()),
    ]
    rng = random.Random(5)
    passage = generate_text(1, 200, "abcdefgh").encode()
    texts = [
        passage.join(b"".join([b"x", *rng.choices(fragments, k=12)]) for _ in "12")
        + b"x"
        for _ in range(60)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    docs = docs.withColumn("text", col("text").cast("string"))
    rows = remove_repeated_passages(docs).select("document.doc_id", "kept").collect()
    stripped_df = strip_repeated_passages(docs)
    assert "EvalPython" not in final_plan(stripped_df)
    assert dict(stripped_df.collect()) == {
        id_: "".join(part.decode(errors="ignore") for part in parts)
        for id_, parts in rows
    }


def test_repeated_passages_job_on_sample_data(spark, sample):
    docs = read_rows(sample, "documents")
    rows_by_id = collect_by_id(repeated_passages(spark, sample))
    for doc, (spans, remaining) in zip(
        docs, reference_passage_removal([doc["text"] for doc in docs], 400)
    ):
        n_bytes = len(doc["text"].encode())
        assert rows_by_id[doc["doc_id"]] == (
            doc["doc_id"],
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
