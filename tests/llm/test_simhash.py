"""Tests for SimHash groups, the Gray-order index and connected components against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from chalkline.llm.components import connected_components
from chalkline.llm.dedup import simhash
from chalkline.llm.dedup.hamming import GrayIndex, gray_ranks
from chalkline.llm.dedup.jobs import simhash_duplicates
from chalkline.llm.dedup.simhash import (
    drop_near_duplicates,
    fingerprint_groups,
    simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    reference_connected_components,
    generate_text,
)
from tests.support import read_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    close_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(close_pairs)


def make_clustered_fingerprints(n, seed=0):
    """Generate ``n`` fingerprints, with a third in one large cluster and the rest in small clusters."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n // 6)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(n)
    ]
    return [
        (rng.choice(centres) if i % 3 else centres[0]) ^ mask
        for i, mask in enumerate(flip_masks)
    ]


def test_gray_ranks_invert_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64)
    assert (gray_ranks(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


def test_index_finds_each_close_pair_once_and_prunes_comparisons(monkeypatch):
    monkeypatch.setattr("chalkline.llm.dedup.hamming.FRONTIER", 500)
    fingerprints = np.array(make_clustered_fingerprints(6000), np.uint64)
    groups = np.arange(6000) % 7 // 6
    index = GrayIndex(fingerprints, groups)
    actual_pairs = sorted(
        (min(pair), max(pair))
        for left, right in index.close_pairs(3)
        for pair in zip(left, right)
    )
    is_close = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3) & (
        groups[:, None] == groups
    )
    assert actual_pairs == list(zip(*np.nonzero(np.triu(is_close, 1))))
    assert index.comparisons < len(fingerprints) ** 2 / 4


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(3, 10_000), (3, 60), (0, 10), (6, 10_000)]
)
def test_groups_are_independent_of_bucket_splitting(spark, max_distance, bucket_rows):
    fingerprints = dict(enumerate(make_clustered_fingerprints(600)))
    signed = np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(zip(fingerprints, signed)), "doc_id long, fingerprint long"
    )
    groups = collect_by_id(
        fingerprint_groups(fingerprints_df, max_distance, bucket_rows)
    )
    assert {id_: row.component_id for id_, row in groups.items()} == reference_groups(
        fingerprints, max_distance
    )


@pytest.mark.parametrize("task_links", [30, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, task_links):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(150)] + [
        (2000, leaf) for leaf in range(1000, 1300)
    ]
    edges += [tuple(rng.sample(range(-300, -1), 2)) for _ in range(160)]
    components_df = connected_components(
        spark.createDataFrame([*edges, *edges[:9]], "left long, right long"), task_links
    )
    assert {
        node: row.component_id
        for node, row in collect_by_id(components_df, "node").items()
    } == reference_connected_components(edges)


def test_edge_case_fingerprints_and_groups_match_reference(spark):
    base = generate_text(5, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        "one two",
        "ONE\ttwo",
        "É b c d",
        "é b c d",
        base,
        f"{base} more",
        generate_text(6, 70_000),
    ]
    fingerprints = {id_: reference_fingerprint(text) for id_, text in enumerate(texts)}
    groups = collect_by_id(simhash_groups(make_documents(spark, texts)))
    assert {id_: row.fingerprint % 2**64 for id_, row in groups.items()} == fingerprints
    assert {id_: row.component_id for id_, row in groups.items()} == reference_groups(
        fingerprints
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(2, 50),
        None,
        "",
        generate_text(3, 50),
    ]
    docs = make_documents(spark, texts, [4, 4, 9, 5, 7, 6, None])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(collect_by_id(deduped_df)) == {4, 5, 6, None}
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_dedup_is_order_independent_and_drops_null_id_rows_only_if_duplicates(spark):
    text_with_id, duplicate_text, unique_text, draft, revision = (
        generate_text(seed, 50) for seed in range(5)
    )
    texts = [
        text_with_id,
        text_with_id,
        duplicate_text,
        duplicate_text,
        unique_text,
        draft,
        revision,
    ]
    ids = [None, 8, None, None, None, 3, 3]
    forward_result, reversed_result = (
        sorted((row.text, row.doc_id) for row in drop_near_duplicates(docs).collect())
        for docs in (
            make_documents(spark, texts, ids, 1),
            make_documents(spark, texts[::-1], ids[::-1], 1),
        )
    )
    assert forward_result == reversed_result and len(forward_result) == 4
    assert {(text_with_id, 8), (duplicate_text, None), (unique_text, None)} < set(
        forward_result
    )


def test_simhash_duplicates_job_on_sample_data(spark, larger_sample):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in read_rows(larger_sample, "documents")
    }
    groups = reference_groups(fingerprints)
    assert collect_by_id(simhash_duplicates(spark, larger_sample)) == {
        i: (i, f"{fingerprints[i]:016x}", groups[i]) for i in fingerprints
    }


@pytest.mark.parametrize("shingle_words", [1, 3, 7])
def test_batch_fingerprints_match_single_text_fingerprints(shingle_words):
    rng = np.random.default_rng(11)
    # Synthetic texts: one word of each length, random bytes, and texts on either side of the short-text size limit.
    texts = [
        b"",
        b" \t\n",
        *[bytes(range(40, 40 + n)) for n in range(70)],
        *map(rng.bytes, range(0, 900, 7)),
    ]
    texts += [b"\x0ba\x0c\rbc  d \x1c e\x85f\n", b"a " * 64_000, b"a " * 70_000, b""]
    for batch in (texts, texts[:2], []):
        batch_fingerprints = simhash.fingerprint_batch(batch, shingle_words).tolist()
        assert batch_fingerprints == [
            simhash.fingerprint(text, shingle_words) for text in batch
        ]
