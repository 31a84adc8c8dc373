"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "It's THEY'RE we'll 'r 're' ''s !'s 'l'll 'v. don't'",
    "ΟΔΟΣ İstanbul Straße e\N{COMBINING ACUTE ACCENT} J\N{COMBINING CARON} ﬁ Ⅻ ½ 123 4.5e-3",
    "<|endoftext|> x<|startoftext|>'s <|ENDOFTEXT|> <|endoftext|>\N{COMBINING LONG SOLIDUS OVERLAY} <|endoftext",
    "日本語のテキスト、한국어 \N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A} \N{GRINNING FACE} \U0010ffff",
    "no\xa0break\N{EM SPACE}em\x85next\x1cfile\x00nul\N{ZERO WIDTH SPACE}zero",
    "a" * 3000 + " " + "ab" * 700 + "!" * 999,
    "back\\slash </w> word</w>",
]


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ne", "ru", "sé", "ti", "vo", "za", "ñu"),
):
    """Generate a text of random pseudo-words. Texts from different seeds share words but no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(spark, texts, ids=None, partitions=3):
    """Build a DataFrame of ``texts``, with extra columns whose names collide with those the operators use."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    colliding_cols = (
        "score",
        "fingerprint",
        "component_id",
        "spans",
        "data",
        "document",
        "shard",
        "ids",
        "label",
        "family",
    )
    columns |= {
        name: pa.array(["extra"] * len(texts), pa.string()) for name in colliding_cols
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_connected_components(edges):
    """Map each node in ``edges`` to the smallest node ID in its connected component."""
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
