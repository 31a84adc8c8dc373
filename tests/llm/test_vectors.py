"""Tests for top-k search and embedding near-duplicate groups against brute-force references."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from chalkline.llm.vectors import jobs
from chalkline.llm.vectors.mtree import MTree
from chalkline.llm.vectors.near_duplicates import embedding_groups
from chalkline.llm.vectors.pivots import PivotIndex, normalize_rows
from chalkline.llm.vectors.search import quantize, top_inner_products
from tests.llm.corpus import collect_by_id, reference_connected_components
from tests.support import assert_same_rows

NAN, INFINITY = float("nan"), float("inf")


def make_embeddings(spark, vectors, labels=None, ids=None):
    """Build an embeddings DataFrame with extra columns that collide with the operators' internal column names."""
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
        "label": pa.array([0] * len(vectors) if labels is None else labels, pa.int32()),
    }
    columns |= dict.fromkeys(
        ("vector", "node", "content", "score"),
        pa.array(["extra"] * len(vectors), pa.string()),
    )
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def vectors_at_cosine(rng, unit_vectors, cosines):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


@pytest.mark.parametrize(
    ("size", "spread", "page_size"),
    [(1, 5, 2), (700, 2, 4), (900, 300, 32), (300, 10**8, 3)],
)
def test_mtree_returns_exact_top_k_and_breaks_ties_by_row_index(
    size, spread, page_size
):
    vectors = np.random.default_rng(size).integers(-spread, spread, (size, 5))
    query_rows = np.arange(min(size, 300))
    rows, scores = MTree(vectors, page_size).search(vectors[query_rows], 5, query_rows)
    for query, products in enumerate((vectors[query_rows] @ vectors.T).tolist()):
        expected = sorted(
            set(range(size)) - {query}, key=lambda row: (-products[row], row)
        )[:5]
        assert rows[query].tolist() == expected + [-1] * (5 - len(expected))
        assert scores[query, : len(expected)].tolist() == [
            products[row] for row in expected
        ]


def test_mtree_prunes_most_computations_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-200, 200, (40, 8))[
        rng.integers(0, 40, 8000)
    ] + rng.integers(-9, 9, (8000, 8))
    tree = MTree(vectors)
    tree.search(vectors[:100], 5, np.arange(100))
    assert tree.computations < 0.15 * 100 * 8000


def test_search_handles_edge_cases_across_shards_and_blocks(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(150, 3)).round(1).tolist()
        + [[2.0, 0.0, 1.0]] * 75
    )
    vectors += [[0.0, 0.0, 0.0], [], [3.0], [1.0, 1.0, 1.0, 9.0]]
    quantized = [
        np.floor(256 * np.float32(vector).astype(float)).astype(int).tolist()
        for vector in vectors
    ]
    invalid_vectors = [
        None,
        [1.0, None, 1.0],
        [NAN, 1.0, 1.0],
        [-INFINITY, 1.0, 1.0],
        [3e38, 1.0, 1.0],
    ]
    ids = [*range(len(vectors) + len(invalid_vectors)), None, 0]
    df = quantize(
        make_embeddings(
            spark, [*vectors, *invalid_vectors, [9.0] * 3, vectors[0]], ids=ids
        ),
        256,
    )
    expected = []
    for query, query_vec in enumerate(quantized):
        scores = [
            (-sum(a * b for a, b in zip(query_vec, other)), i)
            for i, other in enumerate(quantized)
            if i != query
        ]
        expected += [
            (query, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:5], 1)
        ]
    assert (
        sorted(top_inner_products(df, df, 5, shard_rows=60, block_rows=100).collect())
        == expected
    )


def test_top_matches_equals_sql_reference(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(
            jobs.top_matches(spark, sample),
            connection.sql(jobs.TOP_MATCHES_SQL).to_arrow_table(),
        )


@pytest.mark.parametrize("common_direction", [0.0, 1.0])
def test_recall_near_threshold_with_one_large_cluster(spark, common_direction):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(400, 64)) + common_direction)
    neighbors = vectors_at_cosine(rng, base_vectors, rng.uniform(0.92, 0.945, (400, 1)))
    cluster = vectors_at_cosine(rng, np.tile(base_vectors[0], (400, 1)), 0.99)
    vectors = np.vstack([base_vectors, neighbors * 3, cluster, cluster[:30]]).astype(
        np.float32
    )
    labels = np.concatenate(
        [np.arange(400) % 2, np.arange(400) % 2, np.zeros(430, int)]
    )
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)

    actual = embedding_groups(
        make_embeddings(spark, vectors, labels), index=PivotIndex(part_rows=100)
    )
    actual = actual.toPandas().sort_values("vec_id")
    degrees = adjacency.sum(axis=1) - 1
    components = reference_connected_components(np.argwhere(adjacency).tolist())
    assert (actual.n_links <= degrees).all()
    assert actual.n_links[degrees == 1].mean() >= 0.97
    assert actual.n_links.sum() >= 0.99 * degrees.sum()
    assert (actual.component_id == actual.vec_id.map(components)).mean() >= 0.99
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_embedding_groups_handles_edge_cases(spark):
    rotated = [[np.cos(angle), np.sin(angle), 0.0] for angle in (0.0, 0.3, 0.6)]
    singletons = [
        None,
        [0.0] * 3,
        [0.0] * 3,
        [],
        [1.0, None, 0.0],
        [NAN, 0.0, 0.0],
        [INFINITY, 0.0, 0.0],
        [1.0, 0.0],
    ]
    rows = [
        (id_, vector, 0)
        for id_, vector in enumerate([*rotated, [3e38, 0.0, 0.0], *singletons])
    ]
    rows += [
        (20, rotated[0], None),
        (21, rotated[0], None),
        (22, rotated[0], 1),
        (None, rotated[0], 0),
    ]
    rows += [(30, [0.0, 0.0, 1.0], 0)] * 2 + [(31, [0.0, 0.0, 1.0], 0)]
    ids, vectors, labels = zip(*rows)
    expected = [(0, 2, 0, True), (1, 3, 0, False), (2, 1, 0, False), (3, 2, 0, False)]
    expected += [(id_, 0, id_, True) for id_ in (*range(4, 12), 20, 21, 22, None)]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)]
    actual = embedding_groups(make_embeddings(spark, vectors, labels, ids)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings(spark, [])
    assert embedding_groups(empty_df).collect() == []
    assert (
        top_inner_products(
            quantize(empty_df, 256), quantize(empty_df, 256), 5
        ).collect()
        == []
    )


def test_deduplication_keeps_all_unrelated_sample_vectors(spark, sample):
    groups = collect_by_id(jobs.embedding_duplicates(spark, sample), "vec_id")
    assert groups == {id_: (id_, 0, id_, True) for id_ in range(len(groups))} and groups
