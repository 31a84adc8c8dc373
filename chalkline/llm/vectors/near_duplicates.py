"""Near-duplicate embedding detection: candidates from a pivot-permutation index, verified by cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from chalkline.llm.arrays import to_list_column, to_matrix
from chalkline.llm.components import connected_components, union_roots
from chalkline.llm.sampling import hash_sample
from chalkline.llm.vectors.columns import all_finite, as_doubles
from chalkline.llm.vectors.pivots import PivotIndex, choose_pivots, normalize_rows
from chalkline.operators.keyed import join_lookup, with_group_stats
from chalkline.workspace import materialize_table

COSINE_THRESHOLD = 0.93


def embedding_groups(
    embeddings_df: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Link and group vectors that share a ``label`` and have a cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it links to),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it has that id).
    Links have no false positives, but a few may be missed.

    A row is never linked if its id or label is null, or if its vector is null, zero or not all finite.
    Vectors of different dimensions are never linked. Exact duplicate rows link to each other.
    """
    vector = as_doubles("embedding")
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull() & all_finite(vector)
    content = when(
        is_valid & exists(vector, lambda value: value != 0),
        struct("label", "embedding"),
    )
    keyed_df = embeddings_df.select(
        col("vec_id").cast("long"), content.alias("content")
    )
    distinct_df = keyed_df.filter(col("content").isNotNull()).groupBy("content")
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    # Materialize so that every downstream read sees the same generated node ids.
    distinct_df = materialize_table(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )

    tiles_df = _assign_tiles(_with_signatures(distinct_df, threshold, index), index)
    matches_df = materialize_table(
        tiles_df.groupBy("label", "size", "pivot", "low", "high").applyInArrow(
            lambda tile: _verify_candidates(tile, threshold, index),
            "node long, root long, links long",
        )
    )
    components_df = connected_components(
        matches_df.select("node", "root").toDF("left", "right").distinct()
    )
    linked_df = (
        matches_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components_df.toDF("node", "root"), "node")
    )
    groups_df = distinct_df.join(linked_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    groups_df = with_group_stats(
        materialize_table(groups_df), ["root"], least_id=F.min("first_id")
    )

    component_id = coalesce("least_id", "vec_id")
    n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
    return join_lookup(keyed_df, groups_df, ["content"]).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_signatures(
    distinct_df: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    vectors_df = distinct_df.select("node", "copies", "content.*")
    n_pivots = index.n_pivots(distinct_df.count())
    sample = (
        hash_sample(vectors_df, "embedding", n_pivots)
        .select(as_doubles("embedding"))
        .toArrow()
    )
    pivots = distinct_df.sparkSession.sparkContext.broadcast(
        choose_pivots(to_matrix(sample[0]), n_pivots, threshold)
    )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_rows(
                to_matrix(batch["embedding"], pivots.value.shape[1]).astype(float)
            )
            signatures = index.signatures(unit_vectors, pivots.value)
            lengths = np.full(len(batch), index.signature)
            yield batch.append_column(
                "signature", to_list_column(signatures.ravel(), lengths)
            )

    return materialize_table(
        vectors_df.mapInArrow(
            add_signatures,
            f"{vectors_df.schema.toNullable().toDDL()}, signature array<int>",
        )
    )


def _assign_tiles(signatures_df: DataFrame, index: PivotIndex) -> DataFrame:
    """Add each vector to its posting lists, replicated to every tile (pair of list chunks) containing its ``part``."""
    postings_df = signatures_df.withColumn("size", size("embedding"))
    postings_df = postings_df.withColumn(
        "pivot", explode(F.slice("signature", 1, index.lists))
    )
    postings_df = with_group_stats(
        postings_df,
        ["label", "size", "pivot"],
        parts=ceil(count("*") / index.part_rows),
    )
    postings_df = postings_df.withColumn("part", pmod(xxhash64("node"), "parts"))
    postings_df = postings_df.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    return postings_df.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )


def _verify_candidates(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    """Verify a tile's candidate pairs and return each matched node's local component root and linked row count."""
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    nodes, copies, parts = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    unit_vectors = normalize_rows(to_matrix(tile["embedding"]).astype(float))
    signatures = to_matrix(tile["signature"])
    low_rows = np.flatnonzero(parts == low)
    high_rows = np.flatnonzero(parts == high)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in index.candidates(
        pivot, signatures[low_rows], signatures[high_rows]
    ):
        is_unique_pair = (left < right) | (low != high)
        left = low_rows[left[is_unique_pair]]
        right = high_rows[right[is_unique_pair]]
        if len(left):
            is_similar = _cosine_similarities(unit_vectors, left, right) >= threshold
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_roots(roots, left, right)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each candidate pair.

    Candidates form dense clusters, so one matrix product over the distinct rows is cheaper than a copy per pair.
    """
    (rows, row_inverse), (columns, column_inverse) = (
        np.unique(side, return_inverse=True) for side in (left, right)
    )
    return (unit_vectors[rows] @ unit_vectors[columns].T)[row_inverse, column_inverse]
