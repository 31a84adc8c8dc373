"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from chalkline.operators.keyed import join_lookup, with_group_stats
from chalkline.workspace import materialize_table

MAX_EDGES_PER_TASK = 500_000


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (``left``, ``right``) pair in place. ``roots`` maps each index to the smallest one in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` in ``edges`` (``left``, ``right``) with the minimum node ID in its component.

    The graph is contracted with joins: each node is mapped to the member of its neighbourhood with the
    lowest hash, which shrinks any graph by a constant factor (Boegeholz, Brand and Todor, 2020).
    The remaining graph is solved in one task once it has at most ``max_edges_per_task`` edges.
    High-degree nodes are safe because their edges are only aggregated and joined.
    """
    return _compute_components(
        edges.select("left", "right"), max_edges_per_task, depth=0
    )


def _compute_components(
    edges: DataFrame, max_edges_per_task: int, depth: int
) -> DataFrame:
    edges = materialize_table(edges.filter(col("left") != col("right")))
    if edges.count() <= max_edges_per_task:
        return edges.repartition(1).mapInArrow(
            _compute_local_components, "node long, component_id long"
        )

    endpoints = array("left", "right")
    min_endpoint = least(
        *[
            struct(xxhash64(side, lit(depth)), col(side).alias("end"))
            for side in ("left", "right")
        ]
    )
    leaders = materialize_table(
        edges.select(explode(endpoints).alias("node"), min_endpoint.alias("lowest"))
        .groupBy("node")
        .agg(F.min("lowest")["end"].alias("leader"))
    )
    for side in ("left", "right"):
        edges = (
            join_lookup(edges, leaders.toDF(side, "leader"), [side])
            .drop(side)
            .withColumnRenamed("leader", side)
        )
    contracted = edges.select(
        array_min(endpoints).alias("left"), array_max(endpoints).alias("right")
    ).distinct()
    leader_roots = _compute_components(contracted, max_edges_per_task, depth + 1).toDF(
        "leader", "root"
    )
    node_roots = join_lookup(leaders, leader_roots, ["leader"]).select(
        "node", coalesce("root", "leader").alias("root")
    )
    return with_group_stats(
        materialize_table(node_roots), ["root"], component_id=F.min("node")
    ).drop("root")


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.column_stack([batch["left"], batch["right"]]) for batch in batches
    ]:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_roots(roots, endpoints[::2], endpoints[1::2])
        yield pa.record_batch({"node": nodes, "component_id": nodes[roots]})
