"""Exact top-k search by integer inner product, with one M-tree per shard of the vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from chalkline.llm.arrays import to_matrix
from chalkline.llm.vectors.columns import all_finite, as_doubles
from chalkline.llm.vectors.mtree import MTree
from chalkline.operators.ranking import top_per_group

# Approximate number of vectors (shard) and queries (block) processed together in one task.
SHARD_ROWS, BLOCK_ROWS = 16_384, 16_384

_MAX_SQUARED_NORM = 2.0**62
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings_df: DataFrame, scale: int) -> DataFrame:
    """Quantize embeddings with ``floor(scale * x)``, returning one ``vector`` per ``vec_id``.

    Drops rows with a null id, vectors that are null or have a null or non-finite component, and vectors
    with a scaled norm of 2**31 or more, whose scores could overflow a long. Duplicate ids keep the
    lexicographically smallest vector.
    """
    scaled = transform(as_doubles("embedding"), lambda value: value * scale)
    sq_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings_df.filter(
        col("vec_id").isNotNull() & all_finite(scaled) & (sq_norm < _MAX_SQUARED_NORM)
    )
    vectors_df = valid_df.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    return vectors_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_inner_products(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Ties are broken by lower id, a query never
    matches its own id, and shorter vectors are treated as zero-padded. Every query block searches every
    shard, and each shard-block pair emits at most ``k`` rows per query.
    """
    if k < 1:
        raise ValueError(f"At least one match must be asked for, not {k}.")
    n_shards = vectors_df.count() // shard_rows + 1
    n_blocks = queries_df.count() // block_rows + 1

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        bucket = pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int").alias(bucket_col)
        return df.select(
            "vec_id",
            "vector",
            bucket,
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        )

    shards = bucket_and_replicate(
        vectors_df, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    blocks = bucket_and_replicate(
        queries_df, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    matches_df = shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k),
        "query_id long, vec_id long, score long",
    )
    top_k_df = top_per_group(
        matches_df, ["query_id"], ["score", "vec_id"], k, descending=["score"]
    )
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not len(shard) or not len(block):
        return _MATCH_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    vectors = to_matrix(shard["vector"])
    self_rows = np.searchsorted(vec_ids, query_ids).clip(max=len(vec_ids) - 1)
    queries = to_matrix(block["vector"], vectors.shape[1])
    rows, scores = MTree(vectors).search(
        queries, k, np.where(vec_ids[self_rows] == query_ids, self_rows, -1)
    )
    found = rows >= 0
    return pa.table(
        [query_ids[np.nonzero(found)[0]], vec_ids[rows[found]], scores[found]],
        schema=_MATCH_SCHEMA,
    )
