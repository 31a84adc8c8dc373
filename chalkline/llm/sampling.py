"""Bounded sampling for model fitting, deterministic across clusters and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``key`` hashes, sorted by hash, with the hash in column ``lot``.

    Prefiltering limits the sort to about ``2 * size`` rows. A plain top-k would collect ``size`` rows per partition.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    hashed_df = df.withColumn("lot", xxhash64(key))
    return (
        hashed_df.filter(col("lot") / 2.0**64 + 0.5 <= fraction)
        .orderBy("lot")
        .limit(size)
    )
