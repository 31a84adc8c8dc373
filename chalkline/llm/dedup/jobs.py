"""Duplicate detection jobs for the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from chalkline.llm.dedup.passages import remove_repeated_passages
from chalkline.llm.dedup.simhash import simhash_groups
from chalkline.llm.tables import read_documents


def simhash_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum ``doc_id`` in its near-duplicate group."""
    groups = simhash_groups(read_documents(spark, source))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes in repeated passages of at least 400 bytes, and checksum the remaining bytes."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    retained_bytes = array_join(col("kept").cast("array<string>"), "").cast("binary")
    return remove_repeated_passages(
        read_documents(spark, source).select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(retained_bytes, 256).alias("kept_sha256"),
    )
