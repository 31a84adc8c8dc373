"""Tokenization jobs over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from chalkline.llm.tables import read_documents
from chalkline.llm.tokens.bpe import round_trip
from chalkline.llm.tokens.counting import count_tokens
from chalkline.llm.tokens.packing import pack_documents

CONTEXT_LIMIT = 2048
WINDOW, SEPARATOR_ID = 4096, 2


def token_counts(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 2,048-token context limit."""
    counts_df = count_tokens(read_documents(spark, source), tokenizer)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def bpe_digests(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Compute checksums of each document's token ids and decoded text, for comparing tokenizations."""
    return round_trip(read_documents(spark, source), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each piece with a checksum of its ``ids``."""
    pieces_df = pack_documents(docs, WINDOW, SEPARATOR_ID, tokenizer)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def retrieval_packing(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack related documents into 4,096-token sequences and return each piece's position, without its ``ids``."""
    return training_pieces(read_documents(spark, source), tokenizer).drop("ids")
