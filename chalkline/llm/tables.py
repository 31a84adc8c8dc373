"""Readers for the corpus tables in a ``source`` directory, and tokenizer path resolution."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{source}/documents.parquet")


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels by ``doc_id``. Only some documents are labeled."""
    return spark.read.parquet(f"{source}/labels.parquet")


def read_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{source}/embeddings.parquet")


def tokenizer_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the path of the default tokenizer under ``TOKENIZER_DIR``."""
    if path:
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
