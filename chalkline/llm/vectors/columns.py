"""Column expressions over embeddings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit


def as_doubles(embedding_col: str) -> Column:
    """Cast the embedding column to ``array<double>``."""
    return col(embedding_col).cast("array<double>")


def all_finite(vector: Column) -> Column:
    """Check that a vector is not null and has no null, NaN or infinite components."""
    return coalesce(
        forall(vector, lambda value: F.abs(value) < float("inf")), lit(False)
    )
