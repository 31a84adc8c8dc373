"""Jobs over the ``embeddings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chalkline.llm.tables import read_embeddings
from chalkline.llm.vectors.near_duplicates import embedding_groups
from chalkline.llm.vectors.search import quantize, top_inner_products
from chalkline.workspace import materialize_table

SCALE, QUERY_STEP, MATCHES = 256, 50, 5

# DuckDB equivalent of ``top_matches``, assuming all vectors have the same dimension.
TOP_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate vectors within each label, using a cosine similarity of at least 0.93."""
    return embedding_groups(read_embeddings(spark, source))


def top_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for each vector whose id is divisible by 50."""
    vectors_df = materialize_table(quantize(read_embeddings(spark, source), SCALE))
    return top_inner_products(
        vectors_df, vectors_df.filter(col("vec_id") % QUERY_STEP == 0), MATCHES
    )
