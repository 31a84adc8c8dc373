"""Filter, deduplicate and pack raw documents into training sequences.

    python corpus_pipeline.py --source /data/tables --output /data/corpus

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chalkline.llm.dedup.passages import strip_repeated_passages
from chalkline.llm.dedup.simhash import drop_near_duplicates
from chalkline.llm.filters.jobs import THRESHOLD, quality_model, toxicity_model
from chalkline.llm.filters.quality import QualityModel
from chalkline.llm.filters.toxicity import ToxicityModel
from chalkline.llm.tables import read_documents
from chalkline.llm.tokens.jobs import training_pieces
from chalkline.session import build_session
from chalkline.sources.sinks import write_table
from chalkline.workspace import output_folder

# Catches passages of over 50 words averaging at least three letters, but not a single line of boilerplate.
PASSAGE_BYTES = 200


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return _filter_by_prediction(docs, quality_model(spark, sf_dir), verdict=True)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return _filter_by_prediction(docs, toxicity_model(spark, sf_dir), verdict=False)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one document per SimHash group. Null, empty and blank texts form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages and drop documents that have no content left."""
    return strip_repeated_passages(docs, PASSAGE_BYTES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token IDs."""
    return training_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's result is written to ``output/<stage>`` and read by the next."""
    docs = read_documents(spark, sf_dir)
    output_dir = output_folder(spark, output)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


def _filter_by_prediction(
    docs: DataFrame, model: QualityModel | ToxicityModel, verdict: bool
) -> DataFrame:
    """Keep rows whose prediction equals ``verdict``. Rows are scored independently, treating null text as empty."""
    score_column = f"score_{uuid.uuid4().hex}"
    return (
        model.score(docs, score_column)
        .filter((col(score_column) >= THRESHOLD) == verdict)
        .drop(score_column)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder that gets one table per stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)
