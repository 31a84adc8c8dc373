"""Classifier jobs over the ``documents`` and ``labels`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from chalkline.llm.filters.licences import train_licence_model
from chalkline.llm.filters.quality import QualityModel, train_quality_model
from chalkline.llm.filters.toxicity import ToxicityModel, train_toxicity_model
from chalkline.llm.tables import read_documents, read_labels

THRESHOLD = 0.5
# Per label: the number of folds, and the fold held out from training for evaluation.
HOLDOUT_FOLDS = {"quality": (3, 1), "toxic": (5, 0)}


def quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train the quality classifier, excluding its held-out fold."""
    return train_quality_model(
        read_documents(spark, source), _read_training_labels(spark, source, "quality")
    )


def toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train the toxicity classifier, excluding its held-out fold."""
    return train_toxicity_model(
        read_documents(spark, source), _read_training_labels(spark, source, "toxic")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and held-out flag."""
    return _select_predictions(
        quality_model(spark, source).score(read_documents(spark, source)), "quality"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being toxic, predicted label and held-out flag."""
    return _select_predictions(
        toxicity_model(spark, source).score(read_documents(spark, source)), "toxic"
    )


def licence_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return the licence family detected in each document's notices, or ``unknown``."""
    docs = read_documents(spark, source)
    return train_licence_model(docs).scan(docs)


def _is_held_out(label: str) -> Column:
    n_folds, holdout_fold = HOLDOUT_FOLDS[label]
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == holdout_fold


def _read_training_labels(spark: SparkSession, source: str, label: str) -> DataFrame:
    return (
        read_labels(spark, source)
        .filter(~_is_held_out(label))
        .select("doc_id", col(label).alias("label"))
    )


def _select_predictions(scored: DataFrame, label: str) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
