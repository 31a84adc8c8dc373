"""Evaluation of the betting line as a baseline predictor for model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chalkline.functions.games import is_win, spread
from chalkline.functions.logic import all_filled
from chalkline.operators.metrics import (
    area_under_curve,
    confusion_counts,
    rmse,
    roc_curve,
)
from chalkline.plans.archive.records import SCORE_COLUMNS
from chalkline.sources.tables import read_archive


def betting_line_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compute the betting line's RMSE and confusion matrix counts per season, over both sides of every game."""
    expected_spread = col("expected")
    return (
        _read_games_with_line(spark, source)
        .groupBy("season")
        .agg(
            count("*").alias("games"),
            rmse(col("spread"), expected_spread).alias("rmse"),
            *confusion_counts(col("win"), is_win(expected_spread)),
        )
    )


def betting_line_roc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact ROC curve of the betting line as a win predictor, with one point per distinct line."""
    return roc_curve(_read_games_with_line(spark, source), "win", "expected").drop(
        "wins", "non_wins", "area"
    )


def betting_line_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the betting line's exact ROC AUC per league and season."""
    group_cols = ["league_id", "season"]
    return area_under_curve(
        roc_curve(_read_games_with_line(spark, source), "win", "expected", group_cols),
        group_cols,
    )


def _read_games_with_line(spark: SparkSession, source: str) -> DataFrame:
    """Read played games with a betting line. A favourite's line is negative, so the ``expected`` spread negates it."""
    columns = (*SCORE_COLUMNS, "vegas_spread")
    games = read_archive(spark, source, *columns).filter(all_filled(columns))
    return games.withColumns(
        {
            "spread": spread(),
            "win": is_win(spread()),
            "expected": 0 - col("vegas_spread"),
        }
    )
