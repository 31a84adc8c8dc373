"""Predictions for one held-out season, from models trained on the seasons before it."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
)

from chalkline.functions.games import win_label
from chalkline.models import Ridge, classifiers, regressors
from chalkline.models.validation import season_holdout
from chalkline.operators.keyed import join_lookup
from chalkline.operators.metrics import (
    area_under_curve,
    rmse,
    roc_by_percent,
    roc_curve,
)
from chalkline.plans import LAST_SEASON
from chalkline.plans.study.features import SPREAD_INPUTS, WIN_INPUTS, study_table
from chalkline.sources.tables import TEAM_WEEK_KEY
from chalkline.workspace import materialize

SPREAD_MODELS = regressors(SPREAD_INPUTS)
WIN_MODELS = classifiers(WIN_INPUTS)


def spread_least_squares(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Predict the season's spreads with ordinary least squares."""
    return _predict_spreads(spark, source, season, "ols")


def spread_ridge(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Predict the season's spreads with ridge regression."""
    return _predict_spreads(spark, source, season, "ridge")


def spread_robust_linear(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Predict the season's spreads with a linear model robust to outliers such as blowouts and mistyped scores."""
    return _predict_spreads(spark, source, season, "robust")


def spread_single_tree(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Predict the season's spreads with a single regression tree."""
    return _predict_spreads(spark, source, season, "tree")


def spread_forest(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Predict the season's spreads with a random forest of 5 trees."""
    return _predict_spreads(spark, source, season, "random_forest")


def spread_boosted_trees(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Predict the season's spreads with 100 gradient-boosted trees."""
    return _predict_spreads(spark, source, season, "gbm")


def spread_prediction_grid(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Count games by regression model, actual spread and binned prediction, for predicted vs. actual scatter plots."""
    return (
        season_holdout(SPREAD_MODELS, study_table(spark, source), season)
        .groupBy("model", "spread", floor("score").alias("predicted_bin"))
        .agg(count("*").alias("games"))
    )


def league_spread_models(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Fit a ridge regression per league and compare its RMSE with a baseline that predicts the league's mean spread."""
    features_df = study_table(spark, source)
    actual = col("spread")
    train_df = features_df.filter(col("season") < season)
    test_df = features_df.filter(col("season") == season)
    baseline_df = train_df.groupBy("league_id").agg(
        count("*").alias("train_rows"), avg(actual).alias("mean")
    )
    scored_df = join_lookup(
        Ridge(SPREAD_INPUTS).predict_per_scope(train_df, test_df, "predicted"),
        baseline_df,
        ["league_id"],
    )
    return scored_df.groupBy("league_id", "train_rows").agg(
        count("*").alias("test_rows"),
        rmse(actual, col("predicted")).alias("rmse"),
        rmse(actual, col("mean")).alias("baseline_rmse"),
    )


def win_logistic(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Predict the season's winners with logistic regression."""
    return _predict_winners(spark, source, season, "logistic")


def win_ridge(spark: SparkSession, source: str, season: int = LAST_SEASON) -> DataFrame:
    """Predict the season's winners with a ridge classifier, which outputs a margin instead of a probability."""
    return _predict_winners(spark, source, season, "ridge").withColumnRenamed(
        "win_probability", "margin"
    )


def win_naive_bayes(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Predict the season's winners with multinomial naive Bayes."""
    return _predict_winners(spark, source, season, "naive_bayes")


def win_single_tree(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Predict the season's winners with a single decision tree."""
    return _predict_winners(spark, source, season, "tree")


def win_forest(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Predict the season's winners with a random forest of 10 trees."""
    return _predict_winners(spark, source, season, "random_forest")


def win_boosted_trees(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Predict the season's winners with 100 gradient-boosted trees."""
    return _predict_winners(spark, source, season, "gbc")


def build_confusion_table(scored_df: DataFrame) -> DataFrame:
    """Return all four confusion matrix cells for each ``model``, including those with a zero count."""
    win, predicted = col("win"), col("predicted")
    cells = [
        struct(
            win_label(lit(actual_class)).alias("actual"),
            win_label(lit(predicted_class)).alias("predicted"),
            count_if((win == actual_class) & (predicted == predicted_class)).alias(
                "games"
            ),
            count_if(win == actual_class).alias("actual_games"),
        )
        for actual_class, predicted_class in product((True, False), repeat=2)
    ]
    return (
        scored_df.groupBy("model")
        .agg(array(*cells).alias("cells"))
        .select("model", inline("cells"))
    )


def build_roc_table(scored_df: DataFrame) -> DataFrame:
    """Return the ROC curve, sampled at 1% steps of false positive rate, and the exact AUC for each ``model``."""
    curve_df = materialize(roc_curve(scored_df, "win", "score", ["model"]))
    points_df = roc_by_percent(curve_df, ["model"]).join(
        area_under_curve(curve_df, ["model"]), "model"
    )
    return points_df.select("model", "fpr_percent", "tpr", "auc", "wins", "non_wins")


def win_model_confusion(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Compute confusion matrices for the six classifiers on the held-out season."""
    return build_confusion_table(
        season_holdout(WIN_MODELS, study_table(spark, source), season)
    )


def win_model_roc(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Compute ROC curves for the six classifiers on the held-out season, to help select one for a confidence pool."""
    return build_roc_table(
        season_holdout(WIN_MODELS, study_table(spark, source), season)
    )


def _predict_spreads(
    spark: SparkSession, source: str, season: int, model: str
) -> DataFrame:
    scored_df = season_holdout(
        {model: SPREAD_MODELS[model]}, study_table(spark, source), season
    )
    return scored_df.select(
        *TEAM_WEEK_KEY, "spread", col("score").alias("predicted_spread")
    )


def _predict_winners(
    spark: SparkSession, source: str, season: int, model: str
) -> DataFrame:
    scored_df = season_holdout(
        {model: WIN_MODELS[model]}, study_table(spark, source), season
    )
    return scored_df.select(
        *TEAM_WEEK_KEY,
        "win",
        col("score").alias("win_probability"),
        col("predicted").alias("predicted_win"),
    )
