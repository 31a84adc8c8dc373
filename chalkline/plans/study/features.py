"""The study feature table (one row per played team-game, with both teams' pregame form) and derived views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from chalkline.functions.games import is_win, spread
from chalkline.functions.logic import all_filled
from chalkline.models import Inputs
from chalkline.models.validation import with_folds
from chalkline.operators.distributions import (
    approximate_quartiles,
    joint_counts,
    stack_columns,
)
from chalkline.operators.encoding import FeatureBlocks, fit_levels, one_hot
from chalkline.operators.reshape import (
    SALT_COL,
    repartition_by_league,
    find_skewed_leagues,
    with_opponent_stats,
)
from chalkline.operators.series import with_ewma, with_rolling_mean, with_rolling_sum
from chalkline.plans.archive.records import SCORE_COLUMNS, last_week_bye
from chalkline.sources.sinks import write_table
from chalkline.sources.tables import (
    LEAGUE_WEEK_KEY,
    TEAM_WEEK_KEY,
    read_archive,
    read_archive_by_team,
    read_raw,
)
from chalkline.workspace import materialize, materialize_table, output_folder

CONTINUOUS_FORM_COLUMNS = (
    "avg_points",
    "avg_fumbles",
    "sum_interceptions",
    "ewma_penalty_yards",
)
FORM_COLUMNS = ("last_week_bye", *CONTINUOUS_FORM_COLUMNS)
FEATURES = tuple(f"{side}_{name}" for side in ("t", "o") for name in FORM_COLUMNS)

SPREAD_INPUTS = Inputs(
    "spread", ("at_home", *FEATURES), identities=["team"], categories=["category"]
)
WIN_INPUTS = Inputs("win", ("at_home", *FEATURES), identities=["team", "opponent"])

INDICATOR_BLOCKS: FeatureBlocks = {
    "category": (),
    "team": ("league_id",),
    "opponent": ("league_id",),
}


def study_features(spark: SparkSession, source: str) -> DataFrame:
    """Build team (``t_``) and opponent (``o_``) form features for each played team-game, dropping incomplete rows."""
    game_cols = ("opponent", "category", "at_home")
    form = (
        read_archive_by_team(
            spark,
            source,
            *game_cols,
            *SCORE_COLUMNS,
            "fumbles",
            "interceptions",
            "penalty_yards",
        )
        .withColumn("spread", spread())
        .withColumn("last_week_bye", last_week_bye())
        .transform(with_rolling_mean, ["points", "fumbles"], prefix="avg_", lag=1)
        .transform(with_rolling_sum, ["interceptions"], lag=1)
        .transform(with_ewma, ["penalty_yards"], lag=1)
        .filter(all_filled(FORM_COLUMNS))
    )
    skewed_leagues = find_skewed_leagues(read_raw(spark, source, "team_games"))
    paired = with_opponent_stats(
        repartition_by_league(form, skewed_leagues),
        FORM_COLUMNS,
        (*LEAGUE_WEEK_KEY, "category", SALT_COL),
    )
    return paired.filter(all_filled(["spread", "mirror"])).select(
        *TEAM_WEEK_KEY,
        *game_cols,
        "spread",
        is_win(col("spread")).alias("win"),
        *[col(name).alias(f"t_{name}") for name in FORM_COLUMNS],
        *[col("mirror")[name].alias(f"o_{name}") for name in FORM_COLUMNS],
    )


def study_table(spark: SparkSession, source: str) -> DataFrame:
    """Materialize ``study_features`` for jobs that read it repeatedly."""
    return materialize_table(study_features(spark, source))


def study_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count all team-weeks, those with a result and those in the study table, per league and season."""
    group_cols = ["league_id", "season"]
    grouped_archive = read_archive(spark, source, *SCORE_COLUMNS).groupBy(*group_cols)
    study_counts = (
        study_features(spark, source)
        .groupBy(*group_cols)
        .agg(count("*").alias("studied"))
    )
    archive_counts = grouped_archive.agg(
        count("*").alias("team_weeks"), count(spread()).alias("played")
    )
    return archive_counts.join(study_counts, group_cols, "left").fillna({"studied": 0})


def one_hot_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """One-hot encode category, team and opponent with stable indices, and return the three indices per study row.

    Writes the level-to-index mapping to ``feature_levels``, and the encoded rows with their labels and numeric
    inputs to ``model_rows``. Use ``encoding.sparse_vector`` to convert those to MLlib vectors.
    """
    output = output_folder(spark, output)
    study = study_table(spark, source)
    levels = write_table(fit_levels(study, INDICATOR_BLOCKS), output, "feature_levels")
    encoded = write_table(
        one_hot(study, levels, INDICATOR_BLOCKS), output, "model_rows"
    )
    return encoded.select(
        *TEAM_WEEK_KEY, *[f"{feature}_slot" for feature in INDICATOR_BLOCKS], "width"
    )


def kfold_assignment(
    spark: SparkSession, source: str, folds: Sequence[int] = (3, 5, 8)
) -> DataFrame:
    """Assign the study rows, ordered by team and week, to contiguous folds of near-equal size."""
    keys = materialize(study_features(spark, source).select(*TEAM_WEEK_KEY))
    return with_folds(keys, {f"fold_of_{k}": k for k in folds})


def feature_spread_grid(spark: SparkSession, source: str) -> DataFrame:
    """Compute joint counts of each pregame feature and the final spread, for scatter plots."""
    return joint_counts(
        study_features(spark, source), FEATURES, "spread", "feature"
    ).withColumnRenamed("n", "games")


def approx_form_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quartiles of the continuous form features per season, for archives too large to sort."""
    feature_values = stack_columns(
        study_features(spark, source),
        [f"t_{name}" for name in CONTINUOUS_FORM_COLUMNS],
        "feature",
        ["season"],
    )
    return approximate_quartiles(feature_values, "value", ["season", "feature"])
