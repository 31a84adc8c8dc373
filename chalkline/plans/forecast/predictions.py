"""Training, scoring and forecast jobs for the win and points models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit

from chalkline.functions.games import is_win
from chalkline.functions.text import format_date
from chalkline.models import Inputs, LinearModel, Model
from chalkline.operators.keyed import get_latest_records
from chalkline.operators.ranking import ranks, sort_keys
from chalkline.operators.reshape import find_skewed_leagues, team_rows_to_games
from chalkline.plans import CURRENT_SEASON, RUN_DATE
from chalkline.plans.forecast.features import (
    MATCHUP_FORM_COLUMNS,
    GAME_KEY,
    SplitPanel,
    is_usable,
    unpivot_matchups,
    read_history,
    build_season_matchups,
    build_season_weeks,
)
from chalkline.plans.forecast.recipes import (
    DEFAULT_POINTS_INPUTS,
    DEFAULT_POINTS_MODEL,
    DEFAULT_WIN_INPUTS,
    DEFAULT_WIN_MODEL,
    POINTS,
    WINS,
    Recipe,
    points_recipe,
    win_recipe,
)
from chalkline.plans.season.results import get_current_lines, read_current_lines
from chalkline.sources.sinks import read_snapshots, write_snapshot
from chalkline.sources.tables import LEAGUE_WEEK_KEY, read_table
from chalkline.workspace import (
    map_concurrently,
    materialize,
    materialize_table,
    output_folder,
)

logger = logging.getLogger(__name__)

FIXTURE_KEY = (*GAME_KEY, "away_team")
PREDICTED_SCORE_COLUMNS = ("predicted_points", "predicted_points_allowed")

# Three weekly runs, followed by a rerun of the second.
SNAPSHOT_RUN_DATES = tuple(
    RUN_DATE - timedelta(weeks=weeks_ago) for weeks_ago in (2, 1, 0, 1)
)


def fit_win_model(matchups: DataFrame, recipe: Recipe = WINS) -> Model:
    """Fit a home win classifier (boosted trees by default) on all usable games with a result."""
    return recipe.fit(matchups.withColumn("win", is_win(col("spread"))))


def fit_points_model(matchups: DataFrame, recipe: Recipe = POINTS) -> Model:
    """Fit a team points regressor (ridge by default) on all usable team rows with non-null points."""
    return recipe.fit(unpivot_matchups(matchups))


def filter_upcoming_games(matchups: DataFrame, season: int) -> DataFrame:
    """Return the games in ``season`` that have no result yet."""
    return matchups.filter(
        (col("season") == season) & isnull("spread") & isnotnull("away_team")
    )


def predict_wins(model: Model, games: DataFrame, recipe: Recipe = WINS) -> DataFrame:
    """Predict the home team's ``win_probability`` for each usable game."""
    return recipe.predict(model, games, "win_probability").select(
        *FIXTURE_KEY, "win_probability"
    )


def predict_points(
    model: Model, games: DataFrame, recipe: Recipe = POINTS
) -> DataFrame:
    """Compute ``PREDICTED_SCORE_COLUMNS`` for games where both teams have usable features and no recorded points."""
    unplayed = games.filter(isnull("points") & isnull("points_allowed"))
    team_scores = recipe.predict(model, unpivot_matchups(unplayed), "expected")
    game_scores = team_rows_to_games(
        team_scores.select(*LEAGUE_WEEK_KEY, "team", "opponent", "at_home", "expected")
    )
    return game_scores.withColumnsRenamed(
        dict(zip(("h_expected", "a_expected"), PREDICTED_SCORE_COLUMNS))
    ).dropna()


def with_confidence_rank(forecast: DataFrame) -> DataFrame:
    """Rank games within each league and week by ascending home win probability."""
    return ranks(
        forecast, LEAGUE_WEEK_KEY, ["win_probability"], "confidence", ties="mean"
    )


def predict_games(
    win_model: Model,
    points_model: Model,
    games: DataFrame,
    wins: Recipe = WINS,
    points: Recipe = POINTS,
) -> DataFrame:
    """Predict win probability, confidence rank and score for the ``games`` that both models can forecast."""
    predictions = predict_wins(win_model, games, wins).join(
        predict_points(points_model, games, points), list(FIXTURE_KEY)
    )
    return with_confidence_rank(materialize(predictions)).select(
        *FIXTURE_KEY, "win_probability", "confidence", *PREDICTED_SCORE_COLUMNS
    )


def forecast_wins(
    spark: SparkSession, source: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Forecast the home win probability of each upcoming game and rank each week's games by it."""
    matchups = _materialize_usable_rows(
        _load_matchups(WINS.inputs, spark, source, season)
    )
    forecast = predict_wins(
        fit_win_model(matchups), filter_upcoming_games(matchups, season)
    )
    return with_confidence_rank(_warn_if_empty(materialize(forecast)))


def forecast_points(
    spark: SparkSession,
    source: str,
    season: int = CURRENT_SEASON,
    results: str | None = None,
) -> DataFrame:
    """Forecast both teams' points in each upcoming game. ``results`` overrides the source of the result entries."""
    matchups = _materialize_usable_rows(
        _load_matchups(POINTS.inputs, spark, source, season, results)
    )
    return _warn_if_empty(
        materialize(
            predict_points(
                fit_points_model(matchups), filter_upcoming_games(matchups, season)
            )
        )
    )


def weekly_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
    season: int = CURRENT_SEASON,
    win_model: str = DEFAULT_WIN_MODEL,
    win_inputs: Sequence[str] = DEFAULT_WIN_INPUTS,
    points_model: str = DEFAULT_POINTS_MODEL,
    points_inputs: Sequence[str] = DEFAULT_POINTS_INPUTS,
    table: str = "weekly_forecast",
) -> DataFrame:
    """Run the main job: forecast winners, confidence ranks and scores, and write the snapshot for ``run_date``.

    Earlier snapshots in ``table`` are preserved; a rerun overwrites only its own snapshot. Both models can use
    any estimator compared in the studies, with any inputs listed in ``recipes``.
    """
    wins = win_recipe(win_model, win_inputs)
    points = points_recipe(points_model, points_inputs)
    history = read_history(spark, source, season)
    lines = materialize_table(read_current_lines(spark, source))
    inputs = [*wins.inputs.numbers, *points.inputs.numbers]
    panel = SplitPanel(
        find_skewed_leagues(history, lines),
        history,
        build_season_weeks(lines, season),
        inputs,
    )
    matchups = materialize_table(panel.matchups())
    recipe_by_fit_fn = {fit_win_model: wins, fit_points_model: points}
    models = map_concurrently(
        spark,
        lambda fit_fn: fit_fn(matchups, recipe_by_fit_fn[fit_fn]),
        recipe_by_fit_fn,
    )
    join_keys = ["league_id", "week", "home_team", "away_team"]
    game_dates = get_latest_records(
        lines.select(*join_keys, "game_id", "game_date", "day_of_week"),
        join_keys,
        ["game_id"],
    )
    forecast = (
        predict_games(*models, filter_upcoming_games(matchups, season), wins, points)
        .join(game_dates, join_keys)
        .select(
            *FIXTURE_KEY,
            "game_date",
            "day_of_week",
            "win_probability",
            "confidence",
            *PREDICTED_SCORE_COLUMNS,
        )
        .orderBy(*sort_keys(["game_date", *GAME_KEY]))
    )
    return _warn_if_empty(
        write_snapshot(forecast, output_folder(spark, output), table, run_date)
    )


def custom_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Run a weekly forecast with the betting line as an extra feature, as an example of custom models and inputs.

    Wins use logistic regression without team IDs; points use ridge regression with both team and opponent IDs.
    """
    return weekly_forecast(
        spark,
        source,
        output,
        run_date,
        season,
        win_model="logistic",
        win_inputs=["vegas_spread", *MATCHUP_FORM_COLUMNS],
        points_inputs=["vegas_spread", *DEFAULT_POINTS_INPUTS, "opponent"],
        table="custom_forecast",
    )


def forecast_snapshots(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_dates: Sequence[date] = SNAPSHOT_RUN_DATES,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Write a point-in-time score forecast for each of ``run_dates`` and return all stored snapshots.

    Each run reads only the entries received before 00:00 UTC on its date, so reruns are
    idempotent. Past seasons are materialized once and shared by all runs.
    """
    output = output_folder(spark, output)
    history = read_history(spark, source, season)
    history_panel = SplitPanel(find_skewed_leagues(history), history)
    past_games, compacted_history = map_concurrently(
        spark,
        materialize_table,
        [history_panel.matchups(), history_panel.opening_form()],
    )
    entries = read_table(spark, source, "result_entries")

    def run_forecast(run_date: date) -> None:
        entries_as_of = entries.filter(
            col("received_at") < datetime.combine(run_date, time(), UTC)
        )
        games = _materialize_usable_rows(
            build_season_matchups(
                compacted_history,
                build_season_weeks(get_current_lines(entries_as_of), season),
                season,
            )
        )
        forecast = predict_points(
            fit_points_model(past_games.unionByName(games)),
            filter_upcoming_games(games, season),
        )
        label = concat(lit("prediction on "), format_date(lit(run_date))).alias("label")
        _warn_if_empty(
            write_snapshot(
                forecast.select(label, "*"), output, "forecast_snapshots", run_date
            )
        )

    # Distinct dates run concurrently. A repeated date waits for all preceding runs to finish.
    batch_dates: list[date] = []
    for run_date in run_dates:
        if run_date in batch_dates:
            map_concurrently(spark, run_forecast, batch_dates)
            batch_dates = []
        batch_dates.append(run_date)
    map_concurrently(spark, run_forecast, batch_dates)
    return read_snapshots(spark, output, "forecast_snapshots").select(
        "run_date", "label", *FIXTURE_KEY, *PREDICTED_SCORE_COLUMNS
    )


def train_points_model(
    spark: SparkSession, source: str, output: str, season: int = CURRENT_SEASON
) -> None:
    """Fit the points model on seasons before ``season`` and save it, with its team levels, under ``output``."""
    history = read_history(spark, source, season)
    matchups = _materialize_usable_rows(
        SplitPanel(
            find_skewed_leagues(history), history, inputs=POINTS.inputs.numbers
        ).matchups()
    )
    fit_points_model(matchups).save(spark, f"{output}/points_model")


def score_with_saved_model(
    spark: SparkSession, source: str, models: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Predict upcoming scores with the model that ``train_points_model`` saved under ``models``.

    The model is not refitted. Teams not seen in training are treated as average and flagged in ``unseen_team``.
    """
    model = Model.load(spark, f"{models}/points_model")
    matchups = _load_matchups(
        getattr(model, "inputs", POINTS.inputs), spark, source, season
    )
    scores = predict_points(model, filter_upcoming_games(matchups, season))
    has_unseen_team = lit(False)
    if isinstance(model, LinearModel):
        for side in ("home_team", "away_team"):
            known_teams = model.levels.select(
                "league_id", col("level").alias(side), lit(True).alias(f"{side}_known")
            )
            scores = scores.join(known_teams, ["league_id", side], "left")
            has_unseen_team |= isnull(f"{side}_known")
    return _warn_if_empty(
        materialize(
            scores.select(
                *FIXTURE_KEY,
                *PREDICTED_SCORE_COLUMNS,
                has_unseen_team.alias("unseen_team"),
            )
        )
    )


def saved_model_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Train and save the preseason points model, then score upcoming games with the saved model."""
    output = output_folder(spark, output)
    train_points_model(spark, source, output, season)
    return score_with_saved_model(spark, source, output, season)


def _load_matchups(
    inputs: Inputs,
    spark: SparkSession,
    source: str,
    season: int,
    results: str | None = None,
) -> DataFrame:
    """Load all rows of ``matchup_features``, dropping the optional stats that ``inputs`` do not depend on."""
    current_weeks = build_season_weeks(
        read_current_lines(spark, results or source), season
    )
    history = read_history(spark, source, season)
    skewed_leagues = find_skewed_leagues(
        history, read_table(spark, results or source, "result_entries")
    )
    return SplitPanel(skewed_leagues, history, current_weeks, inputs.numbers).matchups()


def _materialize_usable_rows(matchups: DataFrame) -> DataFrame:
    """Materialize the usable matchups to avoid recomputing them on every model pass."""
    return materialize_table(matchups.filter(is_usable()))


def _warn_if_empty(forecast: DataFrame) -> DataFrame:
    if forecast.isEmpty():
        logger.warning(
            "No game can be forecast: there is nothing to train on, or no upcoming game has recent form."
        )
    return forecast
