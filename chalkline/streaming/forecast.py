"""Feature and forecast tables, updated incrementally as results arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit

from chalkline.functions.logic import all_filled
from chalkline.models import Model
from chalkline.operators.keyed import (
    MAY_MATCH_COL,
    get_latest_records,
    join_lookup,
    with_bloom_filter_match,
)
from chalkline.operators.reshape import find_skewed_leagues
from chalkline.plans import CURRENT_SEASON
from chalkline.plans.forecast.features import (
    GAME_KEY,
    SplitPanel,
    read_history,
    build_season_matchups,
    build_team_weeks,
)
from chalkline.plans.forecast.predictions import (
    FIXTURE_KEY,
    PREDICTED_SCORE_COLUMNS,
    fit_points_model,
    fit_win_model,
    predict_points,
    predict_wins,
    filter_upcoming_games,
    with_confidence_rank,
)
from chalkline.plans.season.results import unpivot_lines
from chalkline.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable, opened_with
from chalkline.sources.sinks import write_once
from chalkline.sources.tables import (
    LEAGUE_WEEK_KEY,
    TEAM_KEY,
    TEAM_WEEK_KEY,
    without_nan,
)
from chalkline.streaming.base import LiveResultsTable
from chalkline.workspace import map_concurrently, materialize_table

HOME_TEAM_KEY = ("league_id", "home_team")
CALENDAR_KEY = ("league_id", "week")


class LiveFeatures(LiveResultsTable):
    """An incrementally maintained ``matchup_features`` table, equivalent to a full recompute.

    Past seasons are immutable, so they are computed once from the archive in ``source``, and each
    team's history is summarized in a few rows. Each batch recomputes the affected teams' current-season
    games from their own and their opponents' buckets, and writes only the changed rows. A whole league is
    recomputed only when a week is added to or removed from its calendar, since that changes every team's byes.
    """

    name = "live_features"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        season: int = CURRENT_SEASON,
    ) -> None:
        super().__init__(spark, output)
        self.season = season
        history = read_history(spark, source, season)
        history_panel = SplitPanel(find_skewed_leagues(history), history)
        games = history_panel.matchups()
        opening_form = history_panel.opening_form()
        # Write both as one table so that they reuse a single shuffle of the archive.
        combined_df = games.unionByName(
            opening_form.withColumn("_opening", lit(True)), allowMissingColumns=True
        )
        stored_df = write_once(combined_df, self.folder, "past_seasons")
        self.past_games = stored_df.filter(isnull("_opening")).select(*games.columns)
        opening_form = stored_df.filter("_opening").select(*opening_form.columns)
        self.opening_form = opened_with(
            opening_form, f"{self.folder}/opening_form", TEAM_WEEK_KEY, TEAM_KEY
        )
        side_schema = unpivot_lines(self.lines.read(buckets=())).schema
        self.sides = KeyedTable(
            spark,
            f"{self.folder}/sides",
            [*TEAM_KEY, "game_id", "at_home"],
            side_schema,
            TEAM_KEY,
        )
        calendar_schema = "league_id bigint, week int, lines bigint"
        self.calendar = KeyedTable(
            spark,
            f"{self.folder}/calendar",
            CALENDAR_KEY,
            calendar_schema,
            ["league_id"],
        )
        self.games = KeyedTable(
            spark,
            f"{self.folder}/season_games",
            GAME_KEY,
            self.past_games.schema,
            HOME_TEAM_KEY,
        )

    def refresh(self, changes: DataFrame, version: int) -> None:
        self.refresh_games(changes, version)

    def refresh_games(self, changes: DataFrame, version: int) -> DataFrame:
        """Update the current season's features and return the keys of the changed rows."""
        affected_teams = self.touched_teams(changes, version)
        opponents = self.sides.matching(affected_teams, version + 1).select(
            "league_id", col("opponent").alias("team")
        )
        flagged_teams = affected_teams.withColumn(
            "touched", all_filled(TEAM_KEY)
        ).unionByName(opponents.withColumn("touched", lit(False)))
        flagged_teams = materialize_table(
            flagged_teams.groupBy(*TEAM_KEY).agg(bool_or("touched").alias("touched"))
        )
        teams_to_read = flagged_teams.select(*TEAM_KEY)
        unaffected_opponents = flagged_teams.filter(~col("touched")).select(*TEAM_KEY)
        lookups = [
            (self.sides, teams_to_read, version + 1),
            (self.calendar, affected_teams.select("league_id"), version + 1),
            (self.opening_form, teams_to_read, version),
            (self.games, teams_to_read.toDF(*HOME_TEAM_KEY), version),
        ]
        sides, calendar, opening_form, old_games = map_concurrently(
            self.spark, lambda args: KeyedTable.matching(*args), lookups
        )
        new_games = build_season_matchups(
            opening_form,
            build_team_weeks(materialize_table(sides), self.season, calendar),
            self.season,
        )
        return self.games.exchange(
            _filter_games_by_teams(old_games, affected_teams, unaffected_opponents),
            _filter_games_by_teams(new_games, affected_teams, unaffected_opponents),
            version,
        )

    def touched_teams(self, changes: DataFrame, version: int) -> DataFrame:
        """Merge the changes into the per-team lines and weekly line counts, and return the affected teams."""
        sides = unpivot_lines(without_nan(changes), "sign")
        line_count_deltas = changes.groupBy(*CALENDAR_KEY).agg(
            F.sum("sign").alias("lines")
        )
        updates = {
            self.sides: get_latest_records(sides, self.sides.key, ["sign"]).withColumn(
                TOMBSTONE_COLUMN, col("sign") < 0
            ),
            self.calendar: self.calendar.totals_after(
                line_count_deltas, version
            ).withColumn(TOMBSTONE_COLUMN, col("lines") == 0),
        }
        _, updated_weeks = map_concurrently(
            self.spark, lambda table: table.commit(updates[table], version), updates
        )
        updated_weeks = updated_weeks.join(
            line_count_deltas.withColumnRenamed("lines", "added"), list(CALENDAR_KEY)
        )
        leagues_to_recompute = (
            updated_weeks.filter(col(TOMBSTONE_COLUMN) | (col("lines") == col("added")))
            .select("league_id")
            .distinct()
        )
        affected_teams = sides.select(*TEAM_KEY)
        if not leagues_to_recompute.isEmpty():
            affected_teams = affected_teams.union(
                join_lookup(
                    self.sides.read(version),
                    leagues_to_recompute,
                    ["league_id"],
                    "left_semi",
                ).select(*TEAM_KEY)
            )
        return materialize_table(affected_teams.distinct())

    def read(self) -> DataFrame:
        return self.past_games.unionByName(self.games.read())


class LiveForecast(LiveFeatures):
    """Predicted winners, confidence ranks and scores for upcoming games. Games are removed once played.

    Both models are trained on past seasons and saved when the table is first created. After that,
    including across restarts, the saved models are used for inference without retraining.
    """

    name = "live_forecast"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        season: int = CURRENT_SEASON,
    ) -> None:
        super().__init__(spark, source, output, season)
        fit_functions = {"win_model": fit_win_model, "points_model": fit_points_model}
        self.models = map_concurrently(
            spark,
            lambda name: self._stored_model(name, fit_functions[name]),
            fit_functions,
        )
        prediction_columns = dict.fromkeys(
            ("win_probability", "confidence", *PREDICTED_SCORE_COLUMNS),
            lit(None).cast("double"),
        )
        schema = (
            self.past_games.select(*FIXTURE_KEY).withColumns(prediction_columns).schema
        )
        self.forecast = KeyedTable(
            spark, f"{self.folder}/forecast", GAME_KEY, schema, LEAGUE_WEEK_KEY
        )

    def refresh(self, changes: DataFrame, version: int) -> None:
        changed_keys = self.refresh_games(changes, version)
        games = materialize_table(
            filter_upcoming_games(
                self.games.matching(changed_keys, version + 1), self.season
            )
        )
        win_model, points_model = self.models
        new_predictions = predict_wins(win_model, games).join(
            predict_points(points_model, games), list(FIXTURE_KEY)
        )
        # Only changed games are rescored, but confidence ranks must be recomputed for the whole week.
        old_predictions = self.forecast.matching(
            changed_keys.select(*LEAGUE_WEEK_KEY), version
        )
        merged_predictions = (
            old_predictions.join(changed_keys, list(GAME_KEY), "left_anti")
            .drop("confidence")
            .unionByName(new_predictions)
        )
        self.forecast.exchange(
            old_predictions,
            with_confidence_rank(materialize_table(merged_predictions)),
            version,
        )

    def read(self) -> DataFrame:
        return self.forecast.read()

    def _stored_model(self, name: str, fit: Callable[[DataFrame], Model]) -> Model:
        path = f"{self.folder}/{name}"
        if not Model.is_saved(self.spark, path):
            fit(self.past_games).save(self.spark, path)
        return Model.load(self.spark, path)


def _filter_games_by_teams(
    games: DataFrame, teams: DataFrame, opponents: DataFrame
) -> DataFrame:
    """Return the ``games`` involving ``teams``. Every home team must be in ``teams`` or ``opponents``.

    A Bloom filter limits the shuffle to games that may be hosted by ``opponents``.
    """
    flagged_games = with_bloom_filter_match(games, opponents.toDF(*HOME_TEAM_KEY))
    candidate_games, home_games = (
        flagged_games.filter(col(MAY_MATCH_COL) == may_match).drop(MAY_MATCH_COL)
        for may_match in (True, False)
    )
    for team_column in ("home_team", "away_team"):
        team_lookup = teams.select(
            "league_id",
            col("team").alias(team_column),
            lit(True).alias(f"_{team_column}"),
        )
        candidate_games = candidate_games.join(
            team_lookup, ["league_id", team_column], "left"
        )
    return home_games.unionByName(
        candidate_games.filter(col("_home_team") | col("_away_team")).select(
            *games.columns
        )
    )
