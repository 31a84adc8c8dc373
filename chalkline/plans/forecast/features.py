"""Pregame form features for both teams in each game.

A non-skewed league is shuffled once, so its team windows and the pairing of home and away rows run in the same task.
A skewed league is shuffled by team, where the calendar bounds the row count, and then salted to pair the rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit

from chalkline.functions.games import spread
from chalkline.functions.logic import all_filled
from chalkline.operators.keyed import get_latest_records
from chalkline.operators.reshape import (
    SALT_COL,
    repartition_by_league,
    find_skewed_leagues,
    fill_byes,
    team_rows_to_games,
    split_skewed_leagues,
    games_to_team_rows,
)
from chalkline.operators.series import compact_series, with_ewma, with_rolling_mean
from chalkline.plans import CURRENT_SEASON
from chalkline.plans.archive.records import GAME_STATS, SCORE_COLUMNS, last_week_bye
from chalkline.plans.season.results import unpivot_lines, read_current_lines
from chalkline.sources.tables import (
    LEAGUE_WEEK_KEY,
    TEAM_WEEK_KEY,
    distinct_by_league,
    distinct_by_team,
    read_table,
)

GAME_KEY = (*LEAGUE_WEEK_KEY, "home_team")
RESULT_COLUMNS = (*SCORE_COLUMNS, "spread", "vegas_spread")

ROLLING_AVG_STATS = ("fumbles", "interceptions", "sacks")
EWMA_STATS = ("penalty_yards", "points", "points_allowed")
FORM_COLUMNS = (
    "last_week_bye",
    *[f"avg_{name}" for name in ROLLING_AVG_STATS],
    *[f"ewma_{name}" for name in EWMA_STATS],
)

# The results sheets have no interceptions or sacks, so the models exclude those stats.
MODEL_FORM_COLUMNS = (
    "last_week_bye",
    "avg_fumbles",
    *[f"ewma_{name}" for name in EWMA_STATS],
)
MATCHUP_FORM_COLUMNS = tuple(
    f"{side}_{name}" for side in ("h", "a") for name in MODEL_FORM_COLUMNS
)
# Stats that are only required by some sets of model inputs.
OPTIONAL_STATS = ("interceptions", "sacks", "vegas_spread")


def read_history(
    spark: SparkSession, source: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Read the panel's input columns from the archive for seasons before ``season``, without deduplicating."""
    archive_df = read_table(spark, source, "team_games").filter(col("season") < season)
    return archive_df.select(
        *TEAM_WEEK_KEY,
        "opponent",
        "at_home",
        *SCORE_COLUMNS,
        "vegas_spread",
        *GAME_STATS,
    )


def build_season_weeks(lines_df: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    """Reshape the current result lines to one row per team and week, including byes."""
    return build_team_weeks(unpivot_lines(lines_df), season)


def build_team_weeks(
    team_games_df: DataFrame, season: int, calendar: DataFrame | None = None
) -> DataFrame:
    """Return one row per team in ``team_games_df`` and week of its league; see ``fill_byes`` for ``calendar``.

    If a team appears twice in a week, keep the row with the highest ``game_id``, preferring the home side on a tie.
    """
    deduplicated_df = get_latest_records(
        team_games_df, ["league_id", "team", "week"], ["game_id", "at_home"]
    ).drop("game_id")
    return fill_byes(deduplicated_df, calendar=calendar).withColumn(
        "season", lit(season)
    )


def build_panel(
    history_df: DataFrame,
    current_df: DataFrame | None = None,
    inputs: Collection[str] | None = None,
    small_leagues: bool = False,
) -> DataFrame:
    """Union past seasons with the current one, if any, deduplicate to one row per team-week and add ``spread``.

    If model ``inputs`` are given, any ``OPTIONAL_STATS`` they do not depend on are dropped from the panel and all
    downstream tables. Rows are partitioned by league if ``small_leagues`` is true, and by team otherwise.
    """
    combined_df = (
        history_df
        if current_df is None
        else history_df.unionByName(current_df, allowMissingColumns=True)
    )
    if inputs is not None:
        combined_df = combined_df.drop(
            *[
                stat
                for stat in OPTIONAL_STATS
                if not any(name.endswith(stat) for name in inputs)
            ]
        )
    panel_df = (distinct_by_league if small_leagues else distinct_by_team)(
        combined_df
    ).withColumn("spread", spread())
    return panel_df.select(
        *TEAM_WEEK_KEY,
        "opponent",
        "at_home",
        *_available_columns(panel_df, [*RESULT_COLUMNS, *GAME_STATS]),
    )


def with_pregame_form(panel_df: DataFrame) -> DataFrame:
    """Add ``FORM_COLUMNS``, each computed only from the team's preceding rows."""
    return (
        panel_df.withColumn("last_week_bye", last_week_bye())
        .transform(
            with_rolling_mean,
            _available_columns(panel_df, ROLLING_AVG_STATS),
            prefix="avg_",
            lag=1,
        )
        .transform(with_ewma, EWMA_STATS, lag=1)
    )


def build_matchups(
    panel_df: DataFrame, crowded: Collection[int] | None = None
) -> DataFrame:
    """Return one row per game or bye, with the home ``RESULT_COLUMNS`` and both teams' form as ``h_``/``a_`` columns.

    Rows are partitioned with ``repartition_by_league`` if the skewed leagues (``crowded``) are given, else by game.
    """
    form_df = with_pregame_form(panel_df).select(
        *TEAM_WEEK_KEY,
        "opponent",
        "at_home",
        *_available_columns(panel_df, [*RESULT_COLUMNS, *FORM_COLUMNS]),
    )
    if crowded is None:
        return team_rows_to_games(form_df, unmirrored=RESULT_COLUMNS)
    return team_rows_to_games(
        repartition_by_league(form_df, crowded),
        unmirrored=RESULT_COLUMNS,
        period=(*LEAGUE_WEEK_KEY, SALT_COL),
    ).drop(SALT_COL)


def opening_form(history_df: DataFrame) -> DataFrame:
    """Compact a panel of past seasons to the five rows per team needed to compute all later form features."""
    return compact_series(history_df, EWMA_STATS)


class SplitPanel:
    """The output of ``build_panel`` split in two, so that only skewed leagues (``crowded``) need a second shuffle."""

    def __init__(
        self,
        crowded: Collection[int],
        history_df: DataFrame,
        current_df: DataFrame | None = None,
        inputs: Collection[str] | None = None,
    ) -> None:
        small_history_df, skewed_history_df = split_skewed_leagues(history_df, crowded)
        small_current_df, skewed_current_df = (
            (None, None)
            if current_df is None
            else split_skewed_leagues(current_df, crowded)
        )
        self.small = build_panel(
            small_history_df, small_current_df, inputs, small_leagues=True
        )
        self.large = build_panel(skewed_history_df, skewed_current_df, inputs)
        self.crowded = crowded

    def matchups(self) -> DataFrame:
        """Return the union of ``build_matchups`` for the small and skewed leagues."""
        return build_matchups(self.small).unionByName(
            build_matchups(self.large, self.crowded)
        )

    def opening_form(self) -> DataFrame:
        """Return the union of ``opening_form`` for the small and skewed leagues."""
        return opening_form(self.small).unionByName(opening_form(self.large))


def build_season_matchups(
    opening_form_df: DataFrame, weeks: DataFrame, season: int
) -> DataFrame:
    """Run ``build_matchups`` for the current season, using the ``opening_form`` instead of the full archive."""
    current_df = weeks.withColumn("spread", spread())
    return build_matchups(
        opening_form_df.unionByName(current_df, allowMissingColumns=True)
    ).filter(col("season") == season)


def unpivot_matchups(matchups_df: DataFrame) -> DataFrame:
    """Unpivot each matchup to one row per team, with its own form plus the opponent's as ``o_`` columns."""
    form_columns = _available_columns(matchups_df, FORM_COLUMNS)
    spread_columns = _available_columns(matchups_df, ["spread", "vegas_spread"])
    column_mapping = {"points": ("points", "points_allowed")}
    column_mapping |= {name: (f"h_{name}", f"a_{name}") for name in form_columns}
    column_mapping |= {f"o_{name}": (f"a_{name}", f"h_{name}") for name in form_columns}
    team_games_df = games_to_team_rows(
        matchups_df, GAME_KEY, column_mapping, negate=spread_columns
    ).filter(isnotnull("team"))
    opponent_form_columns = [f"o_{name}" for name in form_columns]
    return team_games_df.select(
        *GAME_KEY,
        "at_home",
        "team",
        "opponent",
        "points",
        *spread_columns,
        *form_columns,
        *opponent_form_columns,
    )


def is_usable() -> Column:
    """Check that a matchup has every form feature the models need. Form expires four weeks after the last result."""
    return all_filled(MATCHUP_FORM_COLUMNS)


def team_week_panel(
    spark: SparkSession, source: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return the archive with the current season appended, one row per team and week."""
    return build_panel(
        read_history(spark, source, season),
        build_season_weeks(read_current_lines(spark, source), season),
    )


def pregame_form(
    spark: SparkSession, source: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return each team's smoothed form features as of the start of each week."""
    return with_pregame_form(team_week_panel(spark, source, season)).select(
        *TEAM_WEEK_KEY, *FORM_COLUMNS
    )


def matchup_features(
    spark: SparkSession, source: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Build the model feature table: every game of every season with both teams' pregame form."""
    skewed_leagues = find_skewed_leagues(
        *[read_table(spark, source, name) for name in ("team_games", "result_entries")]
    )
    current_df = build_season_weeks(read_current_lines(spark, source), season)
    return SplitPanel(
        skewed_leagues, read_history(spark, source, season), current_df
    ).matchups()


def games_to_perspectives(
    spark: SparkSession, source: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return the feature table with one row per team and matchup, as input for the points model."""
    return unpivot_matchups(matchup_features(spark, source, season))


def forecast_coverage(
    spark: SparkSession, source: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Count byes, win model training games, forecast games and games skipped for missing form, per league and week."""
    is_game = isnotnull("away_team")
    is_played = isnotnull("spread")
    has_features = is_usable()
    return (
        matchup_features(spark, source, season)
        .groupBy(*LEAGUE_WEEK_KEY)
        .agg(
            count_if(~is_game).alias("byes"),
            count_if(is_game & is_played & has_features).alias("training_games"),
            count_if(is_game & is_played & ~has_features).alias("played_skipped"),
            count_if(is_game & ~is_played & has_features).alias("forecast_games"),
            count_if(is_game & ~is_played & ~has_features).alias("upcoming_skipped"),
        )
    )


def _available_columns(table: DataFrame, column_names: Iterable[str]) -> list[str]:
    """Return ``column_names``, excluding those derived from ``OPTIONAL_STATS`` that are missing from ``table``."""
    missing_stats = tuple(
        stat
        for stat in OPTIONAL_STATS
        if not any(column.endswith(stat) for column in table.columns)
    )
    return [name for name in column_names if not name.endswith(missing_stats)]
