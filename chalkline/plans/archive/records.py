"""Game outcomes, season records and the game-level view of the archive."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lag

from chalkline.functions.games import (
    outcome,
    outcome_counts,
    points_share,
    spread,
    win_percentage,
)
from chalkline.functions.logic import all_filled, explode_matching_names
from chalkline.operators.reshape import team_rows_to_games, with_opponent_stats
from chalkline.operators.series import TEAM_HISTORY, TEAM_SEASON, SeriesSpec
from chalkline.sources.sinks import write_table
from chalkline.sources.tables import (
    TEAM_WEEK_KEY,
    read_archive,
    read_archive_by_team,
    read_table,
)
from chalkline.workspace import output_folder

SCORE_COLUMNS = ("points", "points_allowed")
GAME_STATS = ("interceptions", "sacks", "fumbles", "penalty_yards")


def last_week_bye(
    series: SeriesSpec = TEAM_HISTORY, lacking: Literal["spread", "opponent"] = "spread"
) -> Column:
    """Return whether the team's previous row in the season is missing or has a null spread (false in week 1).

    The flag is also true after a game with no result. Use ``lacking="opponent"`` to detect actual byes instead.
    """
    window = series.window()
    played_last_week = (lag("season").over(window) == col("season")) & lag(
        lacking
    ).over(window).isNotNull()
    return (col("week") != 1) & ~played_last_week


def season_records(archive: DataFrame) -> DataFrame:
    """Return each team-week's result and the cumulative season record through that week."""
    margin = col("spread")
    running_counts = {
        name: count.over(TEAM_SEASON.so_far())
        for name, count in outcome_counts(margin).items()
    }
    records_df = archive.withColumn("spread", spread()).withColumns(
        {**running_counts, "bye": last_week_bye(TEAM_SEASON)}
    )
    return records_df.select(
        *TEAM_WEEK_KEY,
        "spread",
        points_share().alias("points_share"),
        outcome(margin).alias("outcome"),
        concat_ws("-", *running_counts).alias("season_record"),
        win_percentage(*map(col, running_counts)).alias("win_pct"),
        col("bye").alias("last_week_bye"),
    )


def team_records(spark: SparkSession, source: str) -> DataFrame:
    """Return the margin, outcome, running record, win percentage and bye flag for each archived team-week."""
    return season_records(read_archive_by_team(spark, source, *SCORE_COLUMNS))


def teams_to_games(
    spark: SparkSession,
    source: str,
    unmirrored: Sequence[str] = (*SCORE_COLUMNS, "vegas_spread"),
    home_only: bool = False,
) -> DataFrame:
    """Reshape the archive to one row per game or bye, with home and away stats in ``h_`` and ``a_`` columns.

    Finals have no home team and produce no row. See ``team_rows_to_games`` for the options.
    """
    columns = (
        *TEAM_WEEK_KEY,
        "opponent",
        "at_home",
        *SCORE_COLUMNS,
        "vegas_spread",
        *GAME_STATS,
        *unmirrored,
    )
    team_games_df = read_table(spark, source, "team_games").select(
        *dict.fromkeys(columns)
    )
    # Unless home_only is set, the reshape already deduplicates, so skipping distinct() saves a shuffle.
    return team_rows_to_games(
        team_games_df.distinct() if home_only else team_games_df, unmirrored, home_only
    )


def history_mirror_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report archive rows whose opponent row is missing or has a conflicting score or venue.

    These games are silently dropped from the features or distort them.
    """
    archive_df = read_archive(
        spark, source, "category", "opponent", "at_home", *SCORE_COLUMNS
    )
    opponent = col("mirror")
    at_home = col("at_home")
    scores_match = col("points").eqNullSafe(opponent.points_allowed) & col(
        "points_allowed"
    ).eqNullSafe(opponent.points)
    is_neutral_site = ~at_home & (col("category") == "postseason")
    failure_conditions = {
        "no_mirror": opponent.isNull(),
        "score": opponent.isNotNull() & ~scores_match,
        "venue": (at_home == opponent.at_home) & ~is_neutral_site,
    }
    findings_df = with_opponent_stats(archive_df, ["at_home", *SCORE_COLUMNS]).select(
        *TEAM_WEEK_KEY,
        explode_matching_names(failure_conditions).alias("problem"),
        "opponent",
    )
    return write_table(findings_df, output_folder(spark, output), "history_findings")


def implausible_scores(
    spark: SparkSession, source: str, most_points: int = 70
) -> DataFrame:
    """Return archive rows with a score below 0 or above ``most_points`` for manual review.

    ``spread_lost`` flags margins too large for a spread to be computed, which other jobs treat as no result.
    """
    is_out_of_range = ~col("points").between(0, most_points) | ~col(
        "points_allowed"
    ).between(0, most_points)
    outliers_df = read_archive(spark, source, "opponent", *SCORE_COLUMNS).filter(
        is_out_of_range
    )
    return outliers_df.withColumn(
        "spread_lost", all_filled(SCORE_COLUMNS) & spread().isNull()
    )
