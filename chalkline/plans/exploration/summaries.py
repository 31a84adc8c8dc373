"""Aggregations over an archive with one row per team-week. ``report`` handles the reads and writes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    dense_rank,
    desc,
    isnotnull,
    lit,
    median,
    when,
)

from chalkline.functions.games import outcome_counts, spread
from chalkline.operators import distributions
from chalkline.operators.ranking import row_numbers
from chalkline.plans import LAST_SEASON
from chalkline.sources.tables import TEAM_KEY

ARCHIVED_SEASONS = range(2008, LAST_SEASON + 1)
NUM_TRACKED_TEAMS = 3


def scored(archive: DataFrame) -> DataFrame:
    """Add ``spread`` and filter to rows that have a result."""
    return archive.withColumn("spread", spread()).filter(isnotnull("spread"))


def histogram(archive: DataFrame, bins: int = 60, by: Sequence[str] = ()) -> DataFrame:
    """Count games per spread bin."""
    return distributions.histogram(
        scored(archive), "spread", bins, by
    ).withColumnRenamed("n", "games")


def season_histograms(archive: DataFrame, bins: int = 25) -> DataFrame:
    """Count games per season and spread bin, binning each season separately."""
    return histogram(archive, bins, ["season"])


def cumulative(archive: DataFrame, bins: int = 100) -> DataFrame:
    """Return the cumulative count and fraction of games at each spread bin."""
    cumulative_df = distributions.cumulative_distribution(
        scored(archive), "spread", bins
    )
    return cumulative_df.withColumnRenamed("n_so_far", "games_so_far")


def density(archive: DataFrame, points: int = 1000) -> DataFrame:
    """Return a kernel density estimate of the spread."""
    return distributions.density(scored(archive), "spread", points)


def season_pivot(
    archive: DataFrame, seasons: Iterable[int] = ARCHIVED_SEASONS
) -> DataFrame:
    """Pivot each team's weekly spread into one column per season. Duplicate rows do not affect the mean."""
    season, seasons = col("season"), list(seasons)
    mean_exprs = [
        avg(when(season == year, col("spread"))).alias(f"season_{year}")
        for year in seasons
    ]
    return (
        scored(archive)
        .filter(season.isin(seasons))
        .groupBy("league_id", "week", "team")
        .agg(*mean_exprs)
    )


def venue_boxes(archive: DataFrame) -> DataFrame:
    """Return box plot statistics for the spread per league and venue."""
    box_stats_df = distributions.box_stats(
        scored(archive), "spread", ["league_id", "at_home"], few_values=True
    )
    return box_stats_df.withColumnRenamed("n", "games")


def venue_outcomes(archive: DataFrame) -> DataFrame:
    """Count wins, losses and ties per league and venue."""
    count_exprs = [
        count.alias(name) for name, count in outcome_counts(col("spread")).items()
    ]
    return scored(archive).groupBy("league_id", "at_home").agg(*count_exprs)


def spread_ranking(archive: DataFrame) -> DataFrame:
    """Rank each league's teams by ascending median spread, with box plot statistics."""
    return _rank_by_median(scored(archive), "spread")


def points_ranking(archive: DataFrame, season: int = LAST_SEASON) -> DataFrame:
    """Rank each league's teams by ascending median points in ``season``, with box plot statistics."""
    return _rank_by_median(archive.filter(col("season") == season), "points")


def sack_ranking(archive: DataFrame, season: int = LAST_SEASON) -> DataFrame:
    """Rank each league's teams by ascending regular-season sack total in ``season``."""
    regular_season_df = archive.filter(
        (col("season") == season) & (col("category") == "regular")
    )
    return _with_rank(
        regular_season_df.groupBy(*TEAM_KEY).agg(F.sum("sacks").alias("sacks")), "sacks"
    )


def median_trend(archive: DataFrame, teams: Sequence[str] = ()) -> DataFrame:
    """Return the median spread per league and season for ``teams``, defaulting to each league's top three."""
    games_df = scored(archive).withColumn(
        "overall", median("spread").over(Window.partitionBy(*TEAM_KEY))
    )
    if teams:
        team_rank = array_position(lit(list(teams)), col("team"))
    else:
        # Filtering on this rank lets each map task shuffle only its local top three teams per league.
        team_rank = dense_rank().over(
            Window.partitionBy("league_id").orderBy(desc("overall"), "team")
        )
    num_teams = len(teams) or NUM_TRACKED_TEAMS
    medians_df = (
        games_df.groupBy(*TEAM_KEY, "season")
        .agg(median("spread").alias("median"), F.max("overall").alias("overall"))
        .withColumn("place", team_rank)
        .filter(col("place").between(1, num_teams))
    )

    ranks = range(1, num_teams + 1)
    pivot_exprs = [
        F.max(when(col("place") == rank, col(name))).alias(f"{name}_{rank}")
        for rank in ranks
        for name in ("team", "median")
    ]
    # Fill in a team's name for seasons it did not play. Each window partition has only one row per season.
    team_names = {
        f"team_{rank}": F.max(f"team_{rank}").over(Window.partitionBy("league_id"))
        for rank in ranks
    }
    return (
        medians_df.groupBy("league_id", "season")
        .agg(*pivot_exprs)
        .withColumns(team_names)
    )


def _rank_by_median(df: DataFrame, column: str) -> DataFrame:
    box_stats_df = distributions.box_stats(
        df, column, TEAM_KEY, few_values=True
    ).withColumnRenamed("n", "games")
    return _with_rank(box_stats_df, "median").select(
        *TEAM_KEY, "place", *box_stats_df.drop(*TEAM_KEY).columns
    )


def _with_rank(teams: DataFrame, column: str) -> DataFrame:
    ranked_df = row_numbers(teams, ["league_id"], [column, "team"], "place")
    return ranked_df.withColumn("place", col("place").cast("int"))
