"""Jobs that build the exploration tables, individually or in a single run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from chalkline.functions.games import is_win, spread
from chalkline.operators.distributions import describe
from chalkline.operators.series import TEAM_SEASON
from chalkline.plans import LAST_SEASON
from chalkline.plans.archive.records import GAME_STATS, SCORE_COLUMNS, season_records
from chalkline.plans.exploration import summaries
from chalkline.sources.sinks import write_table
from chalkline.sources.tables import read_archive, read_archive_by_team, read_table
from chalkline.workspace import map_concurrently, materialize, output_folder

NUMERIC_STATS = (*SCORE_COLUMNS, "vegas_spread", "vegas_total", *GAME_STATS)

REPORT_BUILDERS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "team_records": season_records,
    "spread_histogram": summaries.histogram,
    "spread_histogram_by_season": summaries.season_histograms,
    "spread_cumulative": summaries.cumulative,
    "spread_density": summaries.density,
    "spread_pivot_by_season": summaries.season_pivot,
    "home_advantage_box": summaries.venue_boxes,
    "venue_outcome_crosstab": summaries.venue_outcomes,
    "team_spread_ranking": summaries.spread_ranking,
    "team_points_ranking": summaries.points_ranking,
    "team_sack_totals": summaries.sack_ranking,
    "median_spread_trend": summaries.median_trend,
}


def exploration_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the twelve summary tables for the season charts and return the row count of each.

    The archive is scanned and deduplicated once; the tables are then built concurrently.
    """
    output = output_folder(spark, output)
    archive_df = materialize(
        read_archive(spark, source, "category", "at_home", *SCORE_COLUMNS, "sacks")
    )

    def write_and_count(table_name: str) -> DataFrame:
        written_df = write_table(
            REPORT_BUILDERS[table_name](archive_df), output, table_name
        )
        return written_df.agg(
            lit(table_name).alias("table_name"), count("*").alias("row_count")
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, write_and_count, REPORT_BUILDERS)
    )


def spread_histogram(spark: SparkSession, source: str, bins: int = 60) -> DataFrame:
    """Return a histogram of point spreads with equal-width bins."""
    return summaries.histogram(read_archive(spark, source, *SCORE_COLUMNS), bins)


def spread_histogram_by_season(
    spark: SparkSession, source: str, bins: int = 25
) -> DataFrame:
    """Return a histogram of point spreads for each season."""
    return summaries.season_histograms(
        read_archive(spark, source, *SCORE_COLUMNS), bins
    )


def spread_cumulative(spark: SparkSession, source: str, bins: int = 100) -> DataFrame:
    """Return the cumulative distribution of point spreads."""
    return summaries.cumulative(read_archive(spark, source, *SCORE_COLUMNS), bins)


def spread_density(spark: SparkSession, source: str, points: int = 1000) -> DataFrame:
    """Return a kernel density estimate of the point spread."""
    return summaries.density(read_archive(spark, source, *SCORE_COLUMNS), points)


def spread_pivot_by_season(
    spark: SparkSession,
    source: str,
    seasons: Sequence[int] = summaries.ARCHIVED_SEASONS,
) -> DataFrame:
    """Pivot each team's weekly spread into one column per season."""
    return summaries.season_pivot(read_table(spark, source, "team_games"), seasons)


def home_advantage_box(spark: SparkSession, source: str) -> DataFrame:
    """Return box plot statistics for home and away spreads to show each league's home advantage."""
    return summaries.venue_boxes(read_archive(spark, source, "at_home", *SCORE_COLUMNS))


def venue_outcome_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Count each league's wins, losses and ties at home and away."""
    return summaries.venue_outcomes(
        read_archive(spark, source, "at_home", *SCORE_COLUMNS)
    )


def team_spread_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank each league's teams by ascending median spread across all seasons, with box plot statistics."""
    return summaries.spread_ranking(read_archive_by_team(spark, source, *SCORE_COLUMNS))


def team_points_ranking(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Rank each league's teams by ascending median points in ``season``, with box plot statistics."""
    return summaries.points_ranking(read_archive(spark, source, "points"), season)


def team_sack_totals(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Rank each league's teams by ascending regular-season sack total in ``season``."""
    return summaries.sack_ranking(
        read_archive(spark, source, "category", "sacks"), season
    )


def median_spread_trend(
    spark: SparkSession, source: str, teams: Sequence[str] = ()
) -> DataFrame:
    """Return the median spread per season for ``teams``, defaulting to each league's top three."""
    return summaries.median_trend(
        read_archive_by_team(spark, source, *SCORE_COLUMNS), teams
    )


def describe_game_stats(
    spark: SparkSession, source: str, stats: Sequence[str] = NUMERIC_STATS
) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric archive stat."""
    return describe(read_archive(spark, source, *stats), stats)


def bye_rest_effect(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate results by the team's status in the previous week, distinguishing byes from games with no score."""
    week_status = (
        when(isnull("opponent"), "bye")
        .when(isnull("spread"), "unscored")
        .otherwise("played")
    )
    return (
        read_archive_by_team(spark, source, "opponent", "at_home", *SCORE_COLUMNS)
        .withColumn("spread", spread())
        .withColumn("previous", lag(week_status, 1, "none").over(TEAM_SEASON.window()))
        .filter(isnotnull("spread"))
        .groupBy("season", "previous", "at_home")
        .agg(
            count("*").alias("games"),
            count_if(is_win(col("spread"))).alias("wins"),
            avg("spread").alias("mean_spread"),
        )
    )
