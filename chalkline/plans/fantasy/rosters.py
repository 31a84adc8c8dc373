"""Join last season's players to this season's rosters. Players have no IDs, so names must match exactly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from chalkline.functions.scoring import fantasy_position
from chalkline.operators.keyed import join_lookup
from chalkline.operators.ranking import row_numbers
from chalkline.plans import CURRENT_SEASON
from chalkline.plans.fantasy.scores import (
    OPPONENT_TOTAL,
    TEAM_TOTAL,
    is_eligible_player,
    is_team_total,
    scored_lines,
)
from chalkline.plans.season.schedule import bye_weeks
from chalkline.sources.tables import TEAM_KEY, read_table
from chalkline.workspace import materialize_table

PLAYER_NAME_KEY = ("league_id", "player")
DEFENSE_NAME = "Defense"

RECONCILED_COLUMNS = (
    "league_id",
    "stat_id",
    "roster_id",
    "player",
    "pos",
    "team",
    "prior_team",
    "fantasy_points",
    "list_rank",
    "bye_week",
)

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and stay compact for small leagues.
_SKETCH_BITS = 14


def join_rosters(stats_df: DataFrame, source: str, season: int) -> DataFrame:
    """Enrich last season's stat lines with this season's team, position, roster details, list rank and bye week.

    Duplicate names within a league cannot be disambiguated, so they produce one row per matching pair.
    New players have null stats. Players who left the league or no longer play a draftable position are dropped.
    """
    spark = stats_df.sparkSession
    renamed_df = stats_df.withColumn("player", _draft_name()).withColumnsRenamed(
        {"team": "prior_team", "pos": "prior_pos"}
    )
    prior_stats_df = materialize_table(renamed_df)
    is_defense = col("player") == DEFENSE_NAME
    current_season_columns = {
        "team": when(is_defense, col("prior_team")).otherwise(col("team")),
        "pos": fantasy_position(coalesce("pos", "prior_pos")),
    }
    # Spark cannot split a skewed key in a full outer join, so use an inner join and two anti joins, where it can.
    rosters_df = read_table(spark, source, "rosters")
    new_players_df = join_lookup(
        rosters_df,
        prior_stats_df.select(*PLAYER_NAME_KEY).distinct(),
        PLAYER_NAME_KEY,
        "left_anti",
    )
    unmatched_defenses_df = join_lookup(
        prior_stats_df.filter(is_defense),
        rosters_df.filter(is_defense).select(*PLAYER_NAME_KEY).distinct(),
        PLAYER_NAME_KEY,
        "left_anti",
    )
    players_df = (
        prior_stats_df.join(rosters_df, list(PLAYER_NAME_KEY))
        .unionByName(new_players_df, allowMissingColumns=True)
        .unionByName(unmatched_defenses_df, allowMissingColumns=True)
        .withColumns(current_season_columns)
        .filter(isnotnull("team") & isnotnull("pos"))
    )

    top_lists_df = read_table(spark, source, "top_lists").filter(
        col("list_year") == season
    )
    best_ranks_df = top_lists_df.groupBy(*PLAYER_NAME_KEY, "team").agg(
        F.min("list_rank").alias("list_rank")
    )
    first_byes_df = bye_weeks(spark, source).filter(col("bye_no") == 1).drop("bye_no")
    return join_lookup(
        join_lookup(players_df, best_ranks_df, [*PLAYER_NAME_KEY, "team"]),
        first_byes_df,
        TEAM_KEY,
    )


def draftable_players(
    spark: SparkSession,
    source: str,
    scheme: str = "standard",
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Return ``RECONCILED_COLUMNS`` along with last season's stats and this season's roster details."""
    return join_rosters(scored_lines(spark, source, scheme, season - 1), source, season)


def reconcile_roster(
    spark: SparkSession,
    source: str,
    scheme: str = "standard",
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Update scored players with this season's team and position, and add their list rank and bye week."""
    return draftable_players(spark, source, scheme, season).select(*RECONCILED_COLUMNS)


def roster_match_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count matched and unmatched rows per league for the name join between scored players and rosters.

    Join cardinality is the product of each name's row counts on the two sides, so the join is never executed.
    """
    combined_df = _read_scored_names(spark, source).unionByName(
        read_table(spark, source, "rosters").select(
            *PLAYER_NAME_KEY, "roster_id", "team"
        ),
        allowMissingColumns=True,
    )
    name_counts_df = combined_df.groupBy(*PLAYER_NAME_KEY).agg(
        count("stat_id").alias("lines"),
        count("roster_id").alias("listings"),
        count("team").alias("teams"),
    )
    stat_count = col("lines")
    roster_count = col("listings")
    scored_count = F.sum(stat_count * greatest(roster_count, lit(1)))
    roster_only_count = F.sum(when(stat_count == 0, roster_count).otherwise(0))
    return name_counts_df.groupBy("league_id").agg(
        (scored_count + roster_only_count).alias("total_rows"),
        scored_count.alias("scored"),
        F.sum(stat_count * col("teams")).alias("scored_with_team"),
        F.sum(when(roster_count == 0, stat_count).otherwise(0)).alias("stats_only"),
        roster_only_count.alias("roster_only"),
    )


def position_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rank the raw position values in the rosters by frequency and map each to its fantasy position."""
    counts_df = (
        read_table(spark, source, "rosters")
        .filter(isnotnull("pos"))
        .groupBy("pos")
        .agg(count("*").alias("players"), count_distinct("league_id").alias("leagues"))
        .withColumn("fantasy_pos", fantasy_position(col("pos")))
    )
    ranked_df = row_numbers(
        counts_df, (), ["players", "pos"], "place", descending=["players"]
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def draftable_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count total and scored players on the draft board per league and position."""
    return (
        reconcile_roster(spark, source)
        .groupBy("league_id", "pos")
        .agg(count("*").alias("players"), count("fantasy_points").alias("scored"))
    )


def approx_distinct_players(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct player names per league and overall (the row with a null ``league_id``).

    The overall estimate merges the per-league HyperLogLog sketches to avoid a second pass.
    """
    name_dfs = [
        read_table(spark, source, table_name).select(*PLAYER_NAME_KEY)
        for table_name in ("player_stats", "rosters", "top_lists")
    ]
    league_sketches_df = (
        reduce(DataFrame.unionByName, name_dfs)
        .filter(~col("player").isin(TEAM_TOTAL, OPPONENT_TOTAL))
        .groupBy("league_id")
        .agg(
            count("*").alias("mentions"),
            hll_sketch_agg(xxhash64("player"), _SKETCH_BITS).alias("sketch"),
        )
    )
    overall_sketch_df = league_sketches_df.agg(
        coalesce(F.sum("mentions"), lit(0)).alias("mentions"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined_df = league_sketches_df.unionByName(
        overall_sketch_df, allowMissingColumns=True
    )
    return combined_df.select(
        "league_id", "mentions", hll_sketch_estimate("sketch").alias("names")
    )


def _read_scored_names(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``stat_id`` and player name of each draftable stat line without computing its score."""
    stats_df = read_table(spark, source, "player_stats").filter(
        is_team_total() | is_eligible_player()
    )
    return stats_df.select("league_id", _draft_name().alias("player"), "stat_id")


def _draft_name() -> Column:
    return when(is_team_total(), DEFENSE_NAME).otherwise(col("player"))
