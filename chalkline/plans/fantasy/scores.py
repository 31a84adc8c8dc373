"""Fantasy points for last season's players and team defenses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from chalkline.functions.numbers import truncate
from chalkline.functions.scoring import (
    DEFENSE,
    FANTASY_POSITIONS,
    SCHEMES,
    Rule,
    scoring_side,
    tier_score,
    weighted_score,
)
from chalkline.operators.distributions import describe
from chalkline.operators.keyed import join_lookup
from chalkline.operators.ranking import top_per_group
from chalkline.plans import LAST_SEASON, REGULAR_WEEKS
from chalkline.sources.schemas import PLAYER_STATS
from chalkline.sources.tables import TEAM_KEY, read_archive, read_table

# Sentinel values in the player column that mark a team's totals and its opponents' totals.
TEAM_TOTAL = "TOTAL"
OPPONENT_TOTAL = "OPPONENT TOTAL"

_RECOVERY_TD_COLUMN = "fumbles_recovered_td"


def is_team_total() -> Column:
    """Return whether a stat line is a team's own total, which represents its defense in the draft."""
    return col("player") == TEAM_TOTAL


def is_eligible_player() -> Column:
    """Return whether a stat line belongs to a player at a draftable position."""
    return ~is_team_total() & col("pos").isin(*FANTASY_POSITIONS)


def sum_team_recoveries(stats_df: DataFrame) -> DataFrame:
    """Sum each team's fumble-recovery touchdowns across all its stat lines as ``recovered``."""
    return stats_df.groupBy(*TEAM_KEY).agg(
        F.sum(_RECOVERY_TD_COLUMN).alias("recovered")
    )


def select_draftable_lines(stats_df: DataFrame) -> DataFrame:
    """Return stat lines for players at draftable positions, plus team totals relabeled as defenses.

    Fumble-recovery touchdowns are usually null in team totals, in which case the players' sum is used.
    """
    draftable_df = join_lookup(
        stats_df.filter(is_team_total() | is_eligible_player()),
        sum_team_recoveries(stats_df),
        TEAM_KEY,
    )
    defense_columns = {
        "pos": when(is_team_total(), DEFENSE).otherwise(col("pos")),
        _RECOVERY_TD_COLUMN: coalesce(
            _RECOVERY_TD_COLUMN, when(is_team_total(), col("recovered"))
        ),
    }
    return draftable_df.withColumns(defense_columns).drop("recovered")


def read_rules(
    spark: SparkSession, source: str, rule_sets: Sequence[str] = ()
) -> DataFrame:
    """Read ``scoring_rules``, optionally filtered to ``rule_sets``. Raise ``ValueError`` for an unknown rule set."""
    rules_df = read_table(spark, source, "scoring_rules")
    if not rule_sets:
        return rules_df
    rules_df = rules_df.filter(col("rule_set").isin(*rule_sets))
    found_names = {name for (name,) in rules_df.select("rule_set").distinct().collect()}
    if unknown_names := [name for name in rule_sets if name not in found_names]:
        raise ValueError(
            f"Unknown rule set: {', '.join(unknown_names)}. It is not in the scoring_rules of {source}."
        )
    return rules_df


def with_rule_set_points(
    stats_df: DataFrame, rules_df: DataFrame, pos: str = "pos"
) -> DataFrame:
    """Return one row per stat line and ``rule_set``, with ``fantasy_points`` for the position in column ``pos``.

    The rules table does not grow with the leagues, so it is collected into one array in a scalar subquery.
    Each row is then scored without a join, an unpivot of its stats or a shuffle to sum them.
    """
    stat_index = array_position(lit(list(PLAYER_STATS)), col("stat")).cast("int")
    is_valid_rule = (stat_index > 0) & (col("per_units") >= 1)
    rule_struct = when(
        is_valid_rule,
        struct(stat_index.alias("slot"), "per_units", "points", "applies_to"),
    )
    rule_sets_df = rules_df.groupBy("rule_set").agg(
        sort_array(collect_list(rule_struct)).alias("_rules")
    )
    rule_sets_array = rule_sets_df.agg(
        collect_list(struct("rule_set", "_rules"))
    ).scalar()

    def add_rule_points(acc: Column, rule: Column) -> Column:
        units = truncate(get("_stats", rule.slot - 1) / rule.per_units)
        is_applicable = rule.applies_to.isin(scoring_side(col(pos)), "all")
        return acc + coalesce(when(is_applicable, rule.points * units), lit(0.0))

    with_arrays_df = stats_df.withColumns(
        {"_stats": array(*PLAYER_STATS), "_schemes": rule_sets_array}
    )
    points = aggregate("_rules", lit(0.0), add_rule_points).alias("fantasy_points")
    return with_arrays_df.select("*", inline("_schemes")).select(
        "rule_set", *stats_df.columns, points
    )


def scored_lines(
    spark: SparkSession,
    source: str,
    scheme: str | Sequence[Rule] = "standard",
    season: int = LAST_SEASON,
) -> DataFrame:
    """Return all draftable stat lines with ``tier_points`` and ``fantasy_points``.

    ``scheme`` is a name in ``SCHEMES``, a rule set in ``scoring_rules`` or a list of rules.
    """
    tier_points_df = defense_tier_points(spark, source, season).drop("games")
    draftable_df = join_lookup(
        select_draftable_lines(read_table(spark, source, "player_stats")),
        tier_points_df,
        TEAM_KEY,
    )
    draftable_df = draftable_df.withColumn(
        "tier_points", coalesce(when(is_team_total(), col("tier_points")), lit(0))
    )
    if isinstance(scheme, str) and scheme not in SCHEMES:
        return with_rule_set_points(
            draftable_df, read_rules(spark, source, [scheme])
        ).drop("rule_set")
    rules = SCHEMES[scheme] if isinstance(scheme, str) else scheme
    return draftable_df.withColumn("fantasy_points", weighted_score(rules, col("pos")))


def defense_touchdowns(spark: SparkSession, source: str) -> DataFrame:
    """Return the touchdown columns of each team's total row, with player fumble recoveries rolled up."""
    touchdown_columns = [name for name in PLAYER_STATS if name.endswith("_td")]
    draftable_df = select_draftable_lines(read_table(spark, source, "player_stats"))
    return draftable_df.filter(is_team_total()).select(
        "stat_id", *TEAM_KEY, *touchdown_columns
    )


def recovery_touchdown_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize team fumble-recovery touchdowns as a sanity check before they are credited to the defenses."""
    return describe(
        sum_team_recoveries(read_table(spark, source, "player_stats")), ["recovered"]
    )


def defense_tier_points(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Sum each defense's tier points over a regular season, based on the points allowed in each game."""
    return (
        read_archive(spark, source, "points_allowed")
        .filter((col("season") == season) & (col("week") <= REGULAR_WEEKS))
        .groupBy(*TEAM_KEY)
        .agg(
            count("points_allowed").alias("games"),
            F.sum(tier_score(col("points_allowed"))).alias("tier_points"),
        )
    )


def fantasy_scores(
    spark: SparkSession,
    source: str,
    scheme: str = "standard",
    season: int = LAST_SEASON,
) -> DataFrame:
    """Score every draftable player and team defense for last season."""
    scored_df = scored_lines(spark, source, scheme, season)
    return scored_df.select(
        "stat_id", *TEAM_KEY, "player", "pos", "tier_points", "fantasy_points"
    )


def fantasy_scores_remainder(
    spark: SparkSession, source: str, season: int = LAST_SEASON
) -> DataFrame:
    """Return scores under the legacy scheme that counts yardage remainders, to reproduce earlier draft boards."""
    return fantasy_scores(spark, source, "remainder", season)


def top_scorers(
    spark: SparkSession, source: str, top: int = 10, scheme: str = "standard"
) -> DataFrame:
    """Return the top scorers per league and position, with the team each played for last season."""
    scored_df = fantasy_scores(spark, source, scheme)
    top_scorers_df = top_per_group(
        scored_df,
        ["league_id", "pos"],
        ["fantasy_points", "stat_id"],
        top,
        ["fantasy_points"],
    )
    return top_scorers_df.select(
        "league_id", "pos", "place", "stat_id", "player", "team", "fantasy_points"
    )


def house_rule_scores(
    spark: SparkSession, source: str, rule_sets: Sequence[str] = ()
) -> DataFrame:
    """Score every draftable stat line under the given custom rule sets, defaulting to all in ``scoring_rules``."""
    draftable_df = select_draftable_lines(read_table(spark, source, "player_stats"))
    scored_df = with_rule_set_points(draftable_df, read_rules(spark, source, rule_sets))
    return scored_df.select(
        "rule_set", "stat_id", "league_id", "player", "pos", "fantasy_points"
    )
