"""Reshaping between one row per game and one row per team per game.

Exploding games into team rows takes a single pass. The reverse uses an aggregation instead of a
self-join, so the input is computed and shuffled only once.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_set,
    desc,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from chalkline.operators.keyed import join_lookup
from chalkline.sources.tables import LEAGUE_WEEK_KEY

# Salt that spreads a skewed league across partitions. Both rows of a game get the same value.
SALT_COL = "_share"
# Row threshold for skew, and the maximum number of leagues to salt. Any league past the cap has under 0.1% of rows.
CROWDED_ROWS, MOST_CROWDED = 100_000, 1000


def find_skewed_leagues(*tables: DataFrame) -> list[int]:
    """Return the IDs of leagues with too many rows across ``tables`` for a single task."""
    row_counts = (
        reduce(DataFrame.union, [table.select("league_id") for table in tables])
        .groupBy("league_id")
        .count()
    )
    skewed_leagues = row_counts.filter(col("count") > CROWDED_ROWS).orderBy(
        desc("count"), "league_id"
    )
    return [row.league_id for row in skewed_leagues.take(MOST_CROWDED)]


def split_skewed_leagues(
    rows: DataFrame, crowded: Collection[int]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (non-skewed, skewed) by the league IDs in ``crowded``. Null IDs count as non-skewed."""
    is_skewed = col("league_id").isin(
        [league for league in crowded if league is not None]
    )
    return rows.filter(isnull("league_id") | ~is_skewed), rows.filter(is_skewed)


def repartition_by_league(team_weeks: DataFrame, crowded: Collection[int]) -> DataFrame:
    """Repartition by league and ``SALT_COL`` to co-locate both rows of each game and avoid a later shuffle.

    A team's rows stay together, which compresses well and enables map-side aggregation by team.
    Skewed leagues (``crowded``) are salted with a hash of whichever team name in the game sorts first.
    """
    if not crowded:
        return team_weeks.repartition("league_id").withColumn(SALT_COL, lit(0))
    salt = when(
        col("league_id").isin(list(crowded)), F.hash(least("team", "opponent"))
    ).otherwise(0)
    return team_weeks.withColumn(SALT_COL, salt).repartition("league_id", SALT_COL)


def games_to_team_rows(
    games: DataFrame,
    keep: Sequence[str],
    side_cols: Mapping[str, tuple[str, str]],
    negate: Sequence[str] = (),
) -> DataFrame:
    """Explode each game into two rows with ``keep``, ``at_home``, ``team``, ``opponent`` and per-side columns.

    ``side_cols`` maps each output column to its (home, away) source columns. The columns in
    ``negate`` are relative to the home team and are negated in the away row.
    """
    source_cols = {
        "team": ("home_team", "away_team"),
        "opponent": ("away_team", "home_team"),
        **side_cols,
    }

    def build_team_struct(at_home: bool) -> Column:
        return struct(
            lit(at_home).alias("at_home"),
            *[
                col(home if at_home else away).alias(name)
                for name, (home, away) in source_cols.items()
            ],
            *[(col(name) if at_home else 0 - col(name)).alias(name) for name in negate],
        )

    return games.select(
        *keep, inline(array(build_team_struct(True), build_team_struct(False)))
    )


def team_rows_to_games(
    team_weeks: DataFrame,
    unmirrored: Collection[str] = (),
    home_only: bool = False,
    period: Sequence[str] = LEAGUE_WEEK_KEY,
) -> DataFrame:
    """Pivot to one game per home row, including byes, keyed by ``period``, ``home_team`` and ``away_team``.

    Columns in ``unmirrored`` keep the home team's value. All others get ``h_`` and ``a_`` variants,
    the latter null if the away row is missing. ``home_only`` returns the home rows without pivoting.
    """
    at_home = col("at_home")
    team = col("team")
    opponent = col("opponent")
    if home_only:
        return team_weeks.filter(at_home).drop("at_home")
    value_cols = [
        name
        for name in team_weeks.columns
        if name not in (*period, "team", "opponent", "at_home")
    ]
    side_cols = [name for name in value_cols if name not in unmirrored]
    games = team_weeks.groupBy(
        *period,
        when(at_home, team).otherwise(opponent).alias("home_team"),
        when(at_home, opponent).otherwise(team).alias("away_team"),
    ).agg(
        bool_or(at_home).alias("_hosted"),
        *[
            F.max(when(at_home, col(name))).alias(name)
            for name in value_cols
            if name in unmirrored
        ],
        *[F.max(when(at_home, col(name))).alias(f"h_{name}") for name in side_cols],
        *[F.max(when(~at_home, col(name))).alias(f"a_{name}") for name in side_cols],
    )
    return games.filter("_hosted").drop("_hosted")


def with_opponent_stats(
    team_weeks: DataFrame,
    columns: Sequence[str],
    period: Sequence[str] = LEAGUE_WEEK_KEY,
) -> DataFrame:
    """Add the opponent's ``columns`` for the same game as the struct ``mirror``, dropping rows with no opponent.

    The struct is null if the opponent's row is missing. The input must be unique per team and ``period``,
    so each window partition has at most two rows.
    """
    game_window = Window.partitionBy(
        *period, least("team", "opponent"), greatest("team", "opponent")
    ).orderBy("team")
    team = col("team")
    opponent = col("opponent")
    team_stats = col("mirror")
    opponent_stats = when(team < opponent, lead(team_stats).over(game_window)).when(
        team > opponent, lag(team_stats).over(game_window)
    )
    games = team_weeks.filter(opponent.isNotNull()).withColumn(
        "mirror", struct(*columns)
    )
    return games.withColumn("mirror", opponent_stats.otherwise(team_stats))


def missing_weeks(
    team_weeks: DataFrame,
    scope: Sequence[str] = ("league_id",),
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return the weeks missing for each team but present for another in its ``scope``, numbered by ``bye_no``.

    Uses a set difference to avoid a team-by-week cross join; the calendar bounds the size of the sets.
    If ``team_weeks`` covers only some teams, pass ``calendar`` with all the weeks of each scope.
    """
    weeks_by_team = team_weeks.groupBy(*scope, "team").agg(
        collect_set("week").alias("own_weeks")
    )
    weeks_by_scope = (
        (calendar or team_weeks)
        .groupBy(*scope)
        .agg(collect_set("week").alias("all_weeks"))
    )
    missing = sort_array(array_except("all_weeks", "own_weeks"))
    return (
        join_lookup(weeks_by_team, weeks_by_scope, scope)
        .select(*scope, "team", posexplode(missing).alias("index", "week"))
        .select(*scope, "team", "week", (col("index") + 1).alias("bye_no"))
    )


def fill_byes(
    team_weeks: DataFrame,
    scope: Sequence[str] = ("league_id",),
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Add a bye row for each missing team-week, with ``at_home`` set to true and null opponent and stats."""
    byes = (
        missing_weeks(team_weeks, scope, calendar)
        .drop("bye_no")
        .withColumn("at_home", lit(True))
    )
    return team_weeks.unionByName(byes, allowMissingColumns=True)
