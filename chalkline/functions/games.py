"""Column expressions for game results. Values derived from a score are null if either side's points are missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    try_divide,
    try_subtract,
    when,
)


def spread(points_col: str = "points", allowed_col: str = "points_allowed") -> Column:
    """Return a team's margin of victory, negative for a loss. Null if the margin or its negation overflows."""
    return when(
        try_subtract(allowed_col, points_col).isNotNull(),
        try_subtract(points_col, allowed_col),
    )


def combined_points(
    points_col: str = "points", allowed_col: str = "points_allowed"
) -> Column:
    """Return the total points scored by both teams."""
    return col(points_col).cast("bigint") + col(allowed_col)


def points_share(
    points_col: str = "points", allowed_col: str = "points_allowed"
) -> Column:
    """Return a team's share of the combined points, or null for a scoreless game."""
    return try_divide(points_col, combined_points(points_col, allowed_col))


def outcome(margin: Column) -> Column:
    """Return ``W``, ``L`` or ``T`` based on the sign of ``margin``."""
    return when(margin > 0, "W").when(margin < 0, "L").when(margin == 0, "T")


def is_win(margin: Column) -> Column:
    """Return whether the game was won. A tie is not a win."""
    return margin > 0


def win_label(win: Column) -> Column:
    """Map a boolean win flag to ``Win`` or ``Lose``."""
    return when(win, "Win").when(~win, "Lose")


def outcome_counts(margin: Column) -> dict[str, Column]:
    """Return aggregate expressions that count ``wins``, ``losses`` and ``ties``."""
    return {
        "wins": count_if(margin > 0),
        "losses": count_if(margin < 0),
        "ties": count_if(margin == 0),
    }


def win_percentage(wins: Column, losses: Column, ties: Column) -> Column:
    """Return the fraction of games won, counting a tie as half a win. Null if no games were played."""
    return try_divide(wins + ties / 2, wins + losses + ties)


def game_state() -> Column:
    """Return ``played`` if a results row has both scores, otherwise ``upcoming``. Never null."""
    return when(
        isnotnull("home_points") & isnotnull("away_points"), "played"
    ).otherwise("upcoming")


def winning_side() -> Column:
    """Return the winner of a results row as ``home`` or ``away``, or null for a tie."""
    home = col("home_points")
    away = col("away_points")
    return when(home > away, "home").when(home < away, "away")
