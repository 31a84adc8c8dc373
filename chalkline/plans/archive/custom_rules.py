"""Example features built with user-defined pandas or Python functions, as templates for custom rules."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, try_subtract

from chalkline.functions.games import spread
from chalkline.operators.callbacks import group_reduce, group_transform, row_apply
from chalkline.operators.series import TEAM_SEASON
from chalkline.sources.tables import TEAM_WEEK_KEY, read_archive_by_team, read_table

_HEIGHT_PATTERN = re.compile("([0-9])-([0-9]{1,2})")
_YEARS_PATTERN = re.compile("[0-9]{1,2}")


def streaks(spreads: pd.Series) -> list[int]:
    """Return the win (positive) or loss (negative) streak after each week. A tie resets it; a bye does not."""
    streak, weekly_streaks = 0, []
    for margin in spreads.to_numpy(float, na_value=float("nan")).tolist():
        if margin > 0:
            streak = max(streak, 0) + 1
        elif margin < 0:
            streak = min(streak, 0) - 1
        elif margin == 0:
            streak = 0
        weekly_streaks.append(streak)
    return weekly_streaks


def trimmed_mean(values: pd.Series) -> float | None:
    """Return the mean after dropping nulls, one minimum and one maximum, or ``None`` if no values remain."""
    trimmed = sorted(filter(pd.notna, values.tolist()))[1:-1]
    return sum(trimmed) / len(trimmed) if trimmed else None


def height_in_inches(height: str | None) -> int | None:
    """Parse a feet-inches height such as ``6-1`` into inches."""
    match = _HEIGHT_PATTERN.fullmatch(height or "")
    return 12 * int(match[1]) + int(match[2]) if match else None


def years_played(experience: str | None) -> int | None:
    """Parse a roster experience value into years, treating ``R`` (rookie) as 0."""
    if experience == "R":
        return 0
    return int(experience) if _YEARS_PATTERN.fullmatch(experience or "") else None


def custom_group_transform(spark: SparkSession, source: str) -> DataFrame:
    """Compute each team's win or loss streak after every week of a season, using a Series-to-Series function."""
    scores = read_archive_by_team(spark, source, "points", "points_allowed")
    spreads = scores.select(*TEAM_WEEK_KEY, spread().alias("spread"))
    return group_transform(
        spreads, TEAM_SEASON, "spread", streaks, "streak", "int"
    ).drop("spread")


def custom_group_reduce(spark: SparkSession, source: str) -> DataFrame:
    """Compute the trimmed mean of points allowed per team and season, using a Series-to-scalar function."""
    return (
        read_archive_by_team(spark, source, "points_allowed")
        .groupBy(*TEAM_SEASON.keys)
        .agg(
            count("points_allowed").alias("games"),
            group_reduce("points_allowed", trimmed_mean, "double").alias(
                "trimmed_mean"
            ),
        )
    )


def custom_row_function(spark: SparkSession, source: str) -> DataFrame:
    """Parse height and years played from rosters with row-wise functions, and derive age at league entry."""
    parsed = read_table(spark, source, "rosters").withColumns(
        {
            "height_inches": row_apply(["height"], height_in_inches, "int"),
            "years_played": row_apply(["experience"], years_played, "int"),
        }
    )
    entry_age = try_subtract("age", "years_played")
    return parsed.select(
        "roster_id", "height_inches", "years_played", entry_age.alias("entry_age")
    )
