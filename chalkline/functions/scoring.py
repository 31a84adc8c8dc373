"""Fantasy scoring schemes and the expressions that apply them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, when

from chalkline.functions.numbers import truncate
from chalkline.functions.text import normalize_prefix

DEFENSE = "DEFENSE"

# Draftable positions, and the prefixes used to normalize compound positions such as WR/KR.
FANTASY_POSITIONS = ("QB", "RB", "WR", "TE", "K", DEFENSE)
COMPOUND_POSITIONS = ("WR", "RB")

# Per-game defense scoring tiers: (minimum points allowed, fantasy points).
POINTS_ALLOWED_TIERS = ((0, 10), (1, 7), (7, 4), (14, 1), (21, 0), (28, -1), (35, -4))


@dataclass(frozen=True)
class Rule:
    """A scoring rule that awards ``points`` for each unit of ``stat``.

    If ``per`` is set, points are awarded for every full ``per`` units instead. If ``remainder`` is
    also set, they are awarded for each unit of ``stat`` modulo ``per``.
    """

    stat: str
    points: float
    applies_to: Literal["player", "defense", "all"] = "all"
    per: int | None = None
    remainder: bool = False


# Standard fantasy scoring, with separate rules for players and team defenses.
STANDARD_RULES = (
    Rule("passing_yds", 1, "player", per=25),
    Rule("passing_td", 4, "player"),
    Rule("passing_int", -2, "player"),
    Rule("rushing_yds", 1, "player", per=10),
    Rule("rushing_td", 6, "player"),
    Rule("receiving_yds", 1, "player", per=10),
    Rule("receiving_td", 6, "player"),
    Rule("fumbles_recovered_td", 6),
    Rule("two_pt", 2, "player"),
    Rule("fumbles_lost", -2, "player"),
    Rule("kicking_extra_pt", 1, "player"),
    Rule("kicking_fg_lt50_m", 3, "player"),
    Rule("kicking_fg_ge50_m", 5, "player"),
    Rule("defense_sck", 1, "defense"),
    Rule("interceptions_int", 2, "defense"),
    Rule("defense_f", 2, "defense"),
    Rule("interceptions_td", 6, "defense"),
    Rule("kick_returns_td", 6, "defense"),
    Rule("punt_returns_td", 6, "defense"),
    Rule("tier_points", 1, "defense"),
)

# Legacy scoring used by earlier draft boards: scores yardage remainders and applies every rule to every row.
REMAINDER_RULES = (
    Rule("passing_yds", 1, per=25, remainder=True),
    Rule("passing_td", 4),
    Rule("passing_int", -2),
    Rule("rushing_yds", 1, per=10, remainder=True),
    Rule("rushing_td", 6),
    Rule("receiving_yds", 1, per=10, remainder=True),
    Rule("receiving_td", 6),
    Rule("fumbles_recovered_td", 12),
    Rule("two_pt", 2),
    Rule("fumbles_lost", -2),
    Rule("kicking_extra_pt", 1),
    Rule("kicking_fg_lt50_m", 3),
    Rule("kicking_fg_ge50_m", 3),
    Rule("defense_sck", 1),
    Rule("interceptions_int", 2),
    Rule("defense_f", 2),
    Rule("interceptions_td", 6),
    Rule("kick_returns_td", 6),
    Rule("punt_returns_td", 6),
    Rule("tier_points", 1),
)

SCHEMES: Mapping[str, Sequence[Rule]] = {
    "standard": STANDARD_RULES,
    "remainder": REMAINDER_RULES,
}


def fantasy_position(pos: Column) -> Column:
    """Normalize a roster position to a draftable position, or null if there is no match."""
    normalized = normalize_prefix(pos, COMPOUND_POSITIONS)
    return when(normalized.isin(*FANTASY_POSITIONS), normalized)


def scoring_side(pos: Column) -> Column:
    """Return the rule category for a position: ``defense`` or ``player``."""
    return when(pos == DEFENSE, "defense").otherwise("player")


def tier_score(
    value: Column, tiers: Iterable[tuple[int, int]] = POINTS_ALLOWED_TIERS
) -> Column:
    """Return the points for the highest tier that ``value`` reaches, or 0 if it is null or below every tier."""
    tier_cases = [
        when(value >= threshold, points)
        for threshold, points in sorted(tiers, reverse=True)
    ]
    return coalesce(*tier_cases, lit(0))


def weighted_score(rules: Iterable[Rule], pos: Column) -> Column:
    """Sum the points from all ``rules`` for a stat line at position ``pos``. Null stats count as 0."""
    return sum((_rule_points(rule, pos) for rule in rules), lit(0.0))


def _rule_points(rule: Rule, pos: Column) -> Column:
    units = col(rule.stat)
    if rule.per is not None:
        units = (
            pmod(units, lit(rule.per)) if rule.remainder else truncate(units / rule.per)
        )
    if rule.applies_to != "all":
        units = when(scoring_side(pos) == rule.applies_to, units)
    return coalesce(units * rule.points, lit(0.0))
