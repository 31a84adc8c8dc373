"""Tests that non-skewed leagues need only one shuffle to compute form features and pair opponents."""

from itertools import product

import pytest

from chalkline.plans.forecast import features
from tests.support import final_plan, write_source

PAIRINGS = [("Ants", "Bees", True), ("Bees", "Ants", False), ("Cods", None, True)]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    keys = product([1, 2, None], [2013, 2014], [1, 2, 3, None, None], PAIRINGS)
    rows = [
        {
            "league_id": league,
            "season": season,
            "week": week,
            "team": team,
            "opponent": opponent,
            "at_home": at_home,
        }
        | {
            "points": n % 31,
            "points_allowed": n % 17 or None,
            "fumbles": n % 3,
            "penalty_yards": n,
        }
        for n, (league, season, week, (team, opponent, at_home)) in enumerate(keys)
    ]
    return write_source(
        tmp_path_factory.mktemp("leagues"), team_games=rows[::-1] + rows[::4]
    )


def collect_sorted(df):
    return sorted(df.collect(), key=repr)


def test_non_skewed_leagues_are_not_shuffled_after_form_window(spark, source):
    downstream_plan, window_match, _ = final_plan(
        features.matchup_features(spark, source)
    ).partition("Window")
    assert window_match and "Exchange" not in downstream_plan


@pytest.mark.parametrize("crowded", [[], [2, None]])
def test_split_panel_matches_panel_partitioned_by_team(
    spark, source, many_slices, crowded
):
    history = features.read_history(spark, source)
    split_panel = features.SplitPanel(crowded, history)
    team_panel = features.build_panel(history)
    assert collect_sorted(split_panel.matchups()) == collect_sorted(
        features.build_matchups(team_panel)
    )
    assert collect_sorted(split_panel.opening_form()) == collect_sorted(
        features.opening_form(team_panel)
    )
