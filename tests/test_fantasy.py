"""Tests for fantasy scoring against hand-computed values, and for draft board export and chunking."""

from itertools import groupby, product

import pandas as pd
import pytest
from pyspark.sql.functions import col

from chalkline.functions.scoring import SCHEMES, tier_score, weighted_score
from chalkline.plans.fantasy.board import (
    BOARD_COLUMNS,
    build_board,
    draft_board,
    position_leaders,
    with_backups,
)
from chalkline.plans.fantasy.draft import mock_draft
from chalkline.plans.fantasy.house_boards import house_rule_draft_board
from chalkline.sources.schemas import PLAYER_STATS
from tests.support import assert_same_rows, column_values, run_spec

# Synthetic stat lines: (position, stats, expected standard score, expected remainder score).
SCORING_EXAMPLES = [
    (
        "QB",
        {
            "passing_yds": 4012,
            "passing_td": 30,
            "passing_int": 11,
            "rushing_yds": -24,
            "two_pt": 1,
        },
        258,
        118,
    ),
    (
        "TE",
        {"receiving_yds": 759, "receiving_td": 8, "fumbles_lost": 2, "defense_f": 1},
        119,
        55,
    ),
    (
        "K",
        {"kicking_extra_pt": 40, "kicking_fg_lt50_m": 20, "kicking_fg_ge50_m": 4},
        120,
        112,
    ),
    (
        "DEFENSE",
        {
            "defense_sck": 40.5,
            "fumbles_recovered_td": 2,
            "rushing_td": 10,
            "tier_points": 9,
        },
        61.5,
        133.5,
    ),
    ("RB", {}, 0, 0),
]


def test_scoring_schemes_match_hand_computed_scores(spark):
    schema = ", ".join(
        [
            "n int",
            "pos string",
            *[f"{name} double" for name in (*PLAYER_STATS, "tier_points")],
        ]
    )
    rows = [
        {"n": n, "pos": pos, **{name: float(value) for name, value in stats.items()}}
        for n, (pos, stats, *_) in enumerate(SCORING_EXAMPLES)
    ]
    scores = {
        name: weighted_score(rules, col("pos")) for name, rules in SCHEMES.items()
    }
    scored = (
        spark.createDataFrame(rows, schema)
        .withColumns(scores)
        .orderBy("n")
        .select("standard", "remainder")
    )
    assert [tuple(row) for row in scored.collect()] == [
        example[2:] for example in SCORING_EXAMPLES
    ]


def test_tier_score_at_tier_boundaries(spark):
    points_allowed = [-1, 0, 1, 6, 7, 13, 14, 20, 21, 27, 28, 34, 35, 90, None]
    games = spark.createDataFrame(enumerate(points_allowed), "n int, allowed int")
    tier_points = column_values(
        games.withColumn("earned", tier_score(col("allowed"))), "earned", "n"
    )
    assert tier_points == [0, 10, 7, 7, 4, 4, 1, 1, 0, 0, -1, -1, -4, -4, 0]


def test_gaps_are_computed_across_slice_and_chunk_boundaries(spark, dirty, many_slices):
    players = spark.createDataFrame(run_spec(dirty, "reconcile_roster"))
    assert_same_rows(
        build_board(players, chunk_rows=4).select(*BOARD_COLUMNS),
        run_spec(dirty, "draft_board"),
    )


def test_backup_lookup_skips_long_runs_of_same_bye_week(spark, many_slices):
    byes = [5] * 9 + [6, 6, None, None, 6, 7, 7, 7, 7, 7]
    rows = [
        (1, "QB", rank, f"P{rank}", bye, 100.0 - rank)
        for rank, bye in enumerate(byes, 1)
    ]
    ranked_df = spark.createDataFrame(
        rows, ["league_id", "pos", "place", "player", "bye_week", "fantasy_points"]
    )
    backups = column_values(with_backups(ranked_df, chunk_rows=3), "backup", "place")
    assert [backup and backup.place for backup in backups] == [10] * 9 + [
        12,
        12,
        13,
        14,
        15,
    ] + [None] * 5


def test_export_is_sorted_complete_and_overwritten_on_rerun(
    spark, sample, dirty, tmp_path
):
    draft_board(spark, sample, str(tmp_path), scheme="remainder")
    draft_board(spark, dirty, str(tmp_path))
    part_files = sorted((tmp_path / "draft_board").glob("*.csv"))
    export = pd.concat([pd.read_csv(path) for path in part_files], ignore_index=True)

    assert {*PLAYER_STATS, "tier_points", "age", "college", "height"} <= set(
        export.columns
    )
    assert_same_rows(export[list(BOARD_COLUMNS)], run_spec(dirty, "draft_board"))
    sorted_export = export.sort_values(
        ["league_id", "pos", "fantasy_points"], ascending=[True, True, False]
    )
    assert sorted_export.index.is_monotonic_increasing


def test_rule_set_exports_and_cheat_sheets_are_overwritten_on_rerun(
    spark, sample, tmp_path
):
    boards = run_spec(sample, "house_rule_draft_board").to_pandas()
    stale_rule_set, rule_set = sorted(set(boards.rule_set))[:2]
    for rule_sets in ([stale_rule_set, rule_set], [rule_set]):
        house_rule_draft_board(spark, sample, str(tmp_path), rule_sets)
    expected = boards[boards.rule_set == rule_set].drop(columns="rule_set")
    export = pd.concat(
        pd.read_csv(path)
        for path in sorted(tmp_path.glob("house_draft_boards/*/*.csv"))
    )
    assert_same_rows(export, expected)
    assert (
        export.dropna(subset="place")
        .set_index(["league_id", "pos", "place"])
        .index.is_monotonic_increasing
    )
    cheat_sheets = pd.read_parquet(
        tmp_path / "house_cheat_sheets" / f"rule_set={rule_set}"
    )
    assert_same_rows(position_leaders(spark, sample, scheme=rule_set), cheat_sheets)


def test_unknown_scheme_raises_error_naming_it(spark, sample):
    with pytest.raises(ValueError, match="no_such_set"):
        house_rule_draft_board(spark, sample, rule_sets=["no_such_set"])
    with pytest.raises(ValueError, match="no_such_set"):
        draft_board(spark, sample, scheme="no_such_set")


def reference_draft(board, managers):
    """Yield one league's draft picks by brute force, scanning the full board for each pick."""
    open_slots = {
        manager: ["QB", "RB", "RB", "WR", "WR", "TE", "K", "DEFENSE", "FLEX"]
        for manager in managers
    }
    starters = {manager: [] for manager in managers}
    for round_no, manager in product(range(1, 16), managers):
        for row in board:
            pos, bye = row["pos"], row["bye_week"]
            eligible = [
                slot
                for slot in open_slots[manager]
                if slot == pos or slot == "FLEX" and pos in ("RB", "WR")
            ]
            if round_no > 9:
                eligible = (
                    ["BENCH"]
                    if bye is None or (pos, bye) not in starters[manager]
                    else []
                )
            elif eligible:
                open_slots[manager].remove(eligible[0])
                starters[manager].append((pos, bye))
            if eligible:
                board = [
                    other
                    for other in board
                    if (other["player"], other["team"]) != (row["player"], row["team"])
                ]
                yield row["league_id"], round_no, manager, eligible[0], row[
                    "stat_id"
                ], row["roster_id"]
                break


@pytest.mark.parametrize(
    "tables, managers", [("sample", 10), ("dirty", 1), ("dirty", 3), ("empty", 10)]
)
def test_mock_draft_matches_brute_force_reference(spark, request, tables, managers):
    source = request.getfixturevalue(tables)
    scored = [
        row for row in run_spec(source, "draft_board").to_pylist() if row["place"]
    ]
    scored.sort(
        key=lambda row: (
            row["league_id"],
            -row["fantasy_points"],
            row["stat_id"],
            row["roster_id"],
        )
    )
    leagues = groupby(scored, lambda row: row["league_id"])
    expected = [
        pick
        for _, board in leagues
        for pick in reference_draft(list(board), range(1, managers + 1))
    ]
    assert (
        sorted(row[:6] for row in mock_draft(spark, source, managers).collect())
        == expected
    )
