"""Mock draft simulation for each league, showing which players would be available at each pick."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import product
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from chalkline.functions.scoring import DEFENSE
from chalkline.operators.ranking import top_per_group
from chalkline.plans import CURRENT_SEASON
from chalkline.plans.fantasy.board import BOARD_ORDER, POINTS_COLUMN, POSITION_KEY
from chalkline.plans.fantasy.rosters import reconcile_roster

# Standard lineup slots, flex-eligible positions and round counts. Bench rounds follow the starting rounds.
FLEX, BENCH = "FLEX", "BENCH"
LINEUP_SLOTS = {"QB": 1, "RB": 2, "WR": 2, "TE": 1, "K": 1, DEFENSE: 1, FLEX: 1}
FLEX_POSITIONS = ("RB", "WR")
STARTING_ROUNDS = sum(LINEUP_SLOTS.values())
ROUNDS = STARTING_ROUNDS + 6

_PICK_COLUMNS = (
    "stat_id",
    "roster_id",
    "player",
    "pos",
    "team",
    "bye_week",
    POINTS_COLUMN,
)
_TURN_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "manager": pa.int32(),
        "slot": pa.string(),
        "row": pa.int64(),
    }
)


def mock_draft(
    spark: SparkSession,
    source: str,
    managers: int = 10,
    scheme: str = "standard",
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Simulate each league's draft: managers take turns picking the top eligible scorer, starters before bench.

    A bench player must not share a bye week with a starter at the same position. Eligibility depends only on
    position and bye week, so each such group is limited to the total number of picks in the draft. This
    bounds the input to each league's draft task, regardless of league size.
    """
    if managers < 1:
        raise ValueError(f"A draft needs at least one manager, not {managers}.")
    group_keys = [*POSITION_KEY, "bye_week"]
    scored_df = reconcile_roster(spark, source, scheme, season).filter(
        isnotnull(POINTS_COLUMN)
    )
    deduplicated_df = top_per_group(
        scored_df,
        [*group_keys, "player", "team"],
        BOARD_ORDER,
        1,
        descending=[POINTS_COLUMN],
    )
    candidates_df = top_per_group(
        deduplicated_df,
        group_keys,
        BOARD_ORDER,
        managers * ROUNDS,
        descending=[POINTS_COLUMN],
    )
    pick_ddl = scored_df.select(*_PICK_COLUMNS).schema.toNullable().toDDL()
    schema = f"league_id bigint, round_no int, manager int, slot string, {pick_ddl}"
    league_groups = candidates_df.select("league_id", *_PICK_COLUMNS).groupBy(
        "league_id"
    )
    return league_groups.applyInArrow(
        lambda players: _draft_league(players, managers), schema
    )


def _draft_league(players: pa.Table, managers: int) -> pa.Table:
    players = players.sort_by(
        [
            (name, "descending" if name == POINTS_COLUMN else "ascending")
            for name in BOARD_ORDER
        ]
    )
    board = dict(
        enumerate(
            zip(
                *(
                    players[name].to_pylist()
                    for name in ("pos", "bye_week", "player", "team")
                )
            )
        )
    )
    turns = pa.Table.from_pylist(
        list(_generate_draft_turns(board, managers)), _TURN_SCHEMA
    )
    drafted_players = players.take(turns["row"])
    turn_columns = {name: turns[name] for name in ("round_no", "manager", "slot")}
    return pa.table(
        {
            "league_id": drafted_players["league_id"],
            **turn_columns,
            **{name: drafted_players[name] for name in _PICK_COLUMNS},
        }
    )


def _generate_draft_turns(
    board: Mapping[int, tuple], managers: int
) -> Iterator[dict[str, Any]]:
    slot_counts = Counter()
    starter_byes = set()
    drafted_players = set()

    def find_open_slot(
        round_no: int, manager: int, pos: str, bye: int | None
    ) -> str | None:
        if round_no > STARTING_ROUNDS:
            return (
                None
                if bye is not None and (manager, pos, bye) in starter_byes
                else BENCH
            )
        if slot_counts[manager, pos] < LINEUP_SLOTS[pos]:
            return pos
        return (
            FLEX
            if pos in FLEX_POSITIONS and slot_counts[manager, FLEX] < LINEUP_SLOTS[FLEX]
            else None
        )

    for round_no, manager in product(range(1, ROUNDS + 1), range(1, managers + 1)):
        for row_index, (pos, bye, player, team) in board.items():
            if (player, team) not in drafted_players and (
                slot := find_open_slot(round_no, manager, pos, bye)
            ):
                drafted_players.add((player, team))
                slot_counts[manager, slot] += 1
                if slot != BENCH:
                    starter_byes.add((manager, pos, bye))
                yield {
                    "round_no": round_no,
                    "manager": manager,
                    "slot": slot,
                    "row": row_index,
                }
                break
