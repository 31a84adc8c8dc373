"""Draft boards for custom scoring rule sets (house rules)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from chalkline.operators.ranking import sort_keys
from chalkline.plans import CURRENT_SEASON
from chalkline.plans.fantasy.board import (
    BOARD_COLUMNS,
    BOARD_ORDER,
    POINTS_COLUMN,
    POSITION_KEY,
    build_board,
    build_cheat_sheet,
)
from chalkline.plans.fantasy.rosters import RECONCILED_COLUMNS, join_rosters
from chalkline.plans.fantasy.scores import (
    select_draftable_lines,
    read_rules,
    with_rule_set_points,
)
from chalkline.sources.sinks import export_csv, write_table
from chalkline.sources.tables import read_table
from chalkline.workspace import materialize_table, output_folder

RULE_SET_POSITION_KEY = ("rule_set", *POSITION_KEY)


def house_rule_draft_board(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rule_sets: Sequence[str] = (),
    top: int = 15,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Build a draft board for each of ``rule_sets``, defaulting to all rule sets in ``scoring_rules``.

    Players are joined to the rosters once, then scored under every rule set. The ``house_draft_boards`` CSV
    export and the ``house_cheat_sheets`` table (``top`` players per position) are both partitioned by rule set.
    """
    output = output_folder(spark, output)
    rules_df = read_rules(spark, source, rule_sets)
    players_df = join_rosters(
        select_draftable_lines(read_table(spark, source, "player_stats")),
        source,
        season,
    )
    scored_df = with_rule_set_points(players_df, rules_df, "prior_pos")
    scored_df = scored_df.withColumn(
        POINTS_COLUMN, when(isnotnull("stat_id"), col(POINTS_COLUMN))
    ).select("rule_set", *RECONCILED_COLUMNS)
    board_df = materialize_table(
        build_board(materialize_table(scored_df), by=RULE_SET_POSITION_KEY).select(
            "rule_set", *BOARD_COLUMNS
        )
    )

    sorted_df = board_df.orderBy(
        "rule_set",
        *sort_keys([*POSITION_KEY, *BOARD_ORDER], descending=[POINTS_COLUMN]),
    )
    export_csv(sorted_df, output, "house_draft_boards", partition_by=["rule_set"])
    cheat_sheets_df = build_cheat_sheet(board_df, top, RULE_SET_POSITION_KEY).orderBy(
        *RULE_SET_POSITION_KEY, "place"
    )
    write_table(
        cheat_sheets_df, output, "house_cheat_sheets", partition_by=["rule_set"]
    )
    return board_df
