"""The draft board and the cheat sheets derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from chalkline.functions.scoring import DEFENSE
from chalkline.functions.text import format_integer, pad_right
from chalkline.operators.keyed import join_lookup, with_group_stats
from chalkline.operators.long_series import CHUNK_ROWS, ChunkedSeries
from chalkline.operators.ranking import row_numbers, sort_keys, top_per_group
from chalkline.operators.series import SeriesSpec
from chalkline.plans import CURRENT_SEASON
from chalkline.plans.fantasy.rosters import (
    RECONCILED_COLUMNS,
    draftable_players,
    reconcile_roster,
)
from chalkline.sources.sinks import export_csv
from chalkline.workspace import materialize, materialize_table, output_folder

POSITION_KEY = ("league_id", "pos")
POINTS_COLUMN = "fantasy_points"
BOARD_ORDER = (POINTS_COLUMN, "stat_id", "roster_id")

# Lead offset for each point gap column: the next pick, and one full round of a ten-team draft.
GAP_OFFSETS = {"delta": 1, "delta10": 10}
BOARD_COLUMNS = (*RECONCILED_COLUMNS, "place", *GAP_OFFSETS, "below_best")


def with_position_rank(
    players_df: DataFrame, by: tuple[str, ...] = POSITION_KEY
) -> DataFrame:
    """Rank players by descending points within each league and position, dropping those with null points."""
    ranked_df = row_numbers(
        players_df.filter(isnotnull(POINTS_COLUMN)),
        by,
        BOARD_ORDER,
        "place",
        descending=[POINTS_COLUMN],
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def build_board(
    players_df: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
    by: tuple[str, ...] = POSITION_KEY,
) -> DataFrame:
    """Add ``place``, the ``GAP_OFFSETS`` columns and ``below_best``. All are null for players without points."""
    scored_df = with_group_stats(
        players_df.filter(isnotnull(POINTS_COLUMN)), by, best=F.max(POINTS_COLUMN)
    )
    ranked_df = with_position_rank(
        scored_df.withColumn("below_best", col("best") - col(POINTS_COLUMN)).drop(
            "best"
        ),
        by,
    )
    with_gaps_df = ChunkedSeries(by, "place", chunk_rows).apply(
        ranked_df, _with_point_gaps, ahead=max(GAP_OFFSETS.values())
    )
    return with_gaps_df.unionByName(
        players_df.filter(isnull(POINTS_COLUMN)), allowMissingColumns=True
    )


def with_backups(placed: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add a ``backup`` struct with the next-ranked player at the position who has no bye week conflict.

    Consecutive players with the same bye week form a run (gaps and islands), and each player's backup
    is the first player of the next run. This finds all backups in one pass, without pairwise comparisons.
    """

    def mark_run_starts(df: DataFrame, series: SeriesSpec) -> DataFrame:
        has_bye_conflict = lag("bye_week").over(series.window()) == col("bye_week")
        player_struct = struct("place", "player", "bye_week", POINTS_COLUMN)
        return df.withColumn(
            "starter", when(has_bye_conflict, None).otherwise(player_struct)
        )

    chunked_series = ChunkedSeries(POSITION_KEY, "place", chunk_rows)
    marked_df = chunked_series.apply(placed, mark_run_starts, behind=1)
    return chunked_series.with_nearest(marked_df, "starter", "backup", ahead=True).drop(
        "starter"
    )


def build_cheat_sheet(
    board_df: DataFrame, top: int, by: tuple[str, ...] = POSITION_KEY
) -> DataFrame:
    """Return the ``top`` highest-ranked players per group, each with a tab-separated ``line`` for printing."""
    line = concat_ws(
        "\t",
        *[format_integer(col(name)) for name in (POINTS_COLUMN, *GAP_OFFSETS)],
        pad_right(col("team"), 20),
        *[format_integer(col(name)) for name in ("bye_week", "list_rank")],
        "player",
    )
    return board_df.filter(col("place") <= top).select(
        *by, "place", "player", "team", POINTS_COLUMN, line.alias("line")
    )


def draft_board(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    scheme: str = "standard",
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Run the full fantasy pipeline: score last season, join to current rosters and rank players by position.

    ``scheme`` is ``standard``, ``remainder`` or a rule set in ``scoring_rules``. The CSV export contains the
    returned columns, followed by the stats, tier points and roster details.
    """
    players_df = materialize_table(draftable_players(spark, source, scheme, season))
    board_df = materialize(
        build_board(players_df.select(*RECONCILED_COLUMNS)).select(*BOARD_COLUMNS)
    )
    join_keys = ["stat_id", "roster_id"]
    export_df = join_lookup(
        board_df,
        players_df.select(*join_keys, *players_df.drop(*RECONCILED_COLUMNS).columns),
        join_keys,
    )
    sorted_df = export_df.orderBy(
        *sort_keys([*POSITION_KEY, *BOARD_ORDER], descending=[POINTS_COLUMN])
    )
    export_csv(sorted_df, output_folder(spark, output), "draft_board")
    return board_df


def position_leaders(
    spark: SparkSession, source: str, top: int = 15, scheme: str = "standard"
) -> DataFrame:
    """Return the top players per league and position as tab-separated lines for a printed cheat sheet."""
    scored_df = reconcile_roster(spark, source, scheme).filter(isnotnull(POINTS_COLUMN))
    candidates_df = top_per_group(
        scored_df,
        POSITION_KEY,
        BOARD_ORDER,
        top + max(GAP_OFFSETS.values()),
        descending=[POINTS_COLUMN],
    )
    return build_cheat_sheet(
        _with_point_gaps(candidates_df, SeriesSpec(POSITION_KEY, ("place",))), top
    )


def position_dropoff(
    spark: SparkSession, source: str, top: int = 20, scheme: str = "standard"
) -> DataFrame:
    """Return each top player's point gap to the position leader, showing where delaying a pick costs the most."""
    scored_df = reconcile_roster(spark, source, scheme).filter(isnotnull(POINTS_COLUMN))
    leaders_df = top_per_group(
        scored_df, POSITION_KEY, BOARD_ORDER, top, descending=[POINTS_COLUMN]
    )
    label = when(col("pos") == DEFENSE, col("team")).otherwise(col("player"))
    gap_to_leader = F.max(POINTS_COLUMN).over(Window.partitionBy(*POSITION_KEY)) - col(
        POINTS_COLUMN
    )
    return leaders_df.select(
        *POSITION_KEY,
        "place",
        label.alias("label"),
        POINTS_COLUMN,
        gap_to_leader.alias("below_best"),
    )


def top_listed_players(
    spark: SparkSession, source: str, top: int = 5, scheme: str = "standard"
) -> DataFrame:
    """Return each league's top draftable players by ``list_rank``, to compare voted rank with points scored."""
    scored_df = reconcile_roster(spark, source, scheme).filter(isnotnull(POINTS_COLUMN))
    top_players_df = top_per_group(
        scored_df, ["league_id"], ["list_rank", "stat_id", "roster_id"], top
    )
    return top_players_df.select(
        "league_id",
        "place",
        "stat_id",
        "player",
        "pos",
        "team",
        POINTS_COLUMN,
        "list_rank",
    )


def bye_safe_backups(
    spark: SparkSession, source: str, scheme: str = "standard"
) -> DataFrame:
    """Return each ranked player's backup: the next best at the position who is available in that player's bye week."""
    players_df = reconcile_roster(spark, source, scheme).filter(
        isnotnull(POINTS_COLUMN)
    )
    players_df = materialize(
        players_df.select(*POSITION_KEY, *BOARD_ORDER, "player", "bye_week")
    )
    backup = col("backup")
    return with_backups(with_position_rank(players_df)).select(
        *POSITION_KEY,
        "place",
        "player",
        "bye_week",
        *[
            backup[name].alias(f"backup_{name}")
            for name in ("place", "player", "bye_week")
        ],
        (col(POINTS_COLUMN) - backup[POINTS_COLUMN]).alias("points_drop"),
    )


def _with_point_gaps(placed: DataFrame, series: SeriesSpec) -> DataFrame:
    window = series.window()
    return placed.withColumns(
        {
            name: col(POINTS_COLUMN) - lead(POINTS_COLUMN, offset).over(window)
            for name, offset in GAP_OFFSETS.items()
        }
    )
