"""Results sheet processing. Each saved version of a game's line is an *entry*; the latest is its *current line*."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from chalkline.functions.games import game_state
from chalkline.functions.logic import any_of, explode_matching_names
from chalkline.operators.keyed import get_latest_records, join_lookup
from chalkline.operators.reshape import games_to_team_rows
from chalkline.sources.keyed_table import KeyedTable
from chalkline.sources.schemas import SHEET_LINE_SCHEMA, to_ddl
from chalkline.sources.sinks import write_table
from chalkline.sources.tables import read_raw, read_table
from chalkline.workspace import materialize, output_folder

ENTRY_ORDER = ("saved_at", "entry_id")

CURRENT_LINE_SCHEMA = {
    "game_id": "bigint",
    "league_id": "bigint",
    "entry_id": "bigint",
    "saved_at": "timestamp",
    **SHEET_LINE_SCHEMA,
    "state": "string",
}

# Maps each team-level column to its (home, away) source columns.
SIDE_COLUMNS = {
    "points": ("home_points", "away_points"),
    "points_allowed": ("away_points", "home_points"),
    "fumbles": ("home_fumbles", "away_fumbles"),
    "penalty_yards": ("home_penalty_yards", "away_penalty_yards"),
}


def get_current_lines(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each game. Entries are not merged, so a retracted score reverts to null."""
    return get_latest_records(entries.drop("received_at"), ["game_id"], ENTRY_ORDER)


def read_current_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the latest entry for each game from ``source``."""
    return get_current_lines(read_table(spark, source, "result_entries"))


def unpivot_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Unpivot each line into two rows, one per team."""
    return games_to_team_rows(
        lines,
        ["game_id", "league_id", "week", *keep],
        SIDE_COLUMNS,
        negate=["vegas_spread"],
    )


class CurrentLines(KeyedTable):
    """Persistent table of current lines, keyed by ``game_id``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(
            spark, f"{output}/current_results", ["game_id"], to_ddl(CURRENT_LINE_SCHEMA)
        )

    def apply(self, entries: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert a batch of entries and return the changed lines along with their previous versions.

        Entries that are not newer than the stored line are ignored.
        """
        updates = self.newer_rows(entries.drop("received_at"), ENTRY_ORDER, version)
        return self.commit(updates.withColumn("state", game_state()), version)


def current_results(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert all entries into the current lines table and return its contents.

    The backlog is processed in ``batches`` equal intervals of arrival time, so an interrupted run retains
    the batches it has committed.
    """
    entries = read_raw(spark, source, "result_entries")
    table = CurrentLines(spark, output_folder(spark, output))
    received_micros = unix_micros("received_at")
    start, end = entries.agg(F.min(received_micros), F.max(received_micros) + 1).first()
    if start is not None:
        boundaries = [
            timestamp_micros(lit(start + (end - start) * n // batches))
            for n in range(batches + 1)
        ]
        for batch_start, batch_end in zip(boundaries, boundaries[1:]):
            table.apply(
                entries.filter(
                    (col("received_at") >= batch_start)
                    & (col("received_at") < batch_end)
                )
            )
    return table.read()


def games_to_teams(spark: SparkSession, source: str) -> DataFrame:
    """Return the current season's played and unplayed games, with one row per team and game."""
    return unpivot_lines(read_current_lines(spark, source)).select(
        "game_id",
        "at_home",
        "league_id",
        "week",
        "team",
        "opponent",
        "points",
        "points_allowed",
        "vegas_spread",
        "fumbles",
        "penalty_yards",
    )


def validate_results(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report data quality issues and schedule mismatches in the current lines before a forecast."""
    lines = materialize(read_current_lines(spark, source))
    team_week_key = ["league_id", "week", "team"]
    team_rows = unpivot_lines(lines).select("game_id", *team_week_key)
    duplicate_keys = team_rows.groupBy(*team_week_key).count().filter(col("count") > 1)
    conflicts = (
        join_lookup(team_rows, duplicate_keys, team_week_key, "left_semi")
        .select("game_id", lit(True).alias("clash"))
        .distinct()
    )

    fixture = struct("league_id", "week", "home_team", "away_team")
    schedule = read_table(spark, source, "season_schedule").select(
        "game_id", fixture.alias("listed")
    )
    games = (
        lines.withColumn("entered", fixture)
        .join(conflicts, "game_id", "left")
        .join(schedule, "game_id", "full")
    )
    stat_cols = dict.fromkeys(name for pair in SIDE_COLUMNS.values() for name in pair)
    checks = {
        "lone_score": isnull("home_points") != isnull("away_points"),
        "negative_stat": any_of(col(name) < 0 for name in stat_cols),
        "double_booked": col("clash"),
        "differs_from_schedule": col("entered") != col("listed"),
        "not_scheduled": isnull("listed"),
        "not_in_sheet": isnull("entered"),
    }
    findings = games.withColumn("known", coalesce("entered", "listed")).select(
        "game_id",
        explode_matching_names(checks).alias("problem"),
        "known.league_id",
        "known.week",
    )
    return write_table(findings, output_folder(spark, output), "result_findings")
