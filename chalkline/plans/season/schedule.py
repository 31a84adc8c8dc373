"""Tables derived from the schedule alone: byes, week markers and blank sheet templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    min_by,
    struct,
    when,
)

from chalkline.operators.keyed import join_lookup
from chalkline.operators.ranking import row_numbers
from chalkline.operators.reshape import missing_weeks, games_to_team_rows
from chalkline.operators.series import SeriesSpec
from chalkline.sources.schemas import RESULTS_TEMPLATE_SCHEMA
from chalkline.sources.sinks import write_csv, write_table
from chalkline.sources.tables import read_table
from chalkline.workspace import output_folder

SHEET_KEY = ("league_id", "week")


def bye_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Return the weeks in which a team has no game although its league plays, numbered per team."""
    team_rows = games_to_team_rows(
        read_table(spark, source, "season_schedule"), SHEET_KEY, {}
    )
    return missing_weeks(team_rows).withColumnRenamed("week", "bye_week")


def week_markers(spark: SparkSession, source: str) -> DataFrame:
    """Return the game count, its running total, the Sunday date and the last listed game per league and week."""
    weeks = (
        read_table(spark, source, "season_schedule")
        .groupBy(*SHEET_KEY)
        .agg(
            count("*").alias("games"),
            _sunday_date(),
            F.max(struct("game_id", "home_team", "away_team")).alias("last"),
        )
    )
    return weeks.select(
        *SHEET_KEY,
        "games",
        F.sum("games")
        .over(SeriesSpec(("league_id",), ("week",)).so_far())
        .alias("games_to_date"),
        "sunday_date",
        col("last.game_id").alias("tiebreaker_game_id"),
        col("last.home_team").alias("tiebreaker_home"),
        col("last.away_team").alias("tiebreaker_away"),
    )


def results_template(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the schedule as CSV results sheets with blank score and stat columns."""
    schedule = read_table(spark, source, "season_schedule")
    null_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in RESULTS_TEMPLATE_SCHEMA.items()
        if name not in schedule.columns
    }
    sheets = (
        schedule.orderBy("league_id", "game_id")
        .withColumns(null_cols)
        .select(*RESULTS_TEMPLATE_SCHEMA)
    )
    return write_csv(sheets, output_folder(spark, output), "results_template")


def pick_sheets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each league's blank pick sheets, partitioned by week. The last listed game is the tiebreaker."""
    sorted_lines = build_sheet_lines(
        read_table(spark, source, "season_schedule")
    ).orderBy("week", "league_id", "line_no")
    return write_table(
        sorted_lines, output_folder(spark, output), "pick_sheets", partition_by=["week"]
    )


def build_sheet_lines(schedule: DataFrame) -> DataFrame:
    """Build the numbered game lines of each league's weekly pick sheet, with blank picks and the sheet title."""
    headers = schedule.groupBy(*SHEET_KEY).agg(
        _sunday_date(), F.max("game_id").alias("last_game_id")
    )
    lines = join_lookup(
        row_numbers(schedule.drop("game_date"), SHEET_KEY, ["game_id"], "line_no"),
        headers,
        SHEET_KEY,
    )
    sunday_label = concat(
        lit("(Sunday is "), col("sunday_date").cast("string"), lit(")")
    )
    null_mark = lit(None).cast("string")
    return lines.select(
        *SHEET_KEY,
        col("line_no").cast("int"),
        "game_id",
        "day_of_week",
        "home_team",
        null_mark.alias("home_mark"),
        "away_team",
        null_mark.alias("away_mark"),
        (col("game_id") == col("last_game_id")).alias("is_tiebreaker"),
        "sunday_date",
        concat_ws(" ", lit("Week"), "week", sunday_label).alias("title"),
    )


def _sunday_date() -> Column:
    """Return an aggregate expression for the date of a week's first listed Sunday game."""
    return min_by(
        "game_date", when(col("day_of_week") == "Sunday", col("game_id"))
    ).alias("sunday_date")
