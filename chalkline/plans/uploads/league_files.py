"""Build the input tables from league-maintained CSV files.

Each file contains its table's columns in order, excluding ids and timestamps, and a table may span several
files. Ids are derived from the file and the record number. The tables are written under ``output``, which
can then be used as the ``source`` of any job. Invalid records are written to ``quarantine``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    substring_index,
)

from chalkline.operators.keyed import get_latest_records, join_lookup, with_group_stats
from chalkline.operators.ranking import row_numbers
from chalkline.plans.uploads.loading import repartition_files
from chalkline.sources.csv_text import parse_files
from chalkline.sources.schemas import TABLE_SCHEMAS
from chalkline.sources.sinks import write_table
from chalkline.sources.tables import TEAM_WEEK_KEY, read_table, reading_whole_files
from chalkline.workspace import map_concurrently, materialize_table, output_folder

# The tables that leagues provide as files, and the required (non-null) fields of each.
REQUIRED_FIELDS = {
    "team_games": ("season", "category", "week", "team", "at_home"),
    "season_schedule": ("week", "home_team", "away_team"),
    "result_entries": ("week", "home_team", "away_team"),
    "player_stats": ("team", "player"),
    "rosters": ("player",),
    "top_lists": ("list_year", "list_rank", "player"),
}

_ID_COLUMNS = ("game_id", "entry_id", "stat_id", "roster_id")
_DERIVED_COLUMNS = ("league_id", "saved_at", "received_at", *_ID_COLUMNS)
_MATCHUP_KEY = ("league_id", "week", "home_team", "away_team")


def load_league_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the files in ``league_files`` into input tables and return record counts per league and table.

    ``stored`` counts rows written and ``quarantined`` counts invalid records. Files of other kinds are ignored.
    """
    tables, quarantine_df = _import_files(
        repartition_files(read_table(spark, source, "league_files"), "file_id"), output
    )
    stored_dfs = [
        df.select("league_id", lit(name), lit(True)) for name, df in tables.items()
    ]
    return (
        reduce(
            DataFrame.union,
            stored_dfs,
            quarantine_df.select("league_id", "table", lit(False)),
        )
        .toDF("league_id", "kind", "fits")
        .groupBy("league_id", "kind")
        .agg(
            count_if("fits").alias("stored"),
            count_if(~col("fits")).alias("quarantined"),
        )
    )


def import_league_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load files named ``league_id=<id>/<table>.csv`` into input tables and return the quarantined records."""
    raw_df = spark.read.schema("value string, league_id bigint").text(
        source, wholetext=True, pathGlobFilter="*.csv"
    )
    files_df = raw_df.select(
        col("league_id").alias("file_id"),
        "league_id",
        substring_index("_metadata.file_name", ".", 1).alias("kind"),
        col("_metadata.file_modification_time").alias("saved_at"),
        col("value").alias("content"),
    )
    return _import_files(files_df, output)[1]


def _import_files(
    files_df: DataFrame, output: str | None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Parse the files and write the tables. Return the tables by name and the quarantined records.

    Duplicates of a team-week, matchup or list rank are resolved by keeping the latest record. Each result entry
    gets the id of the scheduled game with the same week and teams, or a negative id if there is no match.
    """
    spark = files_df.sparkSession
    line_id = col("file_no") * 2**32 + col("record_no")
    output = output_folder(spark, output)

    def parse_table(table: str) -> DataFrame:
        file_schema = {
            name: dtype
            for name, dtype in TABLE_SCHEMAS[table].items()
            if name not in _DERIVED_COLUMNS
        }
        return materialize_table(
            parse_files(
                files_df.filter(col("kind") == table),
                file_schema,
                REQUIRED_FIELDS[table],
            )
        )

    with reading_whole_files(spark):
        parsed_dfs = map_concurrently(spark, parse_table, REQUIRED_FIELDS)
    parsed_by_table = dict(zip(REQUIRED_FIELDS, _with_file_numbers(parsed_dfs)))
    derived_cols = {
        **dict.fromkeys(("line_id", *_ID_COLUMNS), line_id),
        "received_at": col("saved_at"),
    }
    valid_by_table = {
        table: df.filter(isnull("problem")).withColumns(derived_cols)
        for table, df in parsed_by_table.items()
    }
    dedup_keys = {
        "team_games": TEAM_WEEK_KEY,
        "season_schedule": _MATCHUP_KEY,
        "top_lists": ("league_id", "list_year", "list_rank"),
    }
    valid_by_table |= {
        table: get_latest_records(valid_by_table[table], key, ["line_id"])
        for table, key in dedup_keys.items()
    }
    # Force a sort-merge join: matchups compress so well that Spark would otherwise broadcast millions of rows.
    entries_df = valid_by_table["result_entries"].drop("game_id").hint("merge")
    entries_df = with_group_stats(entries_df, _MATCHUP_KEY, unlisted=-F.min("line_id"))
    entries_df = join_lookup(
        entries_df,
        valid_by_table["season_schedule"]
        .select(*_MATCHUP_KEY, "game_id")
        .hint("merge"),
        _MATCHUP_KEY,
    )
    valid_by_table["result_entries"] = entries_df.withColumn(
        "game_id", coalesce("game_id", "unlisted")
    )

    def write_input_table(table: str) -> DataFrame:
        return write_table(
            valid_by_table[table].select(*TABLE_SCHEMAS[table]),
            output,
            f"{table}.parquet",
        )

    stored_dfs = map_concurrently(spark, write_input_table, valid_by_table)
    quarantine_cols = (col("kind").alias("table"), "league_id", "record_no", "problem")
    validation_dfs = [df.select(*quarantine_cols) for df in parsed_by_table.values()]
    quarantine_df = write_table(
        reduce(DataFrame.union, validation_dfs).filter(isnotnull("problem")),
        output,
        "quarantine",
    )
    return dict(zip(valid_by_table, stored_dfs)), quarantine_df


def _with_file_numbers(dfs: list[DataFrame]) -> list[DataFrame]:
    """Add ``file_no``, the upper 32 bits of a line id: ``file_id`` if all ids fit in 32 bits, otherwise its rank."""
    file_ids_df = reduce(
        DataFrame.union, [df.select("file_id") for df in dfs]
    ).distinct()
    if file_ids_df.filter(~col("file_id").between(-(2**31), 2**31 - 1)).isEmpty():
        return [df.withColumn("file_no", col("file_id")) for df in dfs]
    file_numbers_df = materialize_table(
        row_numbers(file_ids_df, (), ["file_id"], "file_no")
    )
    return [join_lookup(df, file_numbers_df, ["file_id"]) for df in dfs]
