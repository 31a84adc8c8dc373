"""Input table readers. A ``source`` is a directory that contains each table as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_set,
    inline,
    rank,
    row_number,
    sort_array,
    struct,
)

from chalkline.functions.numbers import nan_to_null
from chalkline.sources.schemas import TABLE_SCHEMAS, to_ddl

TEAM_KEY = ("league_id", "team")
LEAGUE_WEEK_KEY = ("league_id", "season", "week")
TEAM_WEEK_KEY = (*LEAGUE_WEEK_KEY, "team")

_BATCH_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
_FILES_PER_BATCH = 16


@contextmanager
def reading_whole_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Parquet reader batch size (4,096 rows by default) for tables that store a file per row."""
    original_batch_size = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, min(int(original_batch_size), _FILES_PER_BATCH))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, original_batch_size)


def read_raw(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without any cleaning."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{source}/{name}.parquet"
    )


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Spreadsheet exports use NaN for missing values."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table with its declared schema, replacing NaN with null."""
    return without_nan(read_raw(spark, source, name))


def read_archive(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read the archive's key and ``columns``, deduplicated to one row per team-week.

    Rows with the same key are exact duplicates. Selecting first enables column pruning, and
    map-side aggregation removes the duplicates regardless of how many there are.
    """
    return (
        read_table(spark, source, "team_games")
        .select(*TEAM_WEEK_KEY, *columns)
        .distinct()
    )


def read_archive_by_team(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Return the same rows as ``read_archive``, partitioned by team for downstream processing."""
    return distinct_by_team(
        read_table(spark, source, "team_games").select(*TEAM_WEEK_KEY, *columns)
    )


def distinct_by_team(team_weeks: DataFrame) -> DataFrame:
    """Deduplicate and partition by team in one shuffle; ``distinct`` followed by a window needs two.

    Duplicates are still removed map-side. Each team's set has one element per calendar week,
    and presorting it makes the sort for a downstream window cheap.
    """
    week_struct = struct(*[name for name in team_weeks.columns if name not in TEAM_KEY])
    weeks_by_team = team_weeks.groupBy(*TEAM_KEY).agg(
        sort_array(collect_set(week_struct)).alias("_weeks")
    )
    return weeks_by_team.select(*TEAM_KEY, inline("_weeks")).select(*team_weeks.columns)


def distinct_by_league(team_weeks: DataFrame) -> DataFrame:
    """Return the same rows as ``distinct_by_team``, partitioned by league and sorted chronologically per team.

    Deduplication happens after the shuffle, so every league must be small even with its duplicates included.
    """
    value_columns = [name for name in team_weeks.columns if name not in TEAM_WEEK_KEY]
    team_window = Window.partitionBy(*TEAM_KEY).orderBy(
        asc_nulls_last("season"), asc_nulls_last("week"), *value_columns
    )
    is_first = row_number().over(team_window) == rank().over(team_window)
    return (
        team_weeks.repartition("league_id")
        .withColumn("_first", is_first)
        .filter("_first")
        .drop("_first")
    )
