"""Rolling, EWMA and lag/lead features over team histories and other keyed series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from chalkline.functions.numbers import finite_or_null
from chalkline.operators.long_series import CHUNK_ROWS, smooth_series
from chalkline.operators.series import (
    SeriesSpec,
    with_ewma,
    with_rolling_mean,
    with_rolling_sum,
    with_shift,
)
from chalkline.sources.tables import read_archive_by_team, read_table

# Maps each row offset to the columns to shift. Positive offsets are lags; negative offsets are leads.
SHIFTS: Mapping[int, Sequence[str]] = {
    1: ("points", "opponent"),
    2: ("points",),
    -1: ("points", "opponent"),
}


def rolling_form(
    spark: SparkSession,
    source: str,
    stats: Sequence[str] = ("points", "fumbles", "interceptions", "sacks"),
    window: int = 5,
    min_values: int = 2,
) -> DataFrame:
    """Compute rolling means and sums of ``stats`` per team, across seasons and including the current row."""
    return (
        read_archive_by_team(spark, source, *stats)
        .transform(with_rolling_mean, stats, window=window, min_values=min_values)
        .transform(with_rolling_sum, stats, window=window, min_values=min_values)
        .drop(*stats)
    )


def ewma_form(
    spark: SparkSession,
    source: str,
    stats: Sequence[str] = ("points", "points_allowed", "penalty_yards"),
    center: float = 2.0,
) -> DataFrame:
    """Compute the EWMA of ``stats`` over each team's full history, including the current row."""
    return with_ewma(
        read_archive_by_team(spark, source, *stats), stats, center=center
    ).drop(*stats)


def lag_and_lead(
    spark: SparkSession, source: str, shifts: Mapping[int, Sequence[str]] = SHIFTS
) -> DataFrame:
    """Compute lag and lead columns per team, across seasons and including bye rows."""
    columns = list(dict.fromkeys(name for names in shifts.values() for name in names))
    team_weeks = read_archive_by_team(spark, source, *columns)
    for lag, names in shifts.items():
        team_weeks = with_shift(team_weeks, names, lag=lag)
    return team_weeks.drop(*columns)


def long_series_form(
    spark: SparkSession, source: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute the rolling mean and EWMA of each user's event values, which form a series of unbounded length."""
    events = (
        read_table(spark, source, "events")
        .filter(isnotnull("user_id") & isnotnull("ts"))
        .withColumn("value", finite_or_null(col("value")))
        .distinct()
    )
    series = SeriesSpec(("user_id",), ("ts", "event_id", "value"))
    smoothed = smooth_series(events, series, "value", chunk_rows=chunk_rows)
    return smoothed.select(
        "user_id", "row_no", "event_id", "rolling_mean", "ewma", "prior_ewma"
    )
