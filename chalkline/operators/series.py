"""Rolling aggregates, exponentially weighted moving averages (EWMA) and lag/lead over keyed series.

Window frames are row-based, so a bye counts as a row. Each series is sorted in one task, which suits
calendar-bounded series such as a team's weeks; ``long_series`` splits longer ones into chunks.
Operators chained on the same series share a single shuffle.

``lag=1`` excludes the current row, which gives a team's *pre-game* form.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_first,
    floor,
    isnotnull,
    last,
    lit,
    nullif,
    row_number,
    struct,
    try_divide,
    when,
)

# Approximate ratio of the smallest to the largest weight within one EWMA block.
_BLOCK_WEIGHT_RANGE = 1e-100


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys of a series and the sort columns that uniquely order its rows."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def window(self) -> WindowSpec:
        """Return a window partitioned by ``keys`` and sorted by ``order``, nulls last."""
        return Window.partitionBy(*self.keys).orderBy(*map(asc_nulls_last, self.order))

    def so_far(self, lag: int = 0) -> WindowSpec:
        """Return an expanding window that ends ``lag`` rows before the current row."""
        return self.window().rowsBetween(Window.unboundedPreceding, -lag)


TEAM_HISTORY = SeriesSpec(("league_id", "team"), ("season", "week"))
TEAM_SEASON = SeriesSpec(("league_id", "team", "season"), ("week",))


def with_rolling_mean(
    df: DataFrame,
    columns: Sequence[str],
    series: SeriesSpec = TEAM_HISTORY,
    prefix: str = "mean_",
    window: int = 5,
    min_values: int = 2,
    lag: int = 0,
) -> DataFrame:
    """Add the mean of the last ``window`` rows, or null if fewer than ``min_values`` are non-null."""
    return _with_rolling(df, avg, columns, series, prefix, window, min_values, lag)


def with_rolling_sum(
    df: DataFrame,
    columns: Sequence[str],
    series: SeriesSpec = TEAM_HISTORY,
    prefix: str = "sum_",
    window: int = 5,
    min_values: int = 2,
    lag: int = 0,
) -> DataFrame:
    """Add the sum of the last ``window`` rows, or null if fewer than ``min_values`` are non-null."""
    return _with_rolling(df, F.sum, columns, series, prefix, window, min_values, lag)


def with_shift(
    df: DataFrame,
    columns: Sequence[str],
    series: SeriesSpec = TEAM_HISTORY,
    prefix: str | None = None,
    lag: int = 1,
) -> DataFrame:
    """Add ``columns`` lagged by ``lag`` rows (``lag1_...``). A negative ``lag`` adds leads (``lead1_...``)."""
    if prefix is None:
        prefix = f"lag{lag}_" if lag >= 0 else f"lead{-lag}_"
    window = series.window()
    return df.withColumns(
        {prefix + name: F.lag(name, lag).over(window) for name in columns}
    )


def apply_decay(value: Column, num_rows: Column, center: float) -> Column:
    """Decay ``value`` over ``num_rows`` rows, in two steps because the full factor alone may underflow."""
    half_decay = F.pow(lit(_decay_factor(center)), num_rows / 2)
    return value * half_decay * half_decay


def decay_underflow_horizon(center: float) -> int:
    """Return the number of rows after which even the largest double decays to exactly 0."""
    return math.ceil(2 * math.log(math.ulp(0.0)) / math.log(_decay_factor(center)))


def with_ewma(
    df: DataFrame,
    columns: Sequence[str],
    series: SeriesSpec = TEAM_HISTORY,
    prefix: str = "ewma_",
    center: float = 2.0,
    lag: int = 0,
) -> DataFrame:
    """Add the exponentially weighted moving average of each of ``columns``.

    A value k rows back has weight ``(center / (1 + center)) ** k``, and the sum is normalized by the
    weights used. Null rows still decay earlier values and repeat the previous result.

    Only weight ratios matter, so each row gets a fixed weight that increases along the series and
    the mean is the ratio of two running sums, computed in linear time. To prevent overflow, the
    weights reset with each block of a few hundred rows, and each block's final sums are decayed
    and carried forward to all later blocks.
    """
    decay = _decay_factor(center)
    block_rows = math.ceil(math.log(_BLOCK_WEIGHT_RANGE) / math.log(decay))
    index = row_number().over(series.window()) - 1
    indexed = df.withColumn("_index", index).withColumns(
        {
            "_block": floor(col("_index") / block_rows),
            "_step": col("_index") % block_rows,
        }
    )
    indexed = indexed.withColumn(
        "_weight", (1 - decay) * F.pow(lit(decay), block_rows - 1 - col("_step"))
    )

    block_frame = SeriesSpec((*series.keys, "_block"), ("_step",)).so_far()
    weighted_terms = {
        sum_col: col("_weight") * term
        for sum_col, term in ewma_terms(df, columns).items()
    }
    summed = indexed.withColumns(
        {name: F.sum(term).over(block_frame) for name, term in weighted_terms.items()}
    )

    series_window = Window.partitionBy(*series.keys).orderBy(
        "_block", asc_nulls_last("_step")
    )
    preceding_frame, lagged_frame = (
        series_window.rowsBetween(Window.unboundedPreceding, -offset)
        for offset in (1, lag)
    )
    block_totals = when(col("_step") == block_rows - 1, struct(*weighted_terms))
    summed = summed.withColumn(
        "_closings", collect_list(block_totals).over(preceding_frame)
    )

    def add_carryover(sum_col: str) -> Column:
        def merge_block(acc: Column, block: Column) -> Column:
            return (acc + coalesce(block[sum_col], lit(0.0))) * decay**block_rows

        return col(sum_col) + aggregate("_closings", lit(0.0), merge_block)

    means = {
        prefix
        + name: try_divide(
            add_carryover(f"_sum_{name}"), add_carryover(f"_weights_{name}")
        )
        for name in columns
    }
    forward_filled = {
        name: last(name, ignorenulls=True).over(lagged_frame) for name in means
    }
    temp_cols = ("_index", "_block", "_step", "_weight", "_closings", *weighted_terms)
    return summed.withColumns(means).withColumns(forward_filled).drop(*temp_cols)


def compact_series(
    df: DataFrame,
    columns: Sequence[str],
    series: SeriesSpec = TEAM_HISTORY,
    window: int = 5,
    center: float = 2.0,
) -> DataFrame:
    """Truncate each series to its last ``window`` rows, storing the accumulated EWMA state in the first of them.

    Rows appended later get the same rolling values, and the same ``with_ewma`` results for
    ``columns``, as they would with the full history.
    """
    newest_first = Window.partitionBy(*series.keys).orderBy(
        *map(desc_nulls_first, series.order)
    )
    full_frame = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    age = col("_age")
    weight = nullif(when(age >= 0, F.pow(lit(_decay_factor(center)), age)), lit(0.0))
    ewma_state = {
        sum_col: when(age == 0, F.sum(weight * term).over(full_frame))
        for sum_col, term in ewma_terms(df, columns).items()
    }
    numbered = df.withColumn("_age", row_number().over(newest_first) - window)
    return numbered.withColumns(ewma_state).filter(age <= 0).drop("_age")


def ewma_terms(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return each row's EWMA numerator and denominator terms, using its accumulated state where present."""
    terms = {f"_sum_{name}": col(name) for name in columns}
    terms |= {f"_weights_{name}": when(isnotnull(name), 1.0) for name in columns}
    return {
        sum_col: coalesce(sum_col, term) if sum_col in df.columns else term
        for sum_col, term in terms.items()
    }


def _decay_factor(center: float) -> float:
    if center <= 0:
        raise ValueError(f"The centre of mass must be positive, not {center}.")
    return center / (1 + center)


def _with_rolling(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    columns: Sequence[str],
    series: SeriesSpec,
    prefix: str,
    window: int,
    min_values: int,
    lag: int,
) -> DataFrame:
    if not 1 <= min_values <= window:
        raise ValueError(
            f"A window of {window} rows cannot require {min_values} values."
        )
    frame = series.window().rowsBetween(1 - window - lag, -lag)
    return df.withColumns(
        {
            prefix
            + name: when(
                count(name).over(frame) >= min_values, agg_func(name).over(frame)
            ).cast("double")
            for name in columns
        }
    )
