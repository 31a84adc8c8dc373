"""Window operations on series that are too long for a single task.

A series is numbered (``ranking.row_numbers``) and split into fixed-size chunks. Each chunk is padded
with the adjacent rows that its window frames need, so it can be processed independently.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    when,
)

from chalkline.operators.ranking import row_numbers
from chalkline.operators.series import (
    SeriesSpec,
    apply_decay,
    ewma_terms,
    decay_underflow_horizon,
    with_ewma,
    with_rolling_mean,
)
from chalkline.workspace import materialize, materialize_table

CHUNK_ROWS = 20_000

_CHUNK_COL = "_chunk"


@dataclass(frozen=True)
class ChunkedSeries:
    """Chunked series identified by non-null ``keys`` and ordered by a contiguous, 1-based ``position``."""

    keys: tuple[str, ...]
    position: str
    chunk_rows: int = CHUNK_ROWS

    def apply(
        self,
        df: DataFrame,
        operator: Callable[[DataFrame, SeriesSpec], DataFrame],
        behind: int = 0,
        ahead: int = 0,
    ) -> DataFrame:
        """Apply a window ``operator`` that reads at most ``behind`` preceding and ``ahead`` following rows."""
        position = col(self.position)
        target_chunks = sequence(
            self._chunk(greatest(position - ahead, lit(1))),
            self._chunk(position + behind),
        )
        padded = df.withColumn(_CHUNK_COL, explode(target_chunks))
        result = operator(
            padded, SeriesSpec((*self.keys, _CHUNK_COL), (self.position,))
        )
        return result.filter(col(_CHUNK_COL) == self._chunk(position)).drop(_CHUNK_COL)

    def with_nearest(
        self, df: DataFrame, column: str, output_col: str, ahead: bool = False
    ) -> DataFrame:
        """Add the previous non-null value of ``column`` (the next one if ``ahead``), searching across all chunks."""
        direction, nearest_agg = (desc, min_by) if ahead else (asc, max_by)

        def find_nearest_non_null(keys: tuple[str, ...], order_by: str) -> Column:
            preceding_frame = (
                Window.partitionBy(*keys)
                .orderBy(direction(order_by))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return last(column, ignorenulls=True).over(preceding_frame)

        chunk_key = (*self.keys, _CHUNK_COL)
        chunked = df.withColumn(_CHUNK_COL, self._chunk(col(self.position)))
        cross_chunk_values = (
            chunked.groupBy(*chunk_key)
            .agg(
                nearest_agg(column, when(isnotnull(column), col(self.position))).alias(
                    column
                )
            )
            .select(
                *chunk_key,
                find_nearest_non_null(self.keys, _CHUNK_COL).alias("_outside"),
            )
            .filter(isnotnull("_outside"))
        )
        return (
            chunked.withColumn(
                "_inside", find_nearest_non_null(chunk_key, self.position)
            )
            .join(cross_chunk_values, list(chunk_key), "left")
            .select(*df.columns, coalesce("_inside", "_outside").alias(output_col))
        )

    def with_ewma(self, df: DataFrame, column: str, center: float) -> DataFrame:
        """Add the exponentially weighted moving average (``ewma``) and its value one row earlier (``prior_ewma``).

        Each chunk is aggregated to a weighted sum and a total weight. These are decayed and added to the
        first row of every later chunk, up to the point where they underflow to zero.
        """
        position = col(self.position)
        chunk_key = [*self.keys, _CHUNK_COL]
        terms = ewma_terms(df, [column])
        chunked = df.withColumn(_CHUNK_COL, self._chunk(position))
        chunk_start = col(_CHUNK_COL) * self.chunk_rows + 1
        rows_to_next_chunk = chunk_start + self.chunk_rows - position
        chunk_gap = col("_between")
        carryover = (
            chunked.groupBy(*chunk_key)
            .agg(
                *[
                    F.sum(apply_decay(term, rows_to_next_chunk, center)).alias(sum_col)
                    for sum_col, term in terms.items()
                ]
            )
            .withColumn(
                "_between",
                explode(
                    sequence(
                        lit(0), lit(decay_underflow_horizon(center) // self.chunk_rows)
                    )
                ),
            )
            .groupBy(*self.keys, (col(_CHUNK_COL) + chunk_gap + 1).alias(_CHUNK_COL))
            .agg(
                *[
                    F.sum(
                        apply_decay(col(sum_col), chunk_gap * self.chunk_rows, center)
                    ).alias(sum_col)
                    for sum_col in terms
                ]
            )
        )
        initial_sums = {
            sum_col: when(
                position == chunk_start, col(sum_col) + coalesce(term, lit(0.0))
            )
            for sum_col, term in terms.items()
        }
        seeded = chunked.join(carryover, chunk_key, "left").withColumns(initial_sums)
        smoothed = with_ewma(
            seeded,
            [column],
            SeriesSpec(tuple(chunk_key), (self.position,)),
            "_ewma_",
            center,
        )
        # Forward-fill the mean over nulls, even when the run is long enough for the weights to underflow.
        observed = smoothed.select(
            *df.columns, when(isnotnull(column), col(f"_ewma_{column}")).alias("ewma")
        )
        return self.with_nearest(observed, "ewma", "prior_ewma").withColumn(
            "ewma", coalesce("ewma", "prior_ewma")
        )

    def _chunk(self, position: Column) -> Column:
        return floor((position - 1) / self.chunk_rows)


def smooth_series(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    window: int = 5,
    min_values: int = 2,
    center: float = 2.0,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add ``row_no`` and the ``rolling_mean``, ``ewma`` and lagged ``prior_ewma`` of ``value_col``.

    Series of up to ``chunk_rows`` rows use regular window functions. Only longer ones incur the cost
    of distributed row numbering and chunking. The series keys must not be null.
    """

    def add_rolling_mean(series_df: DataFrame, spec: SeriesSpec) -> DataFrame:
        with_mean = with_rolling_mean(
            series_df, [value_col], spec, "_mean_", window, min_values
        )
        return with_mean.withColumnRenamed(f"_mean_{value_col}", "rolling_mean")

    df, keys = materialize(df), list(series.keys)
    long_keys = materialize_table(
        df.groupBy(*keys).count().filter(col("count") > chunk_rows).select(*keys)
    )
    has_long_series = not long_keys.isEmpty()

    short_df = df.join(long_keys, keys, "left_anti") if has_long_series else df
    short_df = add_rolling_mean(
        short_df.withColumn(
            "row_no", row_number().over(series.window()).cast("bigint")
        ),
        series,
    )
    short_df = with_ewma(
        short_df, [value_col], series, "_ewma_", center
    ).withColumnRenamed(f"_ewma_{value_col}", "ewma")
    short_df = short_df.withColumn("prior_ewma", lag("ewma").over(series.window()))
    if not has_long_series:
        return short_df

    chunked_series = ChunkedSeries(series.keys, "row_no", chunk_rows)
    long_df = row_numbers(
        df.join(long_keys, keys, "left_semi"), keys, series.order, "row_no"
    )
    long_df = materialize(
        chunked_series.apply(long_df, add_rolling_mean, behind=window - 1)
    )
    return short_df.unionByName(chunked_series.with_ewma(long_df, value_col, center))
