"""Summary statistics for distribution charts.

The operators build on ``value_counts``, which uses map-side aggregation. Downstream cost scales with
the number of distinct values rather than the row count, regardless of group skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    try_divide,
    when,
)

from chalkline.operators.keyed import with_group_stats
from chalkline.operators.ranking import running_totals
from chalkline.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
MIN_DENSITY = 1e-300


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` of ``column`` per group."""
    return (
        df.filter(isnotnull(column))
        .groupBy(*by, col(column).alias("value"))
        .agg(count("*").alias("n"))
    )


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format, with the column name in ``variable_col`` and ``value`` cast to double."""
    return df.unpivot(
        list(id_cols),
        [col(column).cast("double").alias(column) for column in columns],
        variable_col,
        "value",
    )


def histogram(
    df: DataFrame, column: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count values (``n``) in equal-width bins between each group's minimum and maximum, including empty bins.

    Bins are left-closed, and the last also includes the maximum. A group with one distinct value gets a range of 1.
    """
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    counts = materialize(value_counts(df, column, by))
    with_bounds = with_group_stats(
        counts, by, low=F.min("value") - padding, high=F.max("value") + padding
    )
    low = col("low")
    span = col("high") - col("low")
    group_cols = [*by, "low", "high"]
    value_bin = least(floor((col("value") - low) * bins / span) + 1, lit(bins)).cast(
        "int"
    )
    all_bins = explode(sequence(lit(1), lit(bins)))
    observed_counts = with_bounds.select(*group_cols, value_bin.alias("bin"), "n")
    zero_counts = (
        with_bounds.select(*group_cols)
        .distinct()
        .select(*group_cols, all_bins.alias("bin"), lit(0).alias("n"))
    )
    binned = (
        observed_counts.unionByName(zero_counts)
        .groupBy(*group_cols, "bin")
        .agg(F.sum("n").alias("n"))
    )
    return binned.select(
        *by,
        "bin",
        (low + (col("bin") - 1) * span / bins).alias("bin_low"),
        (low + col("bin") * span / bins).alias("bin_high"),
        "n",
    )


def cumulative_distribution(
    df: DataFrame, column: str, bins: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Return the cumulative count (``n_so_far``) and cumulative fraction (``share``) for each histogram bin."""
    # Window partitions stay small: one row per bin.
    bin_window = Window.partitionBy(*by).orderBy("bin")
    cumulative_count = F.sum("n").over(
        bin_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("n").over(
        bin_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram(df, column, bins, by).select(
        *by,
        "bin",
        "bin_high",
        cumulative_count.alias("n_so_far"),
        (cumulative_count / total).alias("share"),
    )


def density(df: DataFrame, column: str, num_points: int = 1000) -> DataFrame:
    """Compute a Gaussian kernel density estimate, using Scott's rule for the bandwidth.

    The grid extends half the data range past each end. Fewer than two distinct values yield an empty result.
    """
    value = col("value")
    n = col("n")
    total = col("total")
    counts = materialize(
        value_counts(df, column).withColumn("value", value.cast("double"))
    )
    with_stats = with_group_stats(
        counts,
        (),
        total=F.sum(n),
        low=F.min(value),
        high=F.max(value),
        mean=F.sum(n * value) / F.sum(n),
    ).filter(col("low") < col("high"))
    kernels = with_group_stats(
        with_stats, (), squares=F.sum(n * (value - col("mean")) ** 2)
    )

    span = col("high") - col("low")
    x = col("low") - span / 2 + (col("point_no") - 1) * 2 * span / (num_points - 1)
    bandwidth = sqrt(col("squares") / (total - 1)) * total**-0.2
    contribution = (
        n
        * exp(-(((x - value) / bandwidth) ** 2) / 2)
        / (total * bandwidth * math.sqrt(2 * math.pi))
    )
    return (
        kernels.withColumn("point_no", explode(sequence(lit(1), lit(num_points))))
        .groupBy("point_no", x.alias("x"))
        .agg(
            when(F.sum(contribution) >= MIN_DENSITY, F.sum(contribution))
            .otherwise(0.0)
            .alias("density")
        )
    )


def box_stats(
    df: DataFrame, column: str, by: Sequence[str], few_values: bool = False
) -> DataFrame:
    """Compute box plot statistics per group: ``n``, exact quartiles, 1.5 IQR whiskers and the ``outliers`` count.

    Set ``few_values`` for low-cardinality columns such as scores. Each group's distinct values
    are then sorted in a single task, which avoids a distributed sort.
    """
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_inlier = value.between(
        q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    )
    counts = value_counts(df, column, by)
    if few_values:
        value_window = Window.partitionBy(*by).orderBy("value")
        full_frame = value_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cumulative = counts.withColumns(
            {
                "n_so_far": F.sum("n").over(value_window),
                "n_total": F.sum("n").over(full_frame),
            }
        )
        with_quartiles = cumulative.withColumns(
            {
                name: F.sum(_quantile_contribution(p)).over(full_frame)
                for name, p in QUARTILES.items()
            }
        )
    else:
        cumulative = running_totals(counts, by, ["value"], ["n"])
        with_quartiles = with_group_stats(
            cumulative,
            by,
            **{name: F.sum(_quantile_contribution(p)) for name, p in QUARTILES.items()},
        )
    return with_quartiles.groupBy(*by).agg(
        F.sum("n").alias("n"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.min(when(is_inlier, value)).alias("whisker_low"),
        F.max(when(is_inlier, value)).alias("whisker_high"),
        F.sum(when(is_inlier, 0).otherwise(col("n"))).alias("outliers"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize each column (``stat``) in one row: counts, mean, sample stddev, min, max and exact quartiles."""
    value, n = col("value"), col("n")
    counts = (
        stack_columns(df, columns, "stat")
        .groupBy("stat", "value")
        .agg(count(value).alias("n"), count_if(value.isNull()).alias("missing"))
    )
    cumulative = running_totals(counts, ["stat"], ["value"], ["n"])
    with_mean = with_group_stats(
        cumulative, ["stat"], mean=try_divide(F.sum(n * value), F.sum(n))
    )
    summary = with_mean.groupBy("stat").agg(
        F.sum(n).alias("n"),
        F.sum("missing").alias("missing"),
        F.max("mean").alias("mean"),
        sqrt(try_divide(F.sum(n * (value - col("mean")) ** 2), F.sum(n) - 1)).alias(
            "deviation"
        ),
        F.min(value).alias("minimum"),
        *[
            F.sum(_quantile_contribution(p)).alias(name)
            for name, p in QUARTILES.items()
        ],
        F.max(value).alias("maximum"),
    )
    stat_names = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("stat")
    )
    return stat_names.join(summary, "stat", "left").fillna(0, ["n", "missing"])


def approximate_quartiles(
    df: DataFrame, column: str, by: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Compute exact ``n``, min and max, plus quartiles from a fixed-size mergeable sketch, in a single pass."""
    quartiles = percentile_approx(
        column, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return df.groupBy(*by).agg(
        count(column).alias("n"),
        F.min(column).alias("minimum"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max(column).alias("maximum"),
    )


def joint_counts(
    df: DataFrame, columns: Sequence[str], target: str, variable_col: str
) -> DataFrame:
    """Count rows (``n``) by unit-width bin of each of ``columns`` and a discrete ``target``, for scatter plots."""
    # Round before flooring so that a mean such as 2.9999999999999996 falls in bin 3.
    value_bin = floor(F.round("value", 6)).alias("value_bin")
    return (
        stack_columns(df, columns, variable_col, [target])
        .groupBy(variable_col, value_bin, target)
        .agg(count("*").alias("n"))
    )


def _quantile_contribution(p: float) -> Column:
    """Return a distinct value's contribution to quantile ``p``, interpolating linearly between adjacent ranks."""
    position = p * (col("n_total") - 1)
    first_index = col("n_so_far") - col("n")
    last_index = col("n_so_far") - 1
    distance = greatest(first_index - position, position - last_index, lit(0.0))
    return when(distance < 1, (1 - distance) * col("value"))
