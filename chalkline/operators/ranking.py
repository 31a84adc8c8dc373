"""Running totals, row numbers and ranks within groups of any size.

A regular window sorts each group in one task, which fails for a league or pool that holds a third of
the data. These operators range-partition the rows evenly, so a large group spans many partitions.
Windows run within each partition and are then offset by the group's totals from the other partitions.

Columns in ``order_by`` sort ascending unless listed in ``descending``. Nulls always sort last.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    spark_partition_id,
    xxhash64,
)

from chalkline.operators.keyed import join_lookup
from chalkline.workspace import materialize

_SLICE_COL = "_slice"


def sort_keys(
    order_by: Sequence[str], descending: Collection[str] = ()
) -> list[Column]:
    """Build nulls-last sort expressions for ``order_by``."""
    return [
        desc_nulls_last(name) if name in descending else asc_nulls_last(name)
        for name in order_by
    ]


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
    descending: Collection[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running total (``<measure>_so_far``) and group total (``<measure>_total``).

    ``order_by`` must uniquely identify rows within a group, and the measures must not be null.
    """
    sort_exprs = sort_keys(order_by, descending)
    partitioned = _assign_range_partitions(df, by, sort_exprs)
    with_offsets = _with_cross_partition_sums(
        partitioned, partitioned, by, {name: col(name) for name in measures}
    )
    local_window = Window.partitionBy(_SLICE_COL, *by).orderBy(*sort_exprs)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return with_offsets.select(
        *df.columns,
        *[
            (col(f"_{name}_before") + F.sum(name).over(running_frame)).alias(
                f"{name}_so_far"
            )
            for name in measures
        ],
        *[
            (col(f"_{name}_elsewhere") + F.sum(name).over(full_frame)).alias(
                f"{name}_total"
            )
            for name in measures
        ],
    )


def row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    descending: Collection[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``. ``order_by`` must be unique within each group."""
    counted = running_totals(
        df.withColumn("_rows", lit(1)), by, order_by, ["_rows"], descending
    )
    return counted.select(*df.columns, col("_rows_so_far").alias(output_col))


def ranks(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    descending: Collection[str] = (),
    ties: Literal["min", "mean"] = "min",
) -> DataFrame:
    """Rank each group's rows from 1. Tied rows share their lowest rank (1, 1, 3) or their mean (1.5, 1.5, 3).

    Tied rows are also spread across partitions to avoid skew, since an entire pool is tied before the first game.
    """
    sort_exprs = sort_keys(order_by, descending)
    partitioned = _assign_range_partitions(df, by, [*sort_exprs, xxhash64(*df.columns)])
    with_offsets = _with_cross_partition_sums(
        partitioned, partitioned, by, {"rows": lit(1)}
    )
    with_offsets = _with_cross_partition_sums(
        with_offsets, partitioned, [*by, *order_by], {"ties": lit(1)}
    )
    local_window = Window.partitionBy(_SLICE_COL, *by).orderBy(*sort_exprs)
    rank = col("_rows_before") - col("_ties_before") + F.rank().over(local_window)
    if ties == "mean":
        local_tie_count = count("*").over(
            local_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        rank += (local_tie_count + col("_ties_elsewhere") - 1) / 2
    return with_offsets.select(*df.columns, rank.alias(output_col))


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    k: int,
    descending: Collection[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``place``.

    For a ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only ``k`` rows
    per group in each map task, so range partitioning is not needed.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy(*sort_keys(order_by, descending))
    )
    return df.withColumn("place", row_number).filter(col("place") <= k)


def _assign_range_partitions(
    df: DataFrame, by: Sequence[str], sort_exprs: Sequence[Column]
) -> DataFrame:
    """Add each row's range partition ID. Checkpointing ensures all consumers see the same sampled boundaries."""
    return materialize(
        df.repartitionByRange(*by, *sort_exprs).withColumn(
            _SLICE_COL, spark_partition_id()
        )
    )


def _with_cross_partition_sums(
    df: DataFrame,
    partitioned: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's group sum over preceding partitions (``_before``) and all other ones (``_elsewhere``)."""
    # Each group has one row per range partition, so this window is small even without grouping columns.
    subtotal_window = Window.partitionBy(*group_cols).orderBy(_SLICE_COL)
    preceding_frame = subtotal_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = subtotal_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {f"_{name}_before": F.sum(name).over(preceding_frame) for name in measures}
    sums |= {
        f"_{name}_elsewhere": F.sum(name).over(full_frame) - col(name)
        for name in measures
    }
    offsets = (
        partitioned.groupBy(_SLICE_COL, *group_cols)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .withColumns({**sums, "_slices": count("*").over(full_frame)})
        .filter(col("_slices") > 1)
        .select(_SLICE_COL, *group_cols, *sums)
    )
    # Safe to broadcast: at most two rows per partition, as only its first and last groups can cross a boundary.
    joined = join_lookup(df, broadcast(offsets), [_SLICE_COL, *group_cols])
    return joined.withColumns({name: coalesce(name, lit(0)) for name in sums})
