"""Hooks for running user-defined pandas functions on Arrow batches.

A grouped function receives the whole group at once, so each group must fit in a single task,
such as a team's season. Only the columns that a function needs are sent to Python. Integers and
booleans always use pandas' nullable dtypes, so a function's input never depends on another group.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
    udf,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chalkline.operators.series import SeriesSpec

_NULLABLE_TYPES = {
    pa.bool_(): pd.BooleanDtype(),
    pa.int8(): pd.Int8Dtype(),
    pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(),
    pa.int64(): pd.Int64Dtype(),
}


def group_transform(
    df: DataFrame,
    series: SeriesSpec,
    column: str,
    func: Callable[[pd.Series], Sequence[Any]],
    output_col: str,
    result_type: str,
) -> DataFrame:
    """Add the column ``name``: ``rule`` gets each series' ``column`` in order and gives one value per row.

    Each series travels as one array, so a batch carries thousands of short series to Python at once.
    """

    def transform(values: pd.Series) -> list[Any]:
        results = list(func(values))
        if len(results) != len(values):
            raise ValueError(f"The rule for {output_col} must give one value per row.")
        return results

    struct_cols = [
        *series.order,
        *[name for name in df.columns if name not in (*series.keys, *series.order)],
    ]
    grouped = df.groupBy(*series.keys).agg(
        sort_array(collect_list(struct(*struct_cols))).alias("_row")
    )
    with_results = grouped.withColumn(
        output_col,
        _apply_per_group(col("_row")[column], transform, f"array<{result_type}>"),
    )
    exploded = with_results.select(*series.keys, inline(arrays_zip("_row", output_col)))
    return exploded.select(*series.keys, "_row.*", output_col).select(
        *df.columns, output_col
    )


def group_reduce(
    column: str, func: Callable[[pd.Series], Any], result_type: str
) -> Column:
    """Return an aggregate for ``groupBy(...).agg`` that applies ``func`` to each group's ``column``.

    The values are unordered and include nulls. The aggregate can be combined with Spark's built-in aggregates.
    """
    return _apply_per_group(collect_list(struct(column))[column], func, result_type)


def row_apply(
    columns: Sequence[str], func: Callable[..., Any], result_type: str
) -> Column:
    """Apply ``func`` as a UDF to each row's ``columns``, passed as plain Python values with null as ``None``."""
    return udf(func, result_type, useArrow=True)(*columns)


def _apply_per_group(
    array_col: Column, func: Callable[[pd.Series], Any], result_type: str
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(groups: pa.Array) -> pa.Array:
        return pa.array(
            [func(values) for values in _as_series(groups)],
            arrow_type,
            from_pandas=True,
        )

    return arrow_udf(apply, result_type)(array_col)


def _as_series(groups: pa.ListArray) -> Iterator[pd.Series]:
    values = groups.values.to_pandas(types_mapper=_NULLABLE_TYPES.get).array
    return (
        pd.Series(values[start:end], copy=True)
        for start, end in pairwise(groups.offsets.to_pylist())
    )
