"""Read the CSV forms generated by jobs after users have filled them in."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    isnull,
    left,
    length,
    monotonically_increasing_id,
    when,
)

from chalkline.functions.logic import any_of
from chalkline.sources.schemas import Schema, to_ddl
from chalkline.sources.sinks import CSV_DIALECT, literal_path

# The columns written for each quarantined row.
QUARANTINE_COLUMNS = ("file", "problem", "cells")


def read_forms(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Recursively read the CSV files under ``folder``, mapping columns to ``schema`` by position.

    Each row also has its ``file``, the file's ``saved_at`` time, a ``position`` that increases within the file, its
    raw ``cells`` and a ``problem``: ``extra_fields``, ``bad_value`` or null. Blank cells become null.
    Materialize the result before reusing it, because positions are assigned at read time and may change.
    """
    raw_cols = {name: f"_{name}" for name in schema}
    raw_schema = to_ddl(dict.fromkeys([*raw_cols.values(), "_extra"], "string"))
    reader = spark.read.schema(raw_schema).options(
        **CSV_DIALECT, multiLine=True, recursiveFileLookup=True
    )
    parsed_df = reader.csv(literal_path(folder)).select(
        "*",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("saved_at"),
        monotonically_increasing_id().alias("position"),
        *[
            _parse_cell(col(raw_cols[name]), dtype).alias(name)
            for name, dtype in schema.items()
        ],
    )
    has_bad_value = any_of(
        isnull(name) & (col(raw_col) != "") for name, raw_col in raw_cols.items()
    )
    validation_error = when(col("_extra") != "", "extra_fields").when(
        has_bad_value, "bad_value"
    )
    cells = array(*raw_cols.values())
    return parsed_df.select(
        "file",
        "saved_at",
        "position",
        cells.alias("cells"),
        validation_error.alias("problem"),
        *schema,
    )


def forward_fill(value: Column, is_start: Column) -> Column:
    """Forward-fill the integer ``value`` from rows where ``is_start`` is true, within each file of ``read_forms``.

    Each file is read in order by a single task, so this needs no shuffle. It must be applied before any shuffle.
    """

    def fill_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        last_file, last_value = "", None
        for files, values, start_flags in batches:
            previous_files = pa.concat_arrays(
                [pa.array([last_file], files.type), files[:-1]]
            )
            reset_mask = pc.or_(
                start_flags, pc.not_equal(files, previous_files)
            ).to_numpy(zero_copy_only=False)
            candidates = pa.concat_arrays([pa.array([last_value], values.type), values])
            filled = candidates.take(
                np.maximum.accumulate(reset_mask * np.arange(1, len(files) + 1))
            )
            last_file = files[-1].as_py()
            last_value = filled[-1].as_py()
            yield filled

    udf_args = (
        col("file"),
        when(is_start, value).cast("bigint"),
        is_start.eqNullSafe(True),
    )
    return arrow_udf(fill_batches, "bigint").asNondeterministic()(*udf_args)


def _parse_cell(cell: Column, dtype: str) -> Column:
    """Cast ``cell`` to ``dtype``, or null if blank or invalid. Accept spreadsheet-style integers such as 17.0."""
    text = cell
    if dtype in ("int", "bigint"):
        text = when(cell.endswith(".0"), left(cell, length(cell) - 2)).otherwise(cell)
    return when(cell != "", text.try_cast(dtype))
