"""One-hot encoding that stores category levels in a DataFrame to support arbitrarily high cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    col,
    concat,
    count,
    from_json,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from chalkline.operators.keyed import join_lookup
from chalkline.operators.ranking import row_numbers

# Maps each column to encode, in vector order, to the columns that scope its values.
FeatureBlocks = Mapping[str, Sequence[str]]


def fit_levels(df: DataFrame, blocks: FeatureBlocks) -> DataFrame:
    """Assign a vector index (``slot``) to each distinct value (``level``) of each ``feature``.

    Indices start at 0, run across blocks and follow sort order within each, so they do not depend on row order.
    """
    all_scope_cols = list(
        dict.fromkeys(name for names in blocks.values() for name in names)
    )
    level_structs = [
        struct(
            lit(index).alias("_block"),
            lit(feature).alias("feature"),
            *[
                when(lit(name in scope_cols), col(name)).alias(name)
                for name in all_scope_cols
            ],
            col(feature).alias("level"),
        )
        for index, (feature, scope_cols) in enumerate(blocks.items())
    ]
    levels = (
        df.select(inline(array(*level_structs))).filter(isnotnull("level")).distinct()
    )
    numbered = row_numbers(levels, (), ["_block", *all_scope_cols, "level"], "slot")
    return numbered.select(
        "feature", *all_scope_cols, "level", (col("slot") - 1).alias("slot")
    )


def one_hot(df: DataFrame, levels: DataFrame, blocks: FeatureBlocks) -> DataFrame:
    """Add each feature's index as ``<feature>_slot`` (null if null or unseen) and the level count as ``width``."""
    for feature, scope_cols in blocks.items():
        slot_lookup = levels.filter(col("feature") == feature).select(
            *scope_cols,
            col("level").alias(feature),
            col("slot").alias(f"{feature}_slot"),
        )
        df = join_lookup(df, slot_lookup, [*scope_cols, feature])
    return df.withColumn("width", levels.agg(count("*")).scalar())


def sparse_vector(blocks: FeatureBlocks, numeric_cols: Sequence[str] = ()) -> Column:
    """Build a sparse MLlib vector from the ``one_hot`` indicators, followed by ``numeric_cols``."""
    one_hot_indices = array_compact(array(*[f"{feature}_slot" for feature in blocks]))
    numeric_indices = array(
        *[col("width") + offset for offset in range(len(numeric_cols))]
    )
    numeric_values = array(*[col(name).cast("double") for name in numeric_cols])
    vector = struct(
        lit(0).alias("type"),
        (col("width") + len(numeric_cols)).cast("int").alias("size"),
        concat(one_hot_indices, numeric_indices).alias("indices"),
        concat(array_repeat(lit(1.0), size(one_hot_indices)), numeric_values).alias(
            "values"
        ),
    )
    # A JSON round trip is the only way to build a vector from its fields without leaving the JVM.
    return from_json(
        to_json(struct(vector.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]
