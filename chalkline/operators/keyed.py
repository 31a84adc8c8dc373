"""Skew-tolerant deduplication and lookups by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from chalkline.functions.logic import all_of

MAY_MATCH_COL = "_may_match"
# Bloom filter size in 64-bit words. The false positive rate stays low up to about five million keys.
_FILTER_WORDS = 1 << 19


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``order_by``.

    Map-side aggregation means each task shuffles one candidate per key, regardless of the number of versions.
    """
    values = struct(*[name for name in df.columns if name not in key_cols])
    latest = df.groupBy(*key_cols).agg(max_by(values, struct(*order_by)).alias("_row"))
    return latest.select(*key_cols, "_row.*").select(*df.columns)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on ``join_keys``, using null-safe equality.

    Adaptive query execution splits a skewed partition only when both join sides come directly from
    a shuffle, which is not the case if ``lookup_df`` was just aggregated by ``join_keys``. The
    null-safe condition forces separate shuffles for the join; a small ``lookup_df`` is still broadcast.
    """
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_bloom_filter_match(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add ``MAY_MATCH_COL``, which is true for every row whose key is in ``keys_df``. False positives are possible.

    A bounded-size Bloom filter is broadcast, so ``df`` is not shuffled regardless of the number of keys.
    """
    key_hash = xxhash64(
        *[col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns]
    )
    word_index = pmod(shiftright(key_hash, 18), lit(_FILTER_WORDS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", expr("1L"), pos) for pos in bit_positions],
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.select(
        *df.columns, col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias(MAY_MATCH_COL)
    )


def with_group_stats(df: DataFrame, by: Sequence[str], **stats: Column) -> DataFrame:
    """Add group-level aggregates to each row without moving an entire group into a single task."""
    agg_exprs = [stat.alias(name) for name, stat in stats.items()]
    if by:
        return join_lookup(df, df.groupBy(*by).agg(*agg_exprs), by)
    global_stats = df.agg(struct(*agg_exprs)).scalar()
    return df.withColumn("_stats", global_stats).select(*df.columns, "_stats.*")
