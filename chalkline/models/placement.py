"""Cached rows that a fit can score with successive models without reshuffling them.

Joining the team weights to the rows would shuffle all rows for every role and every pass. Instead, the rows are
partitioned into *blocks* and cached once. Each model's weights are then joined to the blocks that need them, as one
array per role.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    dense_rank,
    element_at,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from chalkline.models.inputs import Inputs
from chalkline.models.linear_model import LinearModel
from chalkline.operators.keyed import join_lookup
from chalkline.workspace import materialize_table

BLOCK_COL = "_block"
ROWS_PER_BLOCK, ROWS_PER_TASK = 20_000, 500_000


class ColocatedRows:
    """Context manager that caches ``rows``, colocating those with the same integer ``block_key`` in one block."""

    def __init__(self, rows: DataFrame, inputs: Inputs, block_key: Column) -> None:
        self.rows = rows
        self.inputs = inputs
        self.together = block_key
        self.slots = {role: f"_slot_{role}" for role in inputs.roles}
        self._sent: dict[DataFrame, DataFrame] = {}

    def __enter__(self) -> ColocatedRows:
        if not self.slots:
            return self
        inputs, row_count = self.inputs, self.rows.count()
        num_blocks = row_count // ROWS_PER_BLOCK + 1
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        # Use at least two partitions: Spark would reshuffle a single partition for every join.
        num_tasks = max(
            min(num_blocks, num_cores), math.ceil(row_count / ROWS_PER_TASK), 2
        )
        partitioned = self.rows.withColumn(
            BLOCK_COL, pmod(self.together, lit(num_blocks))
        ).repartition(num_tasks, BLOCK_COL)
        for role, slot in self.slots.items():
            slot_window = Window.partitionBy(BLOCK_COL).orderBy(*inputs.scope, role)
            partitioned = partitioned.withColumn(slot, dense_rank().over(slot_window))
        self.rows = partitioned.cache()
        try:
            # Populate the cache now: its partitioning is only visible to plans created afterwards.
            self.rows.count()
            level_slots = [
                inputs.level(role).withField("slot", col(slot))
                for role, slot in self.slots.items()
            ]
            self.routes = materialize_table(
                self.rows.select(BLOCK_COL, inline(array(*level_slots))).distinct()
            )
        except BaseException:
            self.rows.unpersist()
            raise
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self.slots:
            self.rows.unpersist()

    def scored(self, models: Mapping[str, LinearModel]) -> DataFrame:
        """Return the rows with one prediction column per model, named by its key in ``models``."""
        rows = self.rows
        for name, model in models.items():
            joined = (
                rows.join(self._weights(model.levels).hint("shuffle_hash"), BLOCK_COL)
                if self.slots
                else rows
            )
            weights = [
                element_at(f"_weights_{role}", col(slot))
                for role, slot in self.slots.items()
            ]
            rows = joined.select(*rows.columns, model.score(weights).alias(name))
        return rows

    def _weights(self, levels: DataFrame) -> DataFrame:
        """Return a weight array per block and role, ordered by slot. Levels missing from ``levels`` default to 0."""

        def collect_weights(role: str) -> Column:
            entry = when(
                col("role") == role,
                struct("slot", coalesce("weight", lit(0.0)).alias("weight")),
            )
            return sort_array(collect_list(entry))["weight"].alias(f"_weights_{role}")

        if levels not in self._sent:
            slot_weights = join_lookup(self.routes, levels, self.inputs.level_key)
            self._sent[levels] = materialize_table(
                slot_weights.groupBy(BLOCK_COL).agg(*map(collect_weights, self.slots))
            )
        return self._sent[levels]
