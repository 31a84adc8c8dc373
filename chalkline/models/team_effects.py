"""Distributed solver for the team and large-category indicators of a linear model, without collecting them.

With ``Z`` for the indicators, ``X`` for the few other inputs and the target, and ``W`` for the row
weights, this module computes two tables with a row per level: ``totals = Z'WX`` and
``solved = (Z'WZ + penalty * I)^-1 totals``. They reduce the normal equations to the size of ``X``
(the Schur complement), and are then used to recover every level's weight.

With one role ``Z'WZ`` is diagonal and one aggregation is enough. With more it is a graph of the *cells*, the
observed combinations of levels. The graph splits into one component (``part``) per league unless a category
connects the leagues. Small components are solved within a single task, larger ones with one task per column of
``X``, and the largest together with distributed joins. All three strategies use the conjugate gradient method.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chalkline.models.inputs import Inputs
from chalkline.models.placement import BLOCK_COL, ColocatedRows
from chalkline.operators.keyed import join_lookup
from chalkline.workspace import materialize_table, scratch

ROW_WEIGHT_COL = "_row_weight"

# Maximum cells in a component for one task to solve all columns at once (about 20 MB in Python).
SMALL_PART_PAIRS = 20_000
# Maximum cells in a component for one task to solve a single column.
MAX_PAIRS_PER_TASK = 3_000_000

_PART, _PAIRS = "_part", "_pairs"
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 1000
# Use dense matrices for the components only if they need at most this many entries per cell.
_ENTRIES_PER_CELL = 32


def get_placement_columns(rows: DataFrame) -> list[str]:
    """Return the columns that ``TeamEffects.place`` has added to ``rows``, if any."""
    return [name for name in (BLOCK_COL, _PAIRS) if name in rows.columns]


class TeamEffects:
    """Solver for the levels in ``rows``, reusable across the different row weights of a fit."""

    def __init__(
        self, rows: DataFrame, inputs: Inputs, penalty: float, max_pairs_per_task: int
    ) -> None:
        self.inputs, self.penalty = inputs, penalty
        self.part = (
            lit(0) if inputs.large_categories else xxhash64(*inputs.scope)
        ).alias(_PART)
        self.large_parts = self.last_solution = None
        self.needs_joins = col(_PAIRS) > max_pairs_per_task
        if len(inputs.roles) > 1:
            part_sizes = (
                rows.select(self.part, *inputs.scope, *inputs.roles)
                .distinct()
                .groupBy(_PART)
                .count()
            )
            large_parts = part_sizes.where(
                col("count") > min(SMALL_PART_PAIRS, max_pairs_per_task)
            ).toDF(_PART, _PAIRS)
            self.any_joins, self.only_joins = large_parts.agg(
                F.max(self.needs_joins), F.min(self.needs_joins)
            ).first()
            self.large_parts = (
                None if self.any_joins is None else materialize_table(large_parts)
            )

    def place(self, rows: DataFrame) -> ColocatedRows:
        """Partition ``rows`` for repeated solves: colocate each small component and distribute large ones by team."""
        inputs = self.inputs
        distribution_key = xxhash64(
            *inputs.scope, *(inputs.identities[:1] or inputs.columns)
        )
        if self.large_parts is None:
            return ColocatedRows(
                rows, inputs, self.part if len(inputs.roles) > 1 else distribution_key
            )
        with_sizes = join_lookup(
            rows.select("*", self.part), broadcast(self.large_parts), [_PART]
        ).drop(_PART)
        return ColocatedRows(
            with_sizes,
            inputs,
            when(isnull(_PAIRS), self.part).otherwise(distribution_key),
        )

    def solve(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the ``totals`` and ``solved`` arrays over ``columns``, keyed by ``inputs.level_key``."""
        inputs = self.inputs
        placement_cols = get_placement_columns(rows)
        cells = rows.groupBy(*placement_cols, *inputs.scope, *inputs.roles).agg(
            F.sum(ROW_WEIGHT_COL).alias(ROW_WEIGHT_COL),
            *[F.sum(col(ROW_WEIGHT_COL) * col(name)).alias(name) for name in columns],
        )
        if len(inputs.roles) <= 1:
            shrunk_means = [
                col(name) / (col(ROW_WEIGHT_COL) + self.penalty) for name in columns
            ]
            return inputs.per_level(
                cells,
                array(*columns).alias("totals"),
                array(*shrunk_means).alias("solved"),
            )
        cells = cells.select("*", self.part)
        if self.large_parts is None:
            return self._solve_in_tasks(cells, columns)
        if not placement_cols:
            cells = materialize_table(join_lookup(cells, self.large_parts, [_PART]))
        solutions = [self._solve_in_tasks(cells.where(isnull(_PAIRS)), columns)]
        if not self.only_joins:
            solutions.append(
                self._solve_by_column(cells.where(~self.needs_joins), columns)
            )
        if self.any_joins:
            oversized = cells.where(self.needs_joins)
            self.last_solution = self._solve_by_joins(
                materialize_table(oversized) if placement_cols else oversized, columns
            )
            solutions.append(self.last_solution)
        return reduce(DataFrame.unionByName, solutions)

    def _solve_in_tasks(self, cells: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Solve each small component within a single task.

        A task holds one Arrow batch plus the incomplete component carried over, however many components it processes.
        """
        inputs = self.inputs
        scope = list(self.inputs.scope)
        roles = self.inputs.roles
        penalty = self.penalty
        scope_flags = [role in inputs.identities for role in roles]

        def solve_parts(parts: pd.DataFrame) -> pd.DataFrame:
            levels, level_ids = [], []
            for role, has_scope in zip(roles, scope_flags):
                key = [*scope, role] if has_scope else [role]
                level_ids.append(
                    parts.groupby(key, sort=False).ngroup().to_numpy()
                    + sum(map(len, levels))
                )
                distinct_rows = parts.drop_duplicates(key)
                levels.append(
                    distinct_rows[scope].assign(
                        role=role, level=distinct_rows[role].astype(str)
                    )
                )
            weights = parts[ROW_WEIGHT_COL].to_numpy()
            sums = parts[columns].to_numpy()
            totals, solved = _solve_graph(
                np.array(level_ids),
                weights,
                sums,
                penalty,
                pd.factorize(parts[_PART])[0],
            )
            return pd.concat(levels).assign(totals=list(totals), solved=list(solved))

        def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pending = None
            for batch in batches:
                if pending is not None:
                    carryover_mask = pending[_PART] == batch[_PART].iloc[0]
                    if not carryover_mask.all():
                        yield solve_parts(pending[~carryover_mask])
                    batch = pd.concat(
                        [pending[carryover_mask], batch], ignore_index=True
                    )
                pending = batch
            if pending is not None:
                yield solve_parts(pending)

        values = array(*columns)
        schema = inputs.per_level(
            cells, values.alias("totals"), values.alias("solved")
        ).schema
        if BLOCK_COL in cells.columns:
            return self._keyed(
                cells.groupBy(BLOCK_COL).applyInPandas(solve_parts, schema)
            )
        return self._keyed(
            cells.repartition(_PART)
            .sortWithinPartitions(_PART)
            .mapInPandas(solve_batches, schema)
        )

    def _solve_by_column(self, cells: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Solve each column as an independent system on the same graph, so a task needs only two values per cell."""
        inputs = self.inputs
        scope = list(self.inputs.scope)
        roles = self.inputs.roles
        penalty = self.penalty
        keys = [
            [*scope, role] if role in inputs.identities else [role] for role in roles
        ]

        def solve_column(part: pa.Table) -> pa.Table:
            levels, level_ids = [], []
            for role, key in zip(roles, keys):
                codes = _factorize(part.select(key))
                level_ids.append(codes + sum(map(len, levels)))
                distinct_rows = part.select([*scope, "_column", role]).take(
                    np.unique(codes, return_index=True)[1]
                )
                role_levels = distinct_rows.rename_columns([*scope, "_column", "level"])
                levels.append(
                    role_levels.append_column("role", pa.repeat(role, len(role_levels)))
                )
            weights = part[ROW_WEIGHT_COL].to_numpy()
            sums = part["_sum"].to_numpy()
            totals, solved = _solve_graph(
                np.array(level_ids), weights, sums[:, None], penalty
            )
            result = pa.concat_tables(levels).append_column("totals", [totals[:, 0]])
            return result.append_column("solved", [solved[:, 0]])

        role_cols = [col(role).cast("string") for role in roles]
        exploded_sums = posexplode(array(*columns)).alias("_column", "_sum")
        unpivoted = cells.select(
            _PART, *scope, *role_cols, ROW_WEIGHT_COL, exploded_sums
        )
        placeholders = "'' AS level", "'' AS role", "0D AS totals", "0D AS solved"
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in unpivoted.selectExpr(
                *scope, "_column", *placeholders
            ).dtypes
        )
        solved = self._keyed(
            unpivoted.groupBy(_PART, "_column").applyInArrow(solve_column, schema)
        )
        sorted_results = sort_array(collect_list(struct("_column", "totals", "solved")))
        return solved.groupBy(*inputs.level_key).agg(
            *[sorted_results[name].alias(name) for name in ("totals", "solved")]
        )

    def _keyed(self, solved: DataFrame) -> DataFrame:
        """Set the scope columns of ``solved`` to null for category levels."""
        is_identity = col("role").isin(list(self.inputs.identities))
        return solved.withColumns(
            {name: when(is_identity, col(name)) for name in self.inputs.scope}
        )

    def _solve_by_joins(self, cells: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Solve with joins, partitioning and sorting the edges once and warm-starting from the previous solution."""
        inputs = self.inputs
        node = struct(*self.inputs.level_key).alias("node")
        pairs = permutations(map(inputs.level, inputs.roles), 2)
        endpoints = [struct(src.alias("node"), dst.alias("far")) for src, dst in pairs]
        edges = (
            cells.select(inline(array(*endpoints)), ROW_WEIGHT_COL)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        nodes = (
            inputs.per_level(cells, ROW_WEIGHT_COL, *columns)
            .groupBy(node)
            .agg(
                (F.sum(ROW_WEIGHT_COL) + self.penalty).alias("diagonal"),
                array(*map(F.sum, columns)).alias("totals"),
            )
        )
        if self.last_solution is None:
            nodes = nodes.withColumn("solved", array_repeat(lit(0.0), len(columns)))
        else:
            nodes = nodes.join(self.last_solution.select(node, "solved"), "node")
        try:
            with scratch(cells.sparkSession) as keep_result:
                return keep_result(
                    _descend(nodes, edges.cache(), len(columns)).select(
                        "node.*", "totals", "solved"
                    )
                )
        finally:
            edges.unpersist()


def _factorize(keys: pa.Table) -> np.ndarray:
    """Encode each row's combination of values as a zero-based integer code."""
    codes = np.zeros(len(keys), np.int64)
    for column in keys.columns:
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        codes, _ = pd.factorize(
            codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
    return codes


def _descend(nodes: DataFrame, edges: DataFrame, num_columns: int) -> DataFrame:
    """Run conjugate gradients with one join and one aggregation per step, collecting only a few sums per column."""

    def array_expr(template: str, **scalars: np.ndarray) -> Column:
        """Build an array by formatting the SQL ``template`` for every column index ``i``."""
        terms = [
            template.format(i=i, **{k: f"{float(v[i])!r}D" for k, v in scalars.items()})
            for i in range(num_columns)
        ]
        return expr(f"array({', '.join(terms)})")

    def with_matvec(state: DataFrame, vector_col: str) -> DataFrame:
        neighbour_sums = (
            edges.join(state.select("node", vector_col), "node")
            .groupBy(col("far").alias("node"))
            .agg(
                array_expr(f"sum({ROW_WEIGHT_COL} * {vector_col}[{{i}}])").alias(
                    "image"
                )
            )
        )
        joined = state.drop("image").join(neighbour_sums, "node")
        return materialize_table(
            joined.withColumn(
                "image", array_expr(f"image[{{i}}] + diagonal * {vector_col}[{{i}}]")
            )
        )

    state = with_matvec(nodes, "solved").withColumn(
        "residual", array_expr("totals[{i}] - image[{i}]")
    )
    state = state.withColumn("heading", array_expr("residual[{i}] / diagonal"))
    for _ in range(_MAX_ITERATIONS):
        state = with_matvec(state, "heading")
        rhs_norm_sq, error, curvature, cross_term, matvec_norm_sq = np.array(
            state.agg(
                array_expr("sum(totals[{i}] * totals[{i}] / diagonal)"),
                array_expr("sum(residual[{i}] * residual[{i}] / diagonal)"),
                array_expr("sum(heading[{i}] * image[{i}])"),
                array_expr("sum(residual[{i}] * image[{i}] / diagonal)"),
                array_expr("sum(image[{i}] * image[{i}] / diagonal)"),
            ).first()
        )
        step = _safe_divide(error, curvature)
        next_error = np.maximum(
            error - 2 * step * cross_term + step**2 * matvec_norm_sq, 0
        )
        state = state.withColumns(
            {
                "solved": array_expr("solved[{i}] + {step} * heading[{i}]", step=step),
                "residual": array_expr(
                    "residual[{i}] - {step} * image[{i}]", step=step
                ),
            }
        )
        if np.all(next_error <= _TOLERANCE**2 * rhs_norm_sq):
            return state
        next_direction = array_expr(
            "residual[{i}] / diagonal + {keep} * heading[{i}]",
            keep=_safe_divide(next_error, error),
        )
        state = state.withColumn("heading", next_direction)
    raise ArithmeticError(
        f"The team effects did not converge in {_MAX_ITERATIONS} steps."
    )


def _solve_graph(
    levels: np.ndarray,
    weights: np.ndarray,
    sums: np.ndarray,
    penalty: float,
    parts: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Run conjugate gradients in memory and return ``totals`` and ``solved``, indexed by level ID.

    ``levels`` has a row per role with each cell's level ID, and ``parts`` holds each cell's zero-based component ID.
    """
    level_order = np.argsort(levels, axis=None, kind="stable")
    offsets = np.flatnonzero(np.diff(levels.ravel()[level_order], prepend=-1))
    cell_indices = level_order % len(weights)

    def sum_by_level(cell_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            cell_values.take(cell_indices, axis=-1), offsets, axis=-1
        )

    def multiply_sparse(vectors: np.ndarray) -> np.ndarray:
        return sum_by_level(weights * vectors.take(levels, axis=1).sum(axis=1))

    multiply = _build_dense_operator(levels, weights, parts) or multiply_sparse
    totals = sum_by_level(sums.T)
    diagonal = sum_by_level(weights) + penalty
    solved = np.zeros_like(totals)
    residual = totals.copy()
    direction = totals / diagonal
    error = np.sum(residual * direction, axis=1, keepdims=True)
    threshold = _TOLERANCE**2 * error
    for _ in range(_MAX_ITERATIONS):
        if np.all(error <= threshold):
            return totals.T, solved.T
        matvec = multiply(direction) + penalty * direction
        step = _safe_divide(error, np.sum(direction * matvec, axis=1, keepdims=True))
        solved += step * direction
        residual -= step * matvec
        previous_error = error
        error = np.sum(residual * residual / diagonal, axis=1, keepdims=True)
        direction = (
            residual / diagonal + _safe_divide(error, previous_error) * direction
        )
    raise ArithmeticError(
        f"The team effects did not converge in {_MAX_ITERATIONS} steps."
    )


def _build_dense_operator(
    levels: np.ndarray, weights: np.ndarray, parts: np.ndarray | int
) -> Callable[[np.ndarray], np.ndarray] | None:
    """Return a function that multiplies by ``Z'WZ`` using one dense matrix per component, or ``None`` if too sparse."""
    part_ids = np.empty(levels.max() + 1, np.int64)
    part_ids[levels] = parts
    sizes = np.bincount(part_ids)
    part_order = np.argsort(part_ids, kind="stable")
    num_parts, width = len(sizes), int(sizes.max())
    if num_parts * width**2 > _ENTRIES_PER_CELL * len(weights):
        return None
    local_ids = np.empty_like(part_ids)
    local_ids[part_order] = np.arange(len(part_ids)) - np.repeat(
        np.cumsum(sizes) - sizes, sizes
    )
    flat_indices = ((part_ids * width + local_ids) * width)[levels][
        :, None
    ] + local_ids[levels]
    matrices = np.bincount(
        flat_indices.ravel(), np.tile(weights, len(levels) ** 2), num_parts * width**2
    )

    def multiply(vectors: np.ndarray) -> np.ndarray:
        padded = np.zeros((num_parts, width, len(vectors)))
        padded[part_ids, local_ids] = vectors.T
        return (matrices.reshape(num_parts, width, width) @ padded)[
            part_ids, local_ids
        ].T

    return multiply


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 where the denominator is not positive, as for a fully converged column."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
