"""Exact penalised least squares with one indicator per team and category.

MLlib stores a model's weights in one vector and sends it to every task, which does not scale when the
number of teams grows with the data. Here ``team_effects`` eliminates the indicators, leaving a reduced
system over the dozen other features. The team weights are then recovered from its solution as a table.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
)

from chalkline.functions.numbers import dot
from chalkline.models.base import Model, Untrained
from chalkline.models.inputs import Inputs
from chalkline.models.linear_model import LinearModel
from chalkline.models.placement import ColocatedRows
from chalkline.models.team_effects import (
    ROW_WEIGHT_COL,
    TeamEffects,
    get_placement_columns,
)
from chalkline.operators.keyed import join_lookup
from chalkline.workspace import materialize_table

logger = logging.getLogger(__name__)

# The column in which ``reweight`` exposes each row's latest prediction.
FITTED_COL = "_fitted"

_TARGET_COL = "_target"
MAX_REWEIGHTINGS = 100

# Smaller relative differences in the objective are indistinguishable from rounding error in large sums.
_OBJECTIVE_TOLERANCE = 1e-12

# Without a penalty the intercept and team weights are not identifiable. This minimum penalty centres
# the team weights on 0, the weight of an unseen team, without noticeably changing any prediction.
_TIE_BREAKING_PENALTY = 1e-7

# Directions of the scaled system with eigenvalues below this are rounding noise and get zero weight.
_RANK_TOLERANCE = 1e-12


class LeastSquares:
    """Penalised least-squares solver for fixed features and any target and row weights."""

    def __init__(
        self,
        rows: DataFrame,
        inputs: Inputs,
        penalty: float,
        max_pairs_per_task: int,
        per_scope: bool = False,
    ) -> None:
        inputs, self.categories = inputs.fitted_to(rows)
        if per_scope:
            inputs = replace(inputs, identities=inputs.roles, large_categories=())
        self.inputs, self.penalty = inputs, penalty
        self.values = [lit(1.0), *inputs.numeric(self.categories)]
        self.effects = TeamEffects(
            rows, inputs, max(penalty, _TIE_BREAKING_PENALTY), max_pairs_per_task
        )

    def fit(self, rows: DataFrame, target: Column, row_weight: Column) -> Model:
        """Compute the exact solution over all ``rows`` in two passes."""
        effects_df, systems_df = self._reduce(rows, target, row_weight, ())
        (system,) = systems_df.first()
        if not system:
            return Untrained()
        weights = _solve_reduced(np.array(system), self.penalty).tolist()
        levels_df = effects_df.select(
            *self.inputs.level_key, _team_weight(lit(weights))
        )
        return LinearModel(self.inputs, self.categories, weights, levels_df)

    def reweight(
        self,
        rows: DataFrame,
        intercept: float,
        loss: Column,
        target: Column,
        row_weight: Column,
        tolerance: float,
    ) -> LinearModel:
        """Minimise the total ``loss`` plus half the penalty by iteratively reweighted least squares (IRLS).

        Starting from the constant prediction ``intercept``, each iteration refits with a target and row
        weights based on the previous predictions. A step that increases the objective is halved for as
        long as that improves it. Only the model weights are kept between iterations.
        Raises ``ArithmeticError`` if the predictions do not converge within ``tolerance``.
        """
        empty_levels_df = self.inputs.per_level(rows.limit(0), lit(0.0).alias("weight"))
        model = LinearModel(
            self.inputs,
            self.categories,
            [intercept, *[0.0] * (len(self.values) - 1)],
            empty_levels_df,
        )
        with self.effects.place(rows.select(*self.inputs.columns)) as colocated_rows:
            return self._settle(
                colocated_rows, model, loss, target, row_weight, tolerance
            )

    def _settle(
        self,
        rows: ColocatedRows,
        model: LinearModel,
        loss: Column,
        target: Column,
        row_weight: Column,
        tolerance: float,
    ) -> LinearModel:
        objective, _ = self._judge(rows, loss, model, model)
        for _ in range(MAX_REWEIGHTINGS):
            candidate = self.fit(rows.scored({FITTED_COL: model}), target, row_weight)
            candidate_objective, max_change = self._judge(rows, loss, candidate, model)
            logger.debug("The predictions moved by up to %.2g.", max_change)
            if max_change < tolerance:
                return candidate
            should_backtrack = candidate_objective > objective * (
                1 + _OBJECTIVE_TOLERANCE
            )
            while should_backtrack:
                half_step = model.halfway_to(candidate)
                half_step_objective, _ = self._judge(rows, loss, half_step, model)
                if should_backtrack := half_step_objective < candidate_objective:
                    candidate = half_step
                    candidate_objective = half_step_objective
            model, objective = candidate, candidate_objective
        raise ArithmeticError(
            f"The predictions still moved by {max_change:.2g} after {MAX_REWEIGHTINGS} fits."
        )

    def _judge(
        self,
        rows: ColocatedRows,
        loss: Column,
        model: LinearModel,
        previous: LinearModel,
    ) -> tuple[float, float]:
        """Return the objective of ``model`` and the maximum absolute change in predictions from ``previous``."""
        scored_df = rows.scored({"_before": previous, FITTED_COL: model})
        terms_df = scored_df.select(
            loss.alias("term"), F.abs(col(FITTED_COL) - col("_before")).alias("change")
        )
        penalties_df = model.levels.select(
            self.penalty / 2 * col("weight") ** 2, lit(0.0)
        )
        objective, max_change = (
            terms_df.union(penalties_df).agg(F.sum("term"), F.max("change")).first()
        )
        return (
            objective
            + self.penalty / 2 * sum(weight**2 for weight in model.weights[1:]),
            max_change,
        )

    def predict_per_scope(
        self, train_df: DataFrame, target: Column, test_df: DataFrame, output_col: str
    ) -> DataFrame:
        """Fit each league in ``train_df`` separately and add its predictions to that league's rows in ``test_df``."""
        scope, penalty = self.inputs.scope, self.penalty

        @pandas_udf("array<double>")
        def solve(systems: pd.Series) -> pd.Series:
            return pd.Series(
                [_solve_reduced(np.stack(system), penalty) for system in systems]
            )

        effects_df, systems_df = self._reduce(train_df, target, lit(1.0), scope)
        weights_df = materialize_table(
            systems_df.select(*scope, solve("system").alias("_weights"))
        )
        levels_df = join_lookup(effects_df, weights_df, scope).select(
            *self.inputs.level_key, _team_weight(col("_weights"))
        )
        joined_df, team_weights = self.inputs.attach(
            join_lookup(test_df, weights_df, scope, "inner"), levels_df
        )
        prediction = sum(team_weights, dot(array(*self.values), "_weights"))
        return joined_df.select(*test_df.columns, prediction.alias(output_col))

    def _reduce(
        self,
        rows: DataFrame,
        target: Column,
        row_weight: Column,
        group_cols: Sequence[str],
    ) -> tuple[DataFrame, DataFrame]:
        """Return the team effects and each group's normal equations after eliminating the team indicators.

        ``system`` has one row per feature: its cross products with all features and the target, minus
        the teams' contribution, followed by its unadjusted sum of squares.
        """
        names = [*[f"_x{index}" for index in range(len(self.values))], _TARGET_COL]
        design_df = rows.select(
            *get_placement_columns(rows),
            *self.inputs.scope,
            *self.inputs.roles,
            row_weight.alias(ROW_WEIGHT_COL),
            *[value.alias(name) for value, name in zip([*self.values, target], names)],
        )
        effects_df = materialize_table(self.effects.solve(design_df, names))
        # Explode to one row per feature (``col`` at ``pos``). A weight of -1 subtracts each team's contribution.
        team_terms_df = effects_df.selectExpr(
            *group_cols,
            *[f"solved[{index}] AS {name}" for index, name in enumerate(names)],
            f"-1D AS {ROW_WEIGHT_COL}",
            f"posexplode(slice(totals, 1, {len(self.values)}))",
        )
        sum_exprs = [f"sum({ROW_WEIGHT_COL} * col * {name})" for name in names]
        sum_exprs.append(f"sum(greatest({ROW_WEIGHT_COL}, 0D) * col * col)")
        sums = expr(f"array({', '.join(sum_exprs)}) AS sums")
        if group_cols:
            row_terms_df = design_df.selectExpr(
                *group_cols,
                *names,
                ROW_WEIGHT_COL,
                f"posexplode(array({', '.join(names[:-1])}))",
            )
            equations_df = (
                row_terms_df.unionByName(team_terms_df)
                .groupBy(*group_cols, "pos")
                .agg(sums)
            )
        else:
            partial_sums_df = design_df.select(ROW_WEIGHT_COL, *names).mapInArrow(
                _cross_products, "pos int, sums array<double>"
            )
            merged_sums = expr(
                f"array({', '.join(f'sum(sums[{index}])' for index in range(len(sum_exprs)))}) AS sums"
            )
            equations_df = (
                partial_sums_df.unionByName(team_terms_df.groupBy("pos").agg(sums))
                .groupBy("pos")
                .agg(merged_sums)
            )
        sorted_sums = sort_array(collect_list(struct("pos", "sums")))["sums"]
        return effects_df, equations_df.groupBy(*group_cols).agg(
            sorted_sums.alias("system")
        )


def _cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one partition's normal equations from rows of weight, features and target. Nulls are treated as 0."""
    total = None
    for batch in batches:
        if batch.num_rows:
            columns = np.array(
                [column.fill_null(0).to_numpy() for column in batch.columns], float
            )
            weights, features = columns[0], columns[1:-1]
            sums = np.column_stack(
                [
                    (weights * features) @ columns[1:].T,
                    features**2 @ np.maximum(weights, 0),
                ]
            )
            total = sums if total is None else total + sums
    if total is not None:
        yield pa.record_batch(
            {"pos": np.arange(len(total), dtype=np.int32), "sums": total.tolist()}
        )


def _solve_reduced(system: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the system from ``LeastSquares._reduce``, using the minimum-norm solution if it is rank deficient."""
    gram = system[:, :-2]
    target = system[:, -2]
    squares = system[:, -1]
    penalties = np.append(0.0, np.full(len(system) - 1, penalty))
    scale = np.sqrt(np.where(squares > 0, squares + penalties, 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(
        (gram + np.diag(penalties)) / np.outer(scale, scale)
    )
    nonzero = eigenvalues > _RANK_TOLERANCE
    return (
        eigenvectors[:, nonzero]
        @ (eigenvectors[:, nonzero].T @ (target / scale) / eigenvalues[nonzero])
        / scale
    )


def _team_weight(weights: Column) -> Column:
    """Recover a team's weight by subtracting the other features' contribution from its effect on the target."""
    return (
        element_at("solved", -1) - dot(F.slice("solved", 1, size(weights)), weights)
    ).alias("weight")
