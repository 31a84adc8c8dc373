"""Linear estimators with one indicator per team, each fitted by solving one or more least-squares problems.

Features are not scaled, losses are summed rather than averaged, and the intercept is not penalised.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
)

from chalkline.functions.numbers import logistic
from chalkline.models.base import Model, Untrained
from chalkline.models.inputs import Inputs
from chalkline.models.least_squares import FITTED_COL, LeastSquares
from chalkline.models.linear_model import one_class_model
from chalkline.models.team_effects import MAX_PAIRS_PER_TASK

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class _LinearEstimator:
    inputs: Inputs
    penalty: float = 1.0
    max_pairs_per_task: int = MAX_PAIRS_PER_TASK
    threshold: ClassVar[float | None] = None

    def _target(self) -> Column:
        return col(self.inputs.label).cast("double")

    def _problem(self, df: DataFrame, per_scope: bool = False) -> LeastSquares:
        return LeastSquares(
            df, self.inputs, self.penalty, self.max_pairs_per_task, per_scope
        )


@dataclass(frozen=True)
class Ridge(_LinearEstimator):
    """Minimises the squared errors plus ``penalty`` times the squared weights; 0 gives ordinary least squares."""

    def fit(self, df: DataFrame) -> Model:
        return self._problem(df).fit(df, self._target(), lit(1.0))

    def predict_per_scope(
        self, train_df: DataFrame, test_df: DataFrame, output_col: str
    ) -> DataFrame:
        """Fit each league in ``train_df`` separately and add its predictions to that league's rows in ``test_df``.

        All leagues share the same few aggregations, so this scales to any number and size of leagues.
        """
        return self._problem(train_df, per_scope=True).predict_per_scope(
            train_df, self._target(), test_df, output_col
        )


@dataclass(frozen=True)
class RidgeClassifier(Ridge):
    """Ridge regression with a target of 1 for a win and -1 otherwise. Its score is a margin, not a probability."""

    threshold: ClassVar[float | None] = 0.0

    def _target(self) -> Column:
        return 2 * super()._target() - 1


@dataclass(frozen=True)
class Logistic(_LinearEstimator):
    """Minimises the logistic loss plus ``penalty`` times half the squared weights.

    Each Newton step is a weighted ridge regression. Convergence is quadratic, so once no row's
    log-odds change by more than ``tolerance``, the remaining error is below ``tolerance`` squared.
    """

    tolerance: float = 1e-3
    threshold: ClassVar[float | None] = 0.5

    def fit(self, df: DataFrame) -> Model:
        label, margin = self._target(), col(FITTED_COL)
        (win_rate,) = df.agg(avg(label)).first()
        if win_rate is None or win_rate in (0, 1):
            return one_class_model(self.inputs, df, win_rate)

        # Using the log-odds of the observed outcome keeps both terms numerically stable for near-certain games.
        # The lower bound prevents overflow on badly mispredicted games without changing their gradient.
        sign = 2 * label - 1
        log_odds = greatest(sign * margin, lit(-40.0))
        target = margin + sign / logistic(log_odds)
        hessian = logistic(log_odds) * logistic(-log_odds)
        loss = greatest(-sign * margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
        model = self._problem(df).reweight(
            df, 0.0, loss, target, hessian, self.tolerance
        )
        return replace(model, gives_probability=True)


@dataclass(frozen=True)
class Robust(_LinearEstimator):
    """Ridge regression with Huber loss, which is quadratic up to a threshold and linear beyond it.

    The threshold is ``bend`` robust standard deviations, which caps the influence of larger residuals.
    Fitting stops when no prediction changes by more than ``tolerance`` robust standard deviations.
    """

    bend: float = 1.345
    tolerance: float = 0.01

    def fit(self, df: DataFrame) -> Model:
        label = self._target()
        (quartiles,) = df.agg(percentile_approx(label, [0.25, 0.5, 0.75])).first()
        if quartiles is None:
            return Untrained()
        q1, median, q3 = quartiles
        robust_std = (q3 - q1) / _NORMAL_IQR or 1.0
        error = F.abs(label - col(FITTED_COL))
        delta = lit(self.bend * robust_std)
        loss = least(error, delta) * (error - least(error, delta) / 2)
        row_weight = delta / greatest(error, delta)
        return self._problem(df).reweight(
            df, median, loss, label, row_weight, self.tolerance * robust_std
        )
