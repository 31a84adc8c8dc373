"""Estimator and feature configuration for the win and points models."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, least, lit

from chalkline.functions.logic import all_of
from chalkline.functions.numbers import finite_or_null
from chalkline.models import (
    Estimator,
    Inputs,
    LinearModel,
    Model,
    Untrained,
    classifiers,
    regressors,
)
from chalkline.plans.forecast.features import (
    MATCHUP_FORM_COLUMNS,
    FORM_COLUMNS,
    MODEL_FORM_COLUMNS,
)

DEFAULT_WIN_MODEL = "gbc"
DEFAULT_WIN_INPUTS = ("home_team", *MATCHUP_FORM_COLUMNS)
DEFAULT_POINTS_MODEL = "ridge"
DEFAULT_POINTS_INPUTS = (
    "team",
    "at_home",
    *MODEL_FORM_COLUMNS,
    *[f"o_{name}" for name in MODEL_FORM_COLUMNS],
)

# Numeric features available before a game: game-level for wins, team-level for points.
WIN_NUMERIC_FEATURES = (
    "week",
    "vegas_spread",
    *[f"{side}_{name}" for side in ("h", "a") for name in FORM_COLUMNS],
)
POINTS_NUMERIC_FEATURES = (
    "week",
    "vegas_spread",
    "at_home",
    *FORM_COLUMNS,
    *[f"o_{name}" for name in FORM_COLUMNS],
)


@dataclass(frozen=True)
class Recipe:
    """A model configuration: the estimator named ``model`` in a study ``catalog``, and its ``inputs``."""

    catalog: Callable[[Inputs], Mapping[str, Estimator]]
    model: str
    inputs: Inputs

    def __post_init__(self) -> None:
        _validate_choices("model", [self.model], list(self.catalog(self.inputs)))

    @property
    def estimator(self) -> Estimator:
        return self.catalog(self.inputs)[self.model]

    def is_usable(self) -> Column:
        """Check that none of a row's inputs is null or infinite."""
        numeric_cols = [
            finite_or_null(col(name).cast("double")) for name in self.inputs.numbers
        ]
        return all_of(map(isnotnull, [*numeric_cols, *self.inputs.identities]))

    def fit(self, df: DataFrame) -> Model:
        """Fit on usable, labelled rows. A linear classifier has no optimum unless both classes are present."""
        model = self.estimator.fit(
            df.filter(self.is_usable() & isnotnull(self.inputs.label))
        )
        return (
            Untrained()
            if isinstance(model, LinearModel) and math.isinf(model.weights[0])
            else model
        )

    def predict(self, model: Model, df: DataFrame, output_col: str) -> DataFrame:
        """Score the usable rows. Margins (-1 for a loss, 1 for a win) are rescaled and clipped to probabilities."""
        scored = model.predict(df.filter(self.is_usable()), output_col)
        if self.estimator.threshold == 0:
            return scored.withColumn(
                output_col,
                greatest(lit(0.0), least(lit(1.0), (col(output_col) + 1) / 2)),
            )
        return scored


def win_recipe(
    model: str = DEFAULT_WIN_MODEL, inputs: Sequence[str] = DEFAULT_WIN_INPUTS
) -> Recipe:
    """Configure a study classifier with inputs from ``WIN_NUMERIC_FEATURES``, ``home_team`` and ``away_team``."""
    return Recipe(
        classifiers,
        model,
        _build_inputs("win", inputs, WIN_NUMERIC_FEATURES, ("home_team", "away_team")),
    )


def points_recipe(
    model: str = DEFAULT_POINTS_MODEL, inputs: Sequence[str] = DEFAULT_POINTS_INPUTS
) -> Recipe:
    """Configure a study regressor with inputs from ``POINTS_NUMERIC_FEATURES``, ``team`` and ``opponent``."""
    return Recipe(
        regressors,
        model,
        _build_inputs("points", inputs, POINTS_NUMERIC_FEATURES, ("team", "opponent")),
    )


def _build_inputs(
    label: str,
    selected: Sequence[str],
    numeric_cols: Sequence[str],
    team_cols: Sequence[str],
) -> Inputs:
    if not selected:
        raise ValueError(f"The {label} model needs at least one input.")
    _validate_choices("input", selected, [*team_cols, *numeric_cols])
    unique_cols = list(dict.fromkeys(selected))
    return Inputs(
        label,
        [name for name in unique_cols if name in numeric_cols],
        [name for name in unique_cols if name in team_cols],
    )


def _validate_choices(
    kind: str, selected: Sequence[str], allowed: Sequence[str]
) -> None:
    if unknown := [name for name in selected if name not in allowed]:
        raise ValueError(
            f"Unknown {kind}: {', '.join(unknown)}. Choose from {', '.join(allowed)}."
        )


WINS, POINTS = win_recipe(), points_recipe()
