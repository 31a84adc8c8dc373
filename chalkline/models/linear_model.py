"""A fitted linear model that stores its team weights in a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from chalkline.functions.numbers import logistic
from chalkline.models.base import Model, Untrained
from chalkline.models.inputs import CategoryLevels, Inputs
from chalkline.sources.sinks import read_output, write_table
from chalkline.workspace import materialize_table


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear model with coefficients in ``weights`` (intercept first) and each team's ``weight`` in ``levels``.

    ``gives_probability`` treats the margin as log-odds. ``counts_only`` clips negative features to 0.
    """

    inputs: Inputs
    categories: CategoryLevels
    weights: Sequence[float]
    levels: DataFrame
    gives_probability: bool = False
    counts_only: bool = False

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        joined_df, team_weights = self.inputs.attach(df, self.levels)
        return joined_df.select(*df.columns, self.score(team_weights).alias(output_col))

    def score(self, team_weights: Sequence[Column]) -> Column:
        """Return the prediction for a row, given the weights of its teams."""
        intercept, *coefficients = self.weights
        features = self.inputs.numeric(self.categories)
        if self.counts_only:
            features = [greatest(feature, lit(0.0)) for feature in features]
        terms = [
            feature * coefficient
            for feature, coefficient in zip(features, coefficients, strict=True)
        ]
        margin = sum((*terms, *team_weights), lit(intercept))
        return logistic(margin) if self.gives_probability else margin

    def halfway_to(self, other: LinearModel) -> LinearModel:
        """Return a model whose weights are the mean of this model's and those of ``other``."""
        grouped = self.levels.unionByName(other.levels).groupBy(*self.inputs.level_key)
        levels_df = materialize_table(
            grouped.agg((F.sum("weight") / 2).alias("weight"))
        )
        return replace(
            self,
            weights=[(a + b) / 2 for a, b in zip(self.weights, other.weights)],
            levels=levels_df,
        )

    def write_parts(self, path: str) -> dict[str, Any]:
        write_table(self.levels, path, "levels")
        return {
            "inputs": asdict(self.inputs),
            "categories": self.categories,
            "weights": self.weights,
            "gives_probability": self.gives_probability,
            "counts_only": self.counts_only,
        }

    @classmethod
    def read_parts(
        cls, spark: SparkSession, path: str, settings: dict[str, Any]
    ) -> Model:
        return cls(
            **{**settings, "inputs": Inputs(**settings["inputs"])},
            levels=read_output(spark, path, "levels"),
        )


def one_class_model(inputs: Inputs, df: DataFrame, win_rate: float | None) -> Model:
    """Return a constant classifier for single-class data, or ``Untrained`` for no data (``win_rate`` is ``None``)."""
    if win_rate is None:
        return Untrained()
    empty_levels_df = inputs.per_level(df.limit(0), lit(0.0).alias("weight"))
    intercept = math.inf if win_rate else -math.inf
    return LinearModel(
        replace(inputs, numbers=(), categories=()),
        {},
        [intercept],
        empty_levels_df,
        gives_probability=True,
    )
