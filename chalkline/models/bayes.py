"""Multinomial naive Bayes, expressed as a linear model of the log-odds with weights derived from counts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, greatest, lit, log

from chalkline.models.base import Model
from chalkline.models.inputs import Inputs
from chalkline.models.linear_model import LinearModel, one_class_model
from chalkline.workspace import materialize_table


@dataclass(frozen=True)
class NaiveBayes:
    """Treats features as counts, clipping negative values to 0, and adds ``smoothing`` to each per-class total."""

    inputs: Inputs
    smoothing: float = 1.0
    threshold: ClassVar[float | None] = 0.5

    def fit(self, df: DataFrame) -> Model:
        (inputs, categories), is_win = self.inputs.fitted_to(df), col(self.inputs.label)
        feature_sums = [
            F.sum(greatest(feature, lit(0.0))) for feature in inputs.numeric(categories)
        ]
        stats_df = df.groupBy(is_win.alias("won")).agg(
            count("*").alias("n"), array(*feature_sums).alias("sums")
        )
        class_stats = {row.won: row for row in stats_df.collect()}
        if len(class_stats) < 2:
            return one_class_model(inputs, df, next(iter(class_stats), None))

        level_counts_df = materialize_table(
            inputs.per_level(df, is_win)
            .groupBy(*inputs.level_key)
            .agg(count_if(is_win).alias("wins"), count_if(~is_win).alias("others"))
        )
        n_features = len(feature_sums) + level_counts_df.count()
        positive = class_stats[True]
        negative = class_stats[False]
        positive_total, negative_total = (
            sum(stats.sums) + stats.n * len(inputs.roles) + self.smoothing * n_features
            for stats in (positive, negative)
        )
        offset = float(np.log(negative_total / positive_total))
        coefs = (
            np.log(
                (np.array(positive.sums) + self.smoothing)
                / (np.array(negative.sums) + self.smoothing)
            )
            + offset
        )
        level_weight = (
            log((col("wins") + self.smoothing) / (col("others") + self.smoothing))
            + offset
        )
        return LinearModel(
            inputs,
            categories,
            [float(np.log(positive.n / negative.n)), *coefs.tolist()],
            level_counts_df.select(*inputs.level_key, level_weight.alias("weight")),
            gives_probability=True,
            counts_only=True,
        )
