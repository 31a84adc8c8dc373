"""Evaluation of estimators on held-out rows. Independent fits run concurrently."""

from __future__ import annotations

import math
from collections import ChainMap, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, row_number, when

from chalkline.models.base import Estimator, Model, Untrained
from chalkline.models.trees import Problem, Trees
from chalkline.operators.metrics import rmse
from chalkline.operators.ranking import running_totals
from chalkline.operators.series import TEAM_HISTORY, SeriesSpec
from chalkline.workspace import map_concurrently, materialize, materialize_table


@dataclass(frozen=True)
class CrossValidationResult:
    """``errors`` per model and fold (``rmse``, and for classifiers ``wrong``), and the refitted ``models``."""

    errors: DataFrame
    models: Mapping[str, Model]


def with_folds(
    rows: DataFrame, folds: Mapping[str, int], series: SeriesSpec = TEAM_HISTORY
) -> DataFrame:
    """Add a global ``row_no``, ordered by series, and a fold column for each name and fold count in ``folds``.

    Folds are contiguous, and the first ones get an extra row when the row count does not divide evenly.
    Only the per-series row counts are sorted globally; rows are numbered within their series.
    """

    def assign_fold(k: int) -> Column:
        index = "(row_no - 1)"
        size = f"(_rows_total div {k})"
        remainder = f"(_rows_total % {k})"
        fold_sql = f"if({index} < {remainder} * ({size} + 1), {index} div ({size} + 1), ({index} - {remainder}) div {size})"
        return (expr(fold_sql) + 1).cast("int")

    keys = list(series.keys)
    series_counts = running_totals(
        rows.groupBy(*keys).agg(count("*").alias("_rows")), (), keys, ["_rows"]
    )
    row_no = col("_rows_so_far") - col("_rows") + row_number().over(series.window())
    numbered = rows.join(series_counts, keys).withColumn("row_no", row_no)
    return numbered.select(
        *rows.columns,
        "row_no",
        *[assign_fold(k).alias(name) for name, k in folds.items()],
    )


def score(estimator: Estimator, model: Model, rows: DataFrame) -> DataFrame:
    """Add the model's ``score`` and the ``predicted`` label, which for a classifier is the thresholded score."""
    score_col = col("score")
    return model.predict(rows, "score").withColumn(
        "predicted",
        score_col if estimator.threshold is None else score_col > estimator.threshold,
    )


def fit_all(estimators: Mapping[str, Estimator], rows: DataFrame) -> dict[str, Model]:
    """Fit every estimator to ``rows``."""
    return fit_all_per_dataset(estimators, [rows])[0]


def fit_all_per_dataset(
    estimators: Mapping[str, Estimator],
    datasets: Sequence[DataFrame],
    rows_each: int = 0,
) -> list[dict[str, Model]]:
    """Fit every estimator to each dataset of about ``rows_each`` rows.

    Tree estimators with the same inputs share their prepared rows and team tables.
    """
    spark = datasets[0].sparkSession
    groups = defaultdict(dict)
    for name, estimator in estimators.items():
        groups[repr(estimator.inputs) if isinstance(estimator, Trees) else name][
            name
        ] = estimator

    def fit_group(group: Mapping[str, Estimator]) -> dict[str, list[Model]]:
        if not all(isinstance(est, Trees) for est in group.values()):
            return {
                name: map_concurrently(spark, est.fit, datasets, rows_each)
                for name, est in group.items()
            }
        problems = map_concurrently(
            spark, max(group.values(), key=lambda est: est.needs_layout).pose, datasets
        )
        return dict(
            zip(
                group,
                map_concurrently(
                    spark, lambda est: est.solve(problems), group.values()
                ),
            )
        )

    models = ChainMap(*map_concurrently(spark, fit_group, groups.values()))
    return [
        {name: models[name][index] for name in estimators}
        for index in range(len(datasets))
    ]


def season_holdout(
    estimators: Mapping[str, Estimator], rows: DataFrame, season: int
) -> DataFrame:
    """Fit each estimator to the prior seasons and return the rows of ``season``, scored once per ``model``."""
    train = rows.filter(col("season") < season)
    test = rows.filter(col("season") == season)
    models = fit_all(estimators, train)
    scored = [
        score(estimators[name], models[name], test).withColumn("model", lit(name))
        for name in estimators
    ]
    return reduce(DataFrame.unionByName, scored)


def cross_validate(
    estimators: Mapping[str, Estimator],
    rows: DataFrame,
    k: int = 5,
    fold: Column | None = None,
) -> CrossValidationResult:
    """Run ``k``-fold cross-validation for each estimator, and refit it on all rows.

    Folds are assigned by ``with_folds`` by default. A ``fold`` expression with values from 1 to ``k`` overrides
    them, for example to keep both rows of a game together. With fewer than ``k`` rows there are no error metrics.
    """
    if k < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    rows = materialize_table(
        with_folds(rows, {"fold": k}) if fold is None else rows.withColumn("fold", fold)
    )
    row_count = rows.count()

    def evaluate_fold(task: tuple[str, int]) -> DataFrame:
        name, fold_id = task
        estimator = estimators[name]
        model = models[fold_id][name]
        actual = col(estimator.inputs.label)
        predicted = col("predicted")
        return materialize(
            score(estimator, model, rows.filter(col("fold") == fold_id))
            .groupBy(lit(name).alias("model"), "fold")
            .agg(
                (row_count - count("*")).alias("train_rows"),
                count("*").alias("test_rows"),
                when(
                    lit(estimator.threshold is not None), count_if(actual != predicted)
                ).alias("wrong"),
                rmse(actual, predicted).alias("rmse"),
            )
        )

    # Fold 0 is empty, so holding it out refits on all rows.
    holdout_folds = range(k + 1) if row_count >= k else [0]
    models = fit_all_per_dataset(
        estimators,
        [rows.filter(col("fold") != fold_id) for fold_id in holdout_folds],
        row_count,
    )
    models += [dict.fromkeys(estimators, Untrained())] * (k + 1 - len(models))
    errors = map_concurrently(
        rows.sparkSession, evaluate_fold, product(estimators, range(1, k + 1))
    )
    return CrossValidationResult(reduce(DataFrame.unionByName, errors), models[0])


def walk_forward(
    estimator: Estimator, rows: DataFrame, season: int, weeks: Iterable[int]
) -> DataFrame:
    """Score each of the season's ``weeks`` with a model fitted to all earlier rows, counted in ``train_rows``."""
    spark, in_season, weeks = rows.sparkSession, col("season") == season, list(weeks)
    history = rows.filter(col("season") <= season)
    played_weeks = [
        week
        for (week,) in rows.filter(in_season & col("week").isin(weeks))
        .select("week")
        .distinct()
        .collect()
    ]
    train_filters = {
        week: (col("season") < season) | (in_season & (col("week") < week))
        for week in weeks
    }
    if isinstance(estimator, Trees):
        prepared = estimator.prepare(
            estimator.narrow(history, "week"), estimator.needs_layout
        )
        # Every fit uses the prior seasons in full, so aggregate them into one bucket that precedes every week.
        week_bucket = when(in_season, col("week")).otherwise(-math.inf)
        subtotals = estimator.subtotals(
            history.withColumn("_since", week_bucket), "_since"
        )

        def build_problem(week: int) -> Problem | None:
            prior_subtotals = subtotals.filter(col("_since") < week)
            return estimator.pose(
                history.filter(train_filters[week]),
                prepared.filter(train_filters[week]),
                prior_subtotals,
            )

        fitted = estimator.solve(map_concurrently(spark, build_problem, played_weeks))
    else:
        fitted = map_concurrently(
            spark,
            estimator.fit,
            [history.filter(train_filters[week]) for week in played_weeks],
        )
    models = dict(zip(played_weeks, fitted))

    def score_week(week: int) -> DataFrame:
        scored = score(
            estimator,
            models.get(week, Untrained()),
            rows.filter(in_season & (col("week") == week)),
        )
        return materialize(
            scored.withColumn(
                "train_rows",
                lit(history.filter(train_filters[week]).count()).cast("bigint"),
            )
        )

    return reduce(DataFrame.unionByName, map_concurrently(spark, score_week, weeks))
