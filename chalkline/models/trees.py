"""Decision trees and random forests, trained by MLlib, and boosted trees, trained by ``boosting``.

A tree of depth 5 can isolate only a few of thousands of teams, so one-hot encoding is of no use to
it. Teams and values of high-cardinality categories are target-encoded instead, as the deviation of
their labels from the overall mean. A training row is encoded from prior seasons, to avoid leaking
its own label.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.ml import PipelineModel, PredictionModel, Predictor
from pyspark.ml.classification import ClassificationModel, Classifier, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from chalkline.functions.logic import all_filled
from chalkline.models.base import Model, Untrained
from chalkline.models.boosting import (
    MAX_DEPTH,
    Ensemble,
    TrainingSet,
    fit_ensembles,
    drawn_by_position,
)
from chalkline.models.inputs import CategoryLevels, Inputs
from chalkline.operators.bundles import repartition_in_bundles
from chalkline.operators.reshape import find_skewed_leagues
from chalkline.operators.series import SeriesSpec
from chalkline.sources.sinks import literal_path, read_output, write_table
from chalkline.workspace import map_concurrently, materialize, materialize_table

SEED = 2015

# Target-encoding smoothing: each team is treated as having played this many extra games at the overall mean.
PRIOR_GAMES = 20

# MLlib makes one pass per tree level. Below the lower bound a task costs more to
# schedule than to run; above the upper bound its rows no longer stay cached.
ROWS_PER_TASK = (24_000, 500_000)

# Boosting with any other parameter falls back to MLlib.
_BASIC_BOOSTING_PARAMS = ("maxIter", "maxDepth", "stepSize", "seed")

_EARLIER = "_earlier_seasons"
_SUMS = ("total", "games")
# A row's partition and sort key in the deterministic layout. The column's metadata holds the number of tasks.
_POSITION_COL = "_position"

# Declares both classes, so that MLlib does not scan for them and still works when one is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# A training set, and a factory that builds a model from the fitted trees.
Problem = tuple[TrainingSet, Callable[..., Model]]


@dataclass(frozen=True)
class TreeModel(Model):
    """Fitted ``trees``, with each team's target encoding (``weight``) in the ``levels`` table."""

    inputs: Inputs
    categories: CategoryLevels
    levels: DataFrame
    trees: PredictionModel | Ensemble

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        joined, team_encodings = self.inputs.attach(rows, self.levels)
        features = _feature_columns(self.inputs, self.categories, team_encodings)
        if isinstance(self.trees, Ensemble):
            return joined.select(*rows.columns, self.trees.score(features).alias(name))
        scored = self.trees.transform(joined.select("*", _assemble_vector(features)))
        is_classifier = isinstance(self.trees, ClassificationModel)
        score = (
            vector_to_array(col("probability"))[1]
            if is_classifier
            else col("prediction")
        )
        return scored.select(*rows.columns, score.alias(name))

    def write_parts(self, path: str) -> dict[str, Any]:
        write_table(self.levels, path, "levels")
        settings = {"inputs": asdict(self.inputs), "categories": self.categories}
        if isinstance(self.trees, Ensemble):
            return settings | {"ensemble": asdict(self.trees)}
        PipelineModel([self.trees]).save(f"{path}/trees")
        return settings

    @classmethod
    def read_parts(
        cls, spark: SparkSession, path: str, settings: dict[str, Any]
    ) -> Model:
        if "ensemble" in settings:
            trees = Ensemble(**settings["ensemble"])
        else:
            (trees,) = PipelineModel.load(f"{literal_path(path)}/trees").stages
        return cls(
            Inputs(**settings["inputs"]),
            settings["categories"],
            read_output(spark, path, "levels"),
            trees,
        )


@dataclass(frozen=True)
class Trees:
    """Wrapper for an MLlib tree estimator (``learner``) and its ``settings``. Requires a ``season`` column."""

    inputs: Inputs
    learner: type[Predictor]
    settings: Mapping[str, Any] = field(default_factory=dict)

    @property
    def threshold(self) -> float | None:
        return 0.5 if issubclass(self.learner, Classifier) else None

    @property
    def needs_layout(self) -> bool:
        """Whether MLlib trains these trees, which is only reproducible with a deterministic row layout."""
        return self._boosting() is None

    def prepare(self, rows: DataFrame, apply_layout: bool = True) -> DataFrame:
        """Add each team's label sums over prior seasons and materialize ``rows`` in a layout determined by content.

        This does all the joining and shuffling that a fit needs. Any tree estimator with the same inputs can be
        fitted to the result, or to its rows before some cutoff time. If none of them ``needs_layout``, set
        ``apply_layout`` to false to only record each row's position, which saves a shuffle.
        """
        inputs, _ = self.inputs.fitted_to(rows)
        with_sums = _with_prior_sums(rows, inputs)
        num_tasks = task_count(rows.count())
        # MLlib samples by row position, so a deterministic layout makes the fit reproducible.
        position = xxhash64(*inputs.columns)
        if num_tasks > 1 and not apply_layout:
            return materialize_table(
                with_sums.select(
                    "*", position.alias(_POSITION_COL, metadata={"tasks": num_tasks})
                )
            )
        use_bundles = num_tasks > 1 and inputs.roles
        partitioned = (
            repartition_in_bundles(with_sums, num_tasks, position)
            if use_bundles
            else with_sums.repartition(num_tasks, position)
        )
        return materialize(partitioned.sortWithinPartitions(position))

    def narrow(self, rows: DataFrame, *keep: str) -> DataFrame:
        """Select the columns needed for fitting, plus those in ``keep``."""
        return rows.select(*dict.fromkeys([*self.inputs.columns, "season", *keep]))

    def fit(self, rows: DataFrame, prepared: DataFrame | None = None) -> Model:
        """Fit a model to ``rows``. A ``prepared`` copy of the same rows, if given, is used only to train the trees."""
        return self.fit_each([(rows, prepared)])[0]

    def fit_each(
        self, datasets: Sequence[tuple[DataFrame, DataFrame | None]]
    ) -> list[Model]:
        """Fit one model per ``(rows, prepared)`` pair, as ``fit`` would. Boosted fits share their Spark jobs."""
        if not datasets:
            return []
        return self.solve(
            map_concurrently(
                datasets[0][0].sparkSession,
                lambda dataset: self.pose(*dataset),
                datasets,
            )
        )

    def solve(self, problems: Sequence[Problem | None]) -> list[Model]:
        """Fit a model for each result of ``pose``, which may come from another estimator with the same inputs.

        If this estimator ``needs_layout``, so must the other.
        """
        training_sets = [training_set for training_set, _ in filter(None, problems)]
        trees = iter(self._learn(training_sets) if training_sets else ())
        return [
            Untrained() if problem is None else problem[1](next(trees))
            for problem in problems
        ]

    def subtotals(self, rows: DataFrame, *by: str) -> DataFrame:
        """Pre-aggregate each team's label sums by the ``by`` columns, for reuse across fits to subsets of ``rows``."""
        inputs, _ = self.inputs.fitted_to(rows)
        return materialize_table(_label_sums(rows, inputs, *by))

    def pose(
        self,
        rows: DataFrame,
        prepared: DataFrame | None = None,
        subtotals: DataFrame | None = None,
    ) -> Problem | None:
        """Build the training set and model factory, or return ``None`` if there are no rows.

        The teams' target encodings are computed from the rows' ``subtotals`` if given.
        """
        label = col(self.inputs.label).cast("double")
        mean, count, sum_squares = rows.agg(
            avg(label), F.count("*"), F.sum(label * label)
        ).first()
        if mean is None:
            return None
        if prepared is None:
            prepared = (
                rows
                if _EARLIER in rows.columns
                else self.prepare(self.narrow(rows), self.needs_layout)
            )
        inputs, categories = self.inputs.fitted_to(rows)

        def target_encode(sums: Column) -> Column:
            return coalesce(
                (sums.total - sums.games * mean) / (sums.games + PRIOR_GAMES), lit(0.0)
            )

        if subtotals is None:
            totals = _label_sums(rows, inputs)
        else:
            by_level = subtotals.filter(col("role").isin(inputs.roles)).groupBy(
                *inputs.level_key
            )
            totals = by_level.agg(*[F.sum(name).alias(name) for name in _SUMS])
        levels = totals.select(
            *inputs.level_key, target_encode(struct(*_SUMS)).alias("weight")
        )
        features = _feature_columns(
            inputs,
            categories,
            [target_encode(col(_EARLIER)[role]) for role in inputs.roles],
        )
        columns = [
            column.alias(f"_{index}") for index, column in enumerate([*features, label])
        ]
        sampler = (
            partial(_sample_from_fixed_layout, prepared, columns)
            if _POSITION_COL in prepared.columns
            else None
        )
        training_set = TrainingSet(
            prepared.select(columns), count, sum_squares, sampler
        )
        return training_set, partial(
            TreeModel, inputs, categories, materialize_table(levels)
        )

    def _new_learner(self) -> Predictor:
        return self.learner(**{"seed": SEED, **self.settings})

    def _boosting(self) -> tuple[int, int, float, int] | None:
        """Return ``(num_trees, max_depth, step_size, seed)``, or ``None`` if ``boosting`` cannot fit this estimator."""
        if self.learner in (GBTClassifier, GBTRegressor) and set(self.settings) <= set(
            _BASIC_BOOSTING_PARAMS
        ):
            num_trees, max_depth, step_size, seed = map(
                self._new_learner().getOrDefault, _BASIC_BOOSTING_PARAMS
            )
            if num_trees > 0 and 0 <= max_depth <= MAX_DEPTH and 0 < step_size <= 1:
                return num_trees, max_depth, step_size, seed
        return None

    def _learn(
        self, training_sets: Sequence[TrainingSet]
    ) -> Sequence[PredictionModel | Ensemble]:
        is_classifier = self.threshold is not None
        if settings := self._boosting():
            return fit_ensembles(training_sets, is_classifier, *settings)

        def fit_mllib(training_set: TrainingSet) -> PredictionModel:
            *features, label = map(col, training_set.rows.columns)
            target = label.alias(
                "label", metadata=_BINARY_LABEL_METADATA if is_classifier else {}
            )
            return self._new_learner().fit(
                training_set.rows.select(_assemble_vector(features), target)
            )

        return map_concurrently(
            training_sets[0].rows.sparkSession,
            fit_mllib,
            training_sets,
            rows_each=max(dataset.count for dataset in training_sets),
        )


def task_count(rows: int) -> int:
    """Return the number of tasks for a fit of ``rows`` rows. Both task count and task size grow with the row count.

    The result must not depend on the cluster, because MLlib samples each partition independently.
    """
    min_rows, max_rows = ROWS_PER_TASK
    max_tasks = max(rows // min_rows, 1)
    return max(math.ceil(rows / max_rows), min(max_tasks, math.isqrt(8 * max_tasks)))


def _sample_from_fixed_layout(
    prepared: DataFrame, columns: Sequence[Column], share: float, seed: int
) -> DataFrame:
    """Return ``columns`` of the rows that would be sampled from the deterministic layout, shuffling only positions.

    Rows with equal inputs and label share a position, and the minimum row represents them all.
    """
    num_tasks = prepared.schema[_POSITION_COL].metadata["tasks"]
    positions = (
        prepared.select(_POSITION_COL)
        .repartition(num_tasks, _POSITION_COL)
        .sortWithinPartitions(_POSITION_COL)
    )
    sample_counts = (
        drawn_by_position(positions, share, seed)
        .groupBy(_POSITION_COL)
        .agg(F.count("*").cast("int").alias("_draws"))
    )
    matched = prepared.join(broadcast(sample_counts), _POSITION_COL).select(
        _POSITION_COL, "_draws", struct(*columns).alias("_row")
    )
    deduplicated = matched.groupBy(_POSITION_COL, "_draws").agg(
        F.min("_row").alias("_row")
    )
    return deduplicated.select(inline(array_repeat("_row", col("_draws"))))


def _with_prior_sums(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Add each role's label sums over prior seasons.

    One shuffle by league covers all identities. Only skewed leagues and large categories need a join per role.
    """
    if inputs.large_categories or not inputs.scope:
        return _prior_sums_by_join(rows, inputs)
    if len(inputs.identities) <= 1:
        return _prior_sums_by_window(rows, inputs)
    league = xxhash64(*inputs.scope)
    skewed = find_skewed_leagues(rows.select(league.alias("league_id")))
    with_sums = _prior_sums_by_window(
        rows.filter(~league.isin(skewed)).repartition(*inputs.scope), inputs
    )
    return (
        with_sums.unionByName(
            _prior_sums_by_join(rows.filter(league.isin(skewed)), inputs)
        )
        if skewed
        else with_sums
    )


def _prior_sums_by_window(rows: DataFrame, inputs: Inputs) -> DataFrame:
    def sum_prior_seasons(role: str) -> Column:
        season_window = Window.partitionBy(*inputs.scope, role).orderBy(
            col("season").cast("bigint").asc_nulls_last()
        )
        prior_window = season_window.rangeBetween(Window.unboundedPreceding, -1)
        sums = [
            agg.over(prior_window).alias(name)
            for name, agg in _label_aggregates(inputs).items()
        ]
        return when(all_filled([*inputs.scope, role, "season"]), struct(*sums)).alias(
            role
        )

    return rows.withColumn(_EARLIER, struct(*map(sum_prior_seasons, inputs.roles)))


def _prior_sums_by_join(rows: DataFrame, inputs: Inputs) -> DataFrame:
    prior_window = SeriesSpec(tuple(inputs.level_key), ("season",)).so_far(lag=1)
    prior_sums = materialize_table(
        _label_sums(rows, inputs, "season").withColumns(
            {name: F.sum(name).over(prior_window) for name in _SUMS}
        )
    )
    joined, sums = inputs.join_levels(rows, prior_sums, struct(*_SUMS), ["season"])
    by_role = struct(
        *[role_sums.alias(role) for role, role_sums in zip(inputs.roles, sums)]
    )
    return joined.select(*rows.columns, by_role.alias(_EARLIER))


def _label_aggregates(inputs: Inputs) -> dict[str, Column]:
    return dict(zip(_SUMS, (F.sum(col(inputs.label).cast("double")), F.count("*"))))


def _label_sums(rows: DataFrame, inputs: Inputs, *by: str) -> DataFrame:
    sums = [agg.alias(name) for name, agg in _label_aggregates(inputs).items()]
    return (
        inputs.per_level(rows, *by, inputs.label)
        .groupBy(*inputs.level_key, *by)
        .agg(*sums)
    )


def _feature_columns(
    inputs: Inputs, categories: CategoryLevels, team_encodings: Sequence[Column]
) -> list[Column]:
    return [
        coalesce(column, lit(0.0))
        for column in (*inputs.numeric(categories), *team_encodings)
    ]


def _assemble_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*features)).alias("features")
