"""Tests for tree models on holdout games and for the model comparison studies."""

from dataclasses import dataclass

import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit

from chalkline.models import Inputs, Model, Untrained, trees
from chalkline.models.validation import cross_validate, season_holdout, with_folds
from chalkline.operators.series import SeriesSpec
from chalkline.plans.study import holdout
from chalkline.plans.study.features import WIN_INPUTS, study_table
from chalkline.plans.study.holdout import SPREAD_MODELS, WIN_MODELS
from chalkline.workspace import map_concurrently
from tests.dense_models import area_under_roc, root_mean_square
from tests.support import column_values, run_spec, settings

TREE_MODELS = {
    **{
        f"spread {name}": SPREAD_MODELS[name]
        for name in ("gbm", "tree", "random_forest")
    },
    **{f"win {name}": WIN_MODELS[name] for name in ("gbc", "tree", "random_forest")},
}


def test_tree_models_beat_baseline_on_holdout_season(spark, larger_sample):
    study_df = study_table(spark, larger_sample)
    train_mean = study_df.where("season < 2014").agg(avg("spread")).first()[0]

    def predict_holdout(name):
        return season_holdout({name: TREE_MODELS[name]}, study_df, 2014).toPandas()

    for name, games in zip(
        TREE_MODELS, map_concurrently(spark, predict_holdout, TREE_MODELS)
    ):
        assert len(games) == study_df.where("season = 2014").count()
        assert not name.endswith(" tree") or games.score.nunique() <= 32
        if name.startswith("spread"):
            assert root_mean_square(
                games.spread - games.score
            ) < 0.97 * root_mean_square(games.spread - train_mean), name
        else:
            assert (
                area_under_roc(games.win, games.score) > 0.63
                and games.score.between(0, 1).all()
            ), name


def test_random_forest_is_independent_of_input_partitioning(spark, dirty, tmp_path):
    study_df = study_table(spark, dirty)
    base_model, repartitioned_model = (
        WIN_MODELS["random_forest"].fit(df)
        for df in (study_df, study_df.repartition(5))
    )
    repartitioned_model.save(spark, str(tmp_path))
    scores = [
        sorted(model.predict(study_df, "p").toPandas().p)
        for model in (base_model, Model.load(spark, str(tmp_path)))
    ]
    assert scores[0] == scores[1]


def test_multi_task_random_forest_is_independent_of_cluster_parallelism(
    spark, larger_sample, monkeypatch
):
    monkeypatch.setattr(trees, "ROWS_PER_TASK", (5_000, 10_000))
    study_df = study_table(spark, larger_sample)
    assert trees.task_count(study_df.count()) >= 4

    def fit_and_predict(num_partitions):
        model = WIN_MODELS["random_forest"].fit(study_df.repartition(num_partitions))
        return sorted(model.predict(study_df, "p").select("p").toPandas().p)

    baseline_scores = fit_and_predict(1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            map_concurrently(spark, fit_and_predict, [2, 5, 7]) == [baseline_scores] * 3
        )


def test_tree_materializes_only_required_columns_once(spark, dirty, monkeypatch):
    materialized_columns = []
    original_materialize = trees.materialize
    monkeypatch.setattr(
        trees,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or original_materialize(df),
    )
    assert not season_holdout(
        {"tree": WIN_MODELS["tree"]}, study_table(spark, dirty), 2014
    ).isEmpty()
    assert materialized_columns == [[*WIN_INPUTS.columns, "season", "_earlier_seasons"]]


def test_tree_handles_single_class_and_unseen_teams(spark, dirty):
    study_df = study_table(spark, dirty)
    model = WIN_MODELS["tree"].fit(study_df.where("NOT win AND league_id = 2"))
    assert set(model.predict(study_df, "chance").toPandas().chance) == {0.0}


@pytest.mark.parametrize("rows, sizes", [(10, [4, 3, 3]), (9, [3, 3, 3]), (2, [1, 1])])
def test_remainder_rows_are_assigned_to_first_folds(spark, many_slices, rows, sizes):
    games_df = spark.range(rows).selectExpr("id", "id div 4 AS team")
    folds = column_values(
        with_folds(games_df, {"fold": 3}, SeriesSpec(("team",), ("id",))), "fold", "id"
    )
    assert folds == [fold for fold, size in enumerate(sizes, 1) for _ in range(size)]


@dataclass(frozen=True)
class SpyEstimator:
    """Test estimator that predicts an aggregate of its training data, so tests can verify which rows it was fit on."""

    summary: str
    inputs: Inputs = WIN_INPUTS
    threshold: float | None = 0.5

    def fit(self, df):
        (aggregate,) = df.selectExpr(self.summary).first()
        return Untrained() if aggregate is None else ConstantModel(float(aggregate))


@dataclass(frozen=True)
class ConstantModel:
    value: float

    def predict(self, df, output_col):
        return df.withColumn(output_col, lit(self.value))


def test_cross_validate_supports_custom_estimator_and_folds(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (1, 2.0), (2, 10.0)], "game int, spread double"
    )
    mean_estimator = SpyEstimator(
        "avg(spread)", Inputs("spread", [], ["team"]), threshold=None
    )
    result = cross_validate({"mean": mean_estimator}, df, k=2, fold=col("game"))
    assert column_values(result.errors, "rmse", "fold") == pytest.approx([82**0.5, 9])
    assert result.models == {"mean": ConstantModel(4.0)}


def test_confusion_matrix_keeps_zero_counts_and_roc_requires_both_classes(spark):
    games = [
        ("eager", True, 0.9),
        ("eager", False, 0.6),
        ("eager", False, 0.7),
        ("lucky", True, 0.8),
    ]
    scored_df = spark.createDataFrame(games, ["model", "win", "score"]).withColumn(
        "predicted", lit(True)
    )
    cells = (
        holdout.build_confusion_table(scored_df)
        .where("model = 'eager'")
        .drop("model")
        .collect()
    )
    assert sorted(map(tuple, cells)) == [
        ("Lose", "Lose", 0, 2),
        ("Lose", "Win", 2, 2),
        ("Win", "Lose", 0, 1),
        ("Win", "Win", 1, 1),
    ]
    assert sorted(map(tuple, holdout.build_roc_table(scored_df).collect())) == [
        ("eager", p, 1, 1, 1, 2) for p in range(101)
    ]


def test_prediction_grid_counts_all_games_for_each_regressor(
    spark, dirty, short_boosting
):
    grid = holdout.spread_prediction_grid(spark, dirty).toPandas()
    study = run_spec(dirty, "study_features").to_pandas()
    expected = study[study.season == 2014].groupby("spread").size().to_dict()
    actual = {
        name: cells.groupby("spread").games.sum().to_dict()
        for name, cells in grid.groupby("model")
    }
    assert actual == dict.fromkeys(SPREAD_MODELS, expected)
