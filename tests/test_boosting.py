"""Tests for gradient-boosted trees: parity with MLlib, and single-task versus distributed training."""

import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from chalkline.models import Inputs, Model, Trees, boosting, classifiers
from chalkline.models.validation import cross_validate, walk_forward
from tests.support import column_values, started_jobs

NUMERIC_FEATURES = ["form", "rest", "at_home"]


@pytest.fixture(scope="module")
def games(spark):
    rng, size = np.random.default_rng(7), 12_000
    games = pd.DataFrame(
        {
            "league_id": 1,
            "season": 2014,
            "game": range(size),
            "form": rng.normal(size=size),
        }
    )
    games = games.assign(rest=rng.poisson(2, size), at_home=rng.random(size) < 0.5)
    games["spread"] = (
        5 * games.form + games.rest * games.at_home + 4 * rng.normal(size=size)
    )
    return spark.createDataFrame(games.assign(win=games.spread > 0)).coalesce(1).cache()


def scores(model, games):
    return model.predict(games, "score").toPandas().sort_values("game").score.tolist()


@pytest.mark.parametrize(
    "label, learner", [("win", GBTClassifier), ("spread", GBTRegressor)]
)
def test_predictions_match_mllib_after_save_and_load(
    spark, games, tmp_path, label, learner
):
    inputs = Inputs(label, NUMERIC_FEATURES)
    params = {"maxIter": 5, "maxDepth": 4, "stepSize": 0.1}
    model, mllib_model = (
        Trees(inputs, learner, params | overrides).fit(games)
        for overrides in ({}, {"maxBins": 32})
    )
    assert isinstance(model.trees, boosting.Ensemble) and not isinstance(
        mllib_model.trees, boosting.Ensemble
    )
    model.save(spark, str(tmp_path))
    assert scores(Model.load(spark, str(tmp_path)), games) == pytest.approx(
        scores(mllib_model, games), abs=1e-9
    )


def test_distributed_fit_matches_single_task_and_leaks_no_cached_rdds(
    spark, games, monkeypatch
):
    train_df = (
        games.selectExpr("form", "double(rest)", "double(win)")
        .repartition(3)
        .localCheckpoint()
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    def fit():
        return boosting.fit_ensemble(
            train_df, 12_000, 12_000, True, trees=8, depth=3, step=0.1, seed=1
        )

    single_task_ensemble = fit()
    for name, value in {
        "ROWS_PER_TASK": (4_000, 4_000),
        "_CATCH_UP": 2,
        "_REBUILD": 4,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    assert fit() == single_task_ensemble
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_small_fit_does_not_start_a_job_per_tree_level(spark, games):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "one boosted fit")
    try:
        model = classifiers(Inputs("win", NUMERIC_FEATURES))["gbc"].fit(games)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(group_id)) < 30
    assert len(model.trees.trees) == 100


@pytest.mark.parametrize("rows", ["game = 0", "win"])
def test_single_row_or_class_predicts_constant_probability(games, rows):
    model = Trees(Inputs("win", NUMERIC_FEATURES), GBTClassifier, {"maxIter": 3}).fit(
        games.where(rows)
    )
    (probability,) = set(scores(model, games))
    assert (probability > 0.5) == games.where(rows).first().win


def test_backtest_shares_spark_jobs_and_fits_one_model_per_week(
    spark, games, monkeypatch
):
    df = games.withColumn("week", games.game % 4)
    weeks = range(4)

    def make_estimator(num_trees):
        return Trees(
            Inputs("win", NUMERIC_FEATURES),
            GBTClassifier,
            {"maxIter": num_trees, "maxDepth": 3},
        )

    expected_models = {
        week: make_estimator(6).fit(df.where(df.week < week)) for week in weeks
    }
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", (2_500, 20_000))
    job_ids = {}
    for num_trees in (1, 6):
        with started_jobs(spark) as job_ids[num_trees]:
            backtest = walk_forward(make_estimator(num_trees), df, 2014, weeks)
    assert len(job_ids[6]) - len(job_ids[1]) < 2 * 5 * 3
    for week, model in expected_models.items():
        assert column_values(
            backtest.where(f"week = {week}"), "score", "game"
        ) == scores(model, df.where(df.week == week))


def test_cross_validation_folds_share_spark_jobs(spark, games, monkeypatch):
    def make_estimator(num_trees):
        return Trees(
            Inputs("spread", NUMERIC_FEATURES),
            GBTRegressor,
            {"maxIter": num_trees, "maxDepth": 3},
        )

    expected_model = make_estimator(6).fit(games)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", (5_000, 20_000))
    job_ids = {}
    for num_trees in (1, 6):
        with started_jobs(spark) as job_ids[num_trees]:
            result = cross_validate(
                {"gbm": make_estimator(num_trees)}, games, k=2, fold=games.game % 2 + 1
            )
    assert len(job_ids[6]) - len(job_ids[1]) < 2 * 5 * 3
    assert result.models["gbm"].trees == expected_model.trees


def test_fits_that_saturate_cores_use_one_task_each_unless_too_large(
    spark, games, monkeypatch
):
    train_df = games.selectExpr("form", "double(rest)", "double(win)")
    training_sets = [
        boosting.TrainingSet(train_df, 12_000, 12_000)
    ] * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", (5_000, 20_000))

    def fit(num_trees):
        with started_jobs(spark) as job_ids:
            ensembles = boosting.fit_ensembles(
                training_sets, True, num_trees, depth=4, step=0.1, seed=1
            )
        return ensembles, len(job_ids)

    (_, one_tree_job_count), (single_task_ensembles, three_tree_job_count) = fit(
        1
    ), fit(3)
    assert three_tree_job_count == one_tree_job_count
    monkeypatch.setattr(boosting, "ROWS_ALONE", 11_999)
    distributed_ensembles, distributed_job_count = fit(3)
    assert (
        distributed_ensembles == single_task_ensembles
        and distributed_job_count > fit(1)[1]
    )
