"""Tests that the distributed linear models reach the same optimum as dense reference implementations."""

import re
from dataclasses import replace
from itertools import product
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from chalkline.models import (
    Inputs,
    Logistic,
    Model,
    NaiveBayes,
    Ridge,
    RidgeClassifier,
    Robust,
    placement,
    team_effects,
)
from chalkline.models.least_squares import FITTED_COL, LeastSquares
from chalkline.plans.study import holdout
from chalkline.plans.study.features import SPREAD_INPUTS, WIN_INPUTS
from chalkline.sources.tables import TEAM_WEEK_KEY
from tests import dense_models as dense
from tests.support import (
    assert_same_rows,
    final_plan,
    read_rows,
    run_spec,
    settings,
    write_source,
)

KEY = list(TEAM_WEEK_KEY)


@pytest.fixture(params=["sample", "dirty"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def many_categories(sample, tmp_path_factory):
    """Write a source with the sample's historical games hashed into 300 synthetic categories."""

    def hash_to_category(game):
        teams = sorted([game["team"], game["opponent"] or ""])
        return crc32(repr((game["season"], game["week"], teams)).encode()) % 300

    games = [
        {**game, "category": f"cup {hash_to_category(game)}"}
        for game in read_rows(sample, "team_games")
    ]
    return write_source(tmp_path_factory.mktemp("categories"), team_games=games)


def split(source):
    features = run_spec(source, "study_features").to_pandas()
    return features[features.season < 2014], features[features.season == 2014]


@pytest.mark.parametrize(
    "source", ["sample", "dirty", "many_categories"], indirect=True
)
def test_ridge(spark, source):
    train, test = split(source)
    expected = test[[*KEY, "spread"]].assign(
        predicted_spread=dense.predict_ridge(SPREAD_INPUTS, train, test)
    )
    assert_same_rows(holdout.spread_ridge(spark, source), expected, 1e-8)


def test_least_squares(spark, source):
    train, test = split(source)
    joined = test.assign(
        exact=dense.predict_ridge(SPREAD_INPUTS, train, test, penalty=0.0)
    ).merge(holdout.spread_least_squares(spark, source).toPandas(), on=KEY)
    assert len(joined) == len(test) and joined.predicted_spread.abs().max() < 200
    seen = joined.merge(train[["league_id", "team"]].drop_duplicates()).merge(
        train[["category"]].drop_duplicates()
    )
    assert seen.predicted_spread.tolist() == pytest.approx(
        seen.exact.tolist(), abs=1e-4
    )


def test_ridge_classifier(spark, source):
    train, test = split(source)
    margin = dense.predict_ridge(
        WIN_INPUTS, train, test, target=np.where(train.win, 1, -1)
    )
    expected = test[[*KEY, "win"]].assign(margin=margin, predicted_win=margin > 0)
    assert_same_rows(holdout.win_ridge(spark, source), expected, 1e-7)


@pytest.mark.parametrize(
    "job, exact",
    [
        (holdout.win_logistic, dense.logistic),
        (holdout.win_naive_bayes, dense.naive_bayes),
    ],
)
def test_win_probabilities(spark, source, job, exact):
    train, test = split(source)
    probability = exact(WIN_INPUTS, train, test)
    expected = test[[*KEY, "win"]].assign(
        win_probability=probability, predicted_win=probability > 0.5
    )
    assert_same_rows(job(spark, source), expected, 1e-7)


def test_league_too_large_for_one_task_is_solved_with_joins(spark, dirty):
    train, test = split(dirty)
    max_pairs = (
        train.drop_duplicates(["league_id", "team", "opponent"])
        .groupby("league_id")
        .size()
        .max()
        - 1
    )
    model = RidgeClassifier(WIN_INPUTS, max_pairs_per_task=int(max_pairs)).fit(
        spark.createDataFrame(train).coalesce(2)
    )
    expected = test.assign(
        margin=dense.predict_ridge(
            WIN_INPUTS, train, test, target=np.where(train.win, 1, -1)
        )
    )
    assert_same_rows(
        model.predict(spark.createDataFrame(test), "margin"), expected, 1e-7
    )


@pytest.mark.parametrize(
    "source", ["sample", "dirty", "many_categories"], indirect=True
)
def test_per_league_models(spark, source):
    train, test = split(source)
    expected = [
        {
            "league_id": league_id,
            "train_rows": len(train_rows),
            "test_rows": len(test_rows),
            "rmse": dense.root_mean_square(
                test_rows.spread
                - dense.predict_ridge(SPREAD_INPUTS, train_rows, test_rows)
            ),
            "baseline_rmse": dense.root_mean_square(
                test_rows.spread - train_rows.spread.mean()
            ),
        }
        for league_id, test_rows in test.groupby("league_id")
        if len(train_rows := train[train.league_id == league_id])
    ]
    assert_same_rows(
        holdout.league_spread_models(spark, source), pd.DataFrame(expected), 1e-7
    )


def test_trees_support_high_cardinality_categories(spark, many_categories):
    train, test = split(many_categories)
    assert train.category.nunique() > 250
    assert holdout.spread_forest(spark, many_categories).dropna().count() == len(test)


def make_round_robin_games():
    games = pd.DataFrame(
        product([1], "AB", "CD", range(17)),
        columns=["league_id", "team", "opponent", "round"],
    )
    rng = np.random.default_rng(3)
    games = games.assign(
        category=games["round"].astype(str), form=rng.normal(size=len(games))
    )
    return games.assign(win=0.3 * games.form + rng.normal(size=len(games)) > 0)


def test_join_based_logistic_regression_converges_to_optimum(spark):
    games = make_round_robin_games()
    inputs = Inputs("win", ["form"], ["team", "opponent"])
    df = spark.createDataFrame(games).coalesce(1).cache()
    model = Logistic(inputs, max_pairs_per_task=1).fit(df)
    assert_same_rows(
        model.predict(df, "chance"),
        games.assign(chance=dense.logistic(inputs, games, games)),
        1e-7,
    )


def test_large_category_is_solved_with_joins(spark):
    games = make_round_robin_games()
    inputs = Inputs("form", ["win"], ["team"], ["category"])
    df = spark.createDataFrame(games).coalesce(1).cache()
    model = Ridge(inputs, max_pairs_per_task=1).fit(df)
    assert_same_rows(
        model.predict(df, "fitted"),
        games.assign(fitted=dense.predict_ridge(inputs, games, games)),
        1e-7,
    )


@pytest.mark.parametrize(
    "roles", [(["team", "opponent"], []), (["team"], ["category"])]
)
def test_large_league_is_solved_without_a_job_per_iteration(spark, monkeypatch, roles):
    monkeypatch.setattr(team_effects, "SMALL_PART_PAIRS", 3)
    monkeypatch.delattr(team_effects, "_descend")
    games = pd.concat(
        [
            make_round_robin_games(),
            make_round_robin_games()[:20].assign(league_id=2),
            make_round_robin_games()[5:].assign(league_id=3),
        ]
    )
    inputs = Inputs("form", ["win"], *roles)
    df = spark.createDataFrame(games).coalesce(1).cache()
    model = Ridge(inputs).fit(df)
    assert_same_rows(
        model.predict(df, "fitted"),
        games.assign(fitted=dense.predict_ridge(inputs, games, games)),
        1e-7,
    )


def test_fit_iterations_join_weights_without_shuffling_cached_rows(spark, monkeypatch):
    monkeypatch.setattr(team_effects, "SMALL_PART_PAIRS", 3)
    monkeypatch.setattr(placement, "ROWS_PER_BLOCK", 5)
    games = pd.concat(
        [
            make_round_robin_games(),
            make_round_robin_games()[:30].assign(league_id=2),
            make_round_robin_games()[40:].assign(league_id=3),
        ]
    )
    inputs = Inputs("win", ["form"], ["team", "opponent"])
    df = spark.createDataFrame(games).coalesce(1).cache()
    model = Logistic(inputs).fit(df)
    with team_effects.TeamEffects(df, inputs, 1.0, 100).place(df) as partitioned:
        scored = partitioned.scored({"chance": model}).select(*games.columns, "chance")
        assert_same_rows(
            scored, games.assign(chance=dense.logistic(inputs, games, games)), 1e-7
        )
        plan_above_scan, _ = re.split(
            "TableCacheQueryStage|InMemoryTableScan", final_plan(scored), maxsplit=1
        )
        assert "Exchange" not in plan_above_scan
    assert not partitioned.rows.is_cached


def test_leagues_spanning_arrow_batches_are_solved_correctly(spark, dirty):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        test_ridge_classifier(spark, dirty)


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("chalkline.models.least_squares.MAX_REWEIGHTINGS", 1)
    with pytest.raises(ArithmeticError, match="still moved"):
        Logistic(Inputs("win", ["form"])).fit(
            spark.createDataFrame(make_round_robin_games())
        )


def test_step_size_is_halved_on_overshoot(spark):
    games = make_round_robin_games()
    inputs = Inputs("form", ["win"])
    df = spark.createDataFrame(games).coalesce(1).cache()
    residual = col("form") - col(FITTED_COL)
    overshoot_target = col(FITTED_COL) + 4 * residual
    model = LeastSquares(df, inputs, 0.0, 1).reweight(
        df, 0.0, residual**2 / 2, overshoot_target, lit(1.0), 1e-6
    )
    assert_same_rows(
        model.predict(df, "fitted"),
        games.assign(fitted=dense.predict_ridge(inputs, games, games, 0.0)),
        1e-6,
    )


def test_outlier_scores_bias_ridge_but_not_robust_regression(spark):
    rng = np.random.default_rng(5)
    games = pd.DataFrame(
        {
            "league_id": 1,
            "team": rng.choice(list("ABCD"), 400),
            "form": rng.normal(size=400),
        }
    )
    games["truth"] = 6 * games.form + 4 * (games.team == "A")
    # Make every 50th score an outlier to simulate data entry errors.
    games["spread"] = (
        games.truth + rng.normal(size=400) + 7000 * (games.index % 50 == 0)
    )
    inputs = Inputs("spread", ["form"], ["team"])
    df = spark.createDataFrame(games).coalesce(1).cache()

    def compute_max_abs_error(estimator):
        fitted = estimator.fit(df).predict(df, "fitted")
        return fitted.agg(F.max(F.abs(col("fitted") - col("truth")))).first()[0]

    assert compute_max_abs_error(Robust(inputs)) < 1.5
    assert compute_max_abs_error(Ridge(inputs)) > 100


def test_logistic_regression_converges_with_extreme_feature_value(spark):
    rng = np.random.default_rng(6)
    games = pd.DataFrame(
        {
            "league_id": 1,
            "team": rng.choice(list("ABC"), 60),
            "form": rng.normal(size=60),
        }
    )
    # Simulate a data entry error in the first game's form. The fit then needs over a dozen iterations to converge.
    games.loc[0, "form"] = 1e7
    games["win"] = games.form + rng.normal(size=60) > 0
    inputs = Inputs("win", ["form"], ["team"])
    df = spark.createDataFrame(games).coalesce(1).cache()
    expected = games.assign(chance=dense.logistic(inputs, games, games))
    assert_same_rows(Logistic(inputs).fit(df).predict(df, "chance"), expected, 1e-7)


def test_failed_save_preserves_previous_model(spark, tmp_path):
    df = spark.sql("SELECT 1L AS league_id, 'Ants' AS team, 2.0 AS form, 7 AS spread")
    model = Ridge(Inputs("spread", ["form"], ["team"])).fit(df)
    model.save(spark, str(tmp_path))
    failing_model = replace(
        model,
        levels=model.levels.withColumn(
            "weight", raise_error("disk full").cast("double")
        ),
    )
    with pytest.raises(Exception, match="disk full"):
        failing_model.save(spark, str(tmp_path))
    assert Model.load(spark, str(tmp_path)).predict(
        df, "fitted"
    ).first().fitted == pytest.approx(7)


@pytest.mark.parametrize("kind", [Logistic, NaiveBayes])
@pytest.mark.parametrize("won", [True, False])
def test_single_class_is_predicted_with_probability_one(spark, tmp_path, kind, won):
    df = spark.sql(f"SELECT 1L AS league_id, 'Ants' AS team, 2.0 AS form, {won} AS win")
    kind(Inputs("win", ["form"], ["team"])).fit(df).save(spark, str(tmp_path))
    assert Model.load(spark, str(tmp_path)).predict(df, "chance").first().chance == won


def test_fit_does_not_explode_rows_per_feature(spark):
    games = make_round_robin_games()
    inputs = Inputs("form", ["win", "round"], ["team"])
    df = spark.createDataFrame(games).coalesce(2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        _, systems = LeastSquares(df, inputs, 1.0, 100)._reduce(
            df, col("form"), lit(1.0), ()
        )
        assert "posexplode(array(" not in final_plan(systems)
        fitted = Ridge(inputs).fit(df).predict(df, "fitted")
    assert_same_rows(
        fitted, games.assign(fitted=dense.predict_ridge(inputs, games, games)), 1e-8
    )


def test_dense_operator_matches_direct_solve_and_is_skipped_for_sparse_leagues():
    rng = np.random.default_rng(3)
    sizes = np.array([6, 2, 9])
    league_ids = rng.integers(0, 3, 600)
    num_teams = sizes.sum()
    levels = (
        rng.integers(0, sizes[league_ids], (2, 600))
        + (np.cumsum(sizes) - sizes)[league_ids]
        + [[0], [num_teams]]
    )
    weights = rng.random(600)
    sums = rng.normal(size=(600, 3))
    indicators = np.eye(2 * num_teams)[levels].sum(axis=0)
    gram = indicators.T * weights @ indicators
    assert team_effects._build_dense_operator(levels, weights, league_ids)(
        np.eye(2 * num_teams)
    ) == pytest.approx(gram)
    _, solution = team_effects._solve_graph(levels, weights, sums, 1.0, league_ids)
    assert solution == pytest.approx(
        np.linalg.solve(gram + np.eye(2 * num_teams), indicators.T @ sums), abs=1e-8
    )
    assert (
        team_effects._build_dense_operator(np.arange(1200).reshape(2, 600), weights, 0)
        is None
    )
