"""Tests for aggregation and partitioning of tree model training data."""

from itertools import product

import pytest
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from chalkline.models import Inputs, boosting, classifiers, trees
from chalkline.models.validation import fit_all, walk_forward
from chalkline.operators import bundles, reshape
from tests.support import column_values, final_plan, settings

INPUTS = Inputs("win", ["form"], ["team", "opponent"])
FOREST = classifiers(INPUTS)["random_forest"]


@pytest.fixture(scope="module")
def games(spark):
    keys = [
        *product([1, None], [2010, 2011, 2013, None], "AB", ["C", None]),
        *product([2], [2010, 2011], "AB", "AC"),
    ]
    rows = [(*key, n / 7, n % 3 == 0) for n, key in enumerate(keys * 2)]
    schema = "league_id bigint, season int, team string, opponent string, form double, win boolean"
    return spark.createDataFrame(rows, schema).coalesce(2).localCheckpoint()


@pytest.mark.parametrize("crowded_rows", [20, 1000])
def test_prepare_aggregates_prior_season_labels_per_role(
    games, monkeypatch, crowded_rows
):
    monkeypatch.setattr(reshape, "CROWDED_ROWS", crowded_rows)
    monkeypatch.setattr(trees, "ROWS_PER_TASK", (30, 30))
    prepared = FOREST.prepare(games).collect()
    assert sorted(row.form for row in prepared) == sorted(
        row.form for row in games.collect()
    )
    for row, role in product(prepared, INPUTS.roles):
        non_null = [
            other
            for other in prepared
            if None not in (other.league_id, other[role], other.season, row.season)
        ]
        same_team = [
            other
            for other in non_null
            if (other.league_id, other[role]) == (row.league_id, row[role])
        ]
        prior_labels = [other.win for other in same_team if other.season < row.season]
        total, count = row["_earlier_seasons"][role] or (None, None)
        assert (total or 0, count or 0) == (sum(prior_labels), len(prior_labels))


def test_prepare_avoids_a_shuffle_per_categorical_column(spark, games, monkeypatch):
    monkeypatch.setattr(trees, "materialize", lambda df: df)
    monkeypatch.setattr(trees, "ROWS_PER_TASK", (30, 30))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert final_plan(FOREST.prepare(games)).count("Exchange") == 2


def test_batched_repartition_matches_native_partition_assignment(spark, games):
    key = xxhash64("team", "form")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual, expected = (
            sorted(
                df.select("*", spark_partition_id()).collect(), key=lambda row: row.form
            )
            for df in (
                bundles.repartition_in_bundles(games, 5, key),
                games.repartition(5, key),
            )
        )
    assert actual == expected


def test_fit_all_shares_category_statistics_across_tree_models(games, short_boosting):
    estimators = {
        name: classifiers(INPUTS)[name] for name in ("gbc", "random_forest", "tree")
    }
    boosted, forest, tree = fit_all(estimators, games).values()
    assert boosted.levels is forest.levels is tree.levels
    assert boosted.trees == estimators["gbc"].fit(games).trees


def test_boosting_fits_identical_trees_without_repartitioning(
    games, monkeypatch, short_boosting
):
    monkeypatch.setattr(trees, "ROWS_PER_TASK", (30, 30))
    monkeypatch.setattr(boosting, "ROWS_FOR_BINS", 40)
    estimator = classifiers(INPUTS)["gbc"]
    df = games.union(games.filter("win"))
    baseline_model = estimator.fit(df, estimator.prepare(df))
    monkeypatch.setattr(
        trees,
        "repartition_in_bundles",
        lambda *_: pytest.fail("The rows were laid out."),
    )
    assert estimator.fit(df).trees == baseline_model.trees


def test_walk_forward_aggregates_labels_once_and_matches_weekly_refits(
    games, monkeypatch, short_boosting
):
    estimator = classifiers(INPUTS)["gbc"]
    df = games.withColumn("week", expr("nullif(int(form * 7) % 5, 4)"))
    history_df = df.filter("season <= 2013")
    original_label_sums = trees._label_sums
    calls = []
    monkeypatch.setattr(trees, "ROWS_PER_TASK", (30, 30))
    monkeypatch.setattr(
        trees,
        "_label_sums",
        lambda *args: calls.append(args) or original_label_sums(*args),
    )
    actual_df = walk_forward(estimator, df, 2013, [0, 3])
    assert len(calls) == 1
    for week in (0, 3):
        model = estimator.fit(history_df.filter(f"season < 2013 OR week < {week}"))
        expected_df = model.predict(
            history_df.filter(f"season = 2013 AND week = {week}"), "score"
        )
        assert (
            column_values(actual_df.filter(f"week = {week}"), "score", "form")
            == column_values(expected_df, "score", "form")
            != []
        )
