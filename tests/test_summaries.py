"""Tests for distributions, metrics and the exploration report."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from chalkline.operators.distributions import box_stats, density, describe, histogram
from chalkline.plans.exploration.report import exploration_report, median_spread_trend
from chalkline.plans.fantasy.rosters import approx_distinct_players
from chalkline.plans.study.features import approx_form_quartiles
from tests.support import column_values, run_spec, run_sql


def numbers(spark, values):
    return spark.createDataFrame([("all", x) for x in values], "group string, x double")


@pytest.mark.parametrize("few_values", [True, False])
def test_box_plot_statistics(spark, many_slices, few_values):
    (stats,) = box_stats(
        numbers(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None]),
        "x",
        ["group"],
        few_values,
    ).collect()
    assert tuple(stats) == ("all", 6, 2.25, 3.5, 4.75, 1, 5, 1)


def test_quartiles_of_continuous_values_are_exact(spark, many_slices):
    values = 1e9 + np.random.default_rng(1).normal(size=1002)
    (stats,) = describe(numbers(spark, [*values.tolist(), None]), ["x"]).collect()
    assert (stats.n, stats.missing) == (1002, 1)
    assert [stats.q1, stats.median, stats.q3] == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75]), abs=1e-6
    )
    assert stats.deviation == pytest.approx(values.std(ddof=1))


def test_histogram_bins_are_right_open_except_last(spark):
    assert column_values(
        histogram(numbers(spark, [0.0, 1.0, 1.0, 4.0, None]), "x", 4), "n", "bin"
    ) == [1, 2, 0, 1]


def test_constant_column_has_histogram_but_no_density(spark):
    constant_df = numbers(spark, [3.0, 3.0])
    assert sorted(map(tuple, histogram(constant_df, "x", 2).collect())) == [
        (1, 2.5, 3.0, 0),
        (2, 3.0, 3.5, 2),
    ]
    assert density(constant_df, "x").isEmpty()


def test_approx_quartiles_are_within_rank_error_bound(spark, larger_sample):
    study = run_spec(larger_sample, "study_features").to_pandas()
    rows = approx_form_quartiles(spark, larger_sample).collect()
    assert len(rows) == 4 * study.season.nunique()
    for row in rows:
        values = study[study.season == row.season][row.feature]
        assert (row.n, row.minimum, row.maximum) == pytest.approx(
            (len(values), values.min(), values.max())
        )
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate - 1e-9).sum() <= (p + 0.001) * row.n + 1
            assert (values <= estimate + 1e-9).sum() >= (p - 0.001) * row.n - 1


def test_approx_distinct_player_counts_are_within_five_percent(
    spark, larger_sample, dirty, empty
):
    exact_counts_sql = """
        SELECT league_id, count(*) AS mentions, count(DISTINCT player) AS different
        FROM (FROM player_stats UNION ALL BY NAME FROM rosters UNION ALL BY NAME FROM top_lists)
        WHERE player NOT IN ('TOTAL', 'OPPONENT TOTAL')
        GROUP BY ROLLUP (league_id)
    """
    for source in (larger_sample, dirty, empty):
        actual = {
            row.league_id: (row.mentions, row.names)
            for row in approx_distinct_players(spark, source).collect()
        }
        assert actual == {
            row["league_id"]: (
                row["mentions"],
                pytest.approx(row["different"], rel=0.05),
            )
            for row in run_sql(source, exact_counts_sql).to_pylist()
        }


def test_median_spread_trend_filters_teams_by_name(spark, dirty):
    archive = run_spec(dirty, "archive_rows").to_pandas()
    medians = (
        archive[(archive.league_id == 1) & (archive.team == "ants")]
        .groupby("season")
        .spread.median()
    )
    trend_df = (
        median_spread_trend(spark, dirty, ["Nobody", "ants"])
        .where(col("league_id") == 1)
        .drop("league_id")
    )
    assert sorted(map(tuple, trend_df.collect())) == [
        (season, None, None, "ants", x) for season, x in medians.items()
    ]
