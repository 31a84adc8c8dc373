"""Model quality thresholds on the larger sample for jobs that fit many full-size models.

Tests marked ``slow`` take about ten minutes in total and run with ``pytest -m slow``.
"""

import pytest

from chalkline.plans.study import holdout
from chalkline.streaming.forecast import LiveForecast
from tests.dense_models import root_mean_square
from tests.support import read_rows, run_spec, write_rows


def test_robust_model_beats_training_mean_baseline(spark, larger_sample):
    games = holdout.spread_robust_linear(spark, larger_sample).toPandas()
    train_mean = (
        run_spec(larger_sample, "study_features")
        .to_pandas()
        .query("season < 2014")
        .spread.mean()
    )
    assert root_mean_square(games.spread - games.predicted_spread) < root_mean_square(
        games.spread - train_mean
    )


@pytest.mark.slow
def test_all_classifiers_beat_chance_on_holdout_season(spark, larger_sample):
    cells = holdout.win_model_confusion(spark, larger_sample).toPandas()
    accuracy = (
        cells.query("actual == predicted").groupby("model").games.sum()
        / cells.groupby("model").games.sum()
    )
    assert len(cells) == 24 and accuracy.min() > 0.54
    roc_curves = holdout.win_model_roc(spark, larger_sample).toPandas()
    assert len(roc_curves) == 6 * 101 and roc_curves.auc.min() > 0.6


@pytest.mark.slow
def test_live_forecast_correlates_with_team_form(spark, larger_sample, tmp_path):
    write_rows(
        tmp_path / "in" / "entries.parquet",
        "result_entries",
        read_rows(larger_sample, "result_entries"),
    )
    forecast = (
        LiveForecast(spark, larger_sample, str(tmp_path))
        .catch_up(str(tmp_path / "in"))
        .toPandas()
    )
    games = run_spec(larger_sample, "matchup_features").to_pandas().merge(forecast)
    margin_diff = (
        games.h_ewma_points
        - games.h_ewma_points_allowed
        - games.a_ewma_points
        + games.a_ewma_points_allowed
    )
    assert games.win_probability.corr(margin_diff) > 0.5
