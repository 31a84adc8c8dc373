"""Tests for the forecasting jobs, using a dense ridge regression as the reference for the points model."""

from datetime import UTC, date, datetime

import pandas as pd
import pytest

from chalkline.plans.forecast import features, predictions
from chalkline.plans.forecast.features import (
    MATCHUP_FORM_COLUMNS,
    FORM_COLUMNS,
    matchup_features,
)
from chalkline.plans.forecast.from_files import forecast_from_uploads
from chalkline.plans.forecast.predictions import FIXTURE_KEY, PREDICTED_SCORE_COLUMNS
from chalkline.plans.forecast.recipes import (
    DEFAULT_POINTS_INPUTS,
    points_recipe,
    win_recipe,
)
from chalkline.sources.sinks import read_snapshots
from tests.dense_models import logistic, points_forecast
from tests.support import assert_same_rows, read_rows, run_spec, write_source

SCORE_FORECAST_COLUMNS = [*FIXTURE_KEY, *PREDICTED_SCORE_COLUMNS]


def assert_ranked_within_weeks(forecast):
    assert forecast.win_probability.between(0, 1).all()
    assert (
        forecast.confidence.tolist()
        == forecast.groupby(["league_id", "week"]).win_probability.rank().tolist()
    )


@pytest.mark.parametrize("fixture", ["sample", "dirty"])
def test_points_forecast(spark, request, fixture):
    source = request.getfixturevalue(fixture)
    assert_same_rows(
        predictions.forecast_points(spark, source),
        points_forecast(source)[SCORE_FORECAST_COLUMNS],
        1e-8,
    )


def test_saved_model_trains_on_prior_seasons_and_scores_unseen_teams(spark, dirty):
    expected = points_forecast(dirty, trained_before=2015)
    assert set(expected.unseen_team) == {True, False}
    assert_same_rows(predictions.saved_model_scoring(spark, dirty), expected, 1e-8)


def test_snapshots_use_only_entries_received_before_run_date(spark, sample, tmp_path):
    snapshots = predictions.forecast_snapshots(spark, sample).toPandas()
    labels = {
        "prediction on 22 Oct 2015",
        "prediction on 29 Oct 2015",
        "prediction on 05 Nov 2015",
    }
    assert set(snapshots.label) == labels
    for day, snapshot in snapshots.groupby("run_date"):
        cutoff = datetime(day.year, day.month, day.day, tzinfo=UTC)
        received = [
            entry
            for entry in read_rows(sample, "result_entries")
            if entry["received_at"] < cutoff
        ]
        source = write_source(
            tmp_path / str(day),
            team_games=read_rows(sample, "team_games"),
            result_entries=received,
        )
        assert_same_rows(
            snapshot[SCORE_FORECAST_COLUMNS],
            points_forecast(source)[SCORE_FORECAST_COLUMNS],
            1e-8,
        )


def test_win_forecast_covers_all_eligible_games_and_correlates_with_form(
    spark, larger_sample
):
    forecast = predictions.forecast_wins(spark, larger_sample).toPandas()
    games = run_spec(larger_sample, "matchup_features").to_pandas()
    games = games[(games.season == 2015) & games.spread.isna()].dropna(
        subset=predictions.WINS.inputs.numbers
    )
    assert_same_rows(forecast[list(FIXTURE_KEY)], games[list(FIXTURE_KEY)])
    assert_ranked_within_weeks(forecast)
    games = games.merge(forecast)
    form_diff = (
        games.h_ewma_points
        - games.h_ewma_points_allowed
        - games.a_ewma_points
        + games.a_ewma_points_allowed
    )
    assert games.win_probability.corr(form_diff) > 0.6


def test_weekly_forecast_has_game_dates_and_preserves_prior_snapshots(
    spark, sample, dirty, tmp_path, short_boosting
):
    prior_run_date = date(2015, 10, 29)
    run_date = date(2015, 11, 5)
    prior_forecast = predictions.weekly_forecast(
        spark, sample, str(tmp_path), prior_run_date
    ).toPandas()
    forecast = predictions.weekly_forecast(
        spark, dirty, str(tmp_path), run_date
    ).toPandas()

    results = run_spec(dirty, "current_results").to_pandas().sort_values("game_id")
    results = results.drop_duplicates(
        ["league_id", "week", "home_team", "away_team"], keep="last"
    )
    columns = [*SCORE_FORECAST_COLUMNS, "game_date", "day_of_week"]
    assert_same_rows(
        forecast[columns], points_forecast(dirty).merge(results)[columns], 1e-8
    )
    assert_ranked_within_weeks(forecast)
    assert prior_forecast.game_date.dropna().is_monotonic_increasing
    assert_same_rows(
        read_snapshots(spark, str(tmp_path), "weekly_forecast"),
        pd.concat([prior_forecast, forecast]),
    )


@pytest.mark.parametrize(
    "job",
    ["weekly_forecast", "forecast_wins", "forecast_points", "saved_model_scoring"],
)
def test_logs_warning_when_no_games_to_forecast(spark, empty, caplog, job):
    assert getattr(predictions, job)(spark, empty).isEmpty()
    assert "No game can be forecast" in caplog.text


def test_score_change_affects_only_later_form_features(spark, dirty, tmp_path):
    entries = [
        {**row, "home_points": 99} if row["week"] == 3 else row
        for row in read_rows(dirty, "result_entries")
    ]
    edited = write_source(
        tmp_path, team_games=read_rows(dirty, "team_games"), result_entries=entries
    )
    columns = [
        *FIXTURE_KEY,
        *[f"{side}_{name}" for side in "ha" for name in FORM_COLUMNS],
    ]
    before, after = (
        set(matchup_features(spark, source).select(*columns).collect())
        for source in (dirty, edited)
    )
    assert min((row.season, row.week) for row in before ^ after) == (2015, 4)


def test_rerun_snapshot_is_written_after_all_preceding_runs(spark, empty, monkeypatch):
    run_dates = []
    real_write = predictions.write_snapshot
    monkeypatch.setattr(
        predictions,
        "write_snapshot",
        lambda *args: run_dates.append(args[-1]) or real_write(*args),
    )
    predictions.forecast_snapshots(spark, empty)
    assert (*sorted(run_dates[:3]), run_dates[3]) == predictions.SNAPSHOT_RUN_DATES


def test_custom_forecast_matches_dense_reference_models(spark, sample):
    win_inputs = win_recipe("logistic", ["vegas_spread", *MATCHUP_FORM_COLUMNS]).inputs
    points_inputs = points_recipe(
        "ridge", ["vegas_spread", "opponent", *DEFAULT_POINTS_INPUTS]
    ).inputs
    games = (
        run_spec(sample, "matchup_features")
        .to_pandas()
        .dropna(subset=win_inputs.numbers)
    )
    train = games.dropna(subset="spread").assign(win=lambda df: df.spread > 0)
    games["win_probability"] = logistic(win_inputs, train, games)
    expected = points_forecast(sample, inputs=points_inputs).merge(games)[
        [*SCORE_FORECAST_COLUMNS, "win_probability"]
    ]
    forecast = predictions.custom_forecast(spark, sample).toPandas()
    assert len(forecast) > 0
    assert_same_rows(forecast[expected.columns], expected, 1e-6)
    assert_ranked_within_weeks(forecast)


@pytest.mark.parametrize(
    "win_model, points_model", [("ridge", "tree"), ("naive_bayes", "robust")]
)
def test_models_work_without_team_id_features(spark, dirty, win_model, points_model):
    inputs = {
        "win_inputs": ["h_ewma_points"],
        "points_inputs": ["at_home", "vegas_spread"],
    }
    models = {"win_model": win_model, "points_model": points_model}
    forecast = predictions.weekly_forecast(spark, dirty, **models, **inputs).toPandas()
    assert len(forecast) > 0 and forecast[SCORE_FORECAST_COLUMNS].notna().all(axis=None)
    assert_ranked_within_weeks(forecast)


@pytest.mark.parametrize(
    "choice",
    [{"win_model": "crystal_ball"}, {"points_inputs": ["at_home", "crystal_ball"]}],
)
def test_unknown_model_or_input_raises_error_naming_it(spark, sample, choice):
    with pytest.raises(ValueError, match="crystal_ball"):
        predictions.weekly_forecast(spark, sample, **choice)


def test_uploaded_correction_updates_next_forecast(
    spark, sample, tmp_path, short_boosting
):
    uploads = read_rows(sample, "csv_uploads")
    output = str(tmp_path / "out")
    before = forecast_from_uploads(spark, sample, output).toPandas()
    assert_same_rows(
        before[SCORE_FORECAST_COLUMNS],
        points_forecast(output)[SCORE_FORECAST_COLUMNS],
        1e-8,
    )

    game = before.sort_values("week").iloc[0]
    meta = {
        "league_id": int(game.league_id),
        "uploaded_at": datetime(2016, 1, 1, tzinfo=UTC),
    }
    result_line = f'{game.week},,,"{game.home_team}",9,"{game.away_team}",3'
    uploads += [
        {**meta, "upload_id": -1, "kind": "results", "content": f"h\n{result_line}"},
        {
            **meta,
            "upload_id": -2,
            "kind": "history",
            "content": f'h\n2014,regular,14,"{game.home_team}",X,True,99,0',
        },
    ]
    source = write_source(
        tmp_path / "in", team_games=read_rows(sample, "team_games"), csv_uploads=uploads
    )
    after = forecast_from_uploads(spark, source, output).toPandas()
    assert_same_rows(
        after[SCORE_FORECAST_COLUMNS],
        points_forecast(output)[SCORE_FORECAST_COLUMNS],
        1e-8,
    )
    assert 99 in {row["points"] for row in read_rows(output, "team_games")}
    joined = before.merge(after, on=list(FIXTURE_KEY))
    assert (
        len(joined) == len(before) - 1
        and (joined.predicted_points_x != joined.predicted_points_y).all()
    )


@pytest.mark.parametrize(
    "job, read",
    [
        ("forecast_points", set()),
        ("saved_model_scoring", set()),
        ("custom_forecast", {"vegas_spread"}),
        ("weekly_forecast", set()),
        ("forecast_wins", set()),
    ],
)
def test_forecast_prunes_unused_stat_columns_before_shuffle(
    spark, empty, monkeypatch, job, read
):
    shuffled_cols = set()
    deduplicate = features.distinct_by_team
    monkeypatch.setattr(
        features,
        "distinct_by_team",
        lambda df: shuffled_cols.update(df.columns) or deduplicate(df),
    )
    getattr(predictions, job)(spark, empty)
    assert shuffled_cols & {"points", "interceptions", "sacks", "vegas_spread"} == {
        "points",
        *read,
    }
