"""Test that streaming tables match a full batch run, regardless of arrival order or restarts."""

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from chalkline.plans.forecast.predictions import FIXTURE_KEY, PREDICTED_SCORE_COLUMNS
from chalkline.sources.tables import read_raw
from chalkline.streaming import forecast
from chalkline.streaming.forecast import LiveFeatures, LiveForecast
from chalkline.streaming.standings import LivePoolStandings, LiveTeamStandings
from tests.dense_models import points_forecast
from tests.dirty_tables import START
from tests.support import (
    assert_same_rows,
    final_plan,
    read_rows,
    run_spec,
    write_rows,
    write_source,
)


def run_stream_with_crash(create_live_table, source, landing_dir):
    """Stream out-of-order rows in two batches, crash between applying and committing the second, then restart."""
    live_table = create_live_table()
    rows = read_rows(source, live_table.feed)
    for file_index in range(2):
        write_rows(
            landing_dir / f"{file_index}.parquet", live_table.feed, rows[file_index::2]
        )
    original_apply = live_table.apply

    def apply_and_crash(batch_df, version):
        original_apply(batch_df, version)
        if version == 1:
            raise ConnectionError("made-up outage")

    live_table.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        live_table.catch_up(str(landing_dir), files_per_batch=1)
    return create_live_table().catch_up(str(landing_dir), files_per_batch=1)


def test_features_match_batch_after_restart(spark, dirty, tmp_path):
    actual = run_stream_with_crash(
        lambda: LiveFeatures(spark, dirty, str(tmp_path)), dirty, tmp_path / "in"
    )
    assert_same_rows(actual, run_spec(dirty, "matchup_features"))


def test_changing_game_league_and_week_leaves_no_stale_rows(spark, empty, tmp_path):
    game = {
        "game_id": 1,
        "saved_at": START,
        "received_at": START,
        "home_team": "Ants",
        "away_team": "Bees",
    }
    entries = [{**game, "entry_id": n, "league_id": n, "week": n} for n in (1, 2)]
    live_table = LiveFeatures(spark, empty, str(tmp_path))
    for entry in entries:
        write_rows(
            tmp_path / "in" / f"{entry['entry_id']}.parquet", live_table.feed, [entry]
        )
        actual = live_table.catch_up(str(tmp_path / "in"))
    assert_same_rows(
        actual,
        run_spec(
            write_source(tmp_path / "all", result_entries=entries), "matchup_features"
        ),
    )


def test_entry_recomputes_only_its_teams_unless_it_adds_a_week(spark, dirty, tmp_path):
    entries = read_rows(dirty, "result_entries")
    live_table = LiveFeatures(spark, dirty, str(tmp_path))
    result_row = next(
        result_row
        for result_row in run_spec(dirty, "current_results").to_pylist()
        if result_row["league_id"] == 1
    )
    newer_entry = {**result_row, "saved_at": START.replace(year=2016)}
    updates = [
        {**newer_entry, "entry_id": 10**6, "home_points": 77},
        {**newer_entry, "entry_id": 10**6 + 1, "week": 30},
    ]
    original_touched_teams = live_table.touched_teams
    affected_teams = []

    def record_affected_teams(changes_df, version):
        teams_df = original_touched_teams(changes_df, version)
        affected_teams.append({row.team for row in teams_df.collect()})
        return teams_df

    live_table.touched_teams = record_affected_teams
    live_table.apply(read_raw(spark, dirty, live_table.feed), 0)
    for version, update in enumerate(updates, 1):
        update_source = write_source(
            tmp_path / f"edit {version}", result_entries=[update]
        )
        live_table.apply(read_raw(spark, update_source, live_table.feed), version)
        cumulative_tables = {
            "team_games": read_rows(dirty, "team_games"),
            "result_entries": entries + updates[:version],
        }
        assert_same_rows(
            live_table.read(),
            run_spec(
                write_source(tmp_path / f"all {version}", **cumulative_tables),
                "matchup_features",
            ),
        )
    assert (
        affected_teams[1]
        == {result_row["home_team"], result_row["away_team"]}
        < affected_teams[2]
    )


def test_initialization_shuffles_archive_once(spark, dirty, tmp_path, monkeypatch):
    plans = []

    def with_plan_capture(write_fn):
        return lambda df, *args: plans.append(final_plan(df)) or write_fn(df, *args)

    for function_name in ("write_once", "opened_with"):
        monkeypatch.setattr(
            forecast, function_name, with_plan_capture(getattr(forecast, function_name))
        )
    LiveFeatures(spark, dirty, str(tmp_path))
    assert [
        (plan.count("- Exchange"), plan.count("- ReusedExchange")) for plan in plans
    ] == [(1, 1), (0, 0)]


def test_forecast_reuses_saved_models_after_restart(
    spark, dirty, tmp_path, short_boosting, monkeypatch
):
    def create_live_table():
        live_table = LiveForecast(spark, dirty, str(tmp_path))
        for function_name in ("fit_win_model", "fit_points_model"):
            monkeypatch.setattr(
                forecast,
                function_name,
                lambda _: pytest.fail("A stored model was fitted again."),
            )
        return live_table

    actual = run_stream_with_crash(create_live_table, dirty, tmp_path / "in").toPandas()
    compared_columns = [*FIXTURE_KEY, *PREDICTED_SCORE_COLUMNS]
    assert_same_rows(
        actual[compared_columns],
        points_forecast(dirty, trained_before=2015)[compared_columns],
        1e-8,
    )
    assert (
        actual.confidence.tolist()
        == actual.groupby(["league_id", "week"]).win_probability.rank().tolist()
    )


def test_forecast_is_empty_without_past_seasons(spark, dirty, empty, tmp_path):
    write_rows(
        tmp_path / "in" / "entries.parquet",
        "result_entries",
        read_rows(dirty, "result_entries"),
    )
    assert (
        LiveForecast(spark, empty, str(tmp_path))
        .catch_up(str(tmp_path / "in"))
        .isEmpty()
    )


def test_team_standings_match_batch_after_restart(spark, dirty, tmp_path):
    team_games = run_spec(dirty, "games_to_teams").to_pandas()
    margin = team_games.points - team_games.points_allowed
    outcomes = team_games[["league_id", "team"]].assign(
        wins=margin > 0,
        losses=margin < 0,
        ties=margin == 0,
        points_for=team_games.points.where(margin.notna()),
        points_against=team_games.points_allowed.where(margin.notna()),
    )
    expected = outcomes.groupby(["league_id", "team"], as_index=False).sum()
    expected["win_pct"] = (expected.wins + expected.ties / 2) / (
        expected.wins + expected.losses + expected.ties
    )
    actual = run_stream_with_crash(
        lambda: LiveTeamStandings(spark, str(tmp_path)), dirty, tmp_path / "in"
    )
    assert_same_rows(actual, expected)


def test_pool_leaderboard_matches_batch_after_restart(spark, dirty, tmp_path):
    sheets, correct_picks = (
        run_spec(dirty, name).to_pandas()
        for name in ("counted_sheets", "correct_picks")
    )
    entrant_groups = sheets.merge(correct_picks, how="left").groupby(
        ["pool_id", "entrant_id"], as_index=False
    )
    expected = entrant_groups.agg(
        sheets=("sheet_id", "nunique"), correct=("game_id", "count")
    )
    expected["place"] = expected.groupby("pool_id").correct.rank(
        method="min", ascending=False
    )
    actual = run_stream_with_crash(
        lambda: LivePoolStandings(spark, dirty, str(tmp_path)), dirty, tmp_path / "in"
    )
    assert_same_rows(actual, expected)
