"""Tests for the command-line interface."""

from datetime import date

import pandas as pd
import pytest

from chalkline.cli import build_parser, discover_jobs, main
from tests.support import assert_same_rows, read_rows, run_spec, write_rows


def test_options_are_derived_from_typed_job_parameters():
    parser = build_parser()
    options = parser.parse_args(
        "weekly_forecast --source in --output out --run-date 2015-10-01 --season 2016".split()
    )
    assert (options.source, options.run_date, options.season) == (
        "in",
        date(2015, 10, 1),
        2016,
    )
    assert parser.parse_args(
        ["kfold_assignment", "--source", "in", "--folds", "2", "4"]
    ).folds == [2, 4]
    with pytest.raises(SystemExit):
        parser.parse_args(["draft_board"])


def test_publishing_job_requires_output_option():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["draft_board", "--source", "in"])


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in (*discover_jobs(), "live_forecast"))


def test_result_is_written_to_directory_named_after_job(spark, dirty, tmp_path, capsys):
    main(["bye_weeks", "--source", dirty, "--output", str(tmp_path)])
    assert_same_rows(
        pd.read_parquet(tmp_path / "bye_weeks"), run_spec(dirty, "bye_weeks")
    )
    assert "bye_week" in capsys.readouterr().out


def test_live_table_processes_available_landing_files(spark, dirty, tmp_path, capsys):
    write_rows(
        tmp_path / "in" / "entries.parquet",
        "result_entries",
        read_rows(dirty, "result_entries"),
    )
    main(
        [
            "live_team_standings",
            "--landing",
            str(tmp_path / "in"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "Ants" in capsys.readouterr().out
