"""Round-trip tests that export CSV templates, fill them in with ``csv`` and import them. All data is synthetic."""

import csv

import pandas as pd
from chalkline.plans.season.schedule import results_template
from chalkline.plans.season.templates import import_results_templates
from tests.support import settings, write_source

SPECIAL_CHARS_TEAM = ' The "A",\r\nTeam\\ '
SCHEDULE = [
    {
        "game_id": n,
        "league_id": 1,
        "week": 3,
        "home_team": f"Home {n}",
        "away_team": SPECIAL_CHARS_TEAM,
    }
    for n in range(1, 7)
]


def read_lines(directory):
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def write_lines(path, rows):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [rows[0].keys(), *[row.values() for row in rows]]
        )


def test_results_template_import_loads_valid_rows_and_quarantines_invalid_rows(
    spark, tmp_path
):
    results_template(
        spark, write_source(tmp_path / "in", season_schedule=SCHEDULE), str(tmp_path)
    )
    edits = [
        {"home_points": "21", "away_points": "17.0", "vegas_spread": "-3.5"},
        {"vegas_spread": "NaN"},
        {"home_points": "2l"},
        {"home_team": ""},
        {"one more": "cell"},
        {"home_points": "0"},
    ]
    template_rows = read_lines(tmp_path / "results_template")
    write_lines(
        tmp_path / "filled" / "sheet.csv",
        [row | edit for row, edit in zip(template_rows, edits, strict=True)],
    )
    entries = import_results_templates(spark, str(tmp_path / "filled"), str(tmp_path))
    assert sorted(
        entries.select(
            "game_id", "away_team", "home_points", "away_points", "vegas_spread"
        ).collect()
    ) == [
        (1, SPECIAL_CHARS_TEAM, 21, 17, -3.5),
        (2, SPECIAL_CHARS_TEAM, None, None, None),
        (6, SPECIAL_CHARS_TEAM, 0, None, None),
    ]
    quarantined = pd.read_parquet(tmp_path / "template_quarantine")
    problems = dict(zip(quarantined.cells.str[0], quarantined.problem))
    assert problems == {"3": "bad_value", "4": "missing_key", "5": "extra_fields"}
