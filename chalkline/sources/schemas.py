"""The declared schema of every input, as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# One team-week record in a league's archive file.
HISTORY_RECORD_SCHEMA: Schema = {
    "season": "int",
    "category": "string",
    "week": "int",
    "team": "string",
    "opponent": "string",
    "at_home": "boolean",
    "points": "int",
    "points_allowed": "int",
    "game_date": "date",
    "stadium": "string",
    "overtime": "string",
    "vegas_spread": "double",
    "vegas_total": "double",
    "vegas_win": "string",
    "interceptions": "int",
    "sacks": "double",
    "fumbles": "int",
    "penalty_yards": "int",
}

# One game's row in a results sheet.
SHEET_LINE_SCHEMA: Schema = {
    "week": "int",
    "game_date": "date",
    "day_of_week": "string",
    "home_team": "string",
    "home_points": "int",
    "away_team": "string",
    "away_points": "int",
    "vegas_spread": "double",
    "home_fumbles": "int",
    "home_penalty_yards": "int",
    "away_fumbles": "int",
    "away_penalty_yards": "int",
}

# One row of a blank results sheet template.
RESULTS_TEMPLATE_SCHEMA: Schema = {
    "game_id": "bigint",
    "league_id": "bigint",
    **SHEET_LINE_SCHEMA,
}

# One row of a pick sheet form: game-level fields followed by sheet-level header fields.
PICK_FORM_SCHEMA: Schema = {
    "league_id": "bigint",
    "week": "int",
    "line_no": "int",
    "title": "string",
    "game_id": "bigint",
    "day_of_week": "string",
    "home_team": "string",
    "home_mark": "string",
    "away_team": "string",
    "away_mark": "string",
    "confidence": "int",
    "is_tiebreaker": "boolean",
    "entrant_name": "string",
    "tiebreaker": "string",
    "entrant_id": "bigint",
    "pool_id": "bigint",
    "sheet_id": "bigint",
    "submitted_at": "timestamp",
}

SUSPENSION_RECORD_SCHEMA: Schema = dict.fromkeys(
    (
        "player",
        "pos",
        "reason",
        "footnote",
        "suspension_date",
        "suspension_duration",
        "team",
    ),
    "string",
)

# The season totals of a player or team.
PLAYER_STATS = (
    "starts",
    "fumbles_lost",
    "two_pt",
    "passing_att",
    "passing_comp",
    "passing_int",
    "passing_td",
    "passing_yds",
    "receiving_rec",
    "receiving_td",
    "receiving_yds",
    "rushing_att",
    "rushing_td",
    "rushing_yds",
    "kicking_extra_pt",
    "kicking_fg_ge50_a",
    "kicking_fg_ge50_m",
    "kicking_fg_lt50_a",
    "kicking_fg_lt50_m",
    "defense_f",
    "defense_sck",
    "defense_tot",
    "defense_fumbles_recovered",
    "fumbles_recovered_td",
    "punt_returns_fc",
    "punt_returns",
    "punt_returns_td",
    "interceptions_int",
    "interceptions_td",
    "interceptions_yds",
    "kick_returns",
    "kick_returns_td",
    "kick_returns_yds",
)

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "team_games": {"league_id": "bigint", **HISTORY_RECORD_SCHEMA},
    "season_schedule": {
        "game_id": "bigint",
        "league_id": "bigint",
        "week": "int",
        "game_date": "date",
        "day_of_week": "string",
        "home_team": "string",
        "away_team": "string",
    },
    "result_entries": {
        "entry_id": "bigint",
        "game_id": "bigint",
        "league_id": "bigint",
        "saved_at": "timestamp",
        "received_at": "timestamp",
        **SHEET_LINE_SCHEMA,
    },
    "player_stats": {
        "stat_id": "bigint",
        "league_id": "bigint",
        "team": "string",
        "player": "string",
        "pos": "string",
        **dict.fromkeys(PLAYER_STATS, "double"),
    },
    "rosters": {
        "roster_id": "bigint",
        "league_id": "bigint",
        "player": "string",
        "age": "int",
        "college": "string",
        "experience": "string",
        "height": "string",
        "jersey_num": "string",
        "roster_list": "string",
        "pos": "string",
        "team": "string",
        "weight": "int",
    },
    "top_lists": {
        "league_id": "bigint",
        "list_year": "int",
        "list_rank": "int",
        "player": "string",
        "position_name": "string",
        "team": "string",
    },
    "pool_sheets": {
        "sheet_id": "bigint",
        "pool_id": "bigint",
        "league_id": "bigint",
        "week": "int",
        "entrant_id": "bigint",
        "entrant_name": "string",
        "tiebreaker": "string",
        "submitted_at": "timestamp",
    },
    "pool_picks": {
        "sheet_id": "bigint",
        "game_id": "bigint",
        "home_mark": "string",
        "away_mark": "string",
        "confidence": "int",
    },
    "past_pool_sheets": {
        "sheet_id": "bigint",
        "pool_id": "bigint",
        "league_id": "bigint",
        "season": "int",
        "week": "int",
        "entrant_id": "bigint",
        "submitted_at": "timestamp",
    },
    "past_pool_picks": {
        "sheet_id": "bigint",
        "home_team": "string",
        "away_team": "string",
        "home_mark": "string",
        "away_mark": "string",
        "confidence": "int",
    },
    "league_files": {
        "file_id": "bigint",
        "league_id": "bigint",
        "kind": "string",
        "saved_at": "timestamp",
        "content": "string",
    },
    "csv_uploads": {
        "upload_id": "bigint",
        "league_id": "bigint",
        "kind": "string",
        "uploaded_at": "timestamp",
        "content": "string",
    },
    "scoring_rules": {
        "rule_set": "string",
        "stat": "string",
        "applies_to": "string",
        "per_units": "int",
        "points": "double",
    },
    "events": {
        "event_id": "bigint",
        "ts": "timestamp",
        "user_id": "bigint",
        "value": "double",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
