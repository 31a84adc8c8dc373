"""Small synthetic tables with far more data quality issues than real data. All names, scores and texts are made up."""

import random
from datetime import UTC, date, datetime, timedelta

from chalkline.sources.schemas import PLAYER_STATS

NAN = float("nan")
START = datetime(2015, 9, 1, tzinfo=UTC)

# Names that differ only in case, whitespace or Unicode normalization, need quoting, or sort differently in UTF-16.
TEAMS = [
    "Ants",
    "ants",
    " Ants ",
    "Élans",
    "E\N{COMBINING ACUTE ACCENT}lans",
    'The "A", Team\\',
    "\N{FULLWIDTH TILDE} Waves",
    "\N{FOX FACE} Foxes",
    "Z" * 25,
]
PLAYERS = [
    "Ada Vale",
    "ada vale",
    "Bo O'Rell, Jr.",
    'Cy "Ace" Dunn',
    "Zoë Lund",
    "Defense",
]
PLAYERS += [f"P{number}" for number in range(40)]
POSITIONS = [
    "QB",
    "QB",
    "QB",
    "RB",
    "WR",
    "TE",
    "K",
    "DEFENSE",
    "LB",
    "WR/KR",
    "RB/PR",
    "QB/LS",
    " WR",
    "wr",
    None,
]
LEAGUES = {1: TEAMS, 2: TEAMS[:5], 3: TEAMS[3:5]}


def generate_dirty_tables(seed=7):
    """Generate rows for every table except the uploads, keyed by table name."""
    rng = _DirtyDataRandom(seed)
    schedule = list(_generate_schedule(rng))
    sheets = list(_generate_sheets(rng))
    return {
        "team_games": rng.with_repeats(_generate_team_games(rng)),
        "season_schedule": [game for game in schedule if rng.random() > 0.05],
        "result_entries": rng.with_repeats(_generate_entries(rng, schedule)),
        "player_stats": list(_generate_player_stats(rng)),
        "rosters": list(_generate_rosters(rng)),
        "top_lists": list(_generate_top_lists(rng)),
        "pool_sheets": sheets[3:],
        "pool_picks": rng.with_repeats(_generate_picks(rng, sheets, schedule)),
        "scoring_rules": _generate_scoring_rules(),
        "events": rng.with_repeats(_generate_events(rng)),
    }


class _DirtyDataRandom(random.Random):
    def mostly(self, value, *alternatives, chance=0.08):
        return self.choice(alternatives or (None,)) if self.random() < chance else value

    def count(self, high, low=0):
        return self.mostly(self.randint(low, high))

    def with_repeats(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def pairings(self, teams):
        shuffled = self.sample(teams, len(teams))
        return zip(shuffled[::2], [*shuffled[1::2], None])


def _generate_team_games(rng):
    weeks = [
        (season, week) for season in range(2011, 2015) for week in (*range(1, 9), 18)
    ]
    for league, teams in LEAGUES.items():
        for season, week in weeks:
            # The last team joins only in the final season.
            for home, away in rng.pairings(teams if season == 2014 else teams[:-1]):
                scores = (
                    [rng.choice((0, 7, 14, rng.randint(0, 45))) for _ in range(2)]
                    if away
                    else [None, None]
                )
                for side, (team, opponent) in enumerate([(home, away), (away, home)]):
                    if team is not None and rng.random() > 0.03:
                        yield {
                            "league_id": league,
                            "season": season,
                            "category": rng.mostly(
                                "postseason" if week > 17 else "regular",
                                "Regular",
                                chance=0.02,
                            ),
                            "week": week,
                            "team": team,
                            "opponent": rng.mostly(
                                opponent, team, None, teams[0], chance=0.04
                            ),
                            "at_home": rng.mostly(side == 0, True, False),
                            "points": rng.mostly(scores[side], None, -3, 140),
                            "points_allowed": rng.mostly(
                                scores[1 - side], None, -3, chance=0.04
                            ),
                            "vegas_spread": rng.mostly(
                                rng.randint(-8, 8) / 2, None, NAN, -0.0, chance=0.2
                            ),
                            "vegas_total": rng.choice((None, NAN)),
                            "interceptions": rng.count(3),
                            "sacks": (
                                rng.mostly(rng.randint(0, 9) / 2, None, NAN)
                                if league < 3
                                else NAN
                            ),
                            "fumbles": rng.count(4),
                            "penalty_yards": rng.count(90, low=-60),
                        }


def _generate_schedule(rng):
    games = [
        (league, week, home, away)
        for league, teams in LEAGUES.items()
        for week in (1, 2, 3, 4, 6, 7, 8, 9, 10)
        for home, away in rng.pairings([*teams, "Newcomers"])
        if away and rng.random() > 0.1
    ]
    for game_id, (league, week, home, away) in enumerate(games, 1):
        yield {
            "game_id": game_id,
            "league_id": league,
            "week": week,
            "game_date": rng.mostly(
                date(2015, 9, 1) + timedelta(weeks=week, days=rng.randint(0, 3)),
                chance=0.2,
            ),
            "day_of_week": rng.choice(
                ("Sunday", "Sunday", "Monday", "sunday", "", None)
            ),
            "home_team": home,
            "away_team": rng.mostly(away, home, chance=0.03),
        }


def _generate_entries(rng, schedule):
    versions = [
        game for game in schedule for _ in range(rng.choice((0, 1, 2, 2, 3, 3, 4)))
    ]
    rng.shuffle(versions)
    for entry_id, game in enumerate(versions, 1):
        is_played = game["week"] <= 4 and rng.random() > 0.15
        bounds = (
            {"points": (9, 0), "fumbles": (4, 0), "penalty_yards": (90, -9)}
            if is_played
            else {}
        )
        yield {
            **game,
            **{
                f"{side}_{stat}": rng.count(*bounds[stat])
                for stat in bounds
                for side in ("home", "away")
            },
            "entry_id": entry_id,
            "league_id": rng.mostly(game["league_id"], 2, 9, chance=0.03),
            "week": rng.mostly(game["week"], 3, 5, 7, 12),
            "home_team": rng.mostly(game["home_team"], f"Typo {entry_id}", chance=0.03),
            "saved_at": START + timedelta(days=rng.randint(0, 3)),
            "received_at": START + timedelta(hours=9 * entry_id),
            "vegas_spread": rng.choice((None, NAN, 0.0, -3.5, 7.0)),
        }


def _generate_player_stats(rng):
    def sample_stat(stat):
        return rng.randint(-60, 300) if "yds" in stat else rng.randint(0, 5) / 2

    for stat_id in range(1, 241):
        league = rng.choice((1, 1, 1, 2, 3))
        player = rng.mostly(
            rng.choice(PLAYERS), "TOTAL", "TOTAL", "OPPONENT TOTAL", chance=0.2
        )
        stats = {
            name: rng.mostly(sample_stat(name), None, NAN, chance=0.8)
            for name in PLAYER_STATS
        }
        key_fields = {
            "stat_id": stat_id,
            "league_id": league,
            "team": rng.choice([*LEAGUES[league], "Folded"]),
        }
        yield {**key_fields, "player": player, "pos": rng.choice(POSITIONS), **stats}


def _generate_rosters(rng):
    for roster_id in range(1, 201):
        yield {
            "roster_id": roster_id,
            "league_id": rng.choice((1, 1, 1, 2, 4)),
            "player": rng.mostly(
                rng.choice(PLAYERS), f"Rookie {roster_id}", "TOTAL", chance=0.15
            ),
            "age": rng.count(38, low=20),
            "experience": rng.choice(
                ("R", "r", "3", "12", "100", " 4", "4\n", "\u0663", "", None)
            ),
            "height": rng.choice(
                (
                    "6-1",
                    "5-11",
                    "6-123",
                    "16-1",
                    "6'1",
                    "6-1\n",
                    "\u0666-\u0661",
                    "",
                    None,
                )
            ),
            "pos": rng.choice(POSITIONS),
            "team": rng.mostly(rng.choice([*TEAMS[:3], *TEAMS, "Unscheduled"])),
        }


def _generate_top_lists(rng):
    for league in (1, 2):
        for year in (2014, 2015):
            for rank in range(1, 61):
                listing = {
                    "player": rng.choice(PLAYERS[:15]),
                    "team": rng.mostly(rng.choice(TEAMS[:4])),
                }
                yield {
                    "league_id": league,
                    "list_year": year,
                    "list_rank": rank,
                    **listing,
                }


def _generate_sheets(rng):
    for sheet_id in range(1, 161):
        yield {
            "sheet_id": sheet_id,
            "pool_id": rng.choice((1, 1, 2)),
            "league_id": rng.choice((1, 1, 2)),
            "week": rng.randint(2, 6),
            "entrant_id": rng.randint(1, 12),
            "tiebreaker": rng.choice(
                (
                    "7",
                    " 9 ",
                    "011",
                    "5",
                    "-4",
                    "9\n",
                    "\t9",
                    "4.0",
                    "1234567890",
                    "",
                    None,
                )
            ),
            "submitted_at": START + timedelta(days=rng.randint(0, 1)),
        }


def _generate_picks(rng, sheets, schedule):
    for sheet in sheets:
        games = [
            g["game_id"]
            for g in schedule
            if (g["league_id"], g["week"]) == (sheet["league_id"], sheet["week"])
        ]
        for rank, game_id in enumerate(
            rng.mostly(games, [], [*games, 9999], chance=0.2), 1
        ):
            marks = [
                rng.mostly("x", " ", "", None, chance=0.2),
                rng.mostly(None, "", " ", "no", chance=0.2),
            ]
            rng.shuffle(marks)
            yield {
                "sheet_id": sheet["sheet_id"],
                "game_id": game_id,
                "home_mark": marks[0],
                "away_mark": marks[1],
                "confidence": (
                    rng.mostly(rank, None, 0, 1, 99, chance=0.15)
                    if sheet["entrant_id"] > 2
                    else None
                ),
            }


def _generate_scoring_rules():
    rules = [
        ("mixed", "passing_yds", "player", 20, 1.5),
        ("mixed", "passing_yds", "all", 7, -0.25),
        ("mixed", "defense_sck", "defense", 1, 2.0),
        ("mixed", "fumbles_recovered_td", "all", 1, 5.0),
        ("void", "rushing_yds", "coach", 1, 1.0),
        ("void", "rushing_yds", "all", 0, 1.0),
        ("void", "Rushing_Yds", "all", 1, 1.0),
        ("void", "stat_id", "all", 1, 1.0),
    ]
    return [
        dict(zip(("rule_set", "stat", "applies_to", "per_units", "points"), rule))
        for rule in rules
    ]


def _generate_events(rng):
    for _ in range(300):
        yield {
            "event_id": rng.randint(1, 20),
            "ts": rng.mostly(START + timedelta(minutes=rng.randint(0, 9))),
            "user_id": rng.mostly(rng.choice((1, 1, 1, 2, 3))),
            "value": rng.mostly(
                rng.uniform(-50, 50), None, NAN, float("inf"), float("-inf"), chance=0.3
            ),
        }
