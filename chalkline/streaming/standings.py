"""Live team and pool standings. Each batch adds its new results and retracts the results they replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from chalkline.functions.games import spread, win_percentage, winning_side
from chalkline.operators.keyed import join_lookup
from chalkline.operators.ranking import ranks
from chalkline.plans.pools.standings import checked_picks, counted_sheets
from chalkline.plans.season.results import unpivot_lines
from chalkline.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable, opened_with
from chalkline.sources.schemas import to_ddl
from chalkline.sources.tables import TEAM_KEY, read_table
from chalkline.streaming.base import LiveResultsTable
from chalkline.workspace import materialize_table

STANDINGS_COLUMNS = ("wins", "losses", "ties", "points_for", "points_against")
ENTRANT_KEY = ("pool_id", "entrant_id")
PICK_KEY = ("game_id", "picked_side")


class LiveTeamStandings(LiveResultsTable):
    """Each team's current-season record, updated as scores are entered, corrected and retracted."""

    name = "live_team_standings"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = {
            "league_id": "bigint",
            "team": "string",
            **dict.fromkeys(("fixtures", *STANDINGS_COLUMNS), "bigint"),
        }
        self.standings = KeyedTable(
            spark, f"{self.folder}/standings", TEAM_KEY, to_ddl(schema)
        )

    def refresh(self, changes: DataFrame, version: int) -> None:
        margin = spread()
        metrics = {
            "fixtures": lit(1),
            "wins": margin > 0,
            "losses": margin < 0,
            "ties": margin == 0,
            "points_for": when(margin.isNotNull(), col("points")),
            "points_against": when(margin.isNotNull(), col("points_allowed")),
        }
        delta_exprs = [
            (col("sign") * metric.cast("bigint")).alias(name)
            for name, metric in metrics.items()
        ]
        totals = self.standings.totals_after(
            unpivot_lines(changes, "sign").select(*TEAM_KEY, *delta_exprs).fillna(0),
            version,
        )
        self.standings.commit(
            totals.withColumn(TOMBSTONE_COLUMN, col("fixtures") == 0), version
        )

    def read(self) -> DataFrame:
        win_pct = win_percentage(col("wins"), col("losses"), col("ties"))
        return self.standings.read().select(
            *TEAM_KEY, *STANDINGS_COLUMNS, win_pct.alias("win_pct")
        )


class LivePoolStandings(LiveResultsTable):
    """Each pool's season leaderboard. Picks are regraded only for games whose winner changed.

    The sheets and picks in ``source`` are loaded once, when the leaderboard is first created.
    """

    name = "live_pool_standings"

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        super().__init__(spark, output)
        sheets = counted_sheets(read_table(spark, source, "pool_sheets"))
        valid_picks = checked_picks(read_table(spark, source, "pool_picks")).filter(
            isnotnull("picked_side")
        )
        eligible_picks = join_lookup(valid_picks, sheets, ["sheet_id"], "inner").select(
            "sheet_id", *PICK_KEY, *ENTRANT_KEY
        )
        self.picks = opened_with(
            eligible_picks, f"{self.folder}/picks", ["game_id", "sheet_id"], ["game_id"]
        )
        initial_leaderboard = sheets.groupBy(*ENTRANT_KEY).agg(
            count("*").alias("sheets"),
            lit(0).cast("bigint").alias("correct"),
            lit(1).alias("place"),
        )
        self.leaderboard = opened_with(
            initial_leaderboard, f"{self.folder}/leaderboard", ENTRANT_KEY, ["pool_id"]
        )

    def refresh(self, changes: DataFrame, version: int) -> None:
        pick_deltas = (
            changes.groupBy("game_id", winning_side().alias("picked_side"))
            .agg(F.sum("sign").alias("gain"))
            .filter(isnotnull("picked_side") & (col("gain") != 0))
        )
        regraded_picks = join_lookup(
            self.picks.matching(pick_deltas.select(*PICK_KEY)),
            pick_deltas,
            PICK_KEY,
            "inner",
        )
        entrant_deltas = materialize_table(
            regraded_picks.groupBy(*ENTRANT_KEY).agg(F.sum("gain").alias("gain"))
        )
        if entrant_deltas.isEmpty():
            return
        entrants = self.leaderboard.matching(entrant_deltas.select("pool_id"), version)
        totals = entrants.join(entrant_deltas, list(ENTRANT_KEY), "left").select(
            *ENTRANT_KEY,
            "sheets",
            (col("correct") + coalesce("gain", lit(0))).alias("correct"),
            "gain",
            "place",
        )
        ranked_entrants = ranks(
            totals, ["pool_id"], ["correct"], "new_place", descending=["correct"]
        )
        changed_entrants = ranked_entrants.filter(
            (col("gain") != 0) | (col("place") != col("new_place"))
        )
        self.leaderboard.commit(
            changed_entrants.withColumn("place", col("new_place").cast("int")), version
        )

    def read(self) -> DataFrame:
        return self.leaderboard.read()
