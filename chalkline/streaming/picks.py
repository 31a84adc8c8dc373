"""Live pick counts per pool and game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if

from chalkline.functions.picks import pick_status, picked_side
from chalkline.operators.keyed import join_lookup
from chalkline.sources.keyed_table import KeyedTable, opened_with
from chalkline.sources.schemas import to_ddl
from chalkline.sources.tables import read_table
from chalkline.streaming.base import LiveTable
from chalkline.workspace import materialize_table

PICK_LINE_KEY = ("sheet_id", "game_id")
POOL_GAME_KEY = ("pool_id", "game_id")

# Maps a valid pick's side, or an invalid pick's status, to the count column it increments.
COUNT_COLUMNS = {
    "home": "home_picks",
    "away": "away_picks",
    "unfilled": "unfilled",
    "both": "both_marked",
}


class LivePickStatus(LiveTable):
    """Running counts of home, away and invalid picks per pool and game.

    Duplicates can arrive arbitrarily late, so every processed key is kept in a state table. Each batch reads
    only the buckets for its own sheets. The sheets in ``source`` are loaded when the table is first created.
    """

    name = "live_pick_status"
    feed = "pool_picks"

    def __init__(self, spark: SparkSession, source: str, output: str) -> None:
        super().__init__(spark, output)
        sheets = read_table(spark, source, "pool_sheets").select("sheet_id", "pool_id")
        self.sheets = opened_with(sheets, f"{self.folder}/sheets", ["sheet_id"])
        self.seen = KeyedTable(
            spark,
            f"{self.folder}/seen",
            PICK_LINE_KEY,
            to_ddl(dict.fromkeys(PICK_LINE_KEY, "bigint")),
            ["sheet_id"],
        )
        schema = dict.fromkeys((*POOL_GAME_KEY, *COUNT_COLUMNS.values()), "bigint")
        self.counts = KeyedTable(
            spark, f"{self.folder}/counts", POOL_GAME_KEY, to_ddl(schema)
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        picks = batch_df.select(
            *PICK_LINE_KEY, coalesce(picked_side(), pick_status()).alias("kind")
        ).distinct()
        unseen_picks = picks.join(
            self.seen.matching(batch_df.select(*PICK_LINE_KEY), version),
            list(PICK_LINE_KEY),
            "left_anti",
        )
        new_picks = self.seen.commit(unseen_picks, version)
        picks_with_pool = join_lookup(
            new_picks,
            self.sheets.matching(new_picks.select("sheet_id")),
            ["sheet_id"],
            "inner",
        )
        count_exprs = [
            count_if(col("kind") == kind).alias(name)
            for kind, name in COUNT_COLUMNS.items()
        ]
        deltas = materialize_table(
            picks_with_pool.groupBy(*POOL_GAME_KEY).agg(*count_exprs)
        )
        self.counts.commit(self.counts.totals_after(deltas, version), version)

    def read(self) -> DataFrame:
        return self.counts.read()
