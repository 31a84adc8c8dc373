"""Tests for reshaping between game and team rows, one-hot encoding and user-defined callbacks."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from chalkline.operators.callbacks import group_reduce, group_transform, row_apply
from chalkline.operators.encoding import fit_levels, one_hot, sparse_vector
from chalkline.operators.reshape import team_rows_to_games, games_to_team_rows
from chalkline.operators.series import SeriesSpec
from chalkline.plans.archive.records import last_week_bye, teams_to_games
from tests.support import assert_same_rows, column_values, run_spec


def test_games_round_trip_through_team_rows(spark):
    games_df = spark.createDataFrame(
        [(1, "Ants", "Bees", -3.0, 24, 17), (2, "Bees", "Ants", None, None, 3)],
        "week int, home_team string, away_team string, line double, h_points int, a_points int",
    )
    team_games_df = games_to_team_rows(
        games_df, ["week"], {"points": ("h_points", "a_points")}, negate=["line"]
    )
    assert (1, False, "Bees", "Ants", 17, 3.0) in map(tuple, team_games_df.collect())
    assert_same_rows(
        team_rows_to_games(team_games_df, unmirrored=["line"], period=["week"]),
        games_df,
    )


def test_teams_to_games_respects_unmirrored_and_home_only_options(spark, dirty):
    columns = teams_to_games(spark, dirty, unmirrored=["category", "fumbles"]).columns
    assert {"category", "fumbles", "h_points", "a_points"} <= set(columns)
    home_df = teams_to_games(spark, dirty, home_only=True)
    archive = run_spec(dirty, "archive_rows").to_pandas()
    assert_same_rows(home_df, archive[archive.at_home][home_df.columns])


def test_last_week_bye_can_distinguish_bye_from_missing_result(spark):
    weeks_df = spark.createDataFrame(
        [(1, "Bees", 7), (2, None, None), (3, "Cats", None), (4, "Dogs", 0)],
        "week int, opponent string, spread int",
    ).withColumns({"league_id": lit(1), "team": lit("Ants"), "season": lit(2014)})
    flags_df = weeks_df.withColumns(
        {"idle": last_week_bye(), "rested": last_week_bye(lacking="opponent")}
    )
    assert column_values(flags_df, "idle", "week") == [False, False, True, True]
    assert column_values(flags_df, "rested", "week") == [False, False, True, False]


def test_one_hot_encoded_rows_convert_to_mllib_vectors(spark):
    df = spark.createDataFrame(
        [
            (1, 2, "cup", "Ants", 0.5),
            (2, 1, "regular", "Ants", 1.5),
            (3, 1, None, "Unseen", 2.5),
        ],
        "id int, league_id bigint, category string, team string, form double",
    )
    blocks = {"category": (), "team": ("league_id",)}
    encoded_df = one_hot(df, fit_levels(df.where("id < 3"), blocks), blocks)
    vectors = column_values(
        encoded_df.withColumn("vector", sparse_vector(blocks, ["form"])), "vector", "id"
    )
    assert [list(vector.toArray()) for vector in vectors] == [
        [1, 0, 0, 1, 0.5],
        [0, 1, 1, 0, 1.5],
        [0, 0, 0, 0, 2.5],
    ]


@pytest.fixture
def words(spark):
    rows = [("a", 2, "second"), ("a", 1, "first"), ("a", 3, None), ("b", 1, None)]
    return spark.createDataFrame(rows, "key string, n int, word string")


def test_callbacks_support_custom_return_types_nulls_and_ordering(words):
    filled_df = group_transform(
        words,
        SeriesSpec(("key",), ("n",)),
        "word",
        lambda s: s.str.upper().ffill(),
        "loud",
        "string",
    )
    assert column_values(filled_df, "loud", ["key", "n"]) == [
        "FIRST",
        "SECOND",
        "SECOND",
        None,
    ]
    all_null_df = words.groupBy("key").agg(
        group_reduce("word", lambda s: s.isna().all(), "boolean").alias("silent")
    )
    assert column_values(all_null_df, "silent", "key") == [False, True]
    repeated_df = words.withColumn(
        "text", row_apply(["word", "n"], lambda word, n: (word or "-") * n, "string")
    )
    assert column_values(repeated_df, "text", ["key", "n"]) == [
        "first",
        "secondsecond",
        "---",
        "-",
    ]


def test_group_transform_raises_when_callback_drops_rows(words):
    with pytest.raises(PythonException, match="one value per row"):
        group_transform(
            words,
            SeriesSpec(("key",), ("n",)),
            "word",
            lambda s: s.dropna(),
            "kept",
            "string",
        ).collect()
