"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    input_file_name,
    lit,
    spark_partition_id,
)

from chalkline.cli import discover_jobs
from chalkline.operators import reshape
from chalkline.operators.keyed import with_group_stats
from chalkline.plans.fantasy.scores import scored_lines
from chalkline.plans.study.features import study_table
from chalkline.workspace import materialize_table
from tests.support import (
    assert_same_rows,
    final_plan,
    read_rows,
    run_spec,
    settings,
    write_rows,
)

JOBS = discover_jobs()
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("team_records", 1),
        ("teams_to_games", 1),
        ("rolling_form", 1),
        ("ewma_form", 1),
        ("lag_and_lead", 1),
        ("spread_pivot_by_season", 1),
        ("study_features", 2),
    ],
)
def test_archive_is_scanned_once_with_expected_shuffle_count(
    spark, sample, name, shuffles
):
    plan = final_plan(JOBS[name](spark, sample))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        1,
        shuffles,
    )
    assert "stadium" not in plan


@pytest.mark.parametrize(
    "name",
    ["matchup_features", "house_rule_scores", "bye_safe_backups", "spread_density"],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", final_plan(JOBS[name](spark, sample))
    )


def test_study_table_writes_each_small_league_to_one_file(spark, dirty, many_slices):
    league_files = (
        study_table(spark, dirty)
        .select("league_id", input_file_name().alias("file"))
        .distinct()
        .toPandas()
    )
    assert (
        league_files.league_id.is_unique
        and league_files.file.str.endswith(".parquet").all()
    )


@pytest.mark.parametrize("name", ["study_features", "matchup_features"])
def test_skewed_league_spans_partitions_with_game_rows_colocated(
    spark, dirty, many_slices, monkeypatch, name
):
    monkeypatch.setattr(reshape, "CROWDED_ROWS", 1)
    result = (
        JOBS[name](spark, dirty).withColumn("task", spark_partition_id()).toPandas()
    )
    assert result.groupby("league_id").task.nunique().max() > 1
    assert_same_rows(JOBS[name](spark, dirty), run_spec(dirty, name))


def test_small_league_matchups_stay_in_one_partition(spark, dirty, many_slices):
    league_partitions = (
        JOBS["matchup_features"](spark, dirty)
        .select("league_id", spark_partition_id())
        .toPandas()
    )
    assert league_partitions.drop_duplicates().league_id.is_unique


def test_season_filter_is_pushed_down_to_scan(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(season,2014)" in final_plan(
            JOBS["defense_tier_points"](spark, sample)
        )


def test_with_group_stats_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 60_000, numPartitions=12).withColumn(
        "league_id", greatest(col("id") % 90, lit(60))
    )
    with settings(spark, NO_BROADCASTS | SMALL_PARTITIONS):
        assert "skew=true" in final_plan(
            with_group_stats(df, ["league_id"], best=F.max("id"))
        )


@pytest.mark.parametrize(
    "limit, join", [("1m", "BroadcastHashJoin"), ("10", "SortMergeJoin")]
)
def test_broadcast_decision_uses_actual_size_after_iterative_joins(spark, limit, join):
    df = spark.range(10, numPartitions=1)
    for _ in range(4):
        df = materialize_table(df.join(df, "id"))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": limit,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert join in final_plan(spark.range(200_000).join(df, "id"))


def test_roster_reconciliation_uses_skew_join_and_scans_stats_twice(
    spark, sample, tmp_path
):
    for table in ("player_stats", "team_games", "top_lists", "season_schedule"):
        write_rows(tmp_path / f"{table}.parquet", table, read_rows(sample, table))
    rosters = read_rows(sample, "rosters")
    hot_key_row = {
        **rosters[0],
        "player": "A Made-Up Namesake",
        "pos": "QB",
        "team": "Ants",
    }
    rosters += [{**hot_key_row, "roster_id": -i} for i in range(1, 60_000)]
    for part in range(6):
        write_rows(
            tmp_path / "rosters.parquet" / f"{part}.parquet",
            "rosters",
            rosters[part::6],
        )
    with settings(
        spark,
        NO_BROADCASTS
        | SMALL_PARTITIONS
        | {"spark.sql.maxMetadataStringLength": "1000"},
    ):
        plan = final_plan(JOBS["reconcile_roster"](spark, str(tmp_path)))
        assert re.search(r"SortMergeJoin\(skew=true\).*LeftAnti", plan)
        assert (plan + final_plan(scored_lines(spark, sample))).count(
            "player_stats.parquet"
        ) == 2
