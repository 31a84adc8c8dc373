"""Tests for sinks, KeyedTable and the jobs that write through them."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.sql.functions import lit, raise_error
from chalkline.plans.season.results import CurrentLines, current_results
from chalkline.plans.season.schedule import pick_sheets, results_template
from chalkline.plans.study.features import FEATURES, one_hot_features
from chalkline.sources.keyed_table import BUCKETS_SETTING, TOMBSTONE_COLUMN, KeyedTable
from chalkline.sources.schemas import SHEET_LINE_SCHEMA
from chalkline.sources.sinks import read_snapshots, write_csv, write_snapshot
from chalkline.sources.tables import read_raw
from chalkline.workspace import (
    CHECKPOINT_SETTING,
    map_concurrently,
    materialize_table,
    output_folder,
    scratch,
)
from tests.support import (
    assert_same_rows,
    column_values,
    final_plan,
    run_spec,
    settings,
)

SCHEMA = "id int, text string"


@pytest.fixture
def table(spark, tmp_path):
    with settings(spark, {BUCKETS_SETTING: "1"}):
        return KeyedTable(
            spark, str(tmp_path / "table [1]"), ["id"], SCHEMA, changes_per_snapshot=3
        )


def collect_as_dict(df):
    return dict(df.collect())


def test_changes_are_merged_with_snapshots_on_read(spark, table, tmp_path):
    expected_states = [{}]
    for version in range(8):
        changes = [
            (version % 3, f"v{version}", False),
            (10 + version, "new", False),
            (8 + version, None, True),
        ]
        table.commit(
            spark.createDataFrame(
                changes, f"{SCHEMA}, {TOMBSTONE_COLUMN} boolean"
            ).coalesce(1)
        )
        state = {**expected_states[-1], **{key: text for key, text, _ in changes}}
        expected_states.append({key: text for key, text in state.items() if text})
    assert table.last_version() == 7
    assert [
        collect_as_dict(table.read(before_version)) for before_version in range(9)
    ] == expected_states
    assert sorted(
        path.name for path in (tmp_path / "table [1]" / "snapshot").iterdir()
    ) == ["version=3", "version=6"]


def test_lookup_and_compaction_touch_only_affected_bucket(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["id"], SCHEMA, changes_per_snapshot=2)

    with settings(spark, {BUCKETS_SETTING: "5"}):
        open_table().commit(
            spark.range(100).selectExpr("int(id) AS id", "'old' AS text")
        )
    for text in ("new", "newer", "newest"):
        open_table().commit(spark.sql(f"SELECT 7 AS id, '{text}' AS text"))
    matched_df = open_table().matching(spark.sql("SELECT 7L AS id"))
    assert collect_as_dict(matched_df) == {7: "newest"}
    assert len({Path(file).parent.name for file in matched_df.inputFiles()}) == 1
    assert len(list(tmp_path.glob("snapshot/*/bucket_of_5=*"))) == 1
    assert collect_as_dict(open_table().read()) == dict.fromkeys(range(100), "old") | {
        7: "newest"
    }


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_small_change_set_prefilters_large_table_before_join(
    spark, table, monkeypatch, words
):
    monkeypatch.setattr("chalkline.sources.keyed_table.SIFTED_BYTES", 0)
    monkeypatch.setattr("chalkline.operators.keyed._FILTER_WORDS", words)
    table.commit(
        spark.range(20_000).selectExpr("int(id) AS id", "'old' AS text"),
        rebalance=False,
    )
    table.commit(
        spark.range(-5, 35, 1, 1).selectExpr(
            "int(id) AS id", "'new' AS text", f"id >= 30 AS {TOMBSTONE_COLUMN}"
        )
    )
    assert collect_as_dict(table.read()) == dict.fromkeys(
        range(35, 20_000), "old"
    ) | dict.fromkeys(range(-5, 30), "new")
    matched_df = table.matching(spark.range(29, 37))
    assert collect_as_dict(matched_df) == {29: "new", 35: "old", 36: "old"}
    assert "bit_or" in final_plan(table.read())


def test_commit_is_atomic_and_idempotent(spark, table):
    table.commit(spark.createDataFrame([(1, "first")], SCHEMA), 0)
    failing_df = spark.range(1).select(
        lit(1).alias("id"), raise_error("lost").cast("string").alias("text")
    )
    with pytest.raises(Exception, match="lost"):
        table.commit(failing_df, 1)
    assert (table.last_version(), collect_as_dict(table.read())) == (0, {1: "first"})
    table.commit(spark.createDataFrame([(1, "second")], SCHEMA), 1)
    table.commit(spark.createDataFrame([(1, "repeat")], SCHEMA), 1)
    assert collect_as_dict(table.read()) == {1: "second"}


def test_replace_writes_only_changed_rows_in_scope(spark, table):
    table.commit(
        spark.createDataFrame(
            [(1, "same"), (2, "old"), (3, "gone"), (4, "outside")], SCHEMA
        )
    )
    scope_df = spark.createDataFrame([(1,), (2,), (3,), (5,)], "id int")
    changed_df = table.replace(
        scope_df, spark.createDataFrame([(1, "same"), (2, None), (5, "added")], SCHEMA)
    )
    assert column_values(changed_df, "id", "id") == [2, 3, 5]
    assert collect_as_dict(table.read()) == {
        1: "same",
        2: None,
        4: "outside",
        5: "added",
    }


def test_stale_and_replayed_entries_are_ignored(spark, dirty, tmp_path):
    current_results(spark, dirty, str(tmp_path), batches=2)
    lines = CurrentLines(spark, str(tmp_path))
    assert lines.apply(read_raw(spark, dirty, "result_entries")).isEmpty()
    assert_same_rows(lines.read(), run_spec(dirty, "current_results"))


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [" padded ", " ", "a,b", '"', 'say "hi"', "back\\", '\\"']
    texts += ["two\nlines", "cr\r\nlf", "cr\r", "\n\0", "#x", "null", "Zoë\t"]
    df = (
        spark.createDataFrame(enumerate([*texts, "", None]), SCHEMA)
        .select("text", "id")
        .coalesce(1)
    )
    assert column_values(write_csv(df, str(tmp_path), "texts"), "text", "id") == [
        *texts,
        None,
        None,
    ]


def test_rerun_overwrites_only_snapshot_for_same_run_date(spark, tmp_path):
    first_date = date(2015, 10, 1)
    second_date = date(2015, 10, 8)
    for run_date, row_count in [(first_date, 2), (second_date, 3), (first_date, 1)]:
        write_snapshot(spark.range(row_count), str(tmp_path), "runs", run_date)
    assert collect_as_dict(
        read_snapshots(spark, str(tmp_path), "runs").groupBy("run_date").count()
    ) == {first_date: 1, second_date: 3}
    write_snapshot(spark.range(0), str(tmp_path), "runs", second_date)
    assert collect_as_dict(
        read_snapshots(spark, str(tmp_path), "runs").groupBy("run_date").count()
    ) == {first_date: 1}


def test_failed_rerun_preserves_previous_snapshot(spark, tmp_path):
    run_date = date(2015, 10, 1)
    write_snapshot(spark.range(3), str(tmp_path), "runs", run_date)
    with pytest.raises(Exception, match="lost"):
        failing_df = spark.range(9).selectExpr(
            "if(id < 8, id, raise_error('lost')) AS id"
        )
        write_snapshot(failing_df, str(tmp_path), "runs", run_date)
    assert column_values(read_snapshots(spark, str(tmp_path), "runs"), "id", "id") == [
        0,
        1,
        2,
    ]


def test_scratch_context_deletes_only_its_own_temp_tables(spark):
    existing_df = materialize_table(spark.range(1))
    with scratch(spark) as keep:
        (temp_df,) = map_concurrently(spark, materialize_table, [existing_df])
        tables = [existing_df, temp_df, keep(temp_df)]
    assert [
        Path(table.inputFiles()[0].removeprefix("file://")).exists() for table in tables
    ] == [True, False, True]


def test_sheets_are_sorted_and_overwritten_on_rerun(
    spark, sample, dirty, tmp_path, many_slices
):
    for source in (sample, dirty):
        results_template(spark, source, str(tmp_path))
        picks_df = pick_sheets(spark, source, str(tmp_path))
    assert_same_rows(picks_df, run_spec(dirty, "pick_sheets"))

    template = pd.concat(
        pd.read_csv(part) for part in sorted(tmp_path.glob("results_template/*.csv"))
    )
    assert list(template.columns) == ["game_id", "league_id", *SHEET_LINE_SCHEMA]
    assert len(template) == picks_df.count()
    assert template.set_index(["league_id", "game_id"]).index.is_monotonic_increasing
    week_sheet = pd.concat(
        pd.read_parquet(part)
        for part in sorted(tmp_path.glob("pick_sheets/week=3/*.parquet"))
    )
    assert week_sheet.set_index(["league_id", "line_no"]).index.is_monotonic_increasing


def test_one_hot_features_writes_levels_and_model_rows(spark, dirty, tmp_path):
    width = one_hot_features(spark, dirty, str(tmp_path)).first().width
    assert column_values(
        spark.read.parquet(str(tmp_path / "feature_levels")), "slot", "slot"
    ) == list(range(width))
    assert {"at_home", *FEATURES, "team_slot"} <= set(
        spark.read.parquet(str(tmp_path / "model_rows")).columns
    )


def test_output_folder_does_not_fall_back_to_local_path_on_cluster():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        output_folder(cluster_session, None)
    cluster_session.conf[CHECKPOINT_SETTING] = "hdfs:///shared"
    output_folder(cluster_session, None)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_default_output_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = output_folder(spark, None)
    second_path = output_folder(spark, None)
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get(CHECKPOINT_SETTING, "") in first_path
