"""Tests that distributed ranking matches standard window functions and splits skewed groups across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from chalkline.operators.ranking import (
    ranks,
    row_numbers,
    running_totals,
    sort_keys,
    top_per_group,
)
from tests.support import assert_same_rows, column_values, final_plan, settings

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "z", None, None]
    scores = [0.5] * 5 + [None, -1.0, 2.0, 3.5]
    values = [
        (n, rng.choice(groups), rng.choice(scores), rng.randint(-3, 9))
        for n in range(400)
    ]
    return spark.createDataFrame(
        values, "id int, group string, score double, amount int"
    ).cache()


@pytest.mark.parametrize("by", [["group"], []])
def test_running_totals_and_row_numbers_match_window_functions(rows, by):
    window = Window.partitionBy(*by).orderBy(*sort_keys(["score", "id"], ["score"]))
    total = F.sum("amount")
    totals = {
        "amount_so_far": total.over(window),
        "amount_total": total.over(Window.partitionBy(by)),
    }
    assert_same_rows(
        running_totals(rows, by, ["score", "id"], ["amount"], ["score"]),
        rows.withColumns(totals),
    )
    numbered_df = rows.withColumn("n", row_number().over(window))
    assert_same_rows(
        row_numbers(rows, by, ["score", "id"], "n", ["score"]), numbered_df
    )


@pytest.mark.parametrize("ties, method", [("min", "min"), ("mean", "average")])
@pytest.mark.parametrize("descending", [[], ["score"]])
def test_ties_across_partitions_get_same_rank(rows, ties, method, descending):
    expected = rows.toPandas()
    scores = expected.groupby("group", dropna=False).score
    expected["rank"] = scores.rank(
        method=method, ascending=not descending, na_option="bottom"
    )
    assert_same_rows(
        ranks(rows, ["group"], ["score"], "rank", descending, ties), expected
    )


def test_mean_tie_method_averages_tied_ranks(spark):
    week_df = spark.createDataFrame(
        enumerate([0.2, 0.5, 0.5, 0.9]), "id int, chance double"
    )
    assert column_values(
        ranks(week_df, [], ["chance"], "rank", ties="mean"), "rank", "id"
    ) == [1, 2.5, 2.5, 4]


def test_single_group_of_tied_scores_is_ranked_across_partitions(spark):
    tied_df = spark.range(4000).withColumns(
        {"pool": col("id") * 0, "score": col("id") * 0}
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        ranked = (
            ranks(tied_df, ["pool"], ["score"], "place")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert set(ranked.place) == {1}
    assert ranked.task.value_counts().max() < 1000


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    shuffled_df = (
        spark.range(50_000).repartition(7).selectExpr("id", "xxhash64(id) AS score")
    )
    numbered_df = row_numbers(shuffled_df, [], ["score"], "n")
    first_result = numbered_df.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(numbered_df, first_result)
    assert first_result.sort_by("score")["n"].to_pylist() == list(range(1, 50_001))


def test_top_per_group_applies_partial_limit_before_shuffle(rows):
    top_df = top_per_group(rows, ["group"], ["amount", "id"], 2, descending=["amount"])
    assert "row_number(), 2, Partial" in final_plan(top_df)
    assert sorted(row.place for row in top_df.collect()) == [1] * 4 + [2] * 4
