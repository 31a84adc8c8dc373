"""Tests for time series window operators against hand-computed examples and pandas."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chalkline.operators.callbacks import group_reduce, group_transform
from chalkline.operators.long_series import ChunkedSeries, smooth_series
from chalkline.operators.series import (
    SeriesSpec,
    compact_series,
    with_ewma,
    with_rolling_mean,
    with_rolling_sum,
    with_shift,
)
from chalkline.plans.archive.form import long_series_form
from tests.support import assert_same_rows, column_values, run_spec

SERIES = SeriesSpec(("key",), ("n",))
GAPPED = [10.0, 20.0, None, 30.0, None, None, None, None, 40.0]


def make_series_df(spark, *series):
    rows = [
        (key, n, x)
        for key, values in enumerate(series)
        for n, x in enumerate(values, 1)
    ]
    return spark.createDataFrame(rows[::-1], "key int, n int, x double")


def to_pandas_groups(df):
    expected = df.toPandas().sort_values(["key", "n"]).astype({"x": float})
    return expected, expected.groupby("key").x


def random_series(length, seed, gap=()):
    values = np.random.default_rng(seed).normal(20, 10, length).tolist()
    return [None if n in gap or n % 7 == 3 else x for n, x in enumerate(values)]


def test_rolling_windows_are_row_based_and_require_two_non_null_values(spark):
    rolling_df = with_rolling_sum(
        with_rolling_mean(make_series_df(spark, GAPPED), ["x"], SERIES), ["x"], SERIES
    )
    assert column_values(rolling_df, "mean_x", "n") == [
        None,
        15,
        15,
        20,
        20,
        25,
        None,
        None,
        None,
    ]
    assert column_values(rolling_df, "sum_x", "n") == [
        None,
        30,
        30,
        60,
        60,
        50,
        None,
        None,
        None,
    ]


def test_ewma_decays_weights_and_forward_fills_across_nulls(spark):
    smoothed = column_values(
        with_ewma(make_series_df(spark, GAPPED), ["x"], SERIES), "ewma_x", "n"
    )
    assert smoothed == pytest.approx([10, 16, 16, *[24.042553] * 5, 37.024179])


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    series=st.lists(
        st.lists(st.none() | st.floats(-1e3, 1e3), min_size=1, max_size=30),
        min_size=2,
        max_size=8,
    ),
    window=st.integers(2, 6),
    center=st.floats(0.2, 9),
    lag=st.integers(0, 2),
)
def test_window_operators_match_pandas_for_arbitrary_parameters(
    spark, series, window, center, lag
):
    df = make_series_df(spark, *series)
    expected, grouped = to_pandas_groups(df)
    expected["mean_x"] = grouped.transform(
        lambda s: s.rolling(window, min_periods=2).mean().shift(lag)
    )
    expected["ewma_x"] = grouped.transform(
        lambda s: s.ewm(com=center).mean().shift(lag)
    )
    expected["lead2_x"] = grouped.shift(-2)
    df = with_rolling_mean(df, ["x"], SERIES, window=window, lag=lag)
    df = with_ewma(df, ["x"], SERIES, center=center, lag=lag)
    assert_same_rows(with_shift(df, ["x"], SERIES, lag=-2), expected)


@pytest.mark.parametrize("center", [2.0, 0.01])
def test_ewma_is_numerically_stable_for_large_values_and_long_gaps(spark, center):
    df = make_series_df(
        spark, random_series(6000, 1, gap=range(570, 4000)), [1e300, 3e300] * 1000
    )
    expected, grouped = to_pandas_groups(df)
    expected["ewma_x"] = grouped.transform(lambda s: s.ewm(com=center).mean())
    assert_same_rows(with_ewma(df, ["x"], SERIES, center=center), expected)


def test_compacted_history_gives_same_features_as_full_history(spark):
    df = make_series_df(
        spark,
        random_series(40, 1),
        random_series(40, 2, gap=range(15, 33)),
        random_series(40, 3, gap=range(30)),
        random_series(40, 4),
    )
    df = df.where((col("key") < 3) | (col("n") > 28))
    is_new = col("n") > 30

    def compute_features(series_df):
        series_df = with_ewma(
            with_rolling_mean(series_df, ["x"], SERIES, lag=1), ["x"], SERIES, lag=1
        )
        return series_df.where(is_new)

    compacted_df = compact_series(df.where(~is_new), ["x"], SERIES)
    assert compacted_df.count() == 3 * 5 + 2
    assert_same_rows(
        compute_features(
            compacted_df.unionByName(df.where(is_new), allowMissingColumns=True)
        ),
        compute_features(df),
    )


def test_smooth_series_matches_pandas_for_long_and_short_series(spark, many_slices):
    df = make_series_df(
        spark,
        random_series(5000, 1, gap=range(900, 3500)),
        random_series(40, 2),
        random_series(701, 3, gap=range(700)),
    )
    expected, grouped = to_pandas_groups(df)
    expected["row_no"] = expected.n
    expected["rolling_mean"] = grouped.transform(
        lambda s: s.rolling(5, min_periods=2).mean()
    )
    expected["ewma"] = grouped.transform(lambda s: s.ewm(com=2).mean())
    expected["prior_ewma"] = expected.groupby("key").ewma.shift()
    assert_same_rows(smooth_series(df, SERIES, "x", chunk_rows=700), expected)


def test_long_series_form_handles_chunks_smaller_than_lookback(
    spark, dirty, many_slices
):
    assert_same_rows(
        long_series_form(spark, dirty, chunk_rows=16),
        run_spec(dirty, "long_series_form"),
    )


def test_next_non_null_value_is_found_across_all_null_chunks(spark):
    result_df = ChunkedSeries(("key",), "n", chunk_rows=2).with_nearest(
        make_series_df(spark, GAPPED), "x", "next", ahead=True
    )
    assert column_values(result_df, "next", "n") == [
        20,
        30,
        30,
        40,
        40,
        40,
        40,
        40,
        None,
    ]


def test_invalid_parameters_raise_value_error(spark):
    with pytest.raises(ValueError, match="centre"):
        with_ewma(make_series_df(spark, GAPPED), ["x"], SERIES, center=0)
    with pytest.raises(ValueError, match="window"):
        with_rolling_mean(make_series_df(spark, GAPPED), ["x"], SERIES, window=1)


@pytest.mark.parametrize("chunk_rows", [50, 1000, 20_000])
def test_ewma_decay_of_extreme_outlier_matches_pandas(spark, chunk_rows):
    df = make_series_df(
        spark, [1e300] + [1.0] * 2500, [1.0] * 19_399 + [1e120] + [1.0] * 1000
    )
    expected, grouped = to_pandas_groups(df)
    expected["ewma"] = grouped.transform(lambda s: s.ewm(com=2).mean())
    assert_same_rows(
        smooth_series(df, SERIES, "x", chunk_rows=chunk_rows).select(*expected.columns),
        expected,
    )


def test_callbacks_preserve_bigint_precision_when_other_groups_have_nulls(spark):
    large_int = 2**53 + 1
    df = spark.createDataFrame(
        [(0, 1, large_int), (1, 1, None), (1, 2, 5)], "key int, n int, x bigint"
    )
    max_df = df.groupBy("key").agg(
        group_reduce("x", lambda values: values.max(), "bigint").alias("x")
    )
    assert column_values(max_df, "x", "key") == [large_int, 5]
    copied_df = group_transform(
        df, SERIES, "x", lambda values: values, "copy", "bigint"
    )
    assert column_values(copied_df, "copy", ["key", "n"]) == [large_int, None, 5]
