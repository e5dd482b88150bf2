"""Tests for quantiles, profiling, scaling and feature selection."""

import math

import numpy as np
import pytest

from cohortkit.frames import create_local_df
from cohortkit.operators import pca, profiling, scaling, selection
from cohortkit.operators.quantiles import QUARTILES, exact_median, exact_quantiles
from tests.compare import assert_same_rows, collect_sorted_rows

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "both signs": RNG.normal(0, 1e4, 20_001),
    "one value holds a third": np.r_[RNG.normal(50, 1, 20_000), np.full(10_000, 50.25)],
    "every magnitude": RNG.choice([-1, 1], 5_000) * 10 ** RNG.uniform(-320, 308, 5_000),
    "neighbouring doubles": np.r_[
        1 + np.arange(9_000) * 2.0**-52, 1 + 2.0 ** -np.arange(8, 40)
    ],
    "zeros": np.array([-1.0, -0.0, 0.0, 0.0, 5e-324, 2.0]),
}


def create_single_column_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "x double")


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_quantiles_are_exact(spark, name):
    values = DISTRIBUTIONS[name]
    probabilities = [0, 0.01, 0.25, 0.5, 0.75, 1]
    actual = exact_quantiles(
        create_single_column_df(spark, values), ["x"], probabilities
    )[
        "x",
    ]
    assert actual == pytest.approx(np.quantile(values, probabilities), rel=3e-16, abs=0)


def test_quantiles_ignore_null_and_nan_but_keep_infinities(spark):
    df = create_single_column_df(spark, [1, 2, 3, 10, None, math.nan])
    assert exact_quantiles(df, ["x"], QUARTILES) == {("x",): [1.75, 2.5, 4.75]}
    assert (
        exact_median(
            create_single_column_df(spark, [-math.inf, 1, 5, math.inf, math.inf]), "x"
        )
        == 5
    )
    assert (
        exact_median(
            create_single_column_df(spark, [1, math.inf, math.inf, math.inf]), "x"
        )
        == math.inf
    )
    assert exact_median(create_single_column_df(spark, [None, math.nan]), "x") is None


def test_grouped_quantiles_include_null_group(spark):
    groups = {"a": 1000 + RNG.random(500), None: 1000 + RNG.random(301)}
    rows = [(group, value) for group, values in groups.items() for value in values]
    actual = exact_quantiles(
        create_local_df(spark, rows, "g string, x double"), ["x"], [0.5], ["g"]
    )
    assert actual == {
        (group, "x"): [np.median(values)] for group, values in groups.items()
    }


def test_histogram_includes_max_in_last_bin_and_keeps_empty_bins(spark):
    df = create_single_column_df(spark, [0, 2, 10, math.inf, math.nan, None])
    expected = [(1, 0, 2, 1), (2, 2, 4, 1), (3, 4, 6, 0), (4, 6, 8, 0), (5, 8, 10, 1)]
    assert collect_sorted_rows(profiling.histogram(df, "x", 5)) == expected
    constant_histogram_df = profiling.histogram(
        create_single_column_df(spark, [3, 3]), "x", 2
    )
    assert collect_sorted_rows(constant_histogram_df) == [(1, 3, 3, 2), (2, 3, 3, 0)]
    assert profiling.histogram(create_single_column_df(spark, [None]), "x", 5).isEmpty()


def test_box_plot_whisker_bounds_are_inclusive(spark):
    df = create_single_column_df(spark, [-5, -4, 2, 3, 4, 5, 6, 12, 13])
    assert collect_sorted_rows(profiling.box_statistics(df, "x")) == [
        (9, 2, 4, 6, -4, 12, 1, 1)
    ]
    all_null_stats_df = profiling.box_statistics(
        create_single_column_df(spark, [None]), "x"
    )
    assert collect_sorted_rows(all_null_stats_df) == [
        (0, None, None, None, None, None, 0, 0)
    ]


def test_describe_handles_single_value_and_all_null_columns(spark):
    df = create_local_df(spark, [(1, None), (None, None)], "one long, none long")
    expected = [("none", 0, *[None] * 7), ("one", 1, 1.0, None, *[1.0] * 5)]
    assert collect_sorted_rows(profiling.describe(df, ["one", "none"])) == expected


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1, 0.1, 1e9 + 2), (2, 0.1, 1e9 + 1), (4, 0.1, 1e9 + 7)]
    rows += [(None, 5, None), (9, None, 1e9)]
    df = create_local_df(spark, rows, "a long, b double, c double")
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(profiling.correlations(df, "abc"))
    }
    assert actual["a", "b"] == actual["b", "a"] == (3, None)
    assert actual["b", "b"] == (4, 1.0)
    assert actual["c", "a"] == (
        4,
        pytest.approx(np.corrcoef([1, 2, 4, 9], [2, 1, 7, 0])[0, 1]),
    )


def test_scaler_uses_population_stddev_and_unit_scale_for_constants(spark):
    df = create_local_df(
        spark, [(x, 0.1) for x in (1, 2, 3, 10)], "x long, constant double"
    )
    scaler, row_count = scaling.fit_scaler(df, ["x", "constant"])
    assert (row_count, scaler.means) == (4, (4.0, 0.1))
    assert scaler.scales == (pytest.approx(12.5**0.5), 1.0)
    assert {row.constant for row in scaling.standardize(df, scaler).collect()} == {0.0}


def test_scaler_handles_values_whose_squares_overflow(spark):
    scaler, _ = scaling.fit_scaler(
        create_single_column_df(spark, [1e308, 1e308, 0, 0]), ["x"]
    )
    assert (*scaler.means, *scaler.scales) == pytest.approx((5e307, 5e307))


@pytest.mark.parametrize("gap", [None, math.nan, -math.inf])
def test_fit_scaler_error_names_feature_with_missing_values(spark, gap):
    df = create_local_df(spark, [(1.0, 2.0), (2.0, gap)], "age double, tenure double")
    with pytest.raises(ValueError, match="missing values: tenure$"):
        scaling.fit_scaler(df, ["age", "tenure"])


def test_pca_explained_variance_is_null_for_constant_data(spark):
    df = create_local_df(spark, [(0.1, 7.0)] * 3, "a double, b double")
    explained_variance_df = pca.explained_variance_table(
        spark, pca.fit_pca(df, ["a", "b"])
    )
    assert collect_sorted_rows(explained_variance_df) == [
        (1, None, None),
        (2, None, None),
    ]


def test_selection_skips_key_and_all_null_columns_and_breaks_ties_by_name(spark):
    rows = [(10**9, 0, 0, 0, None, "x"), (0, 2, 2, 10, None, "y")]
    schema = "customer_id long, b long, a long, c long, none long, s string"
    df = create_local_df(spark, rows, schema)
    expected = [("c", 50.0, True, 2), ("a", 2.0, True, 1), ("b", 2.0, False, None)]
    assert_same_rows(
        collect_sorted_rows(selection.rank_by_variance(df, 2)),
        [*expected, ("none", None, False, None)],
    )
    assert selection.selected_features(selection.rank_by_variance(df, 8)) == [
        "b",
        "a",
        "c",
    ]
