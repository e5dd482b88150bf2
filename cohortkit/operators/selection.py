"""Variance-based feature selection for clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.frames import collect_summary
from cohortkit.functions.numeric import round_half_even
from cohortkit.operators.profiling import correlations, variances
from cohortkit.schema import numeric_columns


def rank_by_variance(df: DataFrame, top_n: int) -> DataFrame:
    """Return one row per non-key numeric column, flagging the `top_n` by variance as `selected`.

    Variances are computed on unscaled values, and ties are broken by column name. `list_position`
    orders the selected columns by ascending variance.
    """
    variance = F.col("variance")
    variance_window = Window.orderBy(variance.desc_nulls_last(), "feature")
    rank = F.row_number().over(variance_window)
    num_selected = F.least(
        F.count(variance).over(Window.partitionBy()), F.lit(top_n)
    ).cast("int")
    return variances(df, numeric_columns(df)).select(
        "feature",
        variance,
        (rank <= num_selected).alias("selected"),
        F.when(rank <= num_selected, num_selected - rank + 1).alias("list_position"),
    )


def selected_features(ranking: DataFrame) -> list[str]:
    """Return the feature names selected by `rank_by_variance`, ordered by `list_position`."""
    rows = collect_summary(
        ranking.filter("selected").select("list_position", "feature")
    )
    return [feature for _, feature in sorted(rows)]


def compute_focus_correlations(
    df: DataFrame, features: Sequence[str], focus_columns: Sequence[str]
) -> DataFrame:
    """Return one row per feature with its correlation to each focus column, to two decimals."""
    rounded = round_half_even(F.col("correlation"), 2)
    pivot_exprs = (
        F.max(F.when(F.col("feature_b") == name, rounded)).alias(f"corr_{name}")
        for name in focus_columns
    )
    matrix = correlations(df, features, focus_columns)
    return matrix.groupBy(F.col("feature_a").alias("feature")).agg(*pivot_exprs)
