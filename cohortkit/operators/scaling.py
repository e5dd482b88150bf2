"""Feature standardisation, so that no feature dominates distances because of its units.

The scale is the population standard deviation, or 1 for a constant feature. MLlib's
`StandardScaler` uses the sample standard deviation, which would change every distance and inertia.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.frames import collect_summary, create_local_df
from cohortkit.functions.numeric import all_finite, round_half_even
from cohortkit.functions.sql import double, quoted
from cohortkit.model import Scaler
from cohortkit.operators.profiling import column_statistics, select_finite_values

# Detect constant features with min = max, since rounding error can make their stddev non-zero.
MEAN_EXPR = "if(min({c}) = max({c}), double(min({c})), avg({c}))"
STDDEV_EXPR = "if(min({c}) = max({c}), 0D, stddev_pop({c}))"
SCALE_EXPR = f"if({STDDEV_EXPR} = 0, 1D, stddev_pop({{c}}))"


class ScaleAudit(NamedTuple):
    """A scaler fitted on the complete rows, with per-feature `statistics` over all rows."""

    scaler: Scaler
    complete_rows: int
    incomplete_rows: int
    statistics: DataFrame


class _Moments(NamedTuple):
    """Summary statistics for one feature. Field names are the SQL aggregates that compute them."""

    count: int = 0
    min: float | None = None
    max: float | None = None
    avg: float | None = None
    stddev_pop: float | None = None


def scaler_table(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's row count, mean and scale.

    `df` can be batch or streaming, and must have no missing values.
    """
    return column_statistics(
        df,
        features,
        row_count="count(*)",
        feature_mean=MEAN_EXPR,
        feature_scale=SCALE_EXPR,
    )


def fit_scaler(df: DataFrame, features: Sequence[str]) -> tuple[Scaler, int]:
    """Fit a scaler on `df` and return it with the row count.

    Raises a ValueError listing any features with missing values.
    """
    values_df = df.selectExpr(
        *(f"double({name}) AS {name}" for name in map(quoted, features))
    )
    row_count, moments = values_df.agg(F.count("*"), _moments_agg(features)).first()
    return _scaler_from_moments(df, features, moments, row_count), row_count


def audit_scales(df: DataFrame, features: Sequence[str]) -> ScaleAudit:
    """Fit a scaler on the complete rows and compute statistics for all rows in the same scan.

    The statistics are the `mean` and sample standard deviation (`std`) of each feature's finite
    values, and its `missing` count.
    """
    by_completeness = select_finite_values(df, features).groupBy(all_finite(features))
    groups = dict.fromkeys((True, False), (0, [_Moments()] * len(features)))
    for is_complete, *group in collect_summary(
        by_completeness.agg(F.count("*"), _moments_agg(features))
    ):
        groups[is_complete] = group
    (complete_rows, complete), (incomplete_rows, incomplete) = (
        groups[True],
        groups[False],
    )

    statistics = []
    for feature, *group_moments in zip(features, complete, incomplete):
        count, mean, stddev = _combine_moments([_Moments(*m) for m in group_moments])
        statistics.append(
            (feature, mean, stddev, complete_rows + incomplete_rows - count)
        )
    schema = "feature string, mean double, std double, missing bigint"
    return ScaleAudit(
        _scaler_from_moments(
            df.filter(all_finite(features)), features, complete, complete_rows
        ),
        complete_rows,
        incomplete_rows,
        create_local_df(df.sparkSession, statistics, schema),
    )


def _moments_agg(features: Sequence[str]) -> Column:
    """Build an aggregate returning the `_Moments` fields for each feature."""
    struct_exprs = (
        f"struct({', '.join(f'{function}({name})' for function in _Moments._fields)})"
        for name in map(quoted, features)
    )
    return F.expr(f"array({', '.join(struct_exprs)})")


def _combine_moments(
    moments: Sequence[_Moments],
) -> tuple[int, float | None, float | None]:
    """Merge per-group moments into an overall count, mean and sample standard deviation."""
    moments = [m for m in moments if m.count]
    count = sum(m.count for m in moments)
    mean = sum(m.avg * (m.count / count) for m in moments) if count else None
    if count < 2:
        return count, mean, None
    residual_norms = (
        math.sqrt(m.count) * math.hypot(m.stddev_pop, m.avg - mean) for m in moments
    )
    return count, mean, math.hypot(*residual_norms) / math.sqrt(count - 1)


def _scaler_from_moments(
    df: DataFrame, features: Sequence[str], moments: Sequence[_Moments], row_count: int
) -> Scaler:
    means, scales, incomplete_features = [], [], []
    for feature, (count, low, high, mean, stddev) in zip(features, moments):
        if count < row_count or (
            count and not (math.isfinite(low) and math.isfinite(high))
        ):
            incomplete_features.append(feature)
        elif low != high and not math.isfinite(mean + stddev):
            mean, stddev = _compute_rescaled_moments(df, feature, max(-low, high))
        means.append((low or 0.0) if low == high else mean)
        scales.append(1.0 if low == high else stddev or 1.0)
    if incomplete_features:
        raise ValueError(
            f"Features with missing values: {', '.join(incomplete_features)}"
        )
    return Scaler(tuple(features), tuple(means), tuple(scales))


def _compute_rescaled_moments(
    df: DataFrame, feature: str, max_abs: float
) -> tuple[float, float]:
    """Compute the mean and population stddev, rescaling by `max_abs` so squares do not overflow."""
    rescaled = F.col(quoted(feature)) / max_abs
    mean, stddev = df.agg(F.avg(rescaled), F.stddev_pop(rescaled)).first()
    return mean * max_abs, stddev * max_abs


def scaled_feature_exprs(scaler: Scaler) -> list[str]:
    """Return the SQL expression that standardises each feature.

    Nulls become NaN so that downstream arithmetic needs no null checks, which keeps the generated
    code for long expressions small enough for the JVM to compile.
    """
    return [
        f"coalesce(({quoted(feature)} - {double(mean)}) / {double(scale)}, double('nan'))"
        for feature, mean, scale in zip(scaler.features, scaler.means, scaler.scales)
    ]


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each feature with its standardised value."""
    return df.withColumns(
        dict(zip(scaler.features, map(F.expr, scaled_feature_exprs(scaler))))
    )


def with_scaled_features(df: DataFrame, scaler: Scaler) -> tuple[DataFrame, list[str]]:
    """Append scaled features as temporary columns and return the DataFrame and their names."""
    scaled_cols = [f"_scaled_{index}" for index in range(len(scaler.features))]
    exprs = (
        f"{expr} AS {name}"
        for expr, name in zip(scaled_feature_exprs(scaler), scaled_cols)
    )
    return df.selectExpr("*", *exprs), scaled_cols


def scale_summary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's mean and sample standard deviation before and after scaling.

    Scaling is linear, so the scaled statistics are derived from the raw ones without a second scan.
    """
    raw_stats_df = column_statistics(
        df,
        features,
        row_count="count(*)",
        mean=MEAN_EXPR,
        sample_std="if(count(*) > 1 AND min({c}) = max({c}), 0D, stddev_samp({c}))",
        feature_scale=SCALE_EXPR,
    )
    return raw_stats_df.withColumns(
        {
            "scaled_mean": F.when(F.col("row_count") > 0, 0.0),
            "scaled_std": round_half_even(
                F.col("sample_std") / F.col("feature_scale"), 1
            ),
        }
    )
