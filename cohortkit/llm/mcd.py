"""Robust per-group Mahalanobis distances using the minimum covariance determinant (MCD).

The MCD estimate is the mean and covariance of the fixed-size subset of a group's points with the
smallest covariance determinant. It is approximated by concentration steps (C-steps): keep the
points closest to the current estimate, then re-estimate (Rousseeuw and Van Driessen, 1999). Each
step processes all groups in one scan that sums moments per distance bin, so no group is ever sorted
or collected. Matrices are stored as flat arrays and inverted with SQL functions.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.sql import double
from cohortkit.operators.joins import lookup_join
from cohortkit.sources.folder import Store

SUPPORT_FRACTION = 0.75
# A group has converged once a step reduces its log-determinant by less than this.
TOLERANCE = 0.02
MAX_STEPS = 50

_BINS_PER_DOUBLING = 32
_TRIAL_KEYS = ["group", "start"]


def fit(
    points: DataFrame,
    min_stds: Mapping[str, float],
    store: Store,
    support: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Estimate `centre`, `precision` and `log_determinant` for each `group` of materialized points.

    `min_stds` maps each feature column, which must be non-null, to a minimum standard deviation.
    Its square is added to the variance, so tiny or constant groups still get an estimate. Each
    group is initialized from both its classical estimate and its medians; the better fit is kept.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    trials = store(_initial_estimates(points, min_stds))
    converged_dfs = []
    for _ in range(MAX_STEPS):
        updated = store(_concentration_step(points, trials, min_stds, support))
        converged_dfs.append(updated.filter("done"))
        trials = updated.filter("NOT done")
        if not trials.count():
            break
    for converged in converged_dfs:
        trials = trials.unionByName(converged)
    best = F.min(F.struct("log_determinant", "centre", "precision"))
    return trials.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def squared_mahalanobis_distance(columns: Sequence[str]) -> str:
    """Build SQL for the squared Mahalanobis distance of a point joined to its group's estimate."""
    offsets = [f"({column} - centre[{i}])" for i, column in enumerate(columns)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * len(columns) + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    )
    return f"abs({' + '.join(terms)})"


def _initial_estimates(points: DataFrame, min_stds: Mapping[str, float]) -> DataFrame:
    medians = ", ".join(
        f"percentile_approx({column}, 0.5, 1000)" for column in min_stds
    )
    means = [
        F.expr(f"avg({moment}) AS {name}")
        for name, moment in _moments(min_stds).items()
    ]
    summary = points.groupBy("group").agg(
        F.expr(f"array({medians}) AS medians"), *means
    )
    stack_args = f"0, {_centre(min_stds)}, {_covariance(min_stds, 1)}, 1, medians, {_covariance(min_stds, 0)}"
    trials = summary.selectExpr(
        "group", f"stack(2, {stack_args}) AS (start, centre, covariance)"
    )
    return _invert_covariance(trials, len(min_stds)).withColumn(
        "log_determinant", F.lit(float("inf"))
    )


def _concentration_step(
    points: DataFrame, trials: DataFrame, min_stds: Mapping[str, float], support: float
) -> DataFrame:
    """Run one C-step. The distance bin at the support boundary gets a fractional weight."""
    moments = _moments(min_stds)
    sums = [F.expr(f"sum({moment}) AS {name}") for name, moment in moments.items()]
    bin_expr = f"floor({_BINS_PER_DOUBLING} * log2(1 + {squared_mahalanobis_distance(list(min_stds))})) AS shell"
    bins = (
        lookup_join(points, trials, ["group"], "inner")
        .selectExpr(*_TRIAL_KEYS, "log_determinant AS previous", bin_expr, *min_stds)
        .groupBy(*_TRIAL_KEYS, "previous", "shell")
        .agg(F.count("*").alias("points"), *sums)
    )
    trial_window = Window.partitionBy(*_TRIAL_KEYS)
    support_size = F.ceil(support * F.sum("points").over(trial_window))
    num_closer = F.sum("points").over(trial_window.orderBy("shell")) - F.col("points")
    estimates = (
        bins.withColumn(
            "part", F.least((support_size - num_closer) / F.col("points"), F.lit(1.0))
        )
        .filter("part > 0")
        .groupBy(*_TRIAL_KEYS, "previous")
        .agg(
            *(
                F.expr(f"sum(part * {name}) / sum(part * points) AS {name}")
                for name in moments
            )
        )
        .selectExpr(
            *_TRIAL_KEYS,
            "previous",
            f"{_centre(min_stds)} AS centre",
            f"{_covariance(min_stds, _consistency_factor(len(min_stds), support))} AS covariance",
        )
    )
    has_converged = F.col("previous") - F.col("log_determinant") < TOLERANCE
    return (
        _invert_covariance(estimates, len(min_stds))
        .withColumn("done", has_converged)
        .drop("previous")
    )


def _moments(min_stds: Mapping[str, float]) -> dict[str, str]:
    columns = list(enumerate(min_stds))
    products = {f"m{i}_{j}": f"{a} * {b}" for i, a in columns for j, b in columns[i:]}
    return {f"m{i}": column for i, column in columns} | products


def _centre(min_stds: Mapping[str, float]) -> str:
    return f"array({', '.join(f'm{i}' for i in range(len(min_stds)))})"


def _covariance(min_stds: Mapping[str, float], factor: float) -> str:
    """Build SQL for the moments' covariance times `factor`, plus diagonal squared `min_stds`."""
    dim = len(min_stds)
    products = ", ".join(
        f"m{min(i, j)}_{max(i, j)}" for i in range(dim) for j in range(dim)
    )
    min_variances = ", ".join(double(std**2) for std in min_stds.values())
    row, column = f"int(i DIV {dim})", f"i % {dim}"
    return f"""transform(array({products}), (product, i) ->
        {double(factor)} * (product - {_centre(min_stds)}[{row}] * {_centre(min_stds)}[{column}])
        + if({row} = {column}, array({min_variances})[{row}], 0D))"""


def _invert_covariance(estimates: DataFrame, dim: int) -> DataFrame:
    """Replace `covariance` with `precision` and `log_determinant` by Gauss-Jordan elimination."""
    pivot = f"state.precision[k * {dim} + k]"
    pivot_row_entry = f"state.precision[k * {dim} + i % {dim}]"
    pivot_column_entry = f"state.precision[i - i % {dim} + k]"
    inversion = f"""
        aggregate(
            sequence(0, {dim - 1}),
            named_struct('precision', covariance, 'log_determinant', 0D),
            (state, k) -> named_struct(
                'precision', transform(state.precision, (entry, i) -> CASE
                    WHEN i = k * {dim} + k THEN 1 / entry
                    WHEN i DIV {dim} = k THEN entry / {pivot}
                    WHEN i % {dim} = k THEN -entry / {pivot}
                    ELSE entry - {pivot_column_entry} * {pivot_row_entry} / {pivot}
                END),
                'log_determinant', state.log_determinant + ln({pivot})))
    """
    return estimates.selectExpr("*", f"inline(array({inversion}))").drop("covariance")


def _consistency_factor(dim: int, support: float) -> float:
    """Return the ratio of the covariance of normal data to that of its central `support` fraction.

    Uses the Wilson-Hilferty approximation: the cube root of a chi-square variable is normal.
    """

    def chi2_cube_root(dof: int) -> NormalDist:
        variance = 2 / (9 * dof)
        return NormalDist(1 - variance, variance**0.5) * dof ** (1 / 3)

    return support / chi2_cube_root(dim + 2).cdf(chi2_cube_root(dim).inv_cdf(support))
