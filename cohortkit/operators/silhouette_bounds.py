"""Linear-time estimation of the mean Euclidean silhouette, with a guaranteed error bound.

Rows are aggregated by segment and grid cell. A row's mean distance to the rows in a cell is bounded
below by its distance to their centroid, and above by its root mean squared distance to them, which
is derived from their variance. This bounds every row's silhouette. The grid is refined until the
mean bounds are within tolerance.
"""

import logging
import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.frames import collect_summary, ensure_parallelism
from cohortkit.functions.sql import double, quoted
from cohortkit.model import SegmentModel
from cohortkit.operators.arrays import nearest_centre_indices
from cohortkit.operators.assignment import stack_views
from cohortkit.operators.points import Points

METHOD = "distance bounds per grid cell"

# Maximum number of occupied cells for the initial grid and each refinement.
_CELL_BUDGETS = (1 << 8, 1 << 10, 1 << 12, 1 << 14)
_RESOLUTIONS = tuple(2.0**power for power in range(-2, 14))
_DISTANCES_PER_BLOCK = 1 << 16
# Distances computed by matrix multiplication lose half their significant digits near zero.
_ROUNDING_TOLERANCE = 1e-6

_log = logging.getLogger(__name__)


class Silhouette(NamedTuple):
    """The exact mean is within `error` of `value`. Both are None with fewer than two segments."""

    value: float | None
    error: float | None


class _GridSummary(NamedTuple):
    """Model parameters and statistics per segment and cell, centred on the global mean."""

    origin: np.ndarray
    scales: np.ndarray
    centres: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    # Row counts with shape (cells, segments), non-zero only in each cell's own segment column.
    members: np.ndarray


def estimate_silhouettes(
    df: DataFrame, models: Sequence[SegmentModel], tolerance: float
) -> list[Silhouette]:
    """Estimate each model's mean silhouette on unscaled features with no missing values.

    The error is at most `tolerance`, unless the data is spread evenly over so many dimensions that
    even the finest grid is too coarse. In that case, log a warning and return the larger error.
    """
    columns = list(map(quoted, models[0].features))
    variance_expr = " + ".join(f"var_pop({name})" for name in columns)
    rms_radius, *global_means = df.selectExpr(
        f"sqrt({variance_expr})", *(f"avg({c})" for c in columns)
    ).first()
    results = [Silhouette(None, None)] * len(models)
    if not rms_radius or not math.isfinite(rms_radius):
        return results
    centred_exprs = [
        f"({name} - {double(mean)})" for name, mean in zip(columns, global_means)
    ]

    def build_cell_id_expr(resolution: str) -> str:
        # Cells widen with distance from the mean, so long tails occupy only a few cells.
        bin_exprs = (
            f"rint(asinh({expr} / {double(rms_radius)}) * {resolution})"
            for expr in centred_exprs
        )
        return f"xxhash64({', '.join(bin_exprs)})"

    grids = df.withColumn("_resolution", F.explode(F.lit(list(_RESOLUTIONS))))
    occupied_cell_count = F.expr(
        f"approx_count_distinct({build_cell_id_expr('_resolution')}, 0.1)"
    )
    cell_counts = collect_summary(grids.groupBy("_resolution").agg(occupied_cell_count))
    selected_resolutions = {
        max(
            (res for res, num_cells in cell_counts if num_cells <= budget),
            default=_RESOLUTIONS[0],
        )
        for budget in _CELL_BUDGETS
    }

    coordinates = [f"x{axis}" for axis in range(len(columns))]
    points = Points(
        ensure_parallelism(df.selectExpr(*centred_exprs).toDF(*coordinates)),
        coordinates,
    )
    pending = list(range(len(models)))
    for resolution in sorted(selected_resolutions):
        summaries = _build_grid_summaries(
            df,
            [models[i] for i in pending],
            global_means,
            build_cell_id_expr(double(resolution)),
        )
        totals = points.total(partial(_sum_silhouette_bounds, summaries)).reshape(-1, 2)
        for index, summary, (low, high) in zip(pending, summaries, totals.tolist()):
            if summary.members.any(axis=0).sum() > 1:
                count = float(summary.members.sum())
                error = (high - low) / 2 / count + _ROUNDING_TOLERANCE
                results[index] = Silhouette((low + high) / 2 / count, error)
        pending = [
            index for index in pending if (results[index].error or 0) > tolerance
        ]
        if not pending:
            break
    for index in pending:
        _log.warning(
            "Silhouette of %s: error up to %.3f", models[index].name, results[index][1]
        )
    return results


def _build_grid_summaries(
    df: DataFrame,
    models: Sequence[SegmentModel],
    global_means: Sequence[float],
    cell_id_expr: str,
) -> list[_GridSummary]:
    columns = list(map(quoted, models[0].features))
    variance_expr = " + ".join(f"var_pop({name})" for name in columns)
    cell_stats_df = (
        stack_views(df, models, ["raw"])
        .groupBy("model", "segment_id", F.expr(cell_id_expr).alias("_cell"))
        .agg(F.count("*"), F.expr(variance_expr), *map(F.avg, columns))
    )
    cell_stats = np.array(collect_summary(cell_stats_df.drop("_cell")))
    summaries = []
    for index, model in enumerate(models):
        _, segments, sizes, variances, *means = cell_stats[cell_stats[:, 0] == index].T
        summaries.append(
            _GridSummary(
                np.subtract(model.scaler.means, global_means),
                np.array(model.scaler.scales),
                np.array([model.centres[segment] for segment in model.segment_ids]),
                np.transpose(means) - global_means,
                variances,
                (segments[:, None] == model.segment_ids) * sizes[:, None],
            )
        )
    return summaries


def _sum_silhouette_bounds(
    summaries: Sequence[_GridSummary], batch: np.ndarray
) -> np.ndarray:
    """Sum the lower and upper silhouette bounds over the batch for each model."""
    totals = np.zeros((len(summaries), 2))
    for total, summary in zip(totals, summaries):
        sizes = summary.members.sum(axis=0)
        if np.count_nonzero(sizes) < 2:
            continue
        labels = nearest_centre_indices(
            (batch - summary.origin) / summary.scales, summary.centres
        )
        distance_sums = _distance_sum_bounds(batch, summary)
        a = distance_sums[:, np.arange(len(batch)), labels] / np.maximum(
            sizes[labels] - 1, 1
        )
        is_other_segment = (sizes > 0) & (labels[:, None] != np.arange(len(sizes)))
        b = np.where(
            is_other_segment, distance_sums / np.maximum(sizes, 1), np.inf
        ).min(axis=2)
        # The lower bound pairs the minimum b with the maximum a; the upper bound does the reverse.
        bounds = (b - a[::-1]) / np.maximum(
            np.maximum(a[::-1], b), np.finfo(float).tiny
        )
        total += bounds[:, sizes[labels] > 1].sum(axis=1)
    return totals.ravel()


def _distance_sum_bounds(batch: np.ndarray, summary: _GridSummary) -> np.ndarray:
    """Return lower and upper bounds on each row's total distance to each segment's members."""
    augmented_rows = np.column_stack(
        [batch, np.square(batch).sum(axis=1), np.ones(len(batch))]
    )
    means = summary.means
    augmented_means = np.vstack(
        [-2 * means.T, np.ones(len(means)), np.square(means).sum(axis=1)]
    )
    distance_sums = np.empty((2, len(batch), summary.members.shape[1]))
    block_size = max(_DISTANCES_PER_BLOCK // len(means), 8)
    for start in range(0, len(batch), block_size):
        block = slice(start, start + block_size)
        sq_distances = np.abs(augmented_rows[block] @ augmented_means)
        distance_sums[0, block] = np.sqrt(sq_distances) @ summary.members
        sq_distances += summary.variances
        distance_sums[1, block] = (
            np.sqrt(sq_distances, out=sq_distances) @ summary.members
        )
    return distance_sums
