"""Soft clustering with a full-covariance Gaussian mixture, fitted by expectation maximisation.

MLlib's mixture is randomly initialised and does not regularise its covariances, so one large group
of identical profiles makes it singular. This implementation initialises from the best K-Means fit
and regularises the covariance diagonals. Every iteration is a full pass over the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortkit.functions.sql import dot_product, double
from cohortkit.model import Scaler
from cohortkit.operators.arrays import nearest_centre_indices
from cohortkit.operators.catalog import ids_by_spend_rank
from cohortkit.operators.kmeans import fit_best_clusterings
from cohortkit.operators.points import scaled_points
from cohortkit.operators.scaling import fit_scaler, with_scaled_features
from cohortkit.settings import DEFAULTS, Settings

_COVARIANCE_REGULARISATION = 1e-6
# A fit has converged when the mean L1 change in a row's probabilities between iterations is at
# most this value.
_TOLERANCE = 0.002


class _Gaussians(NamedTuple):
    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def whitening(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each component's whitening matrix and log weighted peak density.

        The log densities omit the constant shared by all components.
        """
        matrices = np.linalg.inv(np.linalg.cholesky(self.covariances))
        log_peaks = np.log(self.shares) + np.log(np.einsum("kii->ki", matrices)).sum(
            axis=1
        )
        return matrices, log_peaks


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture in scaled units. A component's index is its segment id."""

    scaler: Scaler
    gaussians: _Gaussians


def fit_mixture(
    df: DataFrame,
    features: Sequence[str],
    settings: Settings = DEFAULTS,
    key: str | None = None,
) -> Mixture:
    """Fit `settings.segment_count` Gaussians to all rows and number them by mean `total_spend`."""
    scaler, row_count = fit_scaler(df, features)
    k = settings.segment_count
    with scaled_points(df, scaler, key, settings.seed) as points:
        centres = fit_best_clusterings(points, [k], settings.max_iterations)[k].centres
        gaussians, previous = (
            _m_step(points.total(partial(_hard_assignment_moments, centres)), k),
            None,
        )
        for _ in range(settings.max_iterations):
            change, *moments = points.total(partial(_e_step, gaussians, previous))
            has_converged = previous is not None and change <= _TOLERANCE * row_count
            gaussians, previous = _m_step(np.array(moments), k), gaussians
            if has_converged:
                break

    spend_order = np.argsort(
        -gaussians.means[:, list(features).index("total_spend")], kind="stable"
    )
    id_order = spend_order[np.argsort(ids_by_spend_rank(k))]
    return Mixture(
        scaler, _Gaussians(*(parameter[id_order] for parameter in gaussians))
    )


def with_memberships(df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the most probable `segment_id`, and each segment's probability as `p0`, `p1`, ..."""
    scaled, scaled_cols = with_scaled_features(df, mixture.scaler)
    matrices, log_peaks = mixture.gaussians.whitening()
    segments = range(len(log_peaks))

    def build_log_density(segment: int) -> str:
        mean = mixture.gaussians.means[segment]
        offsets = [f"({x} - {double(centre)})" for x, centre in zip(scaled_cols, mean)]
        sq_dist = " + ".join(
            f"pow({dot_product(offsets, weights[: i + 1])}, 2)"
            for i, weights in enumerate(matrices[segment])
        )
        return f"{double(log_peaks[segment])} - 0.5D * ({sq_dist})"

    log_densities = ", ".join(map(build_log_density, segments))
    max_log_density = f"greatest({log_densities}, double('-inf'))"
    densities = [f"exp(_logs[{segment}] - _top)" for segment in segments]
    return (
        scaled.selectExpr(
            "*", f"array({log_densities}) AS _logs", f"{max_log_density} AS _top"
        )
        .selectExpr(
            "*",
            "array_position(_logs, _top) - 1 AS segment_id",
            *(
                f"{densities[segment]} / ({' + '.join(densities)}) AS p{segment}"
                for segment in segments
            ),
        )
        .drop(*scaled_cols, "_logs", "_top")
    )


def _posteriors(points: np.ndarray, gaussians: _Gaussians) -> np.ndarray:
    """Return posterior probabilities with shape (components, points)."""
    matrices, log_peaks = gaussians.whitening()
    whitened = matrices @ (points.T - gaussians.means[:, :, None])
    log_densities = (
        log_peaks[:, None] - np.einsum("kdn,kdn->kn", whitened, whitened) / 2
    )
    densities = np.exp(log_densities - log_densities.max(axis=0))
    return densities / densities.sum(axis=0)


def _hard_assignment_moments(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    return _moments(
        points, np.eye(len(centres))[:, nearest_centre_indices(points, centres)]
    )


def _moments(points: np.ndarray, memberships: np.ndarray) -> np.ndarray:
    """Return each component's weighted sum of outer products of (1, coordinates), flattened."""
    augmented = np.column_stack([np.ones(len(points)), points])
    return np.ravel(
        [(augmented.T * membership) @ augmented for membership in memberships]
    )


def _m_step(moments: np.ndarray, k: int) -> _Gaussians:
    matrix_size = math.isqrt(len(moments) // k)
    moments = moments.reshape(k, matrix_size, matrix_size)
    soft_counts = moments[:, 0, 0] + np.finfo(float).eps
    means = moments[:, 0, 1:] / soft_counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / soft_counts[:, None, None]
        - means[:, :, None] * means[:, None]
    )
    covariances += _COVARIANCE_REGULARISATION * np.eye(matrix_size - 1)
    return _Gaussians(soft_counts / soft_counts.sum(), means, covariances)


def _e_step(
    gaussians: _Gaussians, before: _Gaussians | None, batch: np.ndarray
) -> np.ndarray:
    memberships = _posteriors(batch, gaussians)
    change = (
        0.0
        if before is None
        else np.abs(memberships - _posteriors(batch, before)).sum()
    )
    return np.concatenate([[change], _moments(batch, memberships)])
