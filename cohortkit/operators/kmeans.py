"""Euclidean K-Means in which every step, including initialisation, is a full pass over the data.

Table scans dominate the cost at scale, so all restarts and all values of k share each pass, and
momentum speeds up the slow final phase of convergence. MLlib's estimator has no restarts, cannot
start from given centres and scans the table separately for every fit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.frames import collect_summary
from cohortkit.model import Scaler, SegmentModel
from cohortkit.operators.arrays import nearest_centre_indices
from cohortkit.operators.assignment import assign
from cohortkit.operators.catalog import ids_by_spend_rank
from cohortkit.operators.points import Points, scaled_points
from cohortkit.operators.scaling import fit_scaler
from cohortkit.settings import DEFAULTS, Settings

NUM_INITS = 10
# Centres have converged when the sum of their squared shifts is at most this value.
CONVERGENCE_TOLERANCE = 1e-4

# Successive halving: drop the worse half of the remaining initialisations at this interval.
_PASSES_PER_HALVING = 4
_MOMENTUM = 0.7


class TooFewRowsError(ValueError):
    """Raised when there are fewer distinct rows than clusters."""


@dataclass(frozen=True)
class Clustering:
    """A fitted model, with each cluster's size and unscaled feature means.

    `inertia` is the within-cluster sum of squared distances to the mean, in scaled units.
    """

    model: SegmentModel
    sizes: Mapping[int, int]
    means: Mapping[int, Mapping[str, float]]
    inertia: float

    def renumbered(self, new_ids: Mapping[int, int]) -> "Clustering":
        def rekey(values: Mapping) -> dict:
            return {new_ids[cluster]: value for cluster, value in values.items()}

        model = replace(self.model, centres=rekey(self.model.centres))
        return Clustering(model, rekey(self.sizes), rekey(self.means), self.inertia)


class RefinementResult(NamedTuple):
    """A model with updated centres, its segment sizes and the number of iterations run."""

    model: SegmentModel
    sizes: Mapping[int, int]
    iterations: int


class LloydStep(NamedTuple):
    """The result of assigning every row to the nearest of `centres`."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    @property
    def is_settled(self) -> bool:
        return np.square(self.means - self.centres).sum() <= CONVERGENCE_TOLERANCE


@dataclass
class _FitState:
    """The state of one initialisation for `k` clusters. `centres` is the input to its next pass."""

    k: int
    start: int
    centres: np.ndarray
    last: LloydStep | None = None
    is_done: bool = False

    def advance(self, step: LloydStep) -> None:
        """Update the centres to the means, adding momentum while they move in the same direction.

        Centres of empty clusters are dropped and later reseeded. The fit finishes after two
        consecutive converged passes, so that its last step describes the saved centres.
        """
        self.centres = step.means[step.sizes > 0]
        if len(self.centres) < self.k:
            return
        previous, self.last = self.last, step
        if previous and step.is_settled:
            self.is_done = previous.is_settled
        elif previous and step.inertia < previous.inertia:
            shift = step.means - previous.means
            if np.vdot(shift, step.means - step.centres) > 0:
                self.centres = step.means + _MOMENTUM * shift


def fit_clusterings(
    rows: DataFrame,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    settings: Settings = DEFAULTS,
    key: str | None = None,
    if_possible: Sequence[int] = (),
    scaler: Scaler | None = None,
) -> dict[int, Clustering]:
    """Standardise `rows` and fit one clustering for each k in `cluster_counts`.

    Clusters are numbered from 0 by descending mean `total_spend`, a required column. No cluster is
    empty: too few distinct rows raise `TooFewRowsError`, except for the optional counts in
    `if_possible`, which are skipped. Initial centres are sampled by a hash of the features and
    `key`, so results do not depend on row order or partitioning. Pass `scaler` to reuse one
    already fitted to `rows`.
    """
    if not features:
        raise ValueError("There are no features to cluster on")
    scaler = scaler or fit_scaler(rows, features)[0]
    with scaled_points(rows, scaler, key, settings.seed) as points:
        steps = fit_best_clusterings(
            points, cluster_counts, settings.max_iterations, if_possible
        )

    clusterings = {}
    for k, step in steps.items():
        centres = dict(enumerate(map(tuple, step.centres.tolist())))
        clustering = Clustering(
            SegmentModel(
                f"kmeans_{k}", scaler, centres, int(step.sizes.sum()), settings.as_of
            ),
            dict(enumerate(step.sizes.tolist())),
            dict(enumerate(map(scaler.unscale, step.means))),
            step.inertia,
        )
        clusterings[k] = clustering.renumbered(_spend_ranks(rows, clustering))
    return clusterings


def fit_best_clusterings(
    points: Points,
    cluster_counts: Sequence[int],
    max_iterations: int,
    if_possible: Sequence[int] = (),
) -> dict[int, LloydStep]:
    """Return the final step of the best of `NUM_INITS` fits for each cluster count."""
    seeds = _seeds(points, max([*cluster_counts, *if_possible]))
    num_distinct = len(seeds[0])
    if num_distinct < max(cluster_counts):
        count_text = f"only {num_distinct} distinct" if num_distinct else "no"
        raise TooFewRowsError(
            f"There are {count_text} rows to form {max(cluster_counts)} clusters"
        )
    fits_by_k = {
        k: [_FitState(k, init_id, centres[:k]) for init_id, centres in enumerate(seeds)]
        for k in sorted({*cluster_counts, *if_possible})
        if k <= num_distinct
    }
    for iteration in range(1, max_iterations + 1):
        active_fits = [
            fit for fits in fits_by_k.values() for fit in fits if not fit.is_done
        ]
        if not active_fits:
            break
        _reseed_empty_clusters(points, active_fits, iteration)
        for fit, step in zip(
            active_fits, _lloyd_pass(points, [fit.centres for fit in active_fits])
        ):
            fit.advance(step)
        for fits in fits_by_k.values():
            # Round to float32 so that summation order cannot break ties between equivalent fits.
            fits.sort(
                key=lambda f: (
                    np.float32(f.last.inertia if f.last else np.inf),
                    f.start,
                )
            )
            if iteration % _PASSES_PER_HALVING == 0:
                del fits[max(len(fits) // 2, 1) :]
    if failed_counts := [k for k, fits in fits_by_k.items() if fits[0].last is None]:
        raise TooFewRowsError(
            f"The rows lie too close together to form {failed_counts[0]} clusters"
        )
    return {k: fits[0].last for k, fits in fits_by_k.items()}


def with_standard_ids(clustering: Clustering) -> Clustering:
    """Map the spend ranks from `fit_clusterings` to the catalogue's segment ids."""
    return clustering.renumbered(
        dict(enumerate(ids_by_spend_rank(len(clustering.sizes))))
    )


def refine_model(
    rows: DataFrame, model: SegmentModel, max_iterations: int
) -> RefinementResult:
    """Warm-start Lloyd iterations from a model's centres, preserving its scaler and segment ids."""
    centres = np.array([model.centres[segment] for segment in model.segment_ids])
    with scaled_points(rows, model.scaler) as points:
        for iterations in range(1, max_iterations + 1):
            (step,) = _lloyd_pass(points, [centres])
            centres = step.means
            if step.is_settled:
                break
    sizes = dict(zip(model.segment_ids, step.sizes.tolist()))
    new_centres = dict(zip(model.segment_ids, map(tuple, centres.tolist())))
    refined = replace(model, centres=new_centres, training_rows=sum(sizes.values()))
    return RefinementResult(refined, sizes, iterations)


def _seeds(points: Points, count: int) -> list[np.ndarray]:
    """Sample up to `count` distinct rows as initial centres for each initialisation.

    Uses k-means++ (Arthur and Vassilvitskii, 2007). The first k rows seed the fit with k clusters,
    so each fit is independent of the other cluster counts requested.
    """
    seeds = [np.empty((0, points.dimensions))] * NUM_INITS
    for num_sampled in range(count):
        extended = _sample_next_centre(
            points,
            seeds,
            [num_sampled * NUM_INITS + init_id for init_id in range(NUM_INITS)],
        )
        if any(len(centres) == num_sampled for centres in extended):
            break
        seeds = extended
    return seeds


def _reseed_empty_clusters(
    points: Points, fits: Sequence[_FitState], iteration: int
) -> None:
    """Sample replacement centres for fits that dropped an empty cluster."""
    for _ in range(max(fit.k - len(fit.centres) for fit in fits)):
        incomplete = [fit for fit in fits if len(fit.centres) < fit.k]
        salts = [-iteration * NUM_INITS - fit.start for fit in incomplete]
        for fit, centres in zip(
            incomplete,
            _sample_next_centre(points, [fit.centres for fit in incomplete], salts),
        ):
            fit.centres = centres


def _sample_next_centre(
    points: Points, centre_sets: list[np.ndarray], salts: list[int]
) -> list[np.ndarray]:
    """Extend each set with a sampled row, weighted by squared distance to its nearest centre.

    A set is returned unchanged if every row coincides with one of its centres.
    """

    def compute_weights(batch: np.ndarray) -> list[np.ndarray]:
        return [
            (
                np.min(
                    [np.square(batch - centre).sum(axis=1) for centre in centres],
                    axis=0,
                )
                if len(centres)
                else np.ones(len(batch))
            )
            for centres in centre_sets
        ]

    return [
        centres if row is None else np.vstack([centres, row])
        for centres, row in zip(centre_sets, points.draw(compute_weights, salts))
    ]


def _lloyd_pass(points: Points, centre_sets: Sequence[np.ndarray]) -> list[LloydStep]:
    """Run one Lloyd iteration for every set of centres in a single pass over the data."""

    def aggregate_batch(batch: np.ndarray) -> np.ndarray:
        augmented = np.asfortranarray(np.column_stack([np.ones(len(batch)), batch]))
        totals = (
            _cluster_totals(nearest_centre_indices(batch, c), augmented, len(c)).ravel()
            for c in centre_sets
        )
        return np.concatenate([[np.square(batch).sum()], *totals])

    lengths = [1] + [centres.size + len(centres) for centres in centre_sets]
    (sum_squares,), *results = np.split(
        points.total(aggregate_batch), np.cumsum(lengths)[:-1]
    )
    steps = []
    for centres, result in zip(centre_sets, results):
        totals = result.reshape(len(centres), -1)
        sizes = totals[:, 0]
        means = _cluster_means(totals, centres)
        inertia = max(float(sum_squares - sizes @ np.square(means).sum(axis=1)), 0.0)
        steps.append(LloydStep(centres, sizes.astype(np.int64), means, inertia))
    return steps


def _cluster_totals(labels: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.column_stack([np.bincount(labels, column, count) for column in values.T])


def _cluster_means(totals: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute means from rows of (size, coordinate sums). Empty clusters keep their centres."""
    sizes = totals[:, :1]
    return np.divide(
        totals[:, 1:], sizes, out=centres.astype(np.float64), where=sizes > 0
    )


def _spend_ranks(rows: DataFrame, clustering: Clustering) -> dict[int, int]:
    if "total_spend" in clustering.model.features:
        spend = {
            cluster: means["total_spend"] for cluster, means in clustering.means.items()
        }
    else:
        clusters = assign(rows, clustering.model, "_cluster").groupBy("_cluster")
        spend = dict(collect_summary(clusters.agg(F.avg("total_spend"))))
    ranked = sorted(spend, key=lambda cluster: (-spend[cluster], cluster))
    return {cluster: rank for rank, cluster in enumerate(ranked)}
