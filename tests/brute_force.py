"""NumPy reference implementations of the models, for tables that fit in memory."""

import numpy as np
import pandas as pd

from cohortkit.plans.members_sql import COMPLETE_PROFILES_CTE, nearest_segment_sql
from cohortkit.schema import FEATURES
from tests.compare import connect


def members(data_dir: str, model: str = "current") -> pd.DataFrame:
    """Return complete profiles with their segment under a stored model, indexed by customer."""
    query = f"WITH {COMPLETE_PROFILES_CTE} {nearest_segment_sql('complete', model)} ORDER BY customer_id"
    return connect(data_dir).sql(query).df().set_index("customer_id")


def to_feature_matrix(df: pd.DataFrame, features=FEATURES) -> np.ndarray:
    return df[list(features)].to_numpy(float)


def standardize_points(points: np.ndarray) -> np.ndarray:
    is_constant = np.ptp(points, axis=0) == 0
    return (points - points.mean(axis=0)) / np.where(is_constant, 1, points.std(axis=0))


def distances_from(point: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - point).sum(axis=1))


def silhouette_samples(
    points: np.ndarray, labels: np.ndarray, power: int = 1
) -> np.ndarray:
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for row, label in enumerate(labels):
        if sizes[label] > 1:
            sums = np.bincount(labels, distances_from(points[row], points) ** power)
            a = sums[label] / (sizes[label] - 1)
            b = np.delete(sums / sizes, label).min()
            scores[row] = (b - a) / max(a, b) if a or b else 0
    return scores


def mean_silhouettes(points: np.ndarray, *labellings: np.ndarray) -> list[float]:
    """Return the exact mean silhouette per labelling, computing pairwise distances in blocks."""
    centred = points - points.mean(axis=0)
    squared_norms = np.square(centred).sum(axis=1)
    ones = np.ones(len(points))
    left = np.column_stack([centred, squared_norms, ones]).astype(np.float32)
    right = np.vstack([-2 * centred.T, ones, squared_norms]).astype(np.float32)
    memberships = [
        np.equal.outer(np.array(labels), np.unique(labels)) for labels in labellings
    ]
    one_hot = np.hstack(memberships).astype(np.float32)
    blocks = np.array_split(left, len(points) // 64 + 1)
    distance_sums = np.vstack(
        [np.sqrt(np.abs(block @ right)) @ one_hot for block in blocks]
    )
    means = []
    for is_member in memberships:
        cluster_sums, distance_sums = np.hsplit(distance_sums, [is_member.shape[1]])
        sizes = is_member.sum(axis=0)
        a = cluster_sums[is_member] / np.maximum(is_member @ sizes - 1, 1)
        b = np.where(is_member, np.inf, cluster_sums / sizes).min(axis=1)
        means.append(
            float(np.mean((is_member @ sizes > 1) * (b - a) / np.maximum(a, b)))
        )
    return means


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    sizes = np.bincount(labels)
    sums = np.column_stack([np.bincount(labels, column) for column in points.T])
    return sums[sizes > 0] / sizes[sizes > 0, None]


def nearest_centre_labels(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(centres).sum(axis=1) - 2 * points @ centres.T, axis=1)


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    _, cluster_indices = np.unique(labels, return_inverse=True)
    return float(
        np.square(points - cluster_means(points, labels)[cluster_indices]).sum()
    )


def best_kmeans_labels(points: np.ndarray, k: int, n_init: int = 10) -> np.ndarray:
    """Run K-Means to convergence `n_init` times and return the labels with the lowest inertia."""
    rng, labellings = np.random.default_rng(7), []
    for _ in range(n_init):
        centres = [rng.choice(points)]
        while len(centres) < k:
            weights = (
                np.min([distances_from(centre, points) for centre in centres], axis=0)
                ** 2
            )
            centres.append(rng.choice(points, p=weights / weights.sum()))
        previous, labels = None, nearest_centre_labels(points, np.array(centres))
        while not np.array_equal(previous, labels):
            previous, labels = labels, nearest_centre_labels(
                points, cluster_means(points, labels)
            )
        labellings.append(labels)
    return min(labellings, key=lambda labels: inertia(points, labels))


def assert_near_optimal_clustering(
    points: np.ndarray, labels: np.ndarray, k: int, rel_tol: float = 0.02
) -> None:
    """Assert that `labels` are a converged K-Means fit with inertia near the best of ten runs."""
    unique_labels, cluster_indices = np.unique(labels, return_inverse=True)
    assert len(unique_labels) == k
    assert (
        np.mean(
            nearest_centre_labels(points, cluster_means(points, labels))
            == cluster_indices
        )
        >= 0.99
    )
    assert inertia(points, labels) <= (1 + rel_tol) * inertia(
        points, best_kmeans_labels(points, k)
    )


def mixture_em_step(
    points: np.ndarray, responsibilities: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one Gaussian mixture EM step and return the posteriors and mean log-likelihood."""
    log_probs = []
    for weights in responsibilities.T:
        centred = points - np.average(points, axis=0, weights=weights)
        covariance = (centred.T * weights) @ centred / weights.sum()
        covariance += 1e-6 * np.eye(points.shape[1])
        squared_mahalanobis = (centred @ np.linalg.inv(covariance) * centred).sum(
            axis=1
        )
        log_determinant = np.linalg.slogdet(2 * np.pi * covariance)[1]
        log_probs.append(
            np.log(weights.mean()) - (squared_mahalanobis + log_determinant) / 2
        )
    log_likelihoods = np.logaddexp.reduce(log_probs, axis=0)
    return np.exp(log_probs - log_likelihoods).T, float(log_likelihoods.mean())


def principal_components(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and explained variance ratios of the first two principal components."""
    scaled = standardize_points(points)
    _, singular_values, components = np.linalg.svd(scaled, full_matrices=False)
    oriented = [row * np.sign(row[np.abs(row).argmax()]) for row in components[:2]]
    return (
        scaled @ np.transpose(oriented),
        singular_values[:2] ** 2 / np.square(singular_values).sum(),
    )


def dbscan_clusters(
    ids: np.ndarray, points: np.ndarray, radius: float, min_neighbours: int
) -> list[tuple]:
    neighbours = [
        np.flatnonzero(distances_from(point, points) <= radius) for point in points
    ]
    is_core = np.array([len(rows) >= min_neighbours for rows in neighbours])
    core_labels = {}
    for start in np.argsort(ids):
        frontier = {start} if is_core[start] and start not in core_labels else set()
        while frontier:
            core_labels.update(dict.fromkeys(frontier, int(ids[start])))
            reachable = np.unique(np.concatenate([neighbours[row] for row in frontier]))
            frontier = set(reachable[is_core[reachable]]) - core_labels.keys()
    result = []
    for row, rows in enumerate(neighbours):
        cluster_id = min(
            (core_labels[other] for other in rows[is_core[rows]]), default=None
        )
        role = "core" if is_core[row] else "noise" if cluster_id is None else "border"
        result.append((int(ids[row]), role, cluster_id))
    return result
