"""Executor-side NumPy helpers for operations that are inefficient as SQL expressions."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

import cohortkit.operators

# Pickle task functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(cohortkit.operators)

_TIE_TOLERANCE = 1e-13


def to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert `columns`, which must not contain nulls, to a (rows, columns) float64 matrix."""
    return np.array(
        [np.asarray(table[column]) for column in columns], dtype=np.float64
    ).T


def first_per_batch(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on `key`, keeping the first occurrence."""
    for batch in batches:
        yield batch.take(np.unique(batch[key], return_index=True)[1])


def nearest_centre_indices(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    scores = (-2 * centres) @ points.T
    scores += np.square(centres).sum(axis=1)[:, None]
    min_scores = scores.min(axis=0)
    # Treat scores within the rounding error of the matrix product as tied.
    min_scores += _TIE_TOLERANCE * (np.abs(min_scores) + 1)
    # With few centres, counting those before the nearest is several times faster than `argmin`.
    indices = np.zeros(len(points), np.int32)
    unassigned = np.ones(len(points), bool)
    for centre_scores in scores[:-1]:
        unassigned &= centre_scores > min_scores
        indices += unassigned
    return indices


def distance_factors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices where `left[i] @ right[j]` is the squared distance between points i and j.

    Points are centred first to limit precision loss with large coordinates. Squared norms are
    inflated by the rounding error bound so that distances are never negative.
    """
    centred = points - np.median(points, axis=0)
    error_bound = 2 * (points.shape[1] + 2) * np.finfo(np.float64).eps
    sq_norms = np.einsum("ij,ij->i", centred, centred) * (1 + error_bound)
    ones = np.ones(len(points))
    return np.column_stack([centred, sq_norms, ones]), np.column_stack(
        [-2 * centred, ones, sq_norms]
    )


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets containing `a[i]` and `b[i]` using vectorised union-find.

    `roots` maps each element to the smallest index in its set and is updated in place.
    """
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
