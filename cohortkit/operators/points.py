"""Scaled feature vectors, cached on the executors for iterative model fitting."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from cohortkit.frames import cached, collect_summary, ensure_parallelism
from cohortkit.functions.sql import quoted
from cohortkit.model import Scaler
from cohortkit.operators.arrays import to_matrix
from cohortkit.operators.scaling import with_scaled_features

# Above this many partitions, partial results are aggregated in Spark before being collected.
DIRECT_PARTIALS = 256

_PARTIAL_SCHEMA = StructType().add("sums", ArrayType(DoubleType()))
_LEADER_SCHEMA = (
    StructType().add("race", LongType()).add("leader", ArrayType(DoubleType()))
)


class Points:
    """Feature vectors backed by a DataFrame's `feature_cols`. Each method runs one full scan."""

    def __init__(self, df: DataFrame, feature_cols: list[str]):
        self._df = df
        self._coordinates = feature_cols
        self._matrix = df.select(*feature_cols)
        self._partitions = df.rdd.getNumPartitions()
        self.dimensions = len(feature_cols)

    def total(self, statistic_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply `statistic_fn` to each batch of points and sum the resulting 1D vectors."""
        feature_cols = self._coordinates
        size = len(statistic_fn(np.empty((0, len(feature_cols)))))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                (statistic_fn(to_matrix(b, feature_cols)) for b in batches),
                np.zeros(size),
            )
            yield pa.record_batch({"sums": pa.array([sums], pa.list_(pa.float64()))})

        partials_df = self._matrix.mapInArrow(sum_partition, _PARTIAL_SCHEMA)
        if self._partitions <= DIRECT_PARTIALS:
            return sum(
                (np.array(row.sums) for row in partials_df.collect()), np.zeros(size)
            )
        totals_df = partials_df.select(F.posexplode("sums")).groupBy("pos").sum("col")
        return np.array([total for _, total in sorted(collect_summary(totals_df))])

    def draw(
        self, weight_fn: Callable[[np.ndarray], list[np.ndarray]], salts: list[int]
    ) -> list[np.ndarray | None]:
        """Sample one point per salt in proportion to its weight, or None if all weights are 0.

        `weight_fn` returns one weight vector per salt. Each row's hash (`ticket`) and the salt
        determine an exponentially distributed sort key whose rate is the row's weight. The row
        with the smallest key is selected, so the result does not depend on partitioning.
        """
        feature_cols = self._coordinates

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            best = [[np.inf]] * len(salts)
            for batch in filter(len, batches):
                points = to_matrix(batch, feature_cols)
                row_hashes = np.asarray(batch["ticket"])
                for i, (salt, weights) in enumerate(zip(salts, weight_fn(points))):
                    with np.errstate(divide="ignore", over="ignore"):
                        sort_keys = (
                            -np.log(_splitmix64_uniform(row_hashes, salt)) / weights
                        )
                    best[i] = min(
                        best[i], [sort_keys.min(), *points[sort_keys.argmin()]]
                    )
            yield pa.record_batch({"race": np.arange(len(salts)), "leader": best})

        candidates_df = self._df.mapInArrow(sample_partition, _LEADER_SCHEMA)
        if self._partitions > DIRECT_PARTIALS:
            candidates_df = candidates_df.groupBy("race").agg(F.min("leader"))
        best_by_draw = dict(sorted(candidates_df.collect(), reverse=True))
        samples = (best_by_draw.get(i, [np.inf]) for i in range(len(salts)))
        return [
            np.array(point) if sort_key < np.inf else None
            for sort_key, *point in samples
        ]


@contextmanager
def scaled_points(
    rows: DataFrame, scaler: Scaler, key: str | None = None, seed: int = 0
) -> Iterator[Points]:
    """Scale and cache `rows`. When sampling, rows with the same features and `key` count once."""
    scaled_df, scaled_cols = with_scaled_features(rows, scaler)
    hash_cols = [*scaler.features, key] if key else scaler.features
    row_hash = F.xxhash64(F.lit(seed), *map(quoted, hash_cols)).alias("ticket")
    with cached(ensure_parallelism(scaled_df.select(*scaled_cols, row_hash))) as df:
        yield Points(df, scaled_cols)


def _splitmix64_uniform(row_hashes: np.ndarray, salt: int) -> np.ndarray:
    """Map each row hash to a uniform value in the open interval (0, 1) using SplitMix64."""
    bits = row_hashes.view(np.uint64) + salt * 0x9E3779B97F4A7C15 % 2**64
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return ((bits >> 12) + 0.5) / 2**52
