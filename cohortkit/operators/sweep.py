"""Comparison of clusterings of the same dataset, used to choose the number of segments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortkit.frames import create_local_df
from cohortkit.functions.sql import quoted
from cohortkit.operators.kmeans import Clustering
from cohortkit.operators.silhouette_bounds import METHOD, estimate_silhouettes

_SCORES_SCHEMA = "k int, inertia double, silhouette double, silhouette_error double, silhouette_method string"


def sweep_scores(
    df: DataFrame, clusterings: Mapping[int, Clustering], tolerance: float
) -> DataFrame:
    """Return the inertia and estimated silhouette for each cluster count `k`.

    The silhouette uses unscaled features and is within `silhouette_error` of the exact value.
    """
    scores = estimate_silhouettes(
        df, [fit.model for fit in clusterings.values()], tolerance
    )
    rows = [
        (k, clusterings[k].inertia, *score, METHOD)
        for k, score in zip(clusterings, scores)
    ]
    return create_local_df(df.sparkSession, rows, _SCORES_SCHEMA)


def cluster_profiles(
    spark: SparkSession, clusterings: Mapping[int, Clustering]
) -> DataFrame:
    """Return the size and feature means of every cluster for each cluster count `k`."""
    features = next(iter(clusterings.values())).model.features
    rows = [
        (k, cluster, size, *clustering.means[cluster].values())
        for k, clustering in clusterings.items()
        for cluster, size in sorted(clustering.sizes.items())
    ]
    feature_ddl = ", ".join(f"{quoted(feature)} double" for feature in features)
    return create_local_df(
        spark, rows, f"k int, cluster_no int, customers bigint, {feature_ddl}"
    )
