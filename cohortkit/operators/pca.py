"""Principal component analysis (PCA) of standardised features, for 2D customer visualisation."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.frames import create_local_df
from cohortkit.functions.sql import dot_product
from cohortkit.model import Scaler
from cohortkit.operators.scaling import fit_scaler, with_scaled_features


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components as unit vectors in scaled feature space, by descending variance.

    `variance_ratios` holds each component's explained variance ratio, or None if the total
    variance is zero.
    """

    scaler: Scaler
    row_count: int
    loadings: list[list[float]]
    variance_ratios: list[float | None]

    @property
    def names(self) -> list[str]:
        return [f"pc{number}" for number in range(1, len(self.loadings) + 1)]

    @property
    def variance_explained(self) -> float | None:
        return (
            None
            if None in self.variance_ratios
            else min(sum(self.variance_ratios), 1.0)
        )


def fit_pca(
    df: DataFrame,
    features: Sequence[str],
    num_components: int = 2,
    scaler: Scaler | None = None,
) -> PrincipalComponents:
    """Fit the top components, orienting each so that its largest-magnitude loading is positive.

    Spark aggregates the covariance matrix, whose size depends only on the number of features.
    Pass a `scaler` already fitted on the same rows to save a scan.
    """
    scaler = scaler or fit_scaler(df, features)[0]
    scaled_df, scaled_cols = with_scaled_features(df, scaler)
    pairs = itertools.combinations_with_replacement(scaled_cols, 2)
    sums_sql = ", ".join(f"coalesce(sum({a} * {b}), 0D)" for a, b in pairs)
    row_count, product_sums = scaled_df.selectExpr(
        "count(*)", f"array({sums_sql})"
    ).first()
    scatter_matrix = np.zeros((len(scaled_cols), len(scaled_cols)))
    scatter_matrix[np.triu_indices(len(scaled_cols))] = product_sums

    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix, UPLO="U")
    eigenvalues, eigenvectors = (
        eigenvalues[::-1].clip(min=0),
        eigenvectors.T[::-1][:num_components],
    )
    top_loadings = eigenvectors[
        np.arange(len(eigenvectors)), np.abs(eigenvectors).argmax(axis=1)
    ]
    total = float(eigenvalues.sum())
    ratios = [
        float(value) / total if total else None
        for value in eigenvalues[:num_components]
    ]
    loadings = eigenvectors * np.sign(top_loadings)[:, None]
    return PrincipalComponents(scaler, row_count, loadings.tolist(), ratios)


def project(df: DataFrame, components: PrincipalComponents) -> DataFrame:
    """Project each row onto the components, appending the columns `pc1`, `pc2` and so on."""
    scaled_df, scaled_cols = with_scaled_features(df, components.scaler)
    projection_exprs = (
        f"{dot_product(scaled_cols, loading)} AS {name}"
        for name, loading in zip(components.names, components.loadings)
    )
    return scaled_df.selectExpr("*", *projection_exprs).drop(*scaled_cols)


def explained_variance_table(
    spark: SparkSession, components: PrincipalComponents
) -> DataFrame:
    """Return the individual and cumulative explained variance ratio of each component."""
    rows, cumulative_ratio = [], 0.0
    for number, ratio in enumerate(components.variance_ratios, start=1):
        cumulative_ratio = None if ratio is None else min(cumulative_ratio + ratio, 1.0)
        rows.append((number, ratio, cumulative_ratio))
    return create_local_df(
        spark, rows, "component int, variance_ratio double, cumulative_ratio double"
    )


def scatter_grid(projected_df: DataFrame, cell_size: float) -> DataFrame:
    """Bin `pc1` and `pc2` into a square grid and count customers per segment and cell."""
    return projected_df.groupBy(
        "segment_id",
        F.floor(F.col("pc1") / cell_size).alias("cell_x"),
        F.floor(F.col("pc2") / cell_size).alias("cell_y"),
    ).agg(F.count("*").alias("customers"))
