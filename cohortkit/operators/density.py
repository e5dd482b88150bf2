"""Exact density-based clustering (DBSCAN; Ester, Kriegel, Sander and Xu, 1996).

Rows with identical features are deduplicated into one weighted point. Tasks count neighbours and
build local clusters; the counts are then summed and the clusters merged via connected components.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.sql import quoted
from cohortkit.operators.graphs import connected_components
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.neighbours import choose_grid_axes, summarise_neighbours
from cohortkit.operators.pca import fit_pca, project
from cohortkit.operators.scaling import standardize
from cohortkit.sources.folder import Store, materialize, scratch_tables

BLOCK_ROWS = 50_000


def dbscan(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    radius_fn: Callable[[int], float],
    min_neighbours: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run DBSCAN and return each row's `key` (a unique bigint), `role` and `cluster_id`.

    Two rows are neighbours if their standardised features are at most `radius_fn(row_count)`
    apart. A row is 'core' if it has at least `min_neighbours` neighbours, including itself. Other
    rows are 'border' if they have a core neighbour and 'noise' otherwise. A cluster's id is its
    smallest core key. Border rows take the smallest cluster id among their core neighbours, and
    noise rows get null.
    """
    pca = fit_pca(df, features, len(features))
    radius = radius_fn(max(pca.row_count, 1))
    axes = choose_grid_axes(pca, radius)
    scaled = standardize(project(df, pca), pca.scaler)
    grouped = scaled.groupBy(*map(quoted, features), *axes)
    with scratch_tables(df.sparkSession) as store:
        points = store(
            grouped.agg(F.min(key).alias("point"), F.count("*").alias("weight"))
        )
        neighbour_summary = store(
            summarise_neighbours(
                points, features, axes, radius, min_neighbours, block_rows, store
            )
        )
        members = _label_cluster_members(
            points, neighbour_summary, min_neighbours, store
        )
        labelled = (
            points.drop(*axes).join(members, "point", "left").fillna("noise", ["role"])
        )
        labelled = materialize(labelled)

    # A point with weight 1 already has its row's key, so only duplicates need to be joined back.
    unique_rows = labelled.filter("weight = 1").select(
        F.col("point").alias(key), "role", "cluster_id"
    )
    duplicate_rows = lookup_join(
        scaled, labelled.filter("weight > 1"), features, "inner"
    )
    return unique_rows.union(duplicate_rows.select(*unique_rows.columns))


def _label_cluster_members(
    points: DataFrame, neighbour_summary: DataFrame, min_neighbours: int, store: Store
) -> DataFrame:
    """Return the `role` and `cluster_id` of every non-noise `point`."""
    counts = neighbour_summary.filter("other IS NULL").unionByName(
        points.selectExpr("point", "weight AS found"), allowMissingColumns=True
    )
    # Represent each core point by its smallest root across all of its tiles.
    core_points = store(
        counts.groupBy("point")
        .agg(F.sum("found").alias("found"), F.min("root").alias("root"))
        .filter(f"found >= {min_neighbours}")
        .selectExpr("point", "coalesce(root, point) AS anchor")
    )
    pairs = store(
        neighbour_summary.filter("other IS NOT NULL")
        .join(core_points, "point", "left")
        .join(core_points.toDF("other", "other_anchor"), "other", "left")
        .filter("anchor IS NOT NULL OR other_anchor IS NOT NULL")
        .filter("anchor IS DISTINCT FROM other_anchor")
        .select("point", "anchor", "other", "other_anchor")
    )
    root_edges = (
        neighbour_summary.filter("root IS NOT NULL")
        .join(core_points, "point")
        .select("anchor", "root")
    )
    edges = root_edges.union(pairs.select("anchor", "other_anchor")).toDF("a", "b")
    clusters = store(connected_components(edges, store=store)).toDF(
        "anchor", "cluster_id"
    )

    border_points = pairs.filter("anchor IS NULL OR other_anchor IS NULL").selectExpr(
        "if(anchor IS NULL, point, other)", "coalesce(anchor, other_anchor)", "'border'"
    )
    point_anchors = core_points.withColumn("role", F.lit("core")).union(border_points)
    return (
        lookup_join(point_anchors, clusters, ["anchor"])
        .groupBy("point", "role")
        .agg(F.min(F.coalesce("cluster_id", "anchor")).alias("cluster_id"))
    )
