"""Tests for assignment, K-Means, mixture models, silhouettes and DBSCAN on synthetic points."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from cohortkit import Scaler, SegmentModel
from cohortkit.frames import create_local_df
from cohortkit.operators import kmeans
from cohortkit.operators.assignment import assign, inertia, stack_views
from cohortkit.operators.catalog import map_standard_segments
from cohortkit.operators.density import dbscan
from cohortkit.operators.mixture import fit_mixture, with_memberships
from cohortkit.operators.scaling import standardize
from cohortkit.operators.silhouette_bounds import estimate_silhouettes
from tests import brute_force
from tests.compare import assert_same_rows, collect_sorted_rows

FEATURE_COLUMNS = ("total_spend", "y", "z")
SINGLE_FEATURE_MODEL = SegmentModel(
    "line", Scaler(("x",), (10.0,), (2.0,)), {5: (-1.0,), 3: (1.0,), 9: (99.0,)}, 4
)


def create_points_df(spark, points, labels=None):
    labels = np.zeros(len(points), int) if labels is None else labels
    rows = [
        (row_id, int(label), *point)
        for row_id, (label, point) in enumerate(zip(labels, points))
    ]
    schema = "id long, segment_id long, total_spend double, y double, z double"
    return create_local_df(spark, rows, schema)


def generate_clusters(sizes, cluster_std=1.0):
    labels = np.repeat(range(len(sizes)), sizes)
    centroids = np.array([[5, 9, 0], [0, 0, 0], [10, 0, 8], [20, 20, 20]])
    return (
        centroids[labels]
        + np.random.default_rng(5).normal(0, cluster_std, (len(labels), 3)),
        labels,
    )


def test_ties_use_lowest_id_and_invalid_values_get_no_segment(spark):
    df = create_local_df(
        spark, [(8.0,), (10.0,), (None,), (np.nan,), (np.inf,)], "x double"
    )
    actual = [
        row[1:]
        for row in assign(df, SINGLE_FEATURE_MODEL, distance="distance").collect()
    ]
    assert actual == [(5, 0.0), (3, 1.0), *[(None, None)] * 3]


def test_single_and_multi_model_assignments_match_with_duplicate_centroids(spark):
    points, _ = generate_clusters([700, 700, 701], 3)
    centroids = {
        segment_id: tuple(points[segment_id % 11 * 190]) for segment_id in range(23)
    }
    model = SegmentModel(
        "twins", Scaler(FEATURE_COLUMNS, (0.1, 0.2, 0.3), (1.1, 0.9, 1.0)), centroids, 1
    )
    df = create_points_df(spark, points)
    labels = collect_sorted_rows(assign(df, model).select("id", "segment_id"))
    assert {segment_id for _, segment_id in labels} == set(range(11))
    views_df = stack_views(df, [model], ["raw"], ["id"])
    assert collect_sorted_rows(views_df.select("id", "segment_id")) == labels


def test_empty_cluster_keeps_centroid_and_has_zero_inertia(spark):
    df = create_local_df(spark, [(6.0,), (8.0,), (16.0,)], "x double")
    refined_model, sizes, iterations = kmeans.refine_model(
        df, SINGLE_FEATURE_MODEL, 300
    )
    assert refined_model == replace(
        SINGLE_FEATURE_MODEL,
        centres={3: (3.0,), 5: (-1.5,), 9: (99.0,)},
        training_rows=3,
    )
    assert (sizes, iterations) == ({3: 1, 5: 2, 9: 0}, 2)
    expected = [
        ("line", 3, 1, 4.0, 5.0),
        ("line", 5, 2, 1.0, 5.0),
        ("line", 9, 0, 0.0, 5.0),
    ]
    assert_same_rows(collect_sorted_rows(inertia(df, [SINGLE_FEATURE_MODEL])), expected)


def test_clusters_get_standard_ids_regardless_of_partitioning(spark, monkeypatch):
    df = create_points_df(spark, *generate_clusters([1008, 461, 770], 0.5))
    fit = kmeans.with_standard_ids(
        kmeans.fit_clusterings(df, FEATURE_COLUMNS, [3], key="id")[3]
    )
    assert fit.sizes == {0: 1008, 1: 461, 2: 770}

    monkeypatch.setattr("cohortkit.operators.points.DIRECT_PARTIALS", 2)
    repartitioned_fit = kmeans.fit_clusterings(
        df.repartition(13), FEATURE_COLUMNS, [2, 3], key="id"
    )[3]
    for segment_id, centroid in kmeans.with_standard_ids(
        repartitioned_fit
    ).model.centres.items():
        assert centroid == pytest.approx(fit.model.centres[segment_id])


def test_kmeans_converges_on_all_rows_and_matches_mllib_quality(spark):
    points, _ = generate_clusters([2000, 1500, 1500], 4)
    df = create_points_df(spark, points)
    fit = kmeans.fit_clusterings(df, FEATURE_COLUMNS, [3])[3]
    labels = assign(df, fit.model).orderBy("id").toPandas().segment_id.to_numpy()
    brute_force.assert_near_optimal_clustering(
        brute_force.standardize_points(points), labels, 3
    )
    means = brute_force.cluster_means(brute_force.standardize_points(points), labels)
    assert np.square(means - [fit.model.centres[k] for k in range(3)]).sum() <= 1e-4

    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    vectors_df = assembler.transform(standardize(df, fit.model.scaler))
    assert (
        fit.inertia <= 1.01 * KMeans(k=3, seed=42).fit(vectors_df).summary.trainingCost
    )


def test_outliers_form_separate_cluster(spark):
    points = np.vstack([generate_clusters([3000, 3000])[0], [[0, 0, 1e6]] * 2])
    fit = kmeans.fit_clusterings(
        create_points_df(spark, points), FEATURE_COLUMNS, [3], key="id"
    )[3]
    assert sorted(fit.sizes.values()) == [2, 3000, 3000]


def test_rare_points_in_large_dataset_form_separate_clusters(spark):
    value_expr = "double(if(id < 3, 4 + id, id % 2 * 10))"
    df = spark.range(400_000).selectExpr(
        "id", *(f"{value_expr} AS {column}" for column in FEATURE_COLUMNS)
    )
    fits = kmeans.fit_clusterings(df, FEATURE_COLUMNS, [3, 4, 5], key="id")
    small_cluster_sizes = {
        k: sorted(fit.sizes.values())[:-2] for k, fit in fits.items()
    }
    assert small_cluster_sizes == {3: [3], 4: [1, 2], 5: [1, 1, 1]}


def test_empty_cluster_is_reseeded_during_fit(spark, monkeypatch):
    initial_centroids = np.array([[0.0, 0, 0], [90, 0, 0], [0, 90, 0]])
    monkeypatch.setattr(
        kmeans, "_seeds", lambda *_: [initial_centroids] * kmeans.NUM_INITS
    )
    df = create_points_df(spark, *generate_clusters([300, 200, 100], 0.5))
    assert sorted(
        kmeans.fit_clusterings(df, FEATURE_COLUMNS, [3])[3].sizes.values()
    ) == [100, 200, 300]


def test_fit_raises_on_too_few_distinct_rows_unless_optional(spark):
    df = create_points_df(spark, [[1.0, 2, 3]] * 5 + [[9.0, 1, 3]] * 2)
    fits = kmeans.fit_clusterings(df, ["y", "z"], [2], key="id", if_possible=[3, 4])
    assert {k: fit.sizes for k, fit in fits.items()} == {2: {0: 2, 1: 5}}
    with pytest.raises(
        kmeans.TooFewRowsError, match="only 2 distinct rows to form 3 clusters"
    ):
        kmeans.fit_clusterings(df, FEATURE_COLUMNS, [3])
    with pytest.raises(ValueError, match="no rows"):
        kmeans.fit_clusterings(df.limit(0), FEATURE_COLUMNS, [3])


def test_clusters_are_numbered_by_spend_and_unnamed_when_k_is_not_three(spark):
    df = create_local_df(
        spark, [(8, 1.0), (4, 9.0)], "cluster_id long, total_spend double"
    )
    catalog_df = create_local_df(
        spark, [(0, "Mid"), (1, "Low")], "segment_id long, segment_name string"
    )
    expected = [(4, 1, 9.0, 1, 0, None), (8, 1, 1.0, 2, 1, None)]
    assert collect_sorted_rows(map_standard_segments(df, catalog_df)) == expected


def test_mixture_converges_on_all_rows(spark):
    points, labels = generate_clusters([1500, 1000, 1000], 2.5)
    df = create_points_df(spark, points).drop("segment_id")
    result_pdf = (
        with_memberships(df, fit_mixture(df, FEATURE_COLUMNS, key="id"))
        .orderBy("id")
        .toPandas()
    )
    memberships = result_pdf[["p0", "p1", "p2"]].to_numpy()
    updated_memberships, _ = brute_force.mixture_em_step(
        brute_force.standardize_points(points), memberships
    )
    assert np.abs(updated_memberships - memberships).sum(axis=1).mean() <= 0.005
    assert np.mean(result_pdf.segment_id == labels) > 0.95


@pytest.mark.parametrize("tolerance", [0.02, 0.004])
def test_silhouette_error_bound_holds_with_duplicates_and_outliers(spark, tolerance):
    points, _ = generate_clusters([1500, 1000, 800], 3)
    points[:1000], points[-2:] = points[0], [[9000, 0, 0], [0, -7000, 0]]
    centroids = {
        0: (5, 9, 0),
        4: (0, 0, 0),
        5: (10, 0, 8),
        7: (9000, 0, 0),
        9: (0, 0, 1e6),
    }
    model = SegmentModel(
        "planted", Scaler(FEATURE_COLUMNS, (0,) * 3, (1,) * 3), centroids, len(points)
    )
    degenerate_model = replace(model, centres={0: centroids[0], 9: centroids[9]})
    estimate, undefined_estimate = estimate_silhouettes(
        create_points_df(spark, points), [model, degenerate_model], tolerance
    )
    labels = brute_force.nearest_centre_labels(
        points, np.array(list(centroids.values()))
    )
    assert (
        abs(estimate.value - brute_force.silhouette_samples(points, labels).mean())
        <= estimate.error
    )
    assert estimate.error <= tolerance and undefined_estimate == (None, None)


@pytest.mark.parametrize("block_rows", [400, 50_000])
def test_dbscan_handles_chains_dense_regions_and_duplicates(spark, block_rows):
    rng = np.random.default_rng(11)
    angles = np.linspace(0, 12, 700)
    points = np.vstack(
        [
            np.column_stack([3 * np.cos(angles), 3 * np.sin(angles), angles / 2 - 3]),
            rng.normal(0, 0.01, (1500, 3)),
            rng.normal(0.4, 0.12, (600, 3)),
            rng.normal(0, 1, (1500, 3)),
            [[5, 5, 5]] * 5 + [[-5, 5, 5]] * 4,
        ]
    )
    points = rng.permutation(points)
    result_df = dbscan(
        create_points_df(spark, points),
        "id",
        FEATURE_COLUMNS,
        lambda _: 0.2,
        5,
        block_rows,
    )
    scaled_points = brute_force.standardize_points(points)
    expected = brute_force.dbscan_clusters(
        np.arange(len(points)), scaled_points, 0.2, 5
    )
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_dbscan_merges_dense_regions_only_within_radius(spark):
    rng = np.random.default_rng(6)
    dense_regions = [
        rng.uniform(x - 0.03, x + 0.03, (300, 1)) for x in (0, 0.45, 0.95, 1.4, 1.9)
    ]
    points = rng.permutation(np.vstack(dense_regions)) * [1, 0, 0]
    radius = 0.4 / points[:, 0].std()
    result_df = dbscan(
        create_points_df(spark, points), "id", FEATURE_COLUMNS, lambda _: radius, 5, 100
    )
    scaled_points = brute_force.standardize_points(points)
    expected = brute_force.dbscan_clusters(
        np.arange(len(points)), scaled_points, radius, 5
    )
    assert len({cluster_id for _, _, cluster_id in expected}) == 3
    assert_same_rows(collect_sorted_rows(result_df), expected)
