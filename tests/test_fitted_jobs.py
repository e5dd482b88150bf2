"""Tests for model-fitting and approximate jobs against brute-force results on the same tables."""

import json

import numpy as np
import pandas as pd
import pytest

from cohortkit.plans import (
    exploration,
    feature_analysis,
    marketing,
    modelling,
    monitoring,
    reports,
    segmentation,
    updates,
)
from cohortkit.plans.members_sql import ENGINEERED_CTE, SCORED_REQUESTS_CTE
from cohortkit.plans.segmentation_sql import VARIANCE_RANKING
from cohortkit.plans.updates_sql import CURRENT_RECORDS
from cohortkit.schema import FEATURES
from cohortkit.settings import FORM_BOUNDS, FORM_STEPS
from cohortkit.sources.folder import Folder
from cohortkit.sources.model_store import load_model
from cohortkit.sources.tables import Tables
from tests import brute_force
from tests.brute_force import to_feature_matrix, members, standardize_points
from tests.compare import assert_same_rows, connect, collect_sorted_rows


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large_data", "medium_data", "awkward_data"])
def fitted_data(request) -> str:
    return request.getfixturevalue(request.param)


def collect_by_customer(df, index: pd.Index) -> pd.DataFrame:
    """Collect `df` to pandas in `index` order, asserting exactly one row per customer."""
    result = df.toArrow().to_pandas().set_index("customer_id")
    assert sorted(result.index) == sorted(set(index))
    return result.loc[index]


def assert_standard_segments(
    customers: pd.DataFrame, labels: pd.Series, features=FEATURES
) -> None:
    brute_force.assert_near_optimal_clustering(
        standardize_points(to_feature_matrix(customers, features)), labels.to_numpy(), 3
    )
    mean_spend = customers.total_spend.groupby(labels.to_numpy()).mean()
    assert list(mean_spend.sort_values().index) == [1, 0, 2]


def test_training_finds_near_optimal_clusters_and_writes_audits(
    spark, fitted_data, tmp_path
):
    customers = members(fitted_data)
    result = segmentation.train_segment_model(spark, fitted_data, tmp_path)
    labels = collect_by_customer(result, customers.index).segment_id
    assert_standard_segments(customers, labels)

    sweep = pd.read_parquet(tmp_path / "audit/cluster_sweep").set_index("k")
    assert sorted(sweep.index) == list(range(2, 13))
    points = to_feature_matrix(customers)
    assert sweep.inertia[3] == pytest.approx(
        brute_force.inertia(standardize_points(points), labels)
    )
    (exact,) = brute_force.mean_silhouettes(points, labels)
    assert sweep.silhouette[3] == pytest.approx(
        exact, abs=sweep.silhouette_error[3] + 1e-5
    )
    assert sweep.silhouette_error.max() <= 0.02

    profiles = pd.read_parquet(f"{fitted_data}/customer_profiles.parquet")
    quarantined = pd.read_parquet(tmp_path / "quarantine/incomplete_rows")
    assert len(quarantined) == len(profiles) - len(customers)
    missing = (
        pd.read_parquet(tmp_path / "audit/feature_scales").set_index("feature").missing
    )
    quarantine_counts = (
        quarantined.missing_features.str.split(",").explode().value_counts()
    )
    assert quarantine_counts.to_dict() == missing[missing > 0].to_dict()
    sizes = json.loads((tmp_path / "audit/training.json").read_text())["segment_sizes"]
    assert sizes == labels.astype(str).value_counts().to_dict()


def test_full_run_clusters_on_selected_features_including_duplicate_rows(
    spark, fitted_data
):
    conn = connect(fitted_data)
    selected = conn.sql(VARIANCE_RANKING).df().query("selected").feature
    customers = (
        conn.sql(f"WITH {ENGINEERED_CTE} FROM engineered").df().set_index("customer_id")
    )
    customers = customers.dropna(subset=selected)
    result = collect_by_customer(
        segmentation.run_segmentation(spark, fitted_data), customers.index
    )
    assert_standard_segments(customers, result.segment_id, selected)
    assert list(result.total_spend) == list(customers.total_spend)
    names = dict(
        conn.sql("SELECT segment_id, segment_name FROM segment_catalog").fetchall()
    )
    assert list(result.segment_name) == [
        names.get(segment) for segment in result.segment_id
    ]


def test_labels_are_independent_of_input_partitioning(spark, large_data, tmp_path):
    export_df = Tables(spark, large_data).export().repartition(7)
    export_df.write.parquet(f"{tmp_path}/campaign_customers.parquet")
    (tmp_path / "segment_catalog.parquet").symlink_to(
        f"{large_data}/segment_catalog.parquet"
    )
    expected, actual = (
        segmentation.run_segmentation(spark, path) for path in (large_data, tmp_path)
    )
    assert sorted(expected.collect()) == sorted(actual.collect())


def test_retraining_clusters_latest_records(spark, fitted_data):
    conn = connect(fitted_data)
    conn.sql(f"CREATE TABLE newest AS {CURRENT_RECORDS}")
    conn.sql("CREATE OR REPLACE VIEW campaign_customers AS FROM newest")
    customers = (
        conn.sql(f"WITH {ENGINEERED_CTE} FROM engineered").df().set_index("customer_id")
    )
    customers = customers.dropna(subset=FEATURES)
    result = collect_by_customer(
        updates.retrain_on_updates(spark, fitted_data), customers.index
    )
    assert_standard_segments(customers, result.segment_id)
    assert list(result.was_updated) == list(customers.update_id.notna())
    assert list(result.total_spend) == list(customers.total_spend)


def test_finer_segments_are_near_optimal_and_ordered_by_spend(
    spark, fitted_data, tmp_path
):
    customers = members(fitted_data)
    result = modelling.finer_segments(spark, fitted_data, tmp_path)
    profiles = pd.read_parquet(tmp_path / "cluster_profiles").set_index(
        ["k", "cluster_no"]
    )
    for k in (4, 5):
        labels = collect_by_customer(
            result.where(f"k = {k}"), customers.index
        ).cluster_no
        brute_force.assert_near_optimal_clustering(
            standardize_points(to_feature_matrix(customers)), labels.to_numpy(), k
        )
        means = customers[list(FEATURES)].groupby(labels).mean()
        assert means.total_spend.is_monotonic_decreasing
        assert to_feature_matrix(profiles.loc[k]) == pytest.approx(
            to_feature_matrix(means)
        )
        assert list(profiles.loc[k].customers) == list(np.bincount(labels))


def test_k_sweep_metrics_match_brute_force(spark, fitted_data):
    points = to_feature_matrix(members(fitted_data))
    scaled = standardize_points(points)
    result = (
        modelling.k_sweep(spark, fitted_data)
        .toPandas()
        .sort_values(["k", "cluster_no"])
    )
    assert len(result) == 77
    labellings = []
    for k, clusters in result.groupby("k"):
        centres = (to_feature_matrix(clusters) - points.mean(axis=0)) / points.std(
            axis=0
        )
        labels = brute_force.nearest_centre_labels(scaled, centres)
        assert clusters.customers.sum() == len(points)
        assert np.abs(np.bincount(labels) - clusters.customers).sum() <= 0.02 * len(
            points
        )
        assert clusters.total_spend.is_monotonic_decreasing
        explained_ss = clusters.customers.to_numpy() @ np.square(centres).sum(axis=1)
        assert list(clusters.inertia) == pytest.approx(
            [np.square(scaled).sum() - explained_ss] * k
        )
        if k in (2, 6, 12):
            best_inertia = brute_force.inertia(
                scaled, brute_force.best_kmeans_labels(scaled, k)
            )
            assert clusters.inertia.max() <= 1.05 * best_inertia
        labellings.append(labels)
    exact = np.repeat(brute_force.mean_silhouettes(points, *labellings), range(2, 13))
    assert list(result.silhouette) == pytest.approx(exact, abs=0.02)


def test_refine_centres_matches_lloyds_algorithm(spark, data, tmp_path):
    model = Tables(spark, data).model("current")
    points = (
        to_feature_matrix(members(data)) - model.scaler.means
    ) / model.scaler.scales
    centres, iterations, centre_shift = np.array(list(model.centres.values())), 0, 1.0
    while centre_shift > 1e-4:
        labels = brute_force.nearest_centre_labels(points, centres)
        prev_centres, centres = centres, brute_force.cluster_means(points, labels)
        iterations, centre_shift = (
            iterations + 1,
            np.square(centres - prev_centres).sum(),
        )
    expected = [
        (segment, feature, float(centre), int(np.sum(labels == segment)), iterations)
        for segment in range(3)
        for feature, centre in zip(FEATURES, centres[segment])
    ]
    assert_same_rows(
        collect_sorted_rows(modelling.refine_centres(spark, data, tmp_path)), expected
    )
    saved_model, _ = load_model(Folder(spark, f"{tmp_path}/model"))
    assert saved_model.scaler == model.scaler
    assert np.array(list(saved_model.centres.values())) == pytest.approx(centres)


def test_mixture_converges_and_reaches_kmeans_baseline_likelihood(spark, fitted_data):
    customers = members(fitted_data)
    points = standardize_points(to_feature_matrix(customers))
    result = collect_by_customer(
        modelling.mixture_segments(spark, fitted_data), customers.index
    )
    memberships = to_feature_matrix(result, ["p0", "p1", "p2"])
    assert memberships.sum(axis=1) == pytest.approx(1)
    assert list(result.segment_id) == list(memberships.argmax(axis=1))
    assert list(
        np.argsort(customers.total_spend @ memberships / memberships.sum(axis=0))
    ) == [1, 0, 2]
    next_memberships, likelihood = brute_force.mixture_em_step(points, memberships)
    assert np.abs(next_memberships - memberships).sum(axis=1).mean() <= 0.01
    _, baseline = brute_force.mixture_em_step(
        points, np.eye(3)[brute_force.best_kmeans_labels(points, 3)]
    )
    assert likelihood >= baseline


def test_density_segments_match_brute_force_dbscan(spark, data):
    customers = members(data)
    expected = brute_force.dbscan_clusters(
        customers.index.to_numpy(),
        standardize_points(to_feature_matrix(customers)),
        2.5 / len(customers) ** 0.125,
        5,
    )
    assert_same_rows(
        collect_sorted_rows(modelling.density_segments(spark, data)), expected
    )


def test_switch_points_match_exhaustive_search(spark, data):
    customers = members(data)
    model = Tables(spark, data).model("current")
    expected = []
    centres = np.array([model.centres[segment] for segment in range(3)])
    points = (to_feature_matrix(customers) - model.scaler.means) / model.scaler.scales
    sq_diffs = np.square(points[:, None] - centres)
    for axis, feature in enumerate(FEATURES):
        (low, high), current = FORM_BOUNDS[feature], customers[feature].to_numpy(float)
        candidates = np.arange(low, high + 1, FORM_STEPS.get(feature, 1), float)
        scaled = (candidates - model.scaler.means[axis]) / model.scaler.scales[axis]
        other_sq_dist = np.delete(sq_diffs, axis, axis=2).sum(axis=2)
        segments = (
            other_sq_dist[:, None] + np.square(scaled[:, None] - centres[:, axis])
        ).argmin(axis=2)
        switches = segments != customers.segment_id.to_numpy()[:, None]
        nearest = np.where(
            switches, np.abs(candidates - current[:, None]), np.inf
        ).argmin(axis=1)
        switch_points = customers.assign(
            feature=feature,
            own_value=current,
            switch_value=candidates[nearest],
            new_segment_id=segments[np.arange(len(customers)), nearest],
        )[switches.any(axis=1)]
        columns = [
            "feature",
            "segment_id",
            "own_value",
            "switch_value",
            "new_segment_id",
        ]
        expected += switch_points[columns].itertuples(name=None)
    assert_same_rows(
        collect_sorted_rows(marketing.segment_switch_points(spark, data)), expected
    )


def test_analytics_report_matches_member_aggregates(spark, fitted_data, tmp_path):
    customers = members(fitted_data)
    report = (
        reports.analytics_report(spark, fitted_data, tmp_path)
        .sort("segment_id")
        .toPandas()
    )
    means = customers.groupby("segment_id")[list(FEATURES)].mean()
    sizes = customers.groupby("segment_id").size()
    assert list(report.customers) == list(sizes)
    assert list(report.percentage) == list((100 * sizes / len(customers)).round(1))
    for column, feature, decimals in [
        ("avg_income", "income", 0),
        ("avg_spend", "total_spend", 0),
        ("avg_age", "age", 0),
        ("avg_purchases", "total_purchases", 1),
        ("avg_web_visits", "num_web_visits_month", 1),
        ("avg_deals", "num_deals_purchases", 2),
    ]:
        assert list(report[column]) == list(means[feature].round(decimals))
    explained_variance = brute_force.principal_components(to_feature_matrix(customers))[
        1
    ].sum()
    (exact,) = brute_force.mean_silhouettes(
        to_feature_matrix(customers), customers.segment_id
    )
    assert report.pca_variance_explained.to_numpy() == pytest.approx(explained_variance)
    assert report.silhouette_score.to_numpy() == pytest.approx(exact, abs=0.02)

    document = json.loads((tmp_path / "analytics.json").read_text())
    assert (document["total_customers"], document["num_segments"]) == (
        len(customers),
        3,
    )
    assert [segment["id"] for segment in document["segments"]] == [0, 1, 2]
    metrics = document["model_info"]
    assert (
        abs(metrics["silhouette_score"] - exact) - 1e-5
        <= metrics["silhouette_error"]
        <= 0.02
    )
    assert document["segments"][2]["icon"] == "barrel"
    insights = {insight["type"]: insight for insight in document["key_insights"]}
    assert list(insights) == ["revenue", "warning", "behavior", "opportunity"]
    spend_multiple = means.total_spend.max() / means.total_spend.min()
    assert insights["revenue"]["figures"]["spend_multiple"] == pytest.approx(
        spend_multiple
    )
    deal_share = means.num_deals_purchases / means.total_purchases
    assert insights["warning"]["segment_id"] == deal_share.idxmax()


def assert_quantile_within_tolerance(
    values: np.ndarray, estimate: float, probability: float
) -> None:
    assert estimate in values
    assert np.sum(values < estimate) <= (probability + 0.001) * len(values) + 1
    assert np.sum(values <= estimate) >= (probability - 0.001) * len(values) - 1


@pytest.fixture(params=["large_data", "awkward_data"])
def sketched_data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_tolerance(spark, sketched_data):
    profiles = pd.read_parquet(f"{sketched_data}/customer_profiles.parquet")
    result = feature_analysis.approx_feature_quartiles(spark, sketched_data).collect()
    assert len(result) == 24
    for feature, percentile, count, estimate in result:
        values = profiles[feature].to_numpy(float)
        assert count == np.isfinite(values).sum()
        assert_quantile_within_tolerance(
            values[np.isfinite(values)], estimate, percentile / 100
        )


def test_approx_income_fill_imputes_one_observed_value_near_median(
    spark, sketched_data
):
    incomes = pd.read_parquet(f"{sketched_data}/campaign_customers.parquet").income
    result = exploration.approx_income_fill(spark, sketched_data).toArrow().to_pandas()
    observed = result[~result.was_filled]
    assert (len(result), len(observed)) == (len(incomes), incomes.count())
    assert list(observed.income) == list(observed.known_income)
    (fill_value,) = result[result.was_filled].income.unique()
    assert_quantile_within_tolerance(incomes.dropna().to_numpy(), fill_value, 0.5)


def test_approx_reach_is_within_five_percent(spark, sketched_data):
    query = f"""
        WITH {SCORED_REQUESTS_CTE}
        SELECT date_trunc('month', sent_at AT TIME ZONE 'UTC')::DATE, segment_id,
            count(DISTINCT customer_id)
        FROM scored WHERE customer_id IS NOT NULL GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in connect(sketched_data).sql(query).fetchall()}
    reach_df = monitoring.approx_segment_reach(spark, sketched_data)
    estimates = {row[:2]: row[2] for row in reach_df.collect()}
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)
