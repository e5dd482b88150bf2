"""Jobs that fit, refresh and manage models beyond the standard three segments."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.frames import create_local_df
from cohortkit.operators import kmeans
from cohortkit.operators.assignment import assign
from cohortkit.operators.catalog import map_standard_segments
from cohortkit.operators.density import dbscan
from cohortkit.operators.mixture import fit_mixture, with_memberships
from cohortkit.operators.sweep import cluster_profiles, sweep_scores
from cohortkit.schema import FEATURES
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.folder import output_folder
from cohortkit.sources.model_store import load_model, save_model
from cohortkit.sources.tables import Tables


def k_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit k-means for each k in `settings.sweep`; report clusters, inertia and silhouette."""
    members = Tables(spark, data_dir).complete_profiles()
    clusterings = kmeans.fit_clusterings(
        members, FEATURES, settings.sweep, settings, "customer_id"
    )
    scores = sweep_scores(members, clusterings, settings.silhouette_tolerance)
    profiles = cluster_profiles(spark, clusterings)
    return profiles.join(scores.select("k", "inertia", "silhouette"), "k")


def finer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    cluster_counts: Sequence[int] = (4, 5),
) -> DataFrame:
    """Cluster members for each k in `cluster_counts`, for when three segments are too broad.

    Overwrites `cluster_profiles` with each clustering's sizes and means, and returns the labels.
    """
    members = Tables(spark, data_dir).complete_profiles()
    clusterings = kmeans.fit_clusterings(
        members, FEATURES, cluster_counts, settings, "customer_id"
    )
    out = output_folder(spark, output_dir, "finer_segments")
    out.write_table(
        "cluster_profiles", cluster_profiles(spark, clusterings).coalesce(1)
    )
    for k, clustering in clusterings.items():
        members = assign(members, clustering.model, f"cluster_of_{k}")
    stack_args = ", ".join(f"{k}, int(cluster_of_{k})" for k in clusterings)
    return members.selectExpr(
        "customer_id", f"stack({len(clusterings)}, {stack_args}) AS (k, cluster_no)"
    ).select("k", "customer_id", "cluster_no")


def mixture_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a mixture model for overlapping segments and return each member's probabilities."""
    members = (
        Tables(spark, data_dir).complete_profiles().select("customer_id", *FEATURES)
    )
    mixture = fit_mixture(members, FEATURES, settings, "customer_id")
    return with_memberships(members, mixture).drop(*FEATURES)


def density_segments(
    spark: SparkSession, data_dir: str, reach: float = 2.5, min_neighbours: int = 5
) -> DataFrame:
    """Cluster members with DBSCAN, without a fixed cluster count, and flag noise points.

    The radius is `reach / n ** (1 / d)` for n members and d features. This keeps the number of
    neighbours per member roughly constant as the table grows.
    """
    return dbscan(
        Tables(spark, data_dir).complete_profiles(),
        "customer_id",
        FEATURES,
        lambda member_count: reach / member_count ** (1 / len(FEATURES)),
        min_neighbours,
    )


def refine_centres(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit the active model on the current members, preserving its segment IDs.

    Saves the updated model, with the scaler unchanged, to `model` and returns its centres.
    """
    tables = Tables(spark, data_dir)
    model, sizes, iterations = kmeans.refine_model(
        tables.complete_profiles(),
        tables.model_in_service(settings),
        settings.max_iterations,
    )
    save_model(
        model, output_folder(spark, output_dir, "refine_centres").subfolder("model")
    )
    rows = [
        (segment_id, feature, centre, sizes[segment_id], iterations)
        for segment_id in model.segment_ids
        for feature, centre in zip(model.features, model.centres[segment_id])
    ]
    schema = (
        "segment_id bigint, feature string, centre double, customers bigint, rounds int"
    )
    return create_local_df(spark, rows, schema)


def canonical_segment_ids(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(model_name="candidate"),
) -> DataFrame:
    """Map a new model's arbitrary cluster IDs to the standard segment IDs and names."""
    tables = Tables(spark, data_dir)
    labelled = assign(
        tables.complete_profiles(), tables.model_in_service(settings), "cluster_id"
    )
    return map_standard_segments(labelled, tables.catalog())


def model_save_load(
    spark: SparkSession,
    data_dir: str,
    fallback_model: str = "previous",
    primary_model: str = "current",
) -> DataFrame:
    """Simulate a model rollout in two new locations and report segment sizes per loaded model.

    Trial 1 loads when only the fallback location has a model; trial 2 loads when both do.
    """
    tables = Tables(spark, data_dir)
    members = tables.complete_profiles()
    out = output_folder(spark, None, "model_save_load")
    role_by_folder = {out.subfolder(role): role for role in ("primary", "fallback")}
    rollout_steps = [("fallback", fallback_model), ("primary", primary_model)]
    trial_results = []
    for trial, (role, model_name) in enumerate(rollout_steps, start=1):
        save_model(tables.model(model_name), out.subfolder(role))
        loaded_model, folder = load_model(*role_by_folder)
        sizes = (
            assign(members, loaded_model)
            .groupBy("segment_id")
            .agg(F.count("*").alias("customers"))
        )
        trial_results.append(
            sizes.select(
                F.lit(trial).alias("trial"),
                "segment_id",
                F.lit(role_by_folder[folder]).alias("loaded_from"),
                F.lit(loaded_model.name).alias("model_name"),
                "customers",
            )
        )
    return reduce(DataFrame.unionByName, trial_results)
