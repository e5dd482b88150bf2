"""Jobs that compute dashboard metrics for the active model's segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.frames import collect_summary, materialize_summary, run_concurrently
from cohortkit.operators import reporting
from cohortkit.operators.assignment import assign
from cohortkit.operators.catalog import (
    with_actions,
    with_segment_details,
    with_segment_names,
)
from cohortkit.operators.insights import build_analytics_document
from cohortkit.operators.pca import fit_pca
from cohortkit.operators.profiling import describe
from cohortkit.operators.silhouette_bounds import METHOD, estimate_silhouettes
from cohortkit.plans.members import labelled_members
from cohortkit.schema import FEATURES
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.folder import output_folder
from cohortkit.sources.tables import Tables


def analytics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return totals, model quality metrics and a summary of each segment.

    Also overwrites `analytics.json`, which adds catalog details and the key insights.
    """
    tables = Tables(spark, data_dir)
    profiles = tables.complete_profiles()
    model = tables.model_in_service(settings)
    members = assign(profiles, model)
    summaries = reporting.segment_summary(members)
    enriched_summaries, insight_metrics, pca, (silhouette,) = run_concurrently(
        spark,
        lambda: materialize_summary(with_segment_details(summaries, tables.catalog())),
        lambda: collect_summary(reporting.compute_insight_metrics(members)),
        lambda: fit_pca(members, FEATURES),
        lambda: estimate_silhouettes(profiles, [model], settings.silhouette_tolerance),
    )
    model_info = {
        "algorithm": "K-Means",
        "features_used": len(FEATURES),
        "silhouette_score": silhouette.value,
        "silhouette_error": silhouette.error,
        "silhouette_method": METHOD,
        "pca_variance_explained": pca.variance_explained,
    }
    document = build_analytics_document(
        [row.asDict() for row in collect_summary(enriched_summaries)],
        [row.asDict() for row in insight_metrics],
        model_info,
    )
    output_folder(spark, output_dir, "analytics_report").write_document(
        "analytics.json", document
    )
    return enriched_summaries.select(
        "segment_id",
        "segment_name",
        *summaries.columns[1:],
        F.lit(document["total_customers"]).cast("bigint").alias("total_customers"),
        F.lit(document["num_segments"]).alias("num_segments"),
        F.lit(model_info["features_used"]).alias("features_used"),
        F.lit(model_info["pca_variance_explained"])
        .cast("double")
        .alias("pca_variance_explained"),
        F.lit(model_info["silhouette_score"]).cast("double").alias("silhouette_score"),
    )


def segment_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank segments by mean spend, with customer and revenue shares and the recommended action.

    Overwrites `segment_summary`, the table that dashboards read.
    """
    tables = Tables(spark, data_dir)
    ranking = reporting.revenue_ranking(labelled_members(tables, settings))
    summary = with_actions(
        with_segment_names(ranking, tables.catalog()), tables.actions()
    ).select("segment_id", "segment_name", "action_code", *ranking.columns[1:])
    out = output_folder(spark, output_dir, "segment_dashboard")
    return out.write_table("segment_summary", summary)


def revenue_headline(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    segment_name: str = "Cellar Patrons",
) -> DataFrame:
    """Return the headline customer and revenue shares for a segment (the top one by default)."""
    tables = Tables(spark, data_dir)
    ranking = reporting.revenue_ranking(labelled_members(tables, settings))
    selected_segment = with_segment_names(ranking, tables.catalog()).filter(
        F.col("segment_name") == segment_name
    )
    return selected_segment.select(
        "segment_id", "segment_name", "customer_pct", "revenue_pct"
    )


def segment_card_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format the display text for each segment's dashboard card."""
    tables = Tables(spark, data_dir)
    labels = reporting.format_card_labels(labelled_members(tables, settings))
    title = F.upper("segment_name").alias("title")
    return with_segment_names(labels, tables.catalog()).select(
        "segment_id", title, *labels.columns[1:]
    )


def segment_profiles_long(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean of each feature per segment in long format, for a grouped bar chart."""
    tables = Tables(spark, data_dir)
    profiles = reporting.segment_profiles(labelled_members(tables, settings), FEATURES)
    means = profiles.unpivot("segment_id", list(FEATURES), "feature", "mean_value")
    means_with_names = with_segment_names(means, tables.catalog())
    return means_with_names.select(
        "segment_id", "feature", "segment_name", "mean_value"
    )


def segment_insights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the key insight metrics: spend multiple, deal purchase share and web activity."""
    return reporting.compute_insight_metrics(
        labelled_members(Tables(spark, data_dir), settings)
    )


def segment_feature_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize feature dispersion within each segment, which the mean profiles do not show."""
    members = labelled_members(Tables(spark, data_dir), settings)
    statistics = describe(members, FEATURES, by=["segment_id"])
    return statistics.drop("mean").withColumnRenamed("value_count", "customers")
