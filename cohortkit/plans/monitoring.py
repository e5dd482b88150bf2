"""Jobs that monitor segment changes and feature drift to detect when retraining is needed."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.frames import ensure_parallelism
from cohortkit.operators import movement
from cohortkit.operators.catalog import with_segment_names
from cohortkit.operators.reporting import segment_sizes
from cohortkit.operators.requests import deduplicate_requests, extract_valid_profiles
from cohortkit.plans.members import labelled_requests
from cohortkit.schema import FEATURES
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.tables import Tables


def attach_past_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join member features to their segment ID and name from the latest historical run."""
    tables = Tables(spark, data_dir)
    labels = movement.get_latest_run(tables.history())
    labelled = with_segment_names(
        tables.profiles().join(labels, "customer_id"), tables.catalog()
    )
    return labelled.select(
        "customer_id", "run_date", "segment_id", "segment_name", *FEATURES
    )


def past_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's customer count and share for every historical run."""
    tables = Tables(spark, data_dir)
    labels = tables.history().filter("segment_id IS NOT NULL").distinct()
    sizes = segment_sizes(labels, by=["run_date"])
    sizes_with_names = with_segment_names(sizes, tables.catalog())
    return sizes_with_names.select(
        "run_date", "segment_id", "segment_name", *sizes.columns[2:]
    )


def past_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer segment transitions between consecutive historical runs."""
    return movement.run_transitions(Tables(spark, data_dir).history())


def model_migration_matrix(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    previous_model: str = "previous",
) -> DataFrame:
    """Aggregate member counts and revenue by segment under the previous and active models."""
    tables = Tables(spark, data_dir)
    return movement.migration_matrix(
        tables.complete_profiles(),
        tables.model(previous_model),
        tables.model_in_service(settings),
    )


def request_segment_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return requests whose segment differs from that of the customer's previous scored request."""
    keep_columns = ["request_id", "customer_id", "sent_at"]
    scored = labelled_requests(Tables(spark, data_dir), settings, keep_columns)
    return movement.segment_changes(deduplicate_requests(scored))


def monthly_feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure monthly feature drift of scored profiles from the active model's training data."""
    tables = Tables(spark, data_dir)
    profiles = extract_valid_profiles(
        ensure_parallelism(tables.requests()), ["request_id", "sent_at"]
    )
    scaler = tables.model_in_service(settings).scaler
    return movement.monthly_drift(deduplicate_requests(profiles), scaler)


def approx_segment_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct customers scored per segment and month."""
    scored = labelled_requests(
        Tables(spark, data_dir), settings, ["customer_id", "sent_at"]
    )
    return movement.monthly_distinct_customers(scored)
