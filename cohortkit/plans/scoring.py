"""Jobs that validate profiles and score them with a stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.frames import cached, ensure_parallelism
from cohortkit.operators import requests
from cohortkit.operators.assignment import assign
from cohortkit.operators.catalog import (
    DETAIL_COLUMNS,
    unknown_segment_reason,
    with_actions,
    with_segment_details,
)
from cohortkit.plans.members import labelled_members
from cohortkit.schema import FEATURES
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.folder import output_folder
from cohortkit.sources.tables import Tables


def assign_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each member's nearest segment and squared distance; null for incomplete profiles."""
    tables = Tables(spark, data_dir)
    model = tables.model_in_service(settings)
    labelled = assign(tables.profiles(), model, distance="squared_distance")
    return labelled.select("customer_id", "segment_id", "squared_distance")


def enrich_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(model_name="five_way"),
) -> DataFrame:
    """Enrich each member's segment with its catalog details and marketing action.

    Members whose segment is missing from the catalog are also written to
    `quarantine/unknown_segments`.
    """
    tables = Tables(spark, data_dir)
    labels = labelled_members(tables, settings).select("customer_id", "segment_id")
    labels_with_details = with_segment_details(labels, tables.catalog())
    is_known = F.col("status") == "ok"
    unmatched = labels_with_details.filter(~is_known).select(
        "customer_id", "segment_id", unknown_segment_reason().alias("reason")
    )
    out = output_folder(spark, output_dir, "enrich_segments")
    out.write_table("quarantine/unknown_segments", unmatched)
    enriched = with_actions(labels_with_details, tables.actions())
    return enriched.withColumn("action_code", F.when(is_known, F.col("action_code")))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's eight typed features and the names of any invalid fields."""
    validated = requests.validate(
        ensure_parallelism(Tables(spark, data_dir).requests()), ["request_id"]
    )
    return requests.deduplicate_requests(validated).selectExpr(
        "request_id", *FEATURES, "errors IS NULL AS is_valid", "errors"
    )


def request_range_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag features outside the input form's bounds in each valid request, without rejecting it."""
    valid_profiles = requests.extract_valid_profiles(
        ensure_parallelism(Tables(spark, data_dir).requests()), ["request_id"]
    )
    flags = valid_profiles.withColumn(
        "flags", requests.out_of_bounds_features(settings.form_bounds)
    ).selectExpr(
        "request_id",
        "size(flags) AS flag_count",
        "nullif(array_join(flags, ','), '') AS flagged",
    )
    return requests.deduplicate_requests(flags)


def request_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request validation errors by channel, field and reason."""
    request_log = ensure_parallelism(Tables(spark, data_dir).requests()).fillna(
        "unknown", ["channel"]
    )
    errors = requests.request_errors(request_log, ["request_id", "channel"]).distinct()
    return errors.groupBy("channel", "field", "reason").agg(
        F.count("*").alias("requests"), F.min("request_id").alias("first_request_id")
    )


def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the request log and return each profile's segment, description and strategy.

    Overwrites `responses`, and `quarantine/failed_requests` with each failure's body and reason.
    """
    tables = Tables(spark, data_dir)
    model = tables.model_in_service(settings)
    out = output_folder(spark, output_dir, "score_request_batch")
    with cached(
        requests.build_responses(
            ensure_parallelism(tables.requests()), model, tables.catalog()
        )
    ) as results:
        out.write_table(
            "quarantine/failed_requests", requests.filter_failed_requests(results)
        )
        responses = results.select(
            "request_id", "status", "segment_id", *DETAIL_COLUMNS, "confidence_note"
        )
        return out.write_table("responses", responses)
