"""Streaming jobs for scoring requests.

Late requests must never be dropped, so these jobs do not use watermarks. Their results do not
depend on batch boundaries, arrival order or restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.frames import cached, create_local_df
from cohortkit.functions.dates import utc_date
from cohortkit.model import SegmentModel
from cohortkit.operators.assignment import assign
from cohortkit.operators.requests import (
    build_responses,
    filter_failed_requests,
    deduplicate_requests,
    extract_valid_profiles,
)
from cohortkit.operators.scaling import scaler_table
from cohortkit.operators.versions import REQUEST_VERSION_COLUMNS
from cohortkit.schema import FEATURES
from cohortkit.sources.folder import Folder
from cohortkit.sources.keyed_table import KeyedTable
from cohortkit.streaming.job import StreamJob, summary_job
from cohortkit.streaming.revenue import apply_batch

_RESPONSE_COLUMNS = (
    "request_id",
    "customer_id",
    "status",
    "segment_id",
    "segment_name",
)


def responses(model: SegmentModel, catalog_df: DataFrame, out: Folder) -> StreamJob:
    """Answer each request once in `responses`; failures also go to `quarantine/failed_requests`.

    Both tables have a partition per batch, which a repeated batch overwrites.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            out.write_table(
                f"responses/batch={batch_id}", batch_df.select(*_RESPONSE_COLUMNS)
            )
            out.write_table(
                f"quarantine/failed_requests/batch={batch_id}",
                filter_failed_requests(batch_df),
            )

    def transform(requests_df: DataFrame) -> DataFrame:
        return build_responses(requests_df, model, catalog_df).select(
            *_RESPONSE_COLUMNS, "reason", "body"
        )

    return StreamJob(
        "responses",
        out,
        transform,
        write_batch,
        lambda: out.read_table("responses").drop("batch"),
    )


def latest_segments(model: SegmentModel, out: Folder) -> StreamJob:
    """Build a job that tracks each customer's most recently sent valid request and its segment."""
    table = KeyedTable(
        out.subfolder("latest_segments"), "customer_id", REQUEST_VERSION_COLUMNS
    )
    schema = (
        "customer_id bigint, request_id bigint, sent_at timestamp, segment_id bigint"
    )
    table.create_if_absent(create_local_df(out.spark, [], schema))
    return StreamJob(
        "latest_segments",
        out,
        transform=lambda requests_df: _customer_scores(requests_df, model),
        write_batch=lambda batch_df, _: table.upsert(batch_df),
        read_result=table.read,
    )


def live_revenue(members_df: DataFrame, model: SegmentModel, out: Folder) -> StreamJob:
    """Build a job that maintains `segment_revenue` as requests upsert member profiles."""
    member_table = KeyedTable(
        out.subfolder("member_segments"), "customer_id", REQUEST_VERSION_COLUMNS
    )
    member_table.create_if_absent(
        assign(members_df, model).selectExpr(
            "customer_id",
            "segment_id",
            "total_spend",
            "timestamp(NULL) AS sent_at",
            "bigint(NULL) AS request_id",
        )
    )
    summary_folder = out.subfolder("segment_revenue")
    return StreamJob(
        "segment_revenue",
        out,
        transform=lambda requests_df: _customer_scores(requests_df, model),
        write_batch=lambda batch_df, batch_id: apply_batch(
            batch_df, batch_id, member_table, summary_folder
        ),
        read_result=summary_folder.latest_table,
    )


def daily_segment_counts(model: SegmentModel, out: Folder) -> StreamJob:
    """Build a job that tracks valid request counts and mean spend per UTC date and segment."""

    def aggregate(requests_df: DataFrame) -> DataFrame:
        scored_df = assign(
            extract_valid_profiles(requests_df, ["request_id", "sent_at"]), model
        )
        deduplicated_df = deduplicate_requests(
            scored_df.select("request_id", "sent_at", "segment_id", "total_spend")
        )
        return deduplicated_df.groupBy(
            utc_date(F.col("sent_at")).alias("sent_date"), "segment_id"
        ).agg(F.count("*").alias("requests"), F.avg("total_spend").alias("avg_spend"))

    return summary_job("daily_segment_counts", out, aggregate)


def running_scaler(out: Folder) -> StreamJob:
    """Build a job that tracks each feature's running mean and scale over all valid requests."""

    def aggregate(requests_df: DataFrame) -> DataFrame:
        profiles_df = deduplicate_requests(
            extract_valid_profiles(requests_df, ["request_id"])
        )
        scaler_df = scaler_table(profiles_df, FEATURES).withColumnRenamed(
            "row_count", "requests"
        )
        return scaler_df.filter("requests > 0")

    return summary_job("running_scaler", out, aggregate)


def _customer_scores(requests_df: DataFrame, model: SegmentModel) -> DataFrame:
    identified_df = requests_df.filter("customer_id IS NOT NULL")
    scored_df = assign(
        extract_valid_profiles(
            identified_df, ["customer_id", *REQUEST_VERSION_COLUMNS]
        ),
        model,
    )
    return scored_df.select(
        "customer_id", *REQUEST_VERSION_COLUMNS, "segment_id", "total_spend"
    )
