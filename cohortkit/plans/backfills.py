"""Jobs that backfill the streaming tables from a stored event log.

Each job replays its log through the same streaming query used for live data, including a stop and
restart partway through, and returns the query's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.updates import customer_table
from cohortkit.schema import REQUEST_SCHEMA, UPDATE_SCHEMA
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.folder import output_folder
from cohortkit.sources.tables import Tables
from cohortkit.streaming import campaigns, requests
from cohortkit.streaming.job import StreamJob
from cohortkit.streaming.replay import replay


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score incoming requests and write exactly one response for each."""
    tables = Tables(spark, data_dir)
    out = output_folder(spark, output_dir, "score_request_stream")
    job = requests.responses(tables.model_in_service(settings), tables.catalog(), out)
    return _replay_requests(job, tables)


def stream_latest_segment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each customer's latest scored segment from the request stream."""
    tables = Tables(spark, data_dir)
    out = output_folder(spark, output_dir, "stream_latest_segment")
    job = requests.latest_segments(tables.model_in_service(settings), out)
    return _replay_requests(job, tables)


def stream_daily_segment_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain daily counts of scored requests per segment."""
    tables = Tables(spark, data_dir)
    out = output_folder(spark, output_dir, "stream_daily_segment_counts")
    job = requests.daily_segment_counts(tables.model_in_service(settings), out)
    return _replay_requests(job, tables)


def stream_running_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running feature means and standard deviations for the next model's scaler."""
    job = requests.running_scaler(
        output_folder(spark, output_dir, "stream_running_scaler")
    )
    return _replay_requests(job, Tables(spark, data_dir))


def stream_segment_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update segment sizes and revenue shares as members are rescored."""
    tables = Tables(spark, data_dir)
    out = output_folder(spark, output_dir, "stream_segment_revenue")
    job = requests.live_revenue(
        tables.complete_profiles(), tables.model_in_service(settings), out
    )
    return _replay_requests(job, tables)


def stream_campaign_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming campaign records into the `customers` table."""
    tables = Tables(spark, data_dir)
    out = output_folder(spark, output_dir, "stream_campaign_upsert")
    job = campaigns.customer_upserts(customer_table(tables.export(), out), out)
    return _replay_updates(job, tables)


def stream_campaign_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain daily counts of incoming campaign records that violate the cleaning rules."""
    job = campaigns.daily_audit(
        output_folder(spark, output_dir, "stream_campaign_audit"), settings
    )
    return _replay_updates(job, Tables(spark, data_dir))


def _replay_requests(job: StreamJob, tables: Tables) -> DataFrame:
    return replay(
        job, tables.requests(), tables.files_of("score_requests"), REQUEST_SCHEMA
    )


def _replay_updates(job: StreamJob, tables: Tables) -> DataFrame:
    return replay(
        job, tables.updates(), tables.files_of("campaign_updates"), UPDATE_SCHEMA
    )
