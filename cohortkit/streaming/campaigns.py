"""Streaming jobs for campaign updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import utc_date
from cohortkit.operators.cleaning import daily_quality_counts
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.folder import Folder
from cohortkit.sources.keyed_table import KeyedTable
from cohortkit.streaming.job import StreamJob, summary_job


def customer_upserts(customer_table: KeyedTable, out: Folder) -> StreamJob:
    """Build a job that upserts each micro-batch into the customer table, ignoring stale records."""
    return StreamJob(
        "customer_upserts",
        out,
        transform=lambda updates_df: updates_df.drop("received_at"),
        write_batch=lambda batch_df, _: customer_table.upsert(batch_df),
        read_result=customer_table.read,
    )


def daily_audit(out: Folder, settings: Settings = DEFAULTS) -> StreamJob:
    """Build a job that counts records violating a cleaning rule, per UTC arrival date."""

    def aggregate(updates_df: DataFrame) -> DataFrame:
        received_date = utc_date(F.col("received_at")).alias("received_date")
        return daily_quality_counts(updates_df, received_date, settings)

    return summary_job("daily_audit", out, aggregate)
