"""Deduplication and point-in-time lookup of versioned records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import utc_date

UPDATE_VERSION_COLUMNS = ("changed_at", "update_id")
REQUEST_VERSION_COLUMNS = ("sent_at", "request_id")


def get_latest_per_key(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `version_columns`, treating nulls as oldest.

    Map-side partial aggregation keeps the shuffle small even for heavily skewed keys.
    """
    latest_record = F.max_by(F.struct("*"), F.struct(*version_columns))
    return df.groupBy(key).agg(latest_record.alias("newest")).select("newest.*")


def get_baseline_records(export: DataFrame) -> DataFrame:
    """Deduplicate the export and add null version columns, which sort before any update."""
    return export.distinct().withColumns(
        {
            "update_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp"),
        }
    )


def get_current_records(export: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each customer's latest update, falling back to their export row."""
    return get_latest_per_key(
        _union_versions(export, updates), "customer_id", UPDATE_VERSION_COLUMNS
    )


def get_records_as_of_dates(
    export: DataFrame, updates: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return the customer records that were current at 00:00 UTC on any of `as_of_dates`.

    `as_of_dates` must be sorted. `first_day` and `last_day` are inclusive indices into it that give
    each record's validity range. Records are deduplicated to one per customer and as-of date before
    the window sort, so its size is bounded regardless of the number of updates.
    """
    change_date = utc_date(F.col("changed_at"))
    first_day = sum(
        (F.when(change_date >= day, 1).otherwise(0) for day in as_of_dates), F.lit(0)
    )
    versions = _union_versions(export, updates).withColumn("first_day", first_day)
    latest_record = F.max_by(F.struct("*"), F.struct(*UPDATE_VERSION_COLUMNS)).alias(
        "newest"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_day")
    return (
        versions.filter(F.col("first_day") < len(as_of_dates))
        .groupBy("customer_id", "first_day")
        .agg(latest_record)
        .select("newest.*")
        .withColumn(
            "last_day",
            F.lead("first_day", 1, len(as_of_dates)).over(customer_window) - 1,
        )
    )


def _union_versions(export: DataFrame, updates: DataFrame) -> DataFrame:
    aligned_updates = updates.select(*export.columns, *UPDATE_VERSION_COLUMNS)
    return export.unionByName(aligned_updates, allowMissingColumns=True)
