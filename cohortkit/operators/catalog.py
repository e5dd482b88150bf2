"""Standard segment ids and catalogue lookups for their names, descriptions and actions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACTION = "REVIEW"
DETAIL_COLUMNS = ("segment_name", "color", "icon", "description", "strategy", "traits")

# Catalogue ids of the three standard segments, in descending order of mean spend.
STANDARD_IDS = (2, 0, 1)


def ids_by_spend_rank(num_clusters: int) -> tuple[int, ...]:
    """Return the segment ids to assign to clusters in descending order of mean spend.

    Fitted cluster labels are arbitrary; ranking by spend keeps ids consistent across fits.
    """
    return (
        STANDARD_IDS
        if num_clusters == len(STANDARD_IDS)
        else tuple(range(num_clusters))
    )


def select_catalog_entries(catalog: DataFrame, num_clusters: int) -> DataFrame:
    """Return the catalogue for a new fit, or no rows if its cluster count is non-standard."""
    return catalog.filter(F.lit(num_clusters == len(STANDARD_IDS)))


def map_standard_segments(labelled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the size, mean spend, spend rank, and standard id and name per `cluster_id`."""
    clusters = labelled.groupBy("cluster_id").agg(
        F.count("*").alias("customers"), F.avg("total_spend").alias("avg_spend")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("avg_spend"), "cluster_id"))
    is_standard = F.count("*").over(Window.partitionBy()) == len(STANDARD_IDS)
    standard_id = F.when(is_standard, F.try_element_at(F.lit(list(STANDARD_IDS)), rank))
    ranked = clusters.withColumns(
        {"spend_rank": rank, "segment_id": standard_id.cast("bigint")}
    )
    return with_segment_names(ranked, catalog).select(
        *clusters.columns,
        "spend_rank",
        F.coalesce("segment_id", F.col("spend_rank") - 1).alias("segment_id"),
        "segment_name",
    )


def with_segment_names(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `segment_name`, which is null for a null or unknown `segment_id`."""
    joined = df.join(catalog.select("segment_id", "segment_name"), "segment_id", "left")
    return joined.select(*df.columns, "segment_name")


def with_segment_details(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `status` and the catalogue detail columns, which are null unless the status is 'ok'.

    The status is 'invalid' for a null `segment_id` and 'unknown_segment' for an unmatched one.
    """
    status = (
        F.when(F.col("segment_id").isNull(), "invalid")
        .when(F.col("segment_name").isNull(), "unknown_segment")
        .otherwise("ok")
    )
    joined = df.join(catalog, "segment_id", "left")
    return joined.select(*df.columns, status.alias("status"), *DETAIL_COLUMNS)


def with_actions(df: DataFrame, actions: DataFrame) -> DataFrame:
    """Add `action_code` by exact match on `segment_name`, defaulting to `DEFAULT_ACTION`."""
    action = F.coalesce("action_code", F.lit(DEFAULT_ACTION)).alias("action_code")
    return df.join(actions, "segment_name", "left").select(*df.columns, action)


def unknown_segment_reason() -> Column:
    """Build the error message for the 'unknown_segment' status."""
    return F.format_string("segment %d is not in the catalogue", "segment_id")
