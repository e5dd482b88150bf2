"""Segment-level reports on labelled customers.

Each report aggregates the customers once, to one row per segment, so subsequent windows and joins
only process a few rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.display import (
    count_label,
    dollar_label,
    percent_label,
    thousands_label,
)
from cohortkit.functions.numeric import percent, round_half_even, safe_ratio
from cohortkit.operators.profiling import column_statistics

# Means in the segment summary: output column -> (source feature, decimal places).
SUMMARY_MEANS = {
    "avg_income": ("income", 0),
    "avg_spend": ("total_spend", 0),
    "avg_age": ("age", 0),
    "avg_purchases": ("total_purchases", 1),
    "avg_web_visits": ("num_web_visits_month", 1),
    "avg_deals": ("num_deals_purchases", 2),
}


def percent_of_total(column: str, *partition_cols: str) -> Column:
    """Return a summary column as a percentage of its total within each window partition."""
    return percent(
        F.col(column), F.sum(column).over(Window.partitionBy(*partition_cols))
    )


def segment_sizes(labelled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each segment's customer count and percentage, with totals for each `by` group."""
    window = Window.partitionBy(*by)
    sizes_df = labelled_df.groupBy(*by, "segment_id").agg(
        F.count("*").alias("customers")
    )
    return sizes_df.withColumns(
        {
            "customer_pct": round_half_even(percent_of_total("customers", *by), 1),
            "total_customers": F.sum("customers").over(window),
            "num_segments": F.count("*").over(window).cast("int"),
        }
    )


def segment_profiles(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each segment's size and feature means, rounded to two decimal places."""
    means = (round_half_even(F.avg(feature), 2).alias(feature) for feature in features)
    return labelled_df.groupBy("segment_id").agg(
        F.count("*").alias("customers"), *means
    )


def segment_summary(labelled_df: DataFrame) -> DataFrame:
    """Return each segment's size, customer share and `SUMMARY_MEANS`, rounded for display."""
    means = (
        round_half_even(F.avg(feature), decimals).alias(name)
        for name, (feature, decimals) in SUMMARY_MEANS.items()
    )
    summary_df = labelled_df.groupBy("segment_id").agg(
        F.count("*").alias("customers"), *means
    )
    percentage = round_half_even(percent_of_total("customers"), 1).alias("percentage")
    return summary_df.select("segment_id", "customers", percentage, *SUMMARY_MEANS)


def segment_revenue(labelled_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each segment's size, total spend, `extra_aggs` and unrounded revenue share."""
    totals_df = labelled_df.groupBy("segment_id").agg(
        F.count("*").alias("customers"),
        F.sum(F.col("total_spend").cast("double")).alias("revenue"),
        *extra_aggs,
    )
    return totals_df.withColumn("revenue_pct", percent_of_total("revenue"))


def revenue_ranking(labelled_df: DataFrame) -> DataFrame:
    """Rank segments by mean spend and include their customer and revenue shares."""
    avg_spend = F.col("revenue") / F.col("customers")
    return segment_revenue(labelled_df).select(
        "segment_id",
        F.row_number()
        .over(Window.orderBy(avg_spend.desc(), "segment_id"))
        .alias("spend_rank"),
        "customers",
        round_half_even(percent_of_total("customers"), 1).alias("customer_pct"),
        avg_spend.alias("avg_spend"),
        "revenue",
        round_half_even(F.col("revenue_pct"), 1).alias("revenue_pct"),
    )


def compute_insight_metrics(labelled_df: DataFrame) -> DataFrame:
    """Compute metrics comparing segments by spend, discount usage and web activity."""
    metrics_df = labelled_df.groupBy("segment_id").agg(
        F.expr("avg(total_spend) AS avg_spend"),
        F.expr(
            "try_divide(sum(double(num_deals_purchases)), sum(double(total_purchases)))"
        ).alias("deal_share"),
        F.expr("avg(num_web_visits_month) AS avg_web_visits"),
    )
    return metrics_df.selectExpr(
        "segment_id",
        "avg_spend",
        "try_divide(avg_spend, min(avg_spend) OVER ()) AS spend_multiple",
        "deal_share",
        "avg_web_visits",
        "rank() OVER (ORDER BY avg_web_visits DESC) AS web_visit_rank",
    )


def format_card_labels(labelled_df: DataFrame) -> DataFrame:
    """Format each segment's size, mean spend, mean income and revenue share for display."""
    return segment_revenue(labelled_df, F.avg("income").alias("avg_income")).select(
        "segment_id",
        count_label(F.col("customers")).alias("customers_label"),
        dollar_label(F.col("revenue") / F.col("customers")).alias("spend_label"),
        thousands_label(F.col("avg_income")).alias("income_label"),
        percent_label(F.col("revenue_pct")).alias("revenue_label"),
    )


def purchase_mix(
    labelled_df: DataFrame, cols_by_kind: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Sum each column in `cols_by_kind` per segment and compute its share of its kind's total."""
    kind_map = {
        column: kind for kind, columns in cols_by_kind.items() for column in columns
    }
    totals_df = column_statistics(
        labelled_df,
        list(kind_map),
        ["segment_id"],
        "source_column",
        total="try_sum(coalesce({c}, 0))",
    )
    totals_df = totals_df.withColumn("kind", F.col("source_column")).replace(
        kind_map, subset=["kind"]
    )
    total = F.col("total").cast("double")
    kind_total = F.sum(total).over(Window.partitionBy("segment_id", "kind"))
    return totals_df.select(
        "segment_id",
        "source_column",
        "kind",
        "total",
        safe_ratio(total, kind_total).alias("share"),
    )


def campaign_response(
    labelled_df: DataFrame, campaign_cols: Sequence[str]
) -> DataFrame:
    """Return acceptance counts and rates per segment and campaign, numbering campaigns from 1."""
    totals_df = column_statistics(
        labelled_df,
        campaign_cols,
        ["segment_id"],
        "campaign",
        customers="count(*)",
        accepted="try_sum(coalesce({c}, 0))",
    )
    number = F.array_position(F.lit(list(campaign_cols)), F.col("campaign")).cast("int")
    rate = (F.col("accepted") / F.col("customers")).alias("acceptance_rate")
    return totals_df.select(
        "segment_id", number.alias("campaign_no"), "customers", "accepted", rate
    )
