"""Segment migration over time and between models, and feature drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.frames import create_local_df
from cohortkit.functions.dates import utc_month
from cohortkit.functions.numeric import safe_ratio
from cohortkit.model import Scaler, SegmentModel
from cohortkit.operators.assignment import assign
from cohortkit.operators.ordering import with_previous_value
from cohortkit.operators.profiling import column_statistics
from cohortkit.operators.scaling import STDDEV_EXPR
from cohortkit.operators.sketches import approximate_distinct
from cohortkit.operators.versions import REQUEST_VERSION_COLUMNS
from cohortkit.sources.folder import materialize, scratch_tables


def migration_matrix(
    df: DataFrame, previous: SegmentModel, current: SegmentModel
) -> DataFrame:
    """Aggregate customers and revenue by their segments under `previous` and `current`."""
    labelled = assign(
        assign(df, previous, "previous_segment_id"), current, "current_segment_id"
    )
    migrations = labelled.groupBy("previous_segment_id", "current_segment_id").agg(
        F.count("*").alias("customers"), F.sum("total_spend").alias("revenue")
    )
    source_total = F.sum("customers").over(Window.partitionBy("previous_segment_id"))
    return migrations.withColumn(
        "share_of_previous", safe_ratio(F.col("customers"), source_total)
    )


def get_latest_run(history: DataFrame) -> DataFrame:
    """Return the latest run's distinct labels. The date is collected first to prune the scan."""
    latest_date = history.agg(F.max("run_date")).first()[0]
    return history.filter(F.col("run_date") == latest_date).distinct()


def run_transitions(history: DataFrame) -> DataFrame:
    """Count customers for each segment-to-segment transition between consecutive runs."""
    runs = history.select(F.col("run_date").alias("from_run")).distinct()
    run_pairs = runs.withColumn(
        "to_run", F.lead("from_run").over(Window.orderBy("from_run"))
    )

    # Each customer's set holds at most one label per run, regardless of duplicate rows.
    label = F.struct("run_date", "segment_id")
    paths = (
        history.filter("segment_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set(label)).alias("path"))
    )
    transitions = paths.selectExpr(
        "path", "posexplode(path) AS (place, label)"
    ).selectExpr(
        "label.run_date AS from_run",
        "get(path, place + 1).run_date AS to_run",
        "label.segment_id AS from_segment_id",
        "get(path, place + 1).segment_id AS to_segment_id",
    )
    counts = transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("customers")
    )
    counts = counts.join(run_pairs, ["from_run", "to_run"], "left_semi")
    source_total = F.sum("customers").over(
        Window.partitionBy("from_run", "from_segment_id")
    )
    return counts.withColumn("share", safe_ratio(F.col("customers"), source_total))


def segment_changes(scored: DataFrame) -> DataFrame:
    """Return requests whose segment differs from that of the customer's previous request."""
    with scratch_tables(scored.sparkSession) as store:
        lagged = with_previous_value(
            scored,
            "segment_id",
            "from_segment_id",
            ["customer_id"],
            REQUEST_VERSION_COLUMNS,
            store=store,
        )
        changes = lagged.filter("from_segment_id != segment_id").selectExpr(
            "request_id",
            "customer_id",
            "sent_at",
            "from_segment_id",
            "segment_id AS to_segment_id",
        )
        return materialize(changes)


def monthly_drift(profiles: DataFrame, scaler: Scaler) -> DataFrame:
    """Compare each feature's mean and standard deviation per `sent_at` month against `scaler`."""
    monthly_stats = column_statistics(
        profiles.withColumn("month_start", utc_month(F.col("sent_at"))),
        scaler.features,
        ["month_start"],
        requests="count(*)",
        mean_value="avg({c})",
        deviation=STDDEV_EXPR,
    )
    training_stats = create_local_df(
        profiles.sparkSession,
        zip(scaler.features, scaler.means, scaler.scales),
        "feature string, feature_mean double, feature_scale double",
    )
    return monthly_stats.join(F.broadcast(training_stats), "feature").selectExpr(
        "month_start",
        "feature",
        "requests",
        "mean_value",
        "(mean_value - feature_mean) / feature_scale AS mean_shift",
        "deviation / feature_scale AS spread_ratio",
    )


def monthly_distinct_customers(scored: DataFrame) -> DataFrame:
    """Estimate the distinct customer count per month and segment. Only sketches are shuffled."""
    monthly = scored.withColumn("month_start", utc_month(F.col("sent_at")))
    return approximate_distinct(
        monthly, "customer_id", ["month_start", "segment_id"], "customers"
    )
