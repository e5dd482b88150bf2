"""Jobs that analyse features before model fitting."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.frames import cached, materialize_summary
from cohortkit.operators import profiling, scaling, selection
from cohortkit.operators.features import (
    DESCRIBED_COLUMNS,
    RFM_COLUMNS,
    clean_and_engineer,
    drop_source_columns,
)
from cohortkit.schema import FEATURES, numeric_columns
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.tables import Tables

VALUE_COLUMNS = ("total_spend", "total_purchases", "income")


def describe_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the derived columns and recency."""
    engineered = clean_and_engineer(Tables(spark, data_dir).export(), settings)
    with cached(engineered.select(*DESCRIBED_COLUMNS)) as features_df:
        return profiling.describe(features_df, DESCRIBED_COLUMNS)


def rfm_view(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's unscaled recency, frequency and monetary value after cleaning."""
    engineered = clean_and_engineer(Tables(spark, data_dir).export(), settings)
    return engineered.select("customer_id", *RFM_COLUMNS)


def rfm_correlation_slice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each selected feature's correlation with spend, purchases and income."""
    engineered = drop_source_columns(
        clean_and_engineer(Tables(spark, data_dir).export(), settings)
    )
    with cached(engineered.select(*numeric_columns(engineered))) as numeric_df:
        ranking = selection.rank_by_variance(numeric_df, settings.feature_count)
        features = selection.selected_features(ranking)
        return materialize_summary(
            selection.compute_focus_correlations(numeric_df, features, VALUE_COLUMNS)
        )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of member features to identify redundancy."""
    return profiling.correlations(Tables(spark, data_dir).profiles(), FEATURES)


def missing_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report features with missing values, which would break fitting. Empty if there are none."""
    missing = profiling.summarize_missing_values(
        Tables(spark, data_dir).profiles(), FEATURES
    )
    return missing.withColumnRenamed("incomplete_rows", "incomplete_profiles")


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate member feature quartiles in a single scan, with rank error well below 0.1%."""
    return profiling.approximate_quartiles(Tables(spark, data_dir).profiles(), FEATURES)


def feature_scale_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature means and standard deviations of complete profiles, raw and scaled."""
    return scaling.scale_summary(Tables(spark, data_dir).complete_profiles(), FEATURES)


def standardize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the complete profiles so that no single feature dominates distances."""
    profiles = (
        Tables(spark, data_dir).complete_profiles().select("customer_id", *FEATURES)
    )
    scaler, _ = scaling.fit_scaler(profiles, FEATURES)
    return scaling.standardize(profiles, scaler)
