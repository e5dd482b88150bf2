"""Jobs that profile the raw export to inform the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.numeric import nan_to_null
from cohortkit.operators import cleaning, profiling
from cohortkit.operators.features import summarise_join_date_formats
from cohortkit.schema import CATEGORY_COLUMNS, numeric_columns
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.tables import Tables


def preview_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the export, ordered by customer ID."""
    return profiling.preview(Tables(spark, data_dir).export(), "customer_id")


def campaign_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export's row count and each column's data type and missing value count."""
    return profiling.column_info(Tables(spark, data_dir).export())


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each education and marital status value to surface unexpected categories."""
    return profiling.ranked_value_counts(
        Tables(spark, data_dir).export(), CATEGORY_COLUMNS
    )


def income_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing income values, with the median and mean as imputation candidates."""
    return cleaning.missing_value_report(Tables(spark, data_dir).export(), "income")


def income_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute an equal-width histogram of income, before imputation or the income cap."""
    return profiling.histogram(
        Tables(spark, data_dir).export(), "income", settings.histogram_bins
    )


def income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income quartiles, whiskers and outlier counts after imputation, to inform the cap."""
    imputed = cleaning.fill_with_median(Tables(spark, data_dir).export(), "income")
    return profiling.box_statistics(imputed, "income")


def approx_income_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's income, imputing missing values with a single-pass approximate median."""
    export = (
        Tables(spark, data_dir)
        .export()
        .withColumn("known_income", nan_to_null("income"))
    )
    return cleaning.fill_with_approximate_median(export, "income").selectExpr(
        "customer_id", "known_income IS NULL AS was_filled", "known_income", "income"
    )


def cleaning_filter_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows dropped and kept by the income cap and then by the age filter."""
    imputed = cleaning.fill_with_median(Tables(spark, data_dir).export(), "income")
    filters = {
        "income_cap": cleaning.below_income_cap(settings),
        "age_filter": cleaning.is_plausible_age(settings),
    }
    return cleaning.filter_audit(imputed, filters)


def join_date_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise join date formats, including counts of unparseable and future dates.

    With `settings.strict_dates`, the job fails on an unparseable date and reports its value.
    """
    export = Tables(spark, data_dir).export()
    return summarise_join_date_formats(export, settings.as_of, settings.strict_dates)


def raw_column_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the export's numeric columns by variance, flagging uninformative constant columns."""
    export = Tables(spark, data_dir).export()
    return profiling.ranked_variances(export, numeric_columns(export))
