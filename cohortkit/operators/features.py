"""Behavioural features derived from campaign records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import (
    age_years,
    detect_date_format,
    parse_day_first,
    tenure_days,
)
from cohortkit.functions.numeric import ordinal_encode, row_sum
from cohortkit.operators.cleaning import clean_records, is_plausible_age
from cohortkit.operators.quantiles import exact_median
from cohortkit.schema import (
    ACCEPTANCE_COLUMNS,
    BOOKKEEPING_COLUMNS,
    CHANNEL_COLUMNS,
    SPEND_COLUMNS,
    require_columns,
)
from cohortkit.settings import DEFAULTS, Settings

DERIVED_COLUMNS = (
    "total_spend",
    "total_purchases",
    "total_campaigns_accepted",
    "education_level",
    "customer_tenure",
    "age",
)
DESCRIBED_COLUMNS = (*DERIVED_COLUMNS, "recency")
RFM_COLUMNS = ("recency", "total_purchases", "total_spend")

# Columns replaced by derived features, plus constant columns that carry no signal.
SOURCE_COLUMNS = (
    "year_birth",
    "education",
    "dt_customer",
    *SPEND_COLUMNS,
    *CHANNEL_COLUMNS,
    *ACCEPTANCE_COLUMNS,
    *BOOKKEEPING_COLUMNS,
)


def derive_features(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `DERIVED_COLUMNS`. Discounted purchases are already included in the channel counts."""
    require_columns(records, SOURCE_COLUMNS, "The campaign table")
    join_date = parse_day_first(F.col("dt_customer"), settings.strict_dates)
    return records.withColumns(
        {
            "total_spend": row_sum(SPEND_COLUMNS),
            "total_purchases": row_sum(CHANNEL_COLUMNS),
            "total_campaigns_accepted": row_sum(ACCEPTANCE_COLUMNS),
            "education_level": ordinal_encode("education", settings.education_levels),
            "customer_tenure": tenure_days(join_date, settings.as_of),
            "age": age_years(F.col("year_birth"), settings.as_of),
        }
    )


def engineer_features(cleaned: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Derive features and keep only customers with a plausible age."""
    return derive_features(cleaned, settings).filter(is_plausible_age(settings))


def clean_and_engineer(
    raw_records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean raw records and derive features, retaining the source columns.

    Median income is computed over all records, before any filtering.
    """
    return engineer_features(
        clean_records(raw_records, exact_median(raw_records, "income"), settings),
        settings,
    )


def drop_source_columns(df: DataFrame) -> DataFrame:
    """Drop `SOURCE_COLUMNS` to avoid double counting in distances. The key column is retained."""
    return require_columns(df, SOURCE_COLUMNS, "The campaign table").drop(
        *SOURCE_COLUMNS
    )


def classify_join_dates(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return each record's raw join date, parsed date (`joined`) and date format (`layout`)."""
    raw_date = F.col("dt_customer")
    parsed = records.select(
        "customer_id", raw_date, parse_day_first(raw_date, strict).alias("joined")
    )
    return parsed.withColumn("layout", detect_date_format(raw_date, F.col("joined")))


def find_invalid_join_dates(records: DataFrame) -> DataFrame:
    """Return customers whose join date is present but cannot be parsed."""
    invalid_records = classify_join_dates(records).filter("layout = 'unreadable'")
    return invalid_records.select("customer_id", "dt_customer")


def summarise_join_date_formats(
    records: DataFrame, as_of: date, strict: bool = False
) -> DataFrame:
    """Return the row count, date range and number of dates after `as_of` per join date format."""
    return (
        classify_join_dates(records, strict)
        .groupBy("layout")
        .agg(
            F.count("*").alias("row_count"),
            F.min("joined").alias("earliest"),
            F.max("joined").alias("latest"),
            F.count_if(F.col("joined") > as_of).alias("future_rows"),
        )
    )
