"""Raw export cleaning: recode categories, impute missing income and filter income outliers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.numeric import nan_to_null
from cohortkit.functions.sql import double
from cohortkit.operators.quantiles import exact_median
from cohortkit.operators.sketches import approximate_quantiles
from cohortkit.settings import DEFAULTS, Settings


def recode(df: DataFrame, column: str, replacements: Mapping[str, str]) -> DataFrame:
    """Replace values by exact match, leaving unmatched values and nulls unchanged."""
    return df.replace(dict(replacements), subset=[column]) if replacements else df


def fill_missing(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """Replace nulls and NaNs in `column` with `value`."""
    return df.withColumn(column, F.coalesce(nan_to_null(column), F.expr(double(value))))


def fill_with_median(df: DataFrame, column: str) -> DataFrame:
    """Impute missing values with the exact median, which is robust to outliers."""
    return fill_missing(df, column, exact_median(df, column))


def fill_with_approximate_median(df: DataFrame, column: str) -> DataFrame:
    """Impute missing values with an observed value near the median, computed in one scan."""
    values = df.select(nan_to_null(column).cast("double").alias("value"))
    median = (
        approximate_quantiles(values, ["value"], [0.5])
        .selectExpr("estimates[0]")
        .first()[0]
    )
    return fill_missing(df, column, median)


def missing_value_report(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's missing count and percentage, median and mean."""
    return df.select(nan_to_null(column).alias("value")).selectExpr(
        "count(*) AS total_rows",
        "count(*) - count(value) AS missing",
        "try_divide(100D * (count(*) - count(value)), count(*)) AS missing_pct",
        f"{double(exact_median(df, column))} AS median_{column}",
        f"avg(value) AS mean_{column}",
    )


def below_income_cap(settings: Settings = DEFAULTS) -> Column:
    """Check whether income is strictly below the cap; outliers would distort feature scaling."""
    return F.col("income") < settings.income_cap


def clean_records(
    raw_records: DataFrame, median_income: float | None, settings: Settings
) -> DataFrame:
    """Recode marital status, impute income with `median_income`, and keep rows below the cap."""
    recoded = recode(raw_records, "marital_status", settings.marital_recodes)
    return fill_missing(recoded, "income", median_income).filter(
        below_income_cap(settings)
    )


def filter_audit(df: DataFrame, steps: Mapping[str, Column]) -> DataFrame:
    """Count the input, dropped and kept rows at each step of a filter chain in one scan."""
    step_stats, passed_previous = [], F.lit(True)
    for step_no, (step, predicate) in enumerate(steps.items(), start=1):
        rows_in = F.count_if(passed_previous)
        rows_kept = F.count_if(passed_previous & predicate)
        step_stats.append(
            F.struct(
                F.lit(step_no).alias("step_no"),
                F.lit(step).alias("step"),
                rows_in.alias("rows_in"),
                (rows_in - rows_kept).alias("rows_dropped"),
                rows_kept.alias("rows_kept"),
            )
        )
        passed_previous &= predicate
    return df.agg(F.array(*step_stats).alias("steps")).select(F.inline("steps"))


def daily_quality_counts(
    records: DataFrame, day: Column, settings: Settings
) -> DataFrame:
    """Count the campaign records per day that the cleaning rules would impute, drop or recode."""
    income = nan_to_null("income")
    quality_checks = {
        "missing_income": income.isNull(),
        "extreme_income": income >= settings.income_cap,
        "bad_age": ~is_plausible_age(settings).eqNullSafe(True),
        "odd_marital": F.col("marital_status").isin(*settings.marital_recodes),
        "unknown_education": ~F.col("education")
        .isin(*settings.education_levels)
        .eqNullSafe(True),
    }
    counts = (
        F.count_if(predicate).alias(name) for name, predicate in quality_checks.items()
    )
    return records.groupBy(day).agg(F.count("*").alias("records"), *counts)


def is_plausible_age(settings: Settings = DEFAULTS) -> Column:
    """Check whether age is at most `max_age`; earlier birth years are data entry errors."""
    return F.col("year_birth") >= settings.as_of.year - settings.max_age
