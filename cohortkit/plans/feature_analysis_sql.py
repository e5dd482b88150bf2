"""DuckDB reference queries for the feature analysis jobs."""

from cohortkit.plans.members_sql import (
    COMPLETE_PROFILES_CTE,
    ENGINEERED_CTE,
    format_per_column,
    unpivot_sql,
    round_sql,
)
from cohortkit.plans.segmentation_sql import RANKED_FEATURES_CTE

_SUMMARY_COLUMNS = (
    "total_spend",
    "total_purchases",
    "total_campaigns_accepted",
    "customer_tenure",
    "education_level",
    "age",
    "recency",
)

FEATURE_STATISTICS = f"""
WITH {ENGINEERED_CTE}
SELECT feature, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM ({unpivot_sql("engineered", _SUMMARY_COLUMNS)}) GROUP BY feature"""

RFM_VALUES = f"""
WITH {ENGINEERED_CTE} SELECT customer_id, recency, total_purchases, total_spend FROM engineered"""

_ROUNDED_CORRELATION = round_sql("nullif(corr(value, {0}), 'nan')", 2) + " AS corr_{0}"

VALUE_CORRELATIONS = f"""
WITH {RANKED_FEATURES_CTE}
SELECT feature, {format_per_column(_ROUNDED_CORRELATION, ("total_spend", "total_purchases", "income"))}
FROM candidates JOIN ranked USING (feature) WHERE selected GROUP BY feature"""

CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT customer_id, feature, if(isfinite(value), value, NULL) AS x
    FROM ({unpivot_sql("customer_profiles")}))
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS pair_rows,
    nullif(corr(a.x, b.x), 'nan') AS correlation
FROM cells a JOIN cells b USING (customer_id) GROUP BY ALL"""

MISSING_FEATURES = f"""
SELECT feature, count(*) AS missing, any_value(incomplete) AS incomplete_profiles
FROM (
    SELECT feature, count(DISTINCT customer_id) OVER () AS incomplete
    FROM ({unpivot_sql("customer_profiles")}) WHERE isfinite(value) IS NOT TRUE)
GROUP BY feature"""

SCALE_SUMMARY = f"""
WITH {COMPLETE_PROFILES_CTE},
scaled AS (
    SELECT feature, value, coalesce(nullif(stddev_pop(value) OVER same, 0), 1) AS scale,
        (value - avg(value) OVER same) / scale AS z
    FROM ({unpivot_sql("complete")}) WINDOW same AS (PARTITION BY feature))
SELECT feature, count(*) AS row_count, avg(value) AS mean, stddev_samp(value) AS sample_std,
    any_value(scale) AS feature_scale, {round_sql("avg(z)", 1)} AS scaled_mean,
    {round_sql("stddev_samp(z)", 1)} AS scaled_std
FROM scaled GROUP BY feature"""

STANDARDIZED_PROFILES = f"""
WITH {COMPLETE_PROFILES_CTE}
SELECT customer_id,
    {format_per_column("coalesce(({0} - avg({0}) OVER ()) / nullif(stddev_pop({0}) OVER (), 0), 0) AS {0}")}
FROM complete"""
