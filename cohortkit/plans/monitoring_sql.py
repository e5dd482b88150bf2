"""DuckDB reference queries for the monitoring jobs."""

from cohortkit.plans.members_sql import (
    COMPLETE_PROFILES_CTE,
    FEATURE_LIST,
    PARSED_REQUESTS_CTE,
    SCORED_REQUESTS_CTE,
    unpivot_sql,
    nearest_segment_sql,
    round_sql,
)

LATEST_LABELS = f"""
SELECT DISTINCT customer_id, run_date, segment_id, segment_name, {FEATURE_LIST}
FROM segment_history
JOIN customer_profiles USING (customer_id) LEFT JOIN segment_catalog USING (segment_id)
WHERE run_date = (SELECT max(run_date) FROM segment_history)"""

PAST_SIZES = f"""
SELECT run_date, segment_id, segment_name, count(DISTINCT customer_id) AS customers,
    {round_sql("100 * customers / sum(customers) OVER (PARTITION BY run_date)", 1)} AS customer_pct,
    (sum(customers) OVER (PARTITION BY run_date))::BIGINT AS total_customers,
    (count(*) OVER (PARTITION BY run_date))::INT AS num_segments
FROM segment_history LEFT JOIN segment_catalog USING (segment_id)
WHERE segment_id IS NOT NULL GROUP BY run_date, segment_id, segment_name"""

PAST_TRANSITIONS = """
WITH labels AS (SELECT DISTINCT * FROM segment_history WHERE segment_id IS NOT NULL),
runs AS (
    SELECT run_date AS from_run, lead(run_date) OVER (ORDER BY run_date) AS to_run
    FROM segment_history GROUP BY run_date)
SELECT from_run, to_run, a.segment_id AS from_segment_id, b.segment_id AS to_segment_id,
    count(*) AS customers,
    customers / sum(customers) OVER (PARTITION BY from_run, a.segment_id) AS share
FROM runs
JOIN labels a ON a.run_date = from_run
JOIN labels b ON b.run_date = to_run AND b.customer_id = a.customer_id
GROUP BY from_run, to_run, a.segment_id, b.segment_id"""

MIGRATION_MATRIX = f"""
WITH {COMPLETE_PROFILES_CTE}
SELECT a.segment_id AS previous_segment_id, b.segment_id AS current_segment_id,
    count(*) AS customers, sum(a.total_spend) AS revenue,
    customers / sum(customers) OVER (PARTITION BY a.segment_id) AS share_of_previous
FROM ({nearest_segment_sql("complete", "previous")}) a JOIN ({nearest_segment_sql("complete")}) b USING (customer_id)
GROUP BY a.segment_id, b.segment_id"""

SEGMENT_CHANGES = f"""
WITH {SCORED_REQUESTS_CTE}
SELECT request_id, customer_id, sent_at AT TIME ZONE 'UTC' AS sent_at,
    lag(segment_id) OVER (PARTITION BY customer_id ORDER BY sent_at, request_id) AS from_segment_id,
    segment_id AS to_segment_id
FROM scored WHERE customer_id IS NOT NULL QUALIFY from_segment_id != to_segment_id"""

MONTHLY_DRIFT = f"""
WITH {PARSED_REQUESTS_CTE},
scaler AS (
    SELECT DISTINCT feature, feature_mean, feature_scale
    FROM segment_models WHERE model_name = 'current')
SELECT date_trunc('month', sent_at AT TIME ZONE 'UTC')::DATE AS month_start, feature,
    count(*) AS requests, avg(value) AS mean_value,
    (mean_value - feature_mean) / feature_scale AS mean_shift,
    stddev_pop(value) / feature_scale AS spread_ratio
FROM ({unpivot_sql("valid")}) JOIN scaler USING (feature)
GROUP BY month_start, feature, feature_mean, feature_scale"""
