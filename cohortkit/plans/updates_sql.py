"""DuckDB reference queries for the expected output of the campaign update jobs."""

from cohortkit.plans.members_sql import derive_features_sql, nearest_segment_sql

_RECORDS_CTE = """exported AS (SELECT DISTINCT * FROM campaign_customers),
winners AS (
    SELECT * EXCLUDE (received_at) FROM campaign_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1)"""

CURRENT_RECORDS = f"""
WITH {_RECORDS_CTE}
SELECT * FROM exported ANTI JOIN winners USING (customer_id)
UNION ALL BY NAME
SELECT * REPLACE (changed_at AT TIME ZONE 'UTC' AS changed_at) FROM winners"""

RESCORED_CUSTOMERS = f"""
WITH {_RECORDS_CTE}, old_rows AS ({derive_features_sql("exported")}), new_rows AS ({derive_features_sql("winners")})
SELECT n.customer_id, o.segment_id AS old_segment_id, n.segment_id AS new_segment_id,
    CASE WHEN o.customer_id IS NULL THEN 'new'
         WHEN o.segment_id IS NULL OR n.segment_id IS NULL THEN 'unscored'
         WHEN o.segment_id = n.segment_id THEN 'same' ELSE 'moved' END AS outcome
FROM ({nearest_segment_sql("new_rows")}) n
LEFT JOIN ({nearest_segment_sql("old_rows")}) o ON o.customer_id = n.customer_id"""

MONTHLY_HISTORY = f"""
WITH days AS (
    SELECT range::DATE AS run_date
    FROM range(DATE '2024-07-01', DATE '2025-01-02', INTERVAL 1 MONTH)),
held AS (
    SELECT * FROM days, (FROM campaign_customers UNION ALL BY NAME FROM campaign_updates)
    WHERE changed_at IS NULL OR changed_at AT TIME ZONE 'UTC' < run_date
    QUALIFY row_number() OVER (
        PARTITION BY run_date, customer_id
        ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1),
medians AS (SELECT run_date, median(income) AS middle FROM held WHERE NOT isnan(income) GROUP BY 1),
filled AS (
    SELECT * REPLACE (if(NOT isnan(income), income, middle) AS income)
    FROM held LEFT JOIN medians USING (run_date)),
kept AS ({derive_features_sql("filled", "run_date")} WHERE income < 200000 AND age <= 90)
SELECT run_date, customer_id, update_id, income, age, customer_tenure, total_spend, segment_id
FROM ({nearest_segment_sql("kept")})"""
