"""DuckDB reference queries for the dashboard jobs."""

from cohortkit.plans.members_sql import MEMBERS_CTE, unpivot_sql, round_sql

_TOTALS_CTE = f"""{MEMBERS_CTE},
totals AS (
    SELECT segment_id, segment_name, count(*) AS customers, sum(total_spend) AS revenue,
        avg(total_spend) AS avg_spend, avg(income) AS avg_income,
        {round_sql("100 * customers / sum(customers) OVER ()", 1)} AS customer_pct,
        {round_sql("coalesce(100 * revenue / nullif(sum(revenue) OVER (), 0), 0)", 1)} AS revenue_pct
    FROM members LEFT JOIN segment_catalog USING (segment_id) GROUP BY segment_id, segment_name)"""

DASHBOARD = f"""
WITH {_TOTALS_CTE}
SELECT segment_id, segment_name, coalesce(action_code, 'REVIEW') AS action_code,
    row_number() OVER (ORDER BY avg_spend DESC, segment_id)::INT AS spend_rank,
    customers, customer_pct, avg_spend, revenue, revenue_pct
FROM totals LEFT JOIN segment_actions USING (segment_name)"""

HEADLINE = f"""
WITH {_TOTALS_CTE}
SELECT segment_id, segment_name, customer_pct, revenue_pct
FROM totals WHERE segment_name = 'Cellar Patrons'"""

CARD_LABELS = f"""
WITH {_TOTALS_CTE}
SELECT segment_id, upper(segment_name) AS title, printf('%,d', customers) AS customers_label,
    printf('$%,d', round_even(avg_spend, 0)::BIGINT) AS spend_label,
    printf('$%dk', round_even(avg_income / 1000, 0)::BIGINT) AS income_label,
    printf('%.1f%%', revenue_pct) AS revenue_label
FROM totals"""

LONG_PROFILES = f"""
WITH {MEMBERS_CTE}
SELECT segment_id, feature, segment_name, {round_sql("avg(value)", 2)} AS mean_value
FROM ({unpivot_sql("members")}) LEFT JOIN segment_catalog USING (segment_id)
GROUP BY segment_id, feature, segment_name"""

INSIGHT_METRICS = f"""
WITH {MEMBERS_CTE}
SELECT segment_id, avg(total_spend) AS avg_spend,
    avg_spend / nullif(min(avg_spend) OVER (), 0) AS spend_multiple,
    sum(num_deals_purchases) / nullif(sum(total_purchases), 0) AS deal_share,
    avg(num_web_visits_month) AS avg_web_visits,
    rank() OVER (ORDER BY avg_web_visits DESC)::INT AS web_visit_rank
FROM members GROUP BY segment_id"""

FEATURE_SPREAD = f"""
WITH {MEMBERS_CTE}
SELECT segment_id, feature, count(*) AS customers, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM ({unpivot_sql("members")}) GROUP BY segment_id, feature"""
