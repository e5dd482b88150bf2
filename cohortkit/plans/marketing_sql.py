"""DuckDB reference queries for the campaign planning jobs."""

from cohortkit.plans.members_sql import (
    ENGINEERED_CTE,
    MEMBERS_CTE,
    unpivot_sql,
    nearest_segment_sql,
)
from cohortkit.schema import ACCEPTANCE_COLUMNS, CHANNEL_COLUMNS, SPEND_COLUMNS

_CUSTOMERS_CTE = f"{ENGINEERED_CTE}, customers AS ({nearest_segment_sql('engineered')})"

PURCHASE_MIX = f"""
WITH {_CUSTOMERS_CTE}
SELECT segment_id, feature AS source_column,
    if(feature LIKE 'mnt%', 'category', 'channel') AS kind,
    sum(coalesce(value, 0))::BIGINT AS total,
    coalesce(total / nullif(sum(total) OVER (PARTITION BY segment_id, kind), 0), 0) AS share
FROM ({unpivot_sql("customers", CHANNEL_COLUMNS + SPEND_COLUMNS)})
WHERE segment_id IS NOT NULL GROUP BY segment_id, feature"""

CAMPAIGN_RESPONSE = f"""
WITH {_CUSTOMERS_CTE}
SELECT segment_id, feature[-1]::INT AS campaign_no, count(*) AS customers,
    sum(coalesce(value, 0))::BIGINT AS accepted, accepted / count(*) AS acceptance_rate
FROM ({unpivot_sql("customers", ACCEPTANCE_COLUMNS)})
WHERE segment_id IS NOT NULL GROUP BY segment_id, feature"""

ACTION_LIST = f"""
WITH {_CUSTOMERS_CTE}
SELECT DISTINCT customer_id, total_spend, segment_id, segment_name,
    coalesce(action_code, 'REVIEW') AS action_code
FROM customers
LEFT JOIN segment_catalog USING (segment_id) LEFT JOIN segment_actions USING (segment_name)"""

REENGAGEMENT_TARGETS = f"""
WITH {MEMBERS_CTE}
SELECT customer_id, segment_id, num_web_visits_month,
    row_number() OVER (ORDER BY num_web_visits_month DESC, customer_id) AS target_rank
FROM members JOIN segment_catalog USING (segment_id) JOIN segment_actions USING (segment_name)
WHERE action_code = 'RE-ENGAGE' QUALIFY target_rank <= ceil(count(*) OVER () / 10)"""

SCENARIO_IMPACTS = f"""
WITH {MEMBERS_CTE},
segments AS (
    SELECT segment_id, count(*)::DOUBLE AS n, avg(total_spend) AS spend,
        avg(total_purchases) AS purchases, avg(num_deals_purchases) AS deals
    FROM members GROUP BY ALL),
per_customer(scenario, segment_id, affected, spend, purchases, deals) AS (
    SELECT 'lose_top', segment_id, n * 0.1, -spend, -purchases, -deals
    FROM segments WHERE segment_id = 2
    UNION ALL SELECT 'lose_low', segment_id, n * 0.3, -spend, -purchases, -deals
    FROM segments WHERE segment_id = 1
    UNION ALL SELECT 'fewer_deals', segment_id, n, 0, 0, deals * -0.2
    FROM segments WHERE segment_id = 0
    UNION ALL SELECT 'reengage', a.segment_id, a.n * 0.1, b.spend - a.spend,
        b.purchases - a.purchases, b.deals - a.deals
    FROM segments a, segments b WHERE a.segment_id = 1 AND b.segment_id = 0)
SELECT scenario, segment_id, affected AS customers_affected, affected * spend AS revenue_change,
    coalesce(100 * revenue_change / (SELECT nullif(sum(total_spend), 0) FROM members), 0)
        AS revenue_change_pct,
    affected * purchases AS purchases_change, affected * deals AS deals_change
FROM per_customer"""
