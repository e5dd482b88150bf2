"""DuckDB reference queries for the streaming tables after a full log replay."""

from cohortkit.plans.members_sql import (
    MEMBERS_CTE,
    PARSED_REQUESTS_CTE,
    SCORED_REQUESTS_CTE,
    unpivot_sql,
)
from cohortkit.plans.scoring_sql import RESPONSES_CTE

SHORT_RESPONSES = f"""
WITH {RESPONSES_CTE} SELECT request_id, customer_id, status, segment_id, segment_name FROM answers"""

_LATEST_CTE = f"""{SCORED_REQUESTS_CTE},
latest AS (
    SELECT * FROM scored WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY sent_at DESC, request_id DESC) = 1)"""

LATEST_SEGMENTS = f"""
WITH {_LATEST_CTE}
SELECT customer_id, request_id, sent_at AT TIME ZONE 'UTC' AS sent_at, segment_id FROM latest"""

DAILY_SEGMENT_COUNTS = f"""
WITH {SCORED_REQUESTS_CTE}
SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS sent_date, segment_id, count(*) AS requests,
    avg(total_spend) AS avg_spend
FROM scored GROUP BY ALL"""

REQUEST_SCALER = f"""
WITH {PARSED_REQUESTS_CTE}
SELECT feature, count(*) AS requests, avg(value) AS feature_mean,
    if(min(value) = max(value), 1, stddev_pop(value)) AS feature_scale
FROM ({unpivot_sql("valid")}) GROUP BY feature"""

LIVE_REVENUE = f"""
WITH {_LATEST_CTE}, {MEMBERS_CTE},
everyone AS (
    SELECT segment_id, total_spend FROM members ANTI JOIN latest USING (customer_id)
    UNION ALL SELECT segment_id, total_spend FROM latest)
SELECT segment_id, count(*) AS customers, sum(total_spend) AS revenue,
    coalesce(100 * revenue / nullif(sum(revenue) OVER (), 0), 0) AS revenue_pct
FROM everyone GROUP BY segment_id"""

DAILY_AUDIT = """
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_date, count(*) AS records,
    count(*) FILTER (income IS NULL OR isnan(income)) AS missing_income,
    count(*) FILTER (income >= 200000 AND NOT isnan(income)) AS extreme_income,
    count(*) FILTER (year_birth IS NULL OR 2025 - year_birth > 90) AS bad_age,
    count(*) FILTER (marital_status IN ('Alone', 'Absurd', 'YOLO')) AS odd_marital,
    count(*) FILTER (education IS NULL
        OR education NOT IN ('Basic', '2n Cycle', 'Graduation', 'Master', 'PhD'))
        AS unknown_education
FROM campaign_updates GROUP BY received_date"""
