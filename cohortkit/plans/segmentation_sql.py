"""DuckDB reference queries for the stage outputs that do not depend on model fitting."""

from cohortkit.plans.members_sql import (
    ENGINEERED_CTE,
    FEATURES,
    IMPUTED_CTE,
    MEMBERS_CTE,
    format_per_column,
    unpivot_sql,
    round_sql,
)

CANDIDATE_FEATURES = (
    *FEATURES,
    "total_campaigns_accepted",
    "education_level",
    "household_size",
)

RANKED_FEATURES_CTE = f"""{ENGINEERED_CTE},
candidates AS ({unpivot_sql("engineered", CANDIDATE_FEATURES)}),
ranked AS (
    SELECT feature, var_samp(value) AS variance,
        row_number() OVER (ORDER BY variance DESC NULLS LAST, feature) AS place,
        place <= 8 AND variance IS NOT NULL AS selected
    FROM candidates GROUP BY feature)"""

CLEANED_EXPORT = f"WITH {IMPUTED_CTE} SELECT * FROM filled WHERE income < 200000"

ENGINEERED_EXPORT = f"""
WITH {ENGINEERED_CTE}
SELECT customer_id, marital_status, income, recency, num_deals_purchases, num_web_visits_month,
    household_size, remarks, total_spend, total_purchases, total_campaigns_accepted,
    education_level, customer_tenure, age
FROM engineered"""

VARIANCE_RANKING = f"""
WITH {RANKED_FEATURES_CTE}
SELECT feature, variance, selected,
    if(selected, count(*) FILTER (selected) OVER () - place + 1, NULL)::INT AS list_position
FROM ranked"""

SEGMENT_PROFILES = f"""
WITH {MEMBERS_CTE}
SELECT segment_id, segment_name, count(*) AS customers, {format_per_column(round_sql("avg({0})", 2) + " AS {0}")}
FROM members LEFT JOIN segment_catalog USING (segment_id) GROUP BY segment_id, segment_name"""

_HAS_SELECTED_FEATURES_EXPR = format_per_column(
    "({0} IS NOT NULL OR '{0}' NOT IN (SELECT feature FROM ranked WHERE selected))",
    CANDIDATE_FEATURES,
    " AND ",
)

RESUMED_STAGE_COUNTS = f"""
WITH {RANKED_FEATURES_CTE},
stages(stage_no, stage, attempt, rows_out) AS (
    SELECT 1, 'clean', 1, count(*) FROM filled WHERE income < 200000
    UNION ALL SELECT 2, 'derive', 1, count(*) FROM engineered
    UNION ALL SELECT 3, 'select', 2, count(*) FROM engineered
    UNION ALL SELECT 4, 'train', 2, count(*) FROM engineered WHERE {_HAS_SELECTED_FEATURES_EXPR}
    UNION ALL SELECT 5, 'analyse', 2, 3)
SELECT stage_no, stage, attempt,
    coalesce(lag(rows_out) OVER (ORDER BY stage_no), (SELECT count(*) FROM campaign_customers))
        AS rows_in,
    rows_out
FROM stages"""
