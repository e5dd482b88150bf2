"""DuckDB reference queries for the jobs that manage stored models."""

from cohortkit.plans.members_sql import COMPLETE_PROFILES_CTE, nearest_segment_sql

STANDARD_SEGMENTS = f"""
WITH {COMPLETE_PROFILES_CTE},
clusters AS (
    SELECT segment_id AS cluster_id, count(*) AS customers, avg(total_spend) AS avg_spend,
        row_number() OVER (ORDER BY avg_spend DESC, cluster_id)::INT AS spend_rank,
        if(count(*) OVER () = 3, [2, 0, 1][spend_rank], NULL) AS standard_id
    FROM ({nearest_segment_sql("complete", "candidate")}) GROUP BY segment_id)
SELECT cluster_id, customers, avg_spend, spend_rank,
    coalesce(standard_id, spend_rank - 1)::BIGINT AS segment_id, segment_name
FROM clusters LEFT JOIN segment_catalog ON standard_id = segment_catalog.segment_id"""

SIZES_AFTER_ROLLOUT = f"""
WITH {COMPLETE_PROFILES_CTE},
trials(trial, loaded_from, model_name) AS (
    VALUES (1, 'fallback', 'previous'), (2, 'primary', 'current'))
SELECT trial, segment_id, loaded_from, model_name, count(*) AS customers
FROM ({nearest_segment_sql("complete", None)}) JOIN trials USING (model_name) GROUP BY ALL"""
