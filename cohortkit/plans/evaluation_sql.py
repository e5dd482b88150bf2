"""DuckDB reference queries for the model evaluation jobs."""

from cohortkit.plans.members_sql import (
    COMPLETE_PROFILES_CTE,
    MEMBERS_CTE,
    format_per_column,
    unpivot_sql,
    nearest_segment_sql,
)

MODEL_INERTIA = f"""
WITH {COMPLETE_PROFILES_CTE}
SELECT model_name, segment_id, count(customer_id) AS customers,
    coalesce(sum(squared_distance), 0) AS inertia,
    sum(inertia) OVER (PARTITION BY model_name) AS total_inertia
FROM (SELECT DISTINCT model_name, segment_id FROM segment_models)
LEFT JOIN ({nearest_segment_sql("complete", None)}) USING (model_name, segment_id)
GROUP BY model_name, segment_id"""

_SILHOUETTE_EXPR = (
    "CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END"
)

EXACT_SILHOUETTE = f"""
WITH {MEMBERS_CTE},
means AS (
    SELECT x.customer_id, x.segment_id, y.segment_id AS other,
        avg(sqrt({format_per_column("(x.{0} - y.{0})::DOUBLE * (x.{0} - y.{0})", separator=" + ")})) AS distance
    FROM members x JOIN members y ON x.customer_id != y.customer_id GROUP BY ALL),
scores AS (
    SELECT segment_id, min(distance) FILTER (other = segment_id) AS a,
        min(distance) FILTER (other != segment_id) AS b, {_SILHOUETTE_EXPR} AS silhouette
    FROM means GROUP BY customer_id, segment_id)
SELECT segment_id, count(*) AS customers, avg(silhouette) AS segment_silhouette,
    (SELECT avg(silhouette) FROM scores) AS overall_silhouette
FROM scores GROUP BY segment_id"""

_SQUARED_SCORES_CTE = f"""{COMPLETE_PROFILES_CTE},
labelled AS ({nearest_segment_sql("complete", None)}),
cells AS (
    SELECT model_name, customer_id, segment_id, feature, unnest(['raw', 'scaled']) AS space,
        unnest([value, (value - feature_mean) / feature_scale]) AS x
    FROM ({unpivot_sql("labelled")}) JOIN segment_models USING (model_name, segment_id, feature)),
moments AS (
    SELECT model_name, space, feature, segment_id AS other, count(*) AS size, avg(x) AS mean,
        var_pop(x) AS variance
    FROM cells GROUP BY ALL),
means AS (
    SELECT model_name, space, customer_id, segment_id, other,
        sum((pow(x - mean, 2) + variance) * size / nullif(size - (other = segment_id)::INT, 0))
            AS distance
    FROM cells JOIN moments USING (model_name, space, feature) GROUP BY ALL),
scores AS (
    SELECT model_name, space, customer_id, segment_id,
        first(other ORDER BY distance, other) FILTER (other != segment_id) AS other_segment_id,
        min(distance) FILTER (other = segment_id) AS a,
        min(distance) FILTER (other != segment_id) AS b, {_SILHOUETTE_EXPR} AS silhouette
    FROM means GROUP BY model_name, space, customer_id, segment_id)"""

SQUARED_SILHOUETTES = f"""
WITH {_SQUARED_SCORES_CTE}
SELECT model_name, space, avg(silhouette) AS silhouette FROM scores GROUP BY ALL"""

MISPLACED_MEMBERS = f"""
WITH {_SQUARED_SCORES_CTE}
SELECT customer_id, segment_id, other_segment_id, silhouette
FROM scores WHERE model_name = 'current' AND space = 'scaled' AND b < a"""
