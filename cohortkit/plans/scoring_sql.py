"""DuckDB reference queries for the expected output of the scoring jobs."""

from cohortkit.plans.members_sql import (
    COMPLETE_PROFILES_CTE,
    FEATURE_LIST,
    FEATURES,
    PARSED_REQUESTS_CTE,
    format_per_column,
    nearest_segment_sql,
)

NEAREST_CENTRES = f"""
SELECT customer_id, segment_id, squared_distance FROM ({nearest_segment_sql("customer_profiles")})"""

ENRICHED_SEGMENTS = f"""
WITH {COMPLETE_PROFILES_CTE}
SELECT customer_id, segment_id, if(segment_name IS NULL, 'unknown_segment', 'ok') AS status,
    segment_name, color, icon, description, strategy, traits,
    if(status = 'ok', coalesce(action_code, 'REVIEW'), NULL) AS action_code
FROM ({nearest_segment_sql("complete", "five_way")})
LEFT JOIN segment_catalog USING (segment_id) LEFT JOIN segment_actions USING (segment_name)"""

_INVALID_FIELD_EXPRS = format_per_column(
    "if({0} IS NULL, '{0}', NULL)", tuple(sorted(FEATURES))
)

VALIDATED_REQUESTS = f"""
WITH {PARSED_REQUESTS_CTE}
SELECT request_id, {FEATURE_LIST}, errors IS NULL AS is_valid, errors
FROM (
    SELECT *, if(doc IS NULL, 'body', nullif(concat_ws(',', {_INVALID_FIELD_EXPRS}), '')) AS errors
    FROM parsed)"""

RANGE_FLAGS = f"""
WITH {PARSED_REQUESTS_CTE}
SELECT request_id, list_count(flags)::INT AS flag_count,
    list_aggregate(flags, 'string_agg', ',') AS flagged
FROM (
    SELECT request_id, [
        if(age BETWEEN 18 AND 90, NULL, 'age'),
        if(customer_tenure BETWEEN 0 AND 4000, NULL, 'customer_tenure'),
        if(income BETWEEN 0 AND 200000, NULL, 'income'),
        if(num_deals_purchases BETWEEN 0 AND 15, NULL, 'num_deals_purchases'),
        if(num_web_visits_month BETWEEN 0 AND 20, NULL, 'num_web_visits_month'),
        if(recency BETWEEN 0 AND 365, NULL, 'recency'),
        if(total_purchases BETWEEN 0 AND 50, NULL, 'total_purchases'),
        if(total_spend BETWEEN 0 AND 3000, NULL, 'total_spend')] AS flags
    FROM valid)"""

_FIELD_ERRORS = """
    SELECT request_id, channel, '{0}',
        CASE WHEN sent_{0} IS NULL THEN 'missing' WHEN number_{0} IS NULL THEN 'not_number'
             ELSE 'not_whole' END
    FROM parsed WHERE doc IS NOT NULL AND {0} IS NULL"""

ERROR_SUMMARY = f"""
WITH {PARSED_REQUESTS_CTE},
errors AS (
    SELECT request_id, channel, 'body' AS field, 'malformed' AS reason FROM parsed WHERE doc IS NULL
    UNION ALL {format_per_column(_FIELD_ERRORS, separator=" UNION ALL ")})
SELECT coalesce(channel, 'unknown') AS channel, field, reason, count(*) AS requests,
    min(request_id) AS first_request_id
FROM errors GROUP BY 1, field, reason"""

RESPONSES_CTE = f"""{PARSED_REQUESTS_CTE},
answers AS (
    SELECT *, CASE WHEN segment_id IS NULL THEN 'invalid'
                   WHEN segment_name IS NULL THEN 'unknown_segment' ELSE 'ok' END AS status
    FROM ({nearest_segment_sql("parsed")}) LEFT JOIN segment_catalog USING (segment_id))"""

RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT request_id, status, segment_id, segment_name, color, icon, description, strategy, traits,
    CASE WHEN status = 'ok' THEN (
        SELECT 'Nearest K-Means centre over 8 features; the model was fitted on '
            || max(training_rows) || ' customers.'
        FROM segment_models WHERE model_name = 'current') END AS confidence_note
FROM answers"""
