"""DuckDB reference queries for the raw export profiling jobs."""

from cohortkit.plans.members_sql import IMPUTED_CTE, JOIN_DATE_EXPR, unpivot_sql
from cohortkit.schema import CAMPAIGN_SCHEMA

_COLUMNS = (*CAMPAIGN_SCHEMA.names, "household_size", "remarks")
_TEXT_COLUMNS = ("education", "marital_status", "dt_customer", "remarks")
_NUMERIC_COLUMNS = tuple(name for name in _COLUMNS[1:] if name not in _TEXT_COLUMNS)

FIRST_ROWS = "SELECT * FROM campaign_customers ORDER BY customer_id LIMIT 5"

COLUMN_INFO = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS column_no,
        replace(lower(typeof(any_value({name}))), 'varchar', 'string') AS data_type,
        count(*) AS total_rows,
        count({name}) {"FILTER (NOT isnan(income))" if name == "income" else ""} AS present,
        total_rows - present AS missing, 100 * missing / nullif(total_rows, 0) AS missing_pct
    FROM campaign_customers""" for position, name in enumerate(_COLUMNS, start=1))

CATEGORY_COUNTS = """
SELECT column_name, category, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT
        AS frequency_rank
FROM (UNPIVOT campaign_customers ON education, marital_status INTO NAME column_name VALUE category)
GROUP BY column_name, category"""

INCOME_FILL_REPORT = """
SELECT count(*) AS total_rows, count(*) - count(known) AS missing,
    100 * missing / nullif(total_rows, 0) AS missing_pct,
    median(known) AS median_income, avg(known) AS mean_income
FROM (SELECT if(isnan(income), NULL, income) AS known FROM campaign_customers)"""

INCOME_HISTOGRAM = """
WITH known AS (
    SELECT income, min(income) OVER () AS lo, max(income) OVER () AS hi
    FROM campaign_customers WHERE isfinite(income)),
binned AS (
    SELECT if(hi = lo, 1, least(50, 1 + floor(50 * (income - lo) / (hi - lo)))) AS bin, income
    FROM known),
bins AS (SELECT unnest(range(1, 51)) AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM known))
SELECT bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 50 AS lower_edge,
    lo + bin * (hi - lo) / 50 AS upper_edge, count(income) AS row_count
FROM bins LEFT JOIN binned USING (bin) GROUP BY ALL"""

INCOME_BOX_STATS = f"""
WITH {IMPUTED_CTE},
fenced AS (
    SELECT income, quantile_cont(income, [0.25, 0.5, 0.75]) OVER () AS q,
        q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM filled)
SELECT count(income) AS row_count, min(q[1]) AS q1, min(q[2]) AS median, min(q[3]) AS q3,
    min(income) FILTER (income >= low) AS lower_whisker,
    max(income) FILTER (income <= high) AS upper_whisker,
    count(*) FILTER (income < low) AS low_outliers, count(*) FILTER (income > high) AS high_outliers
FROM fenced"""

FILTER_AUDIT = f"""
WITH {IMPUTED_CTE},
steps AS (
    SELECT 1 AS step_no, 'income_cap' AS step, count(*) AS rows_in,
        count(*) FILTER (income < 200000) AS rows_kept
    FROM filled
    UNION ALL
    SELECT 2, 'age_filter', count(*), count(*) FILTER (2025 - year_birth <= 90)
    FROM filled WHERE income < 200000)
SELECT step_no, step, rows_in, rows_in - rows_kept AS rows_dropped, rows_kept FROM steps"""

JOIN_DATE_LAYOUTS = f"""
SELECT CASE WHEN coalesce(trim(dt_customer, ' '), '') = '' THEN 'missing'
            WHEN joined IS NULL THEN 'unreadable'
            WHEN dt_customer LIKE '%/%' THEN 'slash'
            WHEN trim(dt_customer) LIKE '____-__-__' THEN 'iso' ELSE 'dash' END AS layout,
    count(*) AS row_count, min(joined) AS earliest, max(joined) AS latest,
    count(*) FILTER (joined > DATE '2025-01-01') AS future_rows
FROM (SELECT dt_customer, {JOIN_DATE_EXPR} AS joined FROM campaign_customers) GROUP BY layout"""

RAW_VARIANCES = f"""
WITH finite AS (
    SELECT feature AS column_name, if(isfinite(value), value, NULL) AS x
    FROM ({unpivot_sql("campaign_customers", _NUMERIC_COLUMNS)}))
SELECT column_name, count(x) AS value_count, var_samp(x) AS variance,
    count(DISTINCT x) = 1 AS is_constant,
    row_number() OVER (ORDER BY var_samp(x) NULLS LAST, column_name)::INT AS variance_rank
FROM finite GROUP BY column_name"""
