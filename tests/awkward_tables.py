"""Edge-case variants of the sample tables, written with DuckDB."""

from collections.abc import Mapping
from pathlib import Path

from tests.compare import connect

FACT_TABLES = (
    "campaign_customers",
    "campaign_updates",
    "campaign_lines",
    "customer_profiles",
    "score_requests",
    "segment_history",
)
DIMENSION_TABLES = ("segment_models", "segment_catalog", "segment_actions")


def write_tables(
    source_dir: str, output_dir: Path, overrides: Mapping[str, str]
) -> str:
    """Copy the tables in `source_dir`, replacing those in `overrides` with their query results."""
    connection = connect(source_dir)
    output_dir.mkdir(exist_ok=True)
    for table in FACT_TABLES + DIMENSION_TABLES:
        query = overrides.get(table, f"FROM {table}")
        connection.sql(f"COPY ({query}) TO '{output_dir / table}.parquet'")
    return str(output_dir)


def write_skewed_tables(source_dir: str, output_dir: Path) -> None:
    """Write skewed tables with additional missing and invalid values.

    In each skewed table, one hot key or one duplicated row accounts for a third of the rows.
    """
    dirty_columns_sql = """
        CASE hash(customer_id, 1) % 40 WHEN 0 THEN 'inf' WHEN 1 THEN 'nan' WHEN 2 THEN NULL
            WHEN 3 THEN 200000 ELSE income END AS income,
        CASE hash(customer_id, 2) % 40 WHEN 0 THEN 1935 WHEN 1 THEN 1934 WHEN 2 THEN NULL
            ELSE year_birth END AS year_birth,
        if(hash(customer_id, 3) % 10 = 0, NULL, mnt_wines) AS mnt_wines,
        NULL::BIGINT AS household_size"""
    write_tables(
        source_dir,
        output_dir,
        {
            "campaign_customers": _with_duplicate_skew(
                f"SELECT * REPLACE ({dirty_columns_sql}) FROM campaign_customers",
                "income < 90000 AND year_birth > 1950",
            ),
            "campaign_updates": f"""
                SELECT * REPLACE (
                    {dirty_columns_sql},
                    if(hash(update_id) % 3 = 0, min(customer_id) OVER (), customer_id)
                        AS customer_id,
                    date_trunc('month', changed_at) AS changed_at)
                FROM campaign_updates""",
            "campaign_lines": "FROM campaign_lines WHERE (file_id, line_no) != (2, 1)",
            "customer_profiles": """
                SELECT * REPLACE (
                    CASE hash(customer_id, 1) % 50 WHEN 0 THEN 'inf' WHEN 1 THEN '-inf'
                        ELSE total_spend END AS total_spend,
                    if(hash(customer_id, 2) % 20 = 0, NULL, recency) AS recency)
                FROM customer_profiles
                UNION ALL SELECT -range, 3, 5, 12, 45, 30, 2500, 600.5, 52000.25 FROM range(250)""",
            "score_requests": _with_duplicate_skew(
                """
                SELECT * REPLACE (
                    if(hash(request_id) % 3 = 0, 7, customer_id) AS customer_id,
                    if(hash(request_id) % 6 = 0, TIMESTAMPTZ '2024-08-31 23:59:59Z', sent_at)
                        AS sent_at)
                FROM score_requests""",
                "length(body) BETWEEN 150 AND 250",
            ),
            "segment_history": _with_duplicate_skew(
                "FROM segment_history", "segment_id = 1"
            ),
            "segment_catalog": "FROM segment_catalog WHERE segment_id != 0",
        },
    )


def _with_duplicate_skew(query: str, condition: str) -> str:
    return f"""
        WITH t AS ({query}), chosen AS (FROM t WHERE {condition} ORDER BY ALL LIMIT 1)
        FROM t UNION ALL SELECT chosen.* FROM chosen, range((SELECT count(*) // 2 FROM t))"""
