"""DuckDB reference queries for the CSV jobs."""

from cohortkit.plans.members_sql import DECIMAL_PATTERN, format_per_column
from cohortkit.schema import CAMPAIGN_SCHEMA

_COLUMNS = tuple(CAMPAIGN_SCHEMA.names)
_TEXT_COLUMNS = ("education", "marital_status", "dt_customer")
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'

_CELLS_CTE = f"""split AS (
    SELECT file_id, line_no,
        if(line_no = 1, ltrim(line_text, chr(65279)), line_text) || ',' AS line,
        CASE WHEN regexp_full_match(line, '(?:{_CSV_FIELD_PATTERN})+') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line, '{_CSV_FIELD_PATTERN}', 1)] END AS fields
    FROM campaign_lines WHERE line_text != ''),
header AS (
    SELECT file_id, len(fields) AS width, unnest(fields) AS column_name,
        generate_subscripts(fields, 1) AS column_no
    FROM split WHERE line_no = 1),
cells AS (
    SELECT file_id, line_no, column_no, column_name,
        if(fields[column_no] IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'), NULL, fields[column_no])
            AS value
    FROM split JOIN header USING (file_id) WHERE line_no > 1 AND len(fields) = width)"""


def _cast_column_sql(name: str) -> str:
    if name in _TEXT_COLUMNS:
        return f"any_value(value) FILTER (column_name = '{name}') AS {name}"
    sql_type = "DOUBLE" if name == "income" else "BIGINT"
    return f"any_value(try_cast(value AS {sql_type})) FILTER (column_name = '{name}') AS {name}"


TYPED_LINES = f"""
WITH {_CELLS_CTE},
good_headers AS (
    SELECT file_id, true AS header_passes FROM header WHERE column_name IN {_COLUMNS}
    GROUP BY file_id HAVING count(*) = 25 AND count(DISTINCT column_name) = 25),
records AS (
    SELECT file_id, line_no, {", ".join(map(_cast_column_sql, _COLUMNS))},
        bool_and(value IS NULL OR column_name IN {_TEXT_COLUMNS} OR (
            regexp_full_match(value, '{DECIMAL_PATTERN}') AND isfinite(try_cast(value AS DOUBLE))
            AND (column_name = 'income' OR try_cast(value AS DOUBLE) % 1 = 0
                AND try_cast(value AS BIGINT) IS NOT NULL))) AS numbers_pass
    FROM cells WHERE column_name IN {_COLUMNS} GROUP BY file_id, line_no)
SELECT file_id, line_no,
    CASE WHEN header_passes IS NULL THEN 'bad_header'
         WHEN numbers_pass IS NULL THEN 'bad_shape'
         WHEN numbers_pass THEN 'ok' ELSE 'bad_number' END AS status,
    {format_per_column("if(status = 'ok', {0}, NULL) AS {0}", _COLUMNS)}
FROM split LEFT JOIN good_headers USING (file_id) LEFT JOIN records USING (file_id, line_no)
WHERE line_no > 1"""

INFERRED_TYPES = rf"""
WITH {_CELLS_CTE}
SELECT file_id, column_no::INT AS column_no, column_name, count(value) AS present,
    CASE WHEN bool_and(regexp_full_match(value, ' *[+-]?\d+ *')
            AND try_cast(value AS BIGINT) IS NOT NULL) FILTER (value IS NOT NULL) THEN 'bigint'
         WHEN bool_and(regexp_full_match(value, '{DECIMAL_PATTERN}')) THEN 'double'
         ELSE 'string' END AS inferred_type
FROM header LEFT JOIN cells USING (file_id, column_no, column_name)
GROUP BY file_id, column_no, column_name"""

_EXPORT_TEXT_COLUMNS = (*_TEXT_COLUMNS, "remarks")

EXPORT_CSV_ROUND_TRIP = f"""
SELECT * REPLACE (
    if(isnan(income), NULL, income) AS income, {format_per_column("nullif({0}, '') AS {0}", _EXPORT_TEXT_COLUMNS)})
FROM campaign_customers"""
