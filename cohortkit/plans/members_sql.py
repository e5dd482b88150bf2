"""DuckDB common table expressions shared by the other `*_sql` modules.

They implement the default rules directly and share no code with the Spark jobs they validate.
"""

FEATURES = (
    "num_deals_purchases",
    "num_web_visits_month",
    "total_purchases",
    "age",
    "recency",
    "customer_tenure",
    "total_spend",
    "income",
)
FEATURE_LIST = ", ".join(FEATURES)
DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def format_per_column(
    template: str, columns: tuple[str, ...] = FEATURES, separator: str = ", "
) -> str:
    """Format `template` with each column name as `{0}` and join the results with `separator`."""
    return separator.join(template.format(column) for column in columns)


def round_sql(expr: str, decimals: int) -> str:
    """Build SQL that rounds `expr` half to even and normalizes negative zero."""
    return f"(round_even(({expr}) * {10**decimals}, 0) / {10**decimals} + 0.0)"


def unpivot_sql(source: str, columns: tuple[str, ...] = FEATURES) -> str:
    """Build SQL that unpivots `columns` into `feature` and a double `value`, keeping all columns."""
    template = f"SELECT *, '{{0}}' AS feature, {{0}}::DOUBLE AS value FROM {source}"
    return format_per_column(template, columns, " UNION ALL ")


def derive_features_sql(source: str, as_of: str = "DATE '2025-01-01'") -> str:
    """Build SQL that adds the six derived columns to the campaign records in `source`."""
    return rf"""
    SELECT *,
        coalesce(mnt_wines, 0) + coalesce(mnt_fruits, 0) + coalesce(mnt_meat_products, 0)
            + coalesce(mnt_fish_products, 0) + coalesce(mnt_sweet_products, 0)
            + coalesce(mnt_gold_prods, 0) AS total_spend,
        coalesce(num_web_purchases, 0) + coalesce(num_catalog_purchases, 0)
            + coalesce(num_store_purchases, 0) AS total_purchases,
        coalesce(accepted_cmp1, 0) + coalesce(accepted_cmp2, 0) + coalesce(accepted_cmp3, 0)
            + coalesce(accepted_cmp4, 0) + coalesce(accepted_cmp5, 0) AS total_campaigns_accepted,
        (CASE education WHEN 'Basic' THEN 1 WHEN '2n Cycle' THEN 2 WHEN 'Graduation' THEN 3
            WHEN 'Master' THEN 4 WHEN 'PhD' THEN 4 END)::BIGINT AS education_level,
        {as_of} - {JOIN_DATE_EXPR} AS customer_tenure,
        year({as_of}) - year_birth AS age
    FROM {source}"""


def nearest_segment_sql(source: str, model_name: str | None = "current") -> str:
    """Build SQL that assigns each row its nearest segment, per model if `model_name` is None."""
    distance_expr = format_per_column(
        "pow(({0} - of_{0}.mean) / of_{0}.scale - of_{0}.centre, 2)", separator=" + "
    )
    params_struct = "struct_pack(mean := feature_mean, scale := feature_scale, centre)"
    return f"""
    SELECT * EXCLUDE (row_no) FROM (
        SELECT s.*, model_name, CASE WHEN {IS_COMPLETE_EXPR} THEN c.segment_id END AS segment_id,
            CASE WHEN {IS_COMPLETE_EXPR} THEN {distance_expr} END AS squared_distance
        FROM (SELECT *, row_number() OVER () AS row_no FROM {source}) s
        JOIN (
            SELECT model_name, segment_id,
                {format_per_column(f"any_value({params_struct}) FILTER (feature = '{{0}}') AS of_{{0}}")}
            FROM segment_models GROUP BY ALL
        ) c ON {f"model_name = '{model_name}'" if model_name else "true"})
    QUALIFY row_number() OVER (
        PARTITION BY row_no, model_name ORDER BY squared_distance, segment_id) = 1"""


IS_COMPLETE_EXPR = format_per_column("isfinite({0}::DOUBLE)", separator=" AND ")

JOIN_DATE_EXPR = r"""(CASE
    WHEN regexp_full_match(dt_customer, ' *\d\d?/\d\d?/\d{4} *')
        THEN try_strptime(trim(dt_customer), '%d/%m/%Y')
    WHEN regexp_full_match(dt_customer, ' *\d\d?-\d\d?-\d{4} *')
        THEN try_strptime(trim(dt_customer), '%d-%m-%Y')
    WHEN regexp_full_match(dt_customer, ' *\d{4}-\d\d-\d\d *')
        THEN try_strptime(trim(dt_customer), '%Y-%m-%d')
    END)::DATE"""

IMPUTED_CTE = """filled AS (
    SELECT * REPLACE (
        if(marital_status IN ('Alone', 'Absurd', 'YOLO'), 'Single', marital_status)
            AS marital_status,
        if(NOT isnan(income), income,
            (SELECT median(income) FROM campaign_customers WHERE NOT isnan(income))) AS income)
    FROM campaign_customers)"""

ENGINEERED_CTE = f"""{IMPUTED_CTE},
engineered AS ({derive_features_sql("filled")} WHERE income < 200000 AND 2025 - year_birth <= 90)"""

COMPLETE_PROFILES_CTE = (
    f"complete AS (SELECT * FROM customer_profiles WHERE {IS_COMPLETE_EXPR})"
)

MEMBERS_CTE = f"{COMPLETE_PROFILES_CTE}, members AS ({nearest_segment_sql('complete')})"

_PARSE_NUMBER_EXPR = (
    f"CASE WHEN regexp_full_match(sent_{{0}}, '{DECIMAL_PATTERN}')"
    " AND isfinite(try_cast(sent_{0} AS DOUBLE)) THEN sent_{0}::DOUBLE END AS number_{0}"
)

PARSED_REQUESTS_CTE = f"""documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM (SELECT DISTINCT * FROM score_requests)),
parsed AS (
    SELECT *, {format_per_column("json_extract_string(doc, '$.{0}') AS sent_{0}")}, {format_per_column(_PARSE_NUMBER_EXPR)},
        {format_per_column("if(number_{0} % 1 = 0, try_cast(number_{0} AS BIGINT), NULL) AS {0}", FEATURES[:6])},
        {format_per_column("number_{0} AS {0}", FEATURES[6:])}
    FROM documents),
valid AS (SELECT * FROM parsed WHERE {IS_COMPLETE_EXPR})"""

SCORED_REQUESTS_CTE = (
    f"{PARSED_REQUESTS_CTE}, scored AS ({nearest_segment_sql('valid')})"
)
