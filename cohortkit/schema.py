"""Column names and schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INTEGER_FEATURES = (
    "num_deals_purchases",
    "num_web_visits_month",
    "total_purchases",
    "age",
    "recency",
    "customer_tenure",
)
MONEY_FEATURES = ("total_spend", "income")
FEATURES = INTEGER_FEATURES + MONEY_FEATURES

# Row identifiers, as opposed to features. Rows ingested from CSV files have all three.
LINE_KEY = ("file_id", "line_no")
KEY_COLUMNS = (*LINE_KEY, "customer_id")

CATEGORY_COLUMNS = ("education", "marital_status")
SPEND_COLUMNS = (
    "mnt_wines",
    "mnt_fruits",
    "mnt_meat_products",
    "mnt_fish_products",
    "mnt_sweet_products",
    "mnt_gold_prods",
)
CHANNEL_COLUMNS = ("num_web_purchases", "num_catalog_purchases", "num_store_purchases")
ACCEPTANCE_COLUMNS = tuple(f"accepted_cmp{number}" for number in range(1, 6))
BOOKKEEPING_COLUMNS = ("z_cost_contact", "z_revenue")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


CAMPAIGN_SCHEMA = StructType(
    _fields(LongType(), "customer_id", "year_birth")
    + _fields(StringType(), *CATEGORY_COLUMNS)
    + _fields(DoubleType(), "income")
    + _fields(StringType(), "dt_customer")
    + _fields(
        LongType(), "recency", *SPEND_COLUMNS, "num_deals_purchases", *CHANNEL_COLUMNS
    )
    + _fields(
        LongType(), "num_web_visits_month", *ACCEPTANCE_COLUMNS, *BOOKKEEPING_COLUMNS
    )
)
UPDATE_SCHEMA = StructType(
    _fields(LongType(), "update_id")
    + _fields(TimestampType(), "changed_at", "received_at")
    + CAMPAIGN_SCHEMA.fields
    + _fields(LongType(), "household_size")
    + _fields(StringType(), "remarks")
)
LINE_SCHEMA = StructType(
    _fields(LongType(), "file_id", "line_no") + _fields(StringType(), "line_text")
)
PROFILE_SCHEMA = StructType(
    _fields(LongType(), "customer_id", *INTEGER_FEATURES)
    + _fields(DoubleType(), *MONEY_FEATURES)
)
REQUEST_SCHEMA = StructType(
    _fields(LongType(), "request_id", "customer_id")
    + _fields(TimestampType(), "sent_at", "received_at")
    + _fields(StringType(), "channel", "body")
)
HISTORY_SCHEMA = StructType(
    _fields(LongType(), "customer_id")
    + _fields(DateType(), "run_date")
    + _fields(LongType(), "segment_id")
)
MODEL_SCHEMA = StructType(
    _fields(StringType(), "model_name")
    + _fields(LongType(), "segment_id")
    + _fields(StringType(), "feature")
    + _fields(DoubleType(), "feature_mean", "feature_scale", "centre")
    + _fields(LongType(), "training_rows")
)
CATALOG_SCHEMA = StructType(
    _fields(LongType(), "segment_id")
    + _fields(StringType(), "segment_name", "color", "icon", "description", "strategy")
    + _fields(ArrayType(StringType()), "traits")
)
ACTION_SCHEMA = StructType(_fields(StringType(), "segment_name", "action_code"))


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Return `df` if it has all `columns`, or raise `MissingColumnsError` listing those missing."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing_columns)}"
        )
    return df


def key_columns(df: DataFrame) -> list[str]:
    """Return the `KEY_COLUMNS` present in `df`."""
    return [column for column in KEY_COLUMNS if column in df.columns]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = KEY_COLUMNS) -> list[str]:
    """Return the numeric column names, excluding the key columns by default."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]
