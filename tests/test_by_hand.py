"""Tests for jobs on a small synthetic customer dataset, with hand-computed expected results.

All stored models here segment on spend only. `current` has centroids at 100 (segment 1), 500
(segment 0) and 1,500 (segment 2), so its decision boundaries are at 300 and 1,000.
"""

import json
from datetime import UTC, date, datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from cohortkit import Settings, schema
from cohortkit.cli import discover_jobs
from cohortkit.schema import FEATURES
from tests.compare import collect_sorted_rows

JANUARY, JULY, AUGUST, DECEMBER = (date(2024, month, 1) for month in (1, 7, 8, 12))
SPEND_CENTROIDS = {
    "current": {0: 500, 1: 100, 2: 1500},
    "previous": {0: 700, 1: 300, 2: 1000},
    "five_way": {0: 500, 1: 100, 4: 1500},
}
PROFILE = dict.fromkeys(FEATURES, 10) | {"age": 40}


def make_customer_record(customer_id, spend, **overrides):
    defaults = {
        "year_birth": 1985,
        "income": 10.0,
        "dt_customer": "22/12/2023",
        "recency": 10,
    }
    counts = {"num_deals_purchases": 10, "num_web_visits_month": 10}
    return {
        "customer_id": customer_id,
        "mnt_wines": spend,
        **defaults,
        **counts,
        **overrides,
    }


def update(update_id, month_day, customer_id, spend, **overrides):
    changed_at = datetime(2024, *month_day, tzinfo=UTC)
    metadata = {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": changed_at,
    }
    return make_customer_record(customer_id, spend, **metadata, **overrides)


def make_score_request(request_id, month, **overrides):
    sent_at = datetime(2024, month, 31, 23, 59, tzinfo=UTC)
    return {
        "request_id": request_id,
        "sent_at": sent_at,
        "body": json.dumps(PROFILE | overrides),
    }


INPUT_TABLES = {
    ("customer_profiles", "PROFILE_SCHEMA"): [
        {"customer_id": 1, **PROFILE, "total_spend": 0},
        {"customer_id": 2, **PROFILE, "total_spend": 290, "total_purchases": 20},
        {"customer_id": 3, **PROFILE, "total_spend": 310, "num_deals_purchases": 5},
        {"customer_id": 4, **PROFILE, "total_spend": 900},
        {"customer_id": 5, **PROFILE, "total_spend": 4500},
        {"customer_id": 6, **PROFILE, "age": None, "income": float("nan")},
        {"customer_id": 7, **PROFILE, "income": float("inf")},
    ],
    ("campaign_customers", "CAMPAIGN_SCHEMA"): [
        make_customer_record(16, 50, year_birth=1900, dt_customer=None),
        make_customer_record(15, 50, dt_customer="31/02/2019"),
        make_customer_record(14, 2000, dt_customer="2025-01-02", num_store_purchases=4),
        *[
            make_customer_record(
                11, 75, mnt_fruits=25, num_web_purchases=1, accepted_cmp2=1
            )
        ]
        * 2,
        make_customer_record(12, 200, dt_customer=" 1/2/2020", num_store_purchases=6),
    ],
    ("campaign_updates", "UPDATE_SCHEMA"): [
        update(3, (7, 5), 11, 2000),
        update(1, (8, 1), 11, 600, income=None),
        update(4, (7, 9), 12, 150, income=30.0),
        update(5, (7, 9), 20, 600, income=50.0),
        update(6, (9, 9), 14, 600),
    ],
    ("score_requests", "REQUEST_SCHEMA"): [
        *[make_score_request(1, 7, age=18, total_spend=100)] * 2,
        make_score_request(2, 7, age=91, income=-1, total_spend=300),
        make_score_request(3, 8, total_spend=3001),
        make_score_request(4, 8, age=40.5),
    ],
    ("segment_history", "HISTORY_SCHEMA"): [
        {"run_date": run_date, "customer_id": customer_id, "segment_id": segment_id}
        for run_date, assignments in {
            JANUARY: [(1, 1), (1, 1), (2, 1), (3, 1), (4, 0)],
            JULY: [(1, 1), (2, 0), (3, None)],
            DECEMBER: [(2, 9), (3, 0), (6, None), (99, 0)],
        }.items()
        for customer_id, segment_id in assignments
    ],
    ("segment_models", "MODEL_SCHEMA"): [
        dict(
            zip(
                schema.MODEL_SCHEMA.names,
                (name, segment_id, feature, 0, 100, centroid, 5),
            )
        )
        for name, centroids in SPEND_CENTROIDS.items()
        for segment_id, spend in centroids.items()
        for feature, centroid in (
            dict.fromkeys(FEATURES, 0) | {"total_spend": spend / 100}
        ).items()
    ],
    ("segment_catalog", "CATALOG_SCHEMA"): [
        {"segment_id": segment_id, "segment_name": name, "traits": [name.lower()]}
        for segment_id, name in enumerate(["Middle", "Low", "Cellar Patrons"])
    ],
    ("segment_actions", "ACTION_SCHEMA"): [
        {"segment_name": "Cellar Patrons", "action_code": "RETAIN"},
        {"segment_name": "Low", "action_code": "RE-ENGAGE"},
        {"segment_name": "middle", "action_code": "CONVERT"},
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("by_hand")
    for (table, schema_name), rows in INPUT_TABLES.items():
        arrow_schema = to_arrow_schema(getattr(schema, schema_name))
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "table", "columns", "expected"),
    [
        (
            "enrich_segments",
            "quarantine/unknown_segments",
            ["customer_id", "reason"],
            [[5, "segment 4 is not in the catalogue"]],
        ),
        (
            "score_request_batch",
            "quarantine/failed_requests",
            ["request_id", "reason", "body"],
            [[4, "invalid age", json.dumps(PROFILE | {"age": 40.5})]],
        ),
        ("segment_dashboard", "segment_summary", ["revenue"], [[290], [1210], [4500]]),
        (
            "campaign_action_list",
            "marketing_list",
            ["customer_id"],
            [[11], [12], [14], [15]],
        ),
    ],
)
def test_job_writes_side_output_table(
    spark, data, tmp_path, name, table, columns, expected
):
    discover_jobs()[name](spark, data, tmp_path)
    assert (
        sorted(pd.read_parquet(tmp_path / table)[columns].to_numpy().tolist())
        == expected
    )


def test_backfill_rerun_overwrites_only_requested_dates(spark, data, tmp_path):
    backfill = discover_jobs()["backfill_segment_history"]
    initial_rows = collect_sorted_rows(
        backfill(spark, data, tmp_path, run_dates=[AUGUST, JULY])
    )
    assert (
        collect_sorted_rows(backfill(spark, data, tmp_path, run_dates=[AUGUST]))
        == initial_rows
    )
    exclude_all_settings = Settings(income_cap=0.0)
    remaining_rows = collect_sorted_rows(
        backfill(spark, data, tmp_path, exclude_all_settings, [JULY])
    )
    assert remaining_rows == [row for row in initial_rows if row[0] == AUGUST]
