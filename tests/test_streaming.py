"""Streaming tests for out-of-order data, late duplicates and crashes between write and commit."""

import json
import os
import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortkit.frames import create_local_df
from cohortkit.operators.requests import (
    build_responses,
    filter_failed_requests,
    request_errors,
    validate,
)
from cohortkit.operators.versions import REQUEST_VERSION_COLUMNS
from cohortkit.plans import backfills, backfills_sql, updates_sql
from cohortkit.plans.updates import customer_table
from cohortkit.schema import FEATURES, REQUEST_SCHEMA, UPDATE_SCHEMA
from cohortkit.sources.folder import Folder
from cohortkit.sources.keyed_table import KeyedTable
from cohortkit.sources.tables import Tables
from cohortkit.streaming import campaigns, requests
from cohortkit.streaming.job import StreamJob
from cohortkit.streaming.replay import LogReplacedError, replay
from cohortkit.streaming.revenue import apply_batch
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_sorted_rows,
)

SCHEMAS = {"score_requests": REQUEST_SCHEMA, "campaign_updates": UPDATE_SCHEMA}


@pytest.fixture
def tables(spark, small_data) -> Tables:
    return Tables(spark, small_data)


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, f"{tmp_path}/out")


@pytest.fixture
def survives(spark, small_data, tmp_path: Path):
    """Check a job's output after two overlapping input files, with a crash and restart on each."""

    def assert_recovers(job: StreamJob, log_name: str, expected_sql: str) -> None:
        def write_then_crash(batch_df, batch_id):
            job.write_batch(batch_df, batch_id)
            raise OSError("lost before the commit")

        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream_df = spark.readStream.schema(SCHEMAS[log_name]).parquet(str(input_dir))
        for skipped_bucket in range(2):
            input_sql = f"FROM {log_name} WHERE hash({SCHEMAS[log_name].names[0]}) % 3 != {skipped_bucket}"
            connect(small_data).sql(
                f"COPY ({input_sql}) TO '{input_dir}/{skipped_bucket}.parquet'"
            )
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                crashing_job = replace(job, write_batch=write_then_crash)
                crashing_job.start(stream_df, availableNow=True).awaitTermination()
            job.start(stream_df, availableNow=True).awaitTermination()
        assert_matches_sql(job.read_result(), expected_sql, small_data)

    return assert_recovers


def test_responses(survives, tables, out):
    job = requests.responses(tables.model("current"), tables.catalog(), out)
    survives(job, "score_requests", backfills_sql.SHORT_RESPONSES)
    quarantined_df = out.read_table("quarantine/failed_requests").select(
        "request_id", "body"
    )
    failed_df = tables.requests().join(
        job.read_result().filter("status != 'ok'"), "request_id"
    )
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        failed_df.select("request_id", "body").distinct()
    )


def test_latest_segments(survives, tables, out):
    job = requests.latest_segments(tables.model("current"), out)
    survives(job, "score_requests", backfills_sql.LATEST_SEGMENTS)


def test_live_revenue(survives, tables, out):
    job = requests.live_revenue(
        tables.complete_profiles(), tables.model("current"), out
    )
    survives(job, "score_requests", backfills_sql.LIVE_REVENUE)


def test_daily_segment_counts(survives, tables, out):
    job = requests.daily_segment_counts(tables.model("current"), out)
    survives(job, "score_requests", backfills_sql.DAILY_SEGMENT_COUNTS)


def test_running_scaler(survives, out):
    survives(
        requests.running_scaler(out), "score_requests", backfills_sql.REQUEST_SCALER
    )


def test_customer_upserts(survives, tables, out):
    job = campaigns.customer_upserts(customer_table(tables.export(), out), out)
    survives(job, "campaign_updates", updates_sql.CURRENT_RECORDS)


def test_audit_counts_duplicate_rows_but_not_retried_batches(survives, out):
    duplicates_sql = "FROM campaign_updates WHERE hash(update_id) % 3 = 2"
    input_sql = f"(FROM campaign_updates UNION ALL {duplicates_sql})"
    expected_sql = backfills_sql.DAILY_AUDIT.replace("campaign_updates", input_sql)
    survives(campaigns.daily_audit(out), "campaign_updates", expected_sql)


def write_log_files(updates_df, log_dir: Path, num_files: int) -> None:
    """Append Parquet files to a log, with mtimes 30 days apart and names that need escaping."""
    arrow_table = updates_df.toArrow()
    log_dir.mkdir(parents=True, exist_ok=True)
    for part in range(num_files):
        file_index = len(list(log_dir.iterdir()))
        path = log_dir / f"updates {file_index}+50%,a.parquet"
        pq.write_table(
            arrow_table.take(list(range(part, len(arrow_table), num_files))), path
        )
        os.utime(path, (0, time.time() - 30 * 86_400 * file_index))


@pytest.mark.parametrize(("first", "added"), [(1, 1), (2, 4), (10, 1)])
def test_backfill_processes_appended_files_for_any_file_count(
    spark, tables, tmp_path, first, added
):
    log_dir = tmp_path / "campaign_updates.parquet"
    output_dir = tmp_path / "out"
    for remainder, num_files in enumerate([first, added, 0]):
        write_log_files(
            tables.updates().filter(f"update_id % 2 = {remainder}"), log_dir, num_files
        )
        audit_df = backfills.stream_campaign_audit(spark, tmp_path, output_dir)
        assert_matches_sql(audit_df, backfills_sql.DAILY_AUDIT, tmp_path)
        assert len(list(output_dir.glob("checkpoints/*/commits/[0-9]*"))) >= 3
    assert len(list(output_dir.glob("intake/*/copies/*"))) == (first < 3) + (added < 3)


@pytest.mark.parametrize("files", [1, 4])
def test_backfill_rejects_replaced_log_with_same_row_count(
    spark, tables, tmp_path, files
):
    log_dir = tmp_path / "campaign_updates.parquet"
    output_dir = tmp_path / "out"
    write_log_files(tables.updates(), log_dir, files)
    backfills.stream_campaign_audit(spark, tmp_path, output_dir)
    arrow_table = pq.read_table(path := next(log_dir.iterdir()))
    null_income = pa.nulls(len(arrow_table), pa.float64())
    pq.write_table(
        arrow_table.drop_columns("income").append_column("income", null_income), path
    )
    with pytest.raises(LogReplacedError, match="new output folder"):
        backfills.stream_campaign_audit(spark, tmp_path, output_dir)


def test_same_named_files_in_different_partitions_are_each_counted_once(
    spark, tables, tmp_path
):
    log_dir = tmp_path / "campaign_updates.parquet"
    updates_df = tables.updates()
    for partition in range(2):
        write_log_files(
            updates_df.filter(f"update_id % 2 = {partition}"),
            log_dir / f"lot={partition}",
            1,
        )
        audit_df = backfills.stream_campaign_audit(spark, tmp_path, tmp_path / "out")
    assert sum(row.records for row in audit_df.collect()) == updates_df.count()


def test_backfill_recovers_from_second_batch_crash_without_data_loss(
    tables, small_data, out
):
    job = campaigns.daily_audit(out)

    def crash_in_second_batch(batch_df, batch_id):
        if batch_id:
            raise OSError("lost before the commit")
        job.write_batch(batch_df, batch_id)

    replay_args = (tables.updates(), tables.files_of("campaign_updates"), UPDATE_SCHEMA)
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        replay(replace(job, write_batch=crash_in_second_batch), *replay_args)
    assert_matches_sql(replay(job, *replay_args), backfills_sql.DAILY_AUDIT, small_data)


def test_backfill_streams_jsonl_log_and_rejects_modifications(spark, tmp_path):
    log_path = tmp_path / "score_requests.jsonl"
    log_path.write_text(
        "".join(json.dumps(dict.fromkeys(FEATURES, n)) + "\n" for n in (1, 3))
    )
    scaler_df = backfills.stream_running_scaler(spark, tmp_path, tmp_path / "out")
    assert {row[1:] for row in scaler_df.collect()} == {(2, 2.0, 1.0)}
    log_path.write_text("{}\n{}\n")
    with pytest.raises(LogReplacedError):
        backfills.stream_running_scaler(spark, tmp_path, tmp_path / "out")


def test_live_revenue_reads_only_changed_members_and_stays_exact(
    spark, out, monkeypatch
):
    def create_scores_df(*rows):
        schema = (
            "customer_id long, request_id long, segment_id long, total_spend double"
        )
        return create_local_df(spark, rows, schema).selectExpr(
            "*", "timestamp(request_id) sent_at"
        )

    members_table = KeyedTable(
        out.subfolder("members"), "customer_id", REQUEST_VERSION_COLUMNS
    )
    members_table.create_if_absent(
        create_scores_df((1, None, 0, 0.1), (2, None, 0, 0.0), (3, None, 5, 5e-324))
    )
    apply_batch(create_scores_df((2, 1, 0, 1e300)), 0, members_table, out)
    monkeypatch.setattr(members_table, "read", None)
    apply_batch(
        create_scores_df((2, 3, 1, 0.4), (2, 2, 0, 7.0), (3, 4, 1, -0.1)),
        1,
        members_table,
        out,
    )
    assert_same_rows(
        collect_sorted_rows(out.latest_table()), [(0, 1, 0.1, 25.0), (1, 2, 0.3, 75.0)]
    )


def test_invalid_requests_report_errors_and_outliers_are_scored(spark, tables):
    # These request bodies are synthetic test data.
    profile = dict.fromkeys(FEATURES, 5)
    overrides = [
        {"age": " 120 "},
        {"age": 45.5, "income": "1,200", "recency": None},
        {"income": 9e6},
    ]
    bodies = [*(json.dumps(profile | override) for override in overrides), "age=45"]
    sent_at = datetime(2024, 7, 1)
    requests_df = create_local_df(
        spark,
        [(n, None, sent_at, sent_at, "api", body) for n, body in enumerate(bodies)],
        REQUEST_SCHEMA,
    )
    validated_df = validate(requests_df, ["request_id"]).select(
        "request_id", "age", "total_spend", "errors"
    )
    expected = [
        (0, 120, 5.0, None),
        (1, None, 5.0, "age,income,recency"),
        (2, 5, 5.0, None),
    ]
    assert_same_rows(
        collect_sorted_rows(validated_df), [*expected, (3, None, None, "body")]
    )
    field_errors = [
        (1, "age", "not_whole"),
        (1, "income", "not_number"),
        (1, "recency", "missing"),
    ]
    assert collect_sorted_rows(request_errors(requests_df, ["request_id"])) == [
        *field_errors,
        (3, "body", "malformed"),
    ]

    failed_df = filter_failed_requests(
        build_responses(
            requests_df.union(requests_df), tables.model("five_way"), tables.catalog()
        )
    )
    assert collect_sorted_rows(failed_df.drop("customer_id")) == [
        (1, "invalid", "invalid age,income,recency", bodies[1]),
        (2, "unknown_segment", "segment 4 is not in the catalogue", bodies[2]),
        (3, "invalid", "invalid body", bodies[3]),
    ]
