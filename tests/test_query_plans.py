"""Tests for physical plan properties that affect job scalability."""

import re
from dataclasses import replace

import pytest

from cohortkit import Scaler, SegmentModel
from cohortkit.frames import create_local_df
from cohortkit.operators import what_if
from cohortkit.operators.assignment import assign
from cohortkit.plans import feature_analysis, monitoring, scoring
from cohortkit.sources.folder import Folder
from cohortkit.sources.keyed_table import KeyedTable
from cohortkit.sources.tables import Tables
from tests.spark_settings import session_settings

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scoring_has_no_shuffle_or_python_udf(spark, small_data, plan):
    assert not re.search(
        "Exchange|Python|Arrow", plan(scoring.assign_segments(spark, small_data))
    )


def test_scoring_codegen_stays_under_jit_limit_with_many_segments(
    spark, small_data, plan
):
    tables = Tables(spark, small_data)
    centres = {
        segment: tuple(segment + axis / 8 for axis in range(8)) for segment in range(30)
    }
    labelled_df = assign(
        tables.profiles(), replace(tables.model("current"), centres=centres)
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(labelled_df, "codegen"))
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT


def test_switch_point_partition_size_is_bounded(spark, monkeypatch, plan):
    monkeypatch.setattr(what_if, "_TRIALS_PER_TASK", 600, raising=False)
    model = SegmentModel(
        "line", Scaler(("x",), (0.0,), (1.0,)), {0: (0.0,), 1: (9.0,)}, 2
    )
    num_rows = 800 * spark.sparkContext.defaultParallelism
    profiles_df = spark.range(num_rows).selectExpr(
        "id DIV 2 AS key", "double(id DIV 2 % 10) AS x"
    )
    switch_points_df = what_if.find_switch_points(
        profiles_df, "key", model, {"x": (0, 9)}, {}
    )
    partitions = switch_points_df.rdd.glom().collect()
    assert sorted(row for rows in partitions for row in rows) == [
        (key, "x", 0, key % 10, 5, 1) if key % 10 < 5 else (key, "x", 1, key % 10, 4, 0)
        for key in range(num_rows // 2)
    ]
    # Each key appears twice and has three trials, so each partition holds about 100 keys.
    assert max(map(len, partitions)) <= 150
    assert (
        plan(switch_points_df.select("*"), "simple").count("Exchange hashpartitioning")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        scoring.request_range_flags,
        scoring.request_error_summary,
        monitoring.approx_segment_reach,
    ],
)
def test_request_body_is_parsed_once(spark, small_data, plan, job):
    assert plan(job(spark, small_data)).count("from_json(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data, plan):
    rfm_plan = plan(feature_analysis.rfm_view(spark, small_data))
    assert "GreaterThanOrEqual(year_birth,1935)" in rfm_plan
    assert "remarks" not in rfm_plan and "dt_customer" not in rfm_plan
    assert "EqualTo(run_date," in plan(monitoring.attach_past_labels(spark, small_data))


def test_keyed_table_read_shuffles_once_and_lookup_prunes_partitions(
    spark, tmp_path, plan
):
    table = KeyedTable(
        Folder(spark, str(tmp_path)), "id", ["version"], bucket_rows=2000
    )
    table.create_if_absent(spark.range(10_000).selectExpr("id", "0 AS version"))
    update_df = create_local_df(spark, [(1, 1)], "id long, version int")
    table.upsert(update_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        read_plan = plan(table.read(), "simple")
    assert (
        read_plan.count("FileScan"),
        read_plan.count("Exchange"),
        read_plan.count("Join"),
    ) == (2, 1, 0)
    assert table.lookup(update_df).collect() == [(1, 1)]
    filters = re.findall(
        r"PartitionFilters: .*key_bucket#\d+ = \d", plan(table.lookup(update_df))
    )
    assert len(filters) == 2
