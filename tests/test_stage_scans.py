"""Tests for the metrics that stages observe during writes to avoid rescanning tables."""

import json
import re

import pytest

from cohortkit.operators import profiling, selection
from cohortkit.plans import segmentation
from cohortkit.schema import numeric_columns
from cohortkit.sources.folder import Folder
from cohortkit.sources.tables import Tables
from tests.awkward_tables import write_tables
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.spark_settings import session_settings
from tests.test_query_plans import JIT_LIMIT

EDGE_CASE_EXPORTS = {
    "gaps_and_repeats": """
        SELECT campaign_customers.* REPLACE (
            if(hash(customer_id) % 11 = 0, NULL, customer_id) AS customer_id,
            if(hash(customer_id) % 7 = 0, NULL, recency) AS recency,
            if(hash(customer_id) % 5 = 0, NULL, dt_customer) AS dt_customer,
            CASE hash(customer_id) % 13 WHEN 0 THEN 'nan' WHEN 1 THEN 'inf' WHEN 2 THEN '-inf'
                WHEN 3 THEN NULL ELSE income END AS income)
        FROM campaign_customers, range(2)""",
    "no_income": "SELECT * REPLACE (NULL::DOUBLE AS income) FROM campaign_customers",
    "no_rows": "FROM campaign_customers LIMIT 0",
}


def test_restart_reports_row_counts_without_calling_count(
    spark, small_data, tmp_path, monkeypatch
):
    export_df = Tables(spark, small_data).export()
    out = Folder(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(
            type(export_df), "count", lambda df: pytest.fail(f"Counted {df.columns}")
        )
        report = collect_sorted_rows(
            segmentation.restart_segmentation(spark, small_data, tmp_path)
        )
    tables = ("cleaned", "engineered", "model_ready", "labelled", "segment_profiles")
    counts = [export_df.count(), *(out.read_table(table).count() for table in tables)]
    assert [record[2:] for record in report] == list(
        zip([1, 1, 2, 2, 2], counts, counts[1:])
    )


@pytest.mark.parametrize("case", EDGE_CASE_EXPORTS)
def test_observed_audits_match_separate_scans(spark, small_data, tmp_path, case):
    data_dir = write_tables(
        small_data, tmp_path / "data", {"campaign_customers": EDGE_CASE_EXPORTS[case]}
    )
    export_df = Tables(spark, data_dir).export()
    out = Folder(spark, f"{tmp_path}/out")
    cleaned_df = segmentation.clean_campaign(spark, data_dir, out.location)
    segmentation.select_features(spark, data_dir, out.location)
    model_ready_df = out.read_table("model_ready")

    expected_audits = {
        "column_info": profiling.column_info(export_df),
        "income_histogram": profiling.histogram(export_df, "income", 50),
        "correlations": profiling.correlations(
            model_ready_df, numeric_columns(model_ready_df)
        ),
    }
    for name, expected in expected_audits.items():
        assert_same_rows(
            collect_sorted_rows(out.read_table(f"audit/{name}")),
            collect_sorted_rows(expected),
        )
    audit = json.loads((tmp_path / "out/audit/cleaning.json").read_text())
    assert (audit["rows_in"], audit["rows_kept"]) == (
        export_df.count(),
        cleaned_df.count(),
    )


def test_analysis_reports_zero_segments_for_empty_input(spark, small_data, tmp_path):
    overrides = {"customer_profiles": "FROM customer_profiles LIMIT 0"}
    data_dir = write_tables(small_data, tmp_path / "data", overrides)
    assert segmentation.analyse_segments(spark, data_dir, tmp_path / "out").isEmpty()
    assert (
        json.loads((tmp_path / "out/audit/analysis.json").read_text())["num_segments"]
        == 0
    )


def test_rank_by_variance_scans_once_and_stays_under_jit_limit(spark, capsys):
    df = spark.range(9).selectExpr(*(f"nullif(id * {n}, 4) AS x{n}" for n in range(16)))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        selection.rank_by_variance(df, 8).explain()
        assert capsys.readouterr().out.count("Range (") == 1
        selection.rank_by_variance(df, 8).explain("codegen")
    scan_subtree = capsys.readouterr().out.split("== Subtree")[1]
    assert "partial_var_samp" in scan_subtree
    assert 0 < int(re.search(r"maxMethodCodeSize:(\d+)", scan_subtree)[1]) < JIT_LIMIT
