"""Tests for the five pipeline stages, the stage runner and the CLI."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from cohortkit import Settings, cli
from cohortkit.plans import scoring, segmentation, updates
from cohortkit.plans.ingestion_sql import TYPED_LINES
from cohortkit.plans.members_sql import ENGINEERED_CTE
from cohortkit.plans.runner import (
    MissingTableError,
    Stage,
    StageFailedError,
    run_stages,
)
from cohortkit.schema import FEATURES, MissingColumnsError
from cohortkit.sources.folder import Folder
from cohortkit.sources.model_store import ModelNotFoundError, load_model, save_model
from cohortkit.sources.tables import Tables
from tests import brute_force
from tests.awkward_tables import write_tables
from tests.compare import assert_same_rows, connect, collect_sorted_rows

# Nine synthetic customers covering the boundary cases of the cleaning rules.
EXPORT_CSV = """\
ID,Year_Birth,Education,Marital_Status,Income,Dt_Customer,Recency,MntWines,MntFruits,\
MntMeatProducts,MntFishProducts,MntSweetProducts,MntGoldProds,NumDealsPurchases,NumWebPurchases,\
NumCatalogPurchases,NumStorePurchases,NumWebVisitsMonth,AcceptedCmp1,AcceptedCmp2,AcceptedCmp3,\
AcceptedCmp4,AcceptedCmp5,Z_CostContact,Z_Revenue
1,1980,PhD,Married,80000,04/09/2024,10,600,50,400,80,40,30,1,5,6,9,3,1,0,0,0,1,1,2
2,1935,Master,YOLO,50000,31/12/2024,40,300,20,200,30,20,30,5,7,2,7,7,0,0,1,0,0,1,2
3,1934,Graduation,Single,40000,01/01/2020,50,10,10,10,10,10,10,1,1,1,1,5,0,0,0,0,0,1,2
4,1970,Basic,Alone,,01/01/2024,70,20,5,15,5,5,10,2,2,0,3,6,0,0,0,0,0,1,2
5,1975,Graduation,Single,200000,15/06/2021,20,10,10,10,10,10,10,1,1,1,1,5,0,0,0,0,0,1,2
6,1990,Diploma,Absurd,20000,29/02/2024,90,,5,10,5,0,5,1,1,,2,8,0,0,0,0,0,1,2
7,,Master,Married,30000,10/10/2022,30,10,10,10,10,10,10,1,1,1,1,5,0,0,0,0,0,1,2
8,1960,PhD,Married,650000,05/05/2019,60,10,10,10,10,10,10,1,1,1,1,5,0,0,0,0,0,1,2
9,1985,2n Cycle,,60000,31/02/2019,5,,,,,,,0,0,0,0,1,0,0,0,0,0,1,2
"""


@pytest.fixture
def nine_customers(tmp_path) -> str:
    (tmp_path / "campaign_customers.csv").write_text(EXPORT_CSV)
    return str(tmp_path)


def test_median_is_computed_before_income_cap(spark, nine_customers, tmp_path):
    out = tmp_path / "out"
    segmentation.clean_campaign(spark, nine_customers, out)
    audit = json.loads((out / "audit/cleaning.json").read_text())
    assert audit == {
        "median_income": 55_000,
        "rows_in": 9,
        "rows_dropped": 2,
        "rows_kept": 7,
    }
    assert pd.read_parquet(out / "audit/income_histogram").row_count.sum() == 8
    assert pd.read_parquet(out / "audit/income_box").row_count[0] == 9
    assert "YOLO" in set(pd.read_parquet(out / "audit/category_counts").category)


def test_engineered_features_match_hand_computed_values(
    spark, nine_customers, tmp_path
):
    features_df = segmentation.engineer_features(
        spark, nine_customers, tmp_path / "out"
    )
    expected = [
        (1, "Married", 80_000.0, 1200, 20, 2, 4, 119, 45),
        (2, "Single", 50_000.0, 600, 16, 1, 4, 1, 90),
        (4, "Single", 55_000.0, 60, 5, 0, 1, 366, 55),
        (6, "Single", 20_000.0, 25, 3, 0, None, 307, 35),
        (9, None, 60_000.0, 0, 0, 0, 2, None, 40),
    ]
    passthrough_columns = ("recency", "num_deals_purchases", "num_web_visits_month")
    assert_same_rows(
        collect_sorted_rows(features_df.drop(*passthrough_columns)), expected
    )
    invalid_dates = pd.read_parquet(tmp_path / "out/audit/unreadable_dates")
    assert invalid_dates.to_numpy().tolist() == [[9, "31/02/2019"]]
    derivation = json.loads((tmp_path / "out/audit/derivation.json").read_text())
    assert derivation == {"as_of": "2025-01-01", "rows_after_age_filter": 5}
    statistics = pd.read_parquet(tmp_path / "out/audit/feature_statistics").set_index(
        "feature"
    )
    assert statistics["mean"][["total_spend", "age"]].tolist() == [377, 53]


def test_later_as_of_date_drops_customers_over_age_limit(spark, nine_customers):
    settings = Settings(as_of=date(2026, 1, 1))
    features_df = segmentation.engineer_features(
        spark, nine_customers, settings=settings
    )
    assert dict(features_df.select("customer_id", "age").collect()) == {
        1: 46,
        4: 56,
        6: 36,
        9: 41,
    }
    with pytest.raises(Exception, match="31/02/2019"):
        strict_settings = replace(settings, strict_dates=True)
        segmentation.engineer_features(spark, nine_customers, settings=strict_settings)


def test_missing_column_fails_first_stage(spark, small_data, tmp_path):
    overrides = {
        "campaign_customers": "SELECT * EXCLUDE (mnt_fruits) FROM campaign_customers"
    }
    data_dir = write_tables(small_data, tmp_path / "data", overrides)
    with pytest.raises(
        StageFailedError, match="'clean' failed.*mnt_fruits"
    ) as exc_info:
        segmentation.run_segmentation(spark, data_dir, tmp_path / "out")
    assert isinstance(exc_info.value.__cause__, MissingColumnsError)


class HalvingPipeline:
    """Three stages that each halve the row count and can be set to fail after a partial write."""

    def __init__(self, spark, output_dir: Path):
        self.out = Folder(spark, str(output_dir))
        self.calls = []

    def run(self, fail_in=None, parameters="same", resume=True):
        def make_stage(name: str) -> Stage:
            def run_stage(df):
                self.calls.append(name)
                row_limit = 1 if name == fail_in else df.count() // 2
                self.out.write_table(name, df.limit(row_limit))
                if name == fail_in:
                    raise OSError("disk full")

            return Stage(name, name, run_stage)

        self.calls.clear()
        stages = [make_stage(name) for name in "abc"]
        return run_stages(
            lambda: self.out.spark.range(80), stages, self.out, parameters, resume
        )


def test_resume_reruns_failed_stage_and_skips_completed_stages(spark, tmp_path):
    pipeline = HalvingPipeline(spark, tmp_path)
    with pytest.raises(StageFailedError, match="Stage 'b' failed: disk full"):
        pipeline.run(fail_in="b")
    assert pipeline.calls == ["a", "b"]
    assert pipeline.run() == [
        (1, "a", 1, 80, 40),
        (2, "b", 2, 40, 20),
        (3, "c", 2, 20, 10),
    ]
    assert pipeline.calls == ["b", "c"]


def test_resume_ignores_stale_checkpoints(spark, tmp_path):
    pipeline = HalvingPipeline(spark, tmp_path)
    pipeline.run()
    with pytest.raises(StageFailedError):
        pipeline.run(fail_in="a", resume=False)
    pipeline.run()
    assert pipeline.calls == ["a", "b", "c"]
    pipeline.run(parameters="changed")
    assert pipeline.calls == ["a", "b", "c"]
    (tmp_path / "b/_SUCCESS").unlink()
    pipeline.run(parameters="changed")
    assert pipeline.calls == ["b", "c"]


def test_cli_trained_model_scores_requests(spark, small_data, tmp_path):
    out = tmp_path / "out"
    options = ["--data", small_data, "--output", str(out), "--as-of", "2025-06-30"]
    sweep_options = ["--with-sweep", "--sweep", "2", "4"]
    cli.main(
        ["run_segmentation", *options, *sweep_options, "--save", f"{tmp_path}/result"],
        spark,
    )
    assert sorted(pd.read_parquet(out / "audit/cluster_sweep").k) == [2, 4]
    labelled_ids = pd.read_parquet(out / "labelled").customer_id
    assert sorted(pd.read_parquet(tmp_path / "result").customer_id) == sorted(
        labelled_ids.unique()
    )

    model, _ = load_model(Folder(spark, f"{out}/model"))
    (features_file,) = (out / "selected_features").glob("*.csv")
    assert tuple(features_file.read_text().split()) == model.features
    assert tuple(pd.read_parquet(out / "model_ready")) == (
        "customer_id",
        *model.features,
    )
    assert (set(model.features), model.as_of) == (set(FEATURES), date(2025, 6, 30))
    assert len(pd.read_parquet(out / "customer_map")) == model.training_rows

    model_options = ["--model-locations", f"{tmp_path}/absent", f"{out}/model"]
    cli.main(["score_request_batch", *options, *model_options], spark)
    (note,) = pd.read_parquet(out / "responses").confidence_note.dropna().unique()
    assert f" {model.training_rows} " in note


def read_csv_table(table_dir: Path) -> pd.DataFrame:
    parts = [
        pd.read_csv(f, keep_default_na=False, na_values="")
        for f in table_dir.glob("*.csv")
    ]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def files_of(out: Path, *tables: str) -> set[Path]:
    return {file for table in tables for file in (out / table).iterdir()}


def test_cli_runs_individual_stages_with_csv_intermediates(spark, small_data, tmp_path):
    out = tmp_path / "out"
    catalog_dir = tmp_path / "catalog_only"
    catalog_dir.mkdir()
    (catalog_dir / "segment_catalog.parquet").symlink_to(
        f"{small_data}/segment_catalog.parquet"
    )

    def run_stage(stage, *extra_options):
        path_options = [
            "--data",
            small_data if stage == "clean" else catalog_dir,
            "--output",
            out,
        ]
        options = [
            "--stage",
            stage,
            "--table-format",
            "csv",
            *path_options,
            *extra_options,
        ]
        cli.main(["run_stage", *map(str, options)], spark)

    with pytest.raises(MissingTableError, match="'model_ready'"):
        run_stage("train")
    for stage in ("clean", "derive", "select"):
        run_stage(stage)
    upstream_files = files_of(out, "cleaned", "engineered", "model_ready")
    assert not (out / "labelled").exists()
    run_stage(
        "train", "--segment-count", 2, "--save", tmp_path / "saved", "--format", "csv"
    )
    run_stage("analyse")
    assert files_of(out, "cleaned", "engineered", "model_ready") == upstream_files

    model_ready, labelled = (
        read_csv_table(out / table) for table in ("model_ready", "labelled")
    )
    assert (
        len(labelled)
        == len(model_ready.dropna())
        == len(read_csv_table(tmp_path / "saved"))
    )
    assert set(labelled.segment_id) == {0, 1}
    pairs = read_csv_table(out / "audit/correlations").set_index(
        ["feature_a", "feature_b"]
    )
    expected = model_ready.income.corr(model_ready.total_spend)
    assert pairs.correlation["income", "total_spend"] == pytest.approx(expected)
    analysis = json.loads((out / "audit/analysis.json").read_text())
    assert (analysis["total_customers"], analysis["num_segments"]) == (len(labelled), 2)
    variance_ratios = brute_force.principal_components(
        brute_force.to_feature_matrix(labelled)
    )[1]
    assert analysis["variance_ratios"] == pytest.approx(variance_ratios)


def test_changing_segment_count_reuses_upstream_outputs(spark, small_data, tmp_path):
    staged_df = segmentation.run_single_stages(spark, small_data)
    counts = pd.read_parquet(
        f"{small_data}/campaign_customers.parquet"
    ).customer_id.value_counts()
    assert all(
        row.labelled_rows == counts[row.customer_id] for row in staged_df.collect()
    )
    upstream_files = []
    for k in (3, 4):
        settings = Settings(segment_count=k)
        result = segmentation.run_segmentation(
            spark, small_data, tmp_path, settings, resume=True
        )
        labels_df = result.drop("segment_name")
        assert collect_sorted_rows(
            staged_df.where(f"segment_count = {k}")[labels_df.columns]
        ) == collect_sorted_rows(labels_df)
        upstream_files.append(
            files_of(tmp_path, "cleaned", "engineered", "model_ready")
        )
    assert upstream_files[0] == upstream_files[1]


def test_segment_csv_exports_produces_labels_and_marketing_list(
    spark, medium_data, tmp_path
):
    key = ["file_id", "line_no"]
    result = segmentation.segment_csv_exports(spark, medium_data, tmp_path).toPandas()
    result = result.set_index(key).sort_index()
    conn = connect(medium_data)
    conn.sql(f"CREATE TABLE lines AS {TYPED_LINES}")
    conn.sql(
        "CREATE OR REPLACE VIEW campaign_customers AS FROM lines WHERE status = 'ok'"
    )
    engineered = (
        conn.sql(f"WITH {ENGINEERED_CTE} FROM engineered")
        .df()
        .set_index(key)
        .sort_index()
    )
    complete = engineered.dropna(subset=FEATURES)
    assert (
        list(result.index) == list(complete.index)
        and result.education_level.isna().all()
    )
    assert (
        brute_force.to_feature_matrix(result) == brute_force.to_feature_matrix(complete)
    ).all()
    points = brute_force.standardize_points(brute_force.to_feature_matrix(result))
    brute_force.assert_near_optimal_clustering(points, result.segment_id.to_numpy(), 3)
    assert list(
        result.groupby("segment_id").total_spend.mean().sort_values().index
    ) == [1, 0, 2]

    def read_output(table):
        return read_csv_table(tmp_path / table).set_index(key).sort_index()

    assert (
        read_output("marketing_list").action_code.to_dict()
        == result.action_code.to_dict()
    )
    assert len(read_output("quarantine/incomplete_rows")) == len(engineered) - len(
        complete
    )
    assert list(read_output("customer_map").index) == list(complete.index)
    assert sorted(read_csv_table(tmp_path / "audit/cluster_sweep").k) == list(
        range(2, 13)
    )
    bad_lines_query = """SELECT line_text, status FROM lines JOIN campaign_lines USING (file_id, line_no)
        WHERE status != 'ok' ORDER BY file_id, line_no"""
    assert (
        list(map(tuple, read_output("quarantine/bad_lines").to_numpy()))
        == conn.sql(bad_lines_query).fetchall()
    )


def test_discover_segments_matches_full_run(spark, small_data):
    overview = (
        segmentation.discover_segments(spark, small_data)
        .orderBy("spend_rank")
        .toPandas()
    )
    assert list(overview.action_code) == ["RETAIN", "CONVERT", "RE-ENGAGE"]
    by_segment = (
        segmentation.run_segmentation(spark, small_data)
        .toPandas()
        .groupby("segment_id")
    )
    assert list(overview.customers) == list(by_segment.size()[[2, 0, 1]])
    assert list(overview.revenue) == list(by_segment.total_spend.sum()[[2, 0, 1]])


def test_segments_are_numbered_by_spend_even_if_it_is_not_selected(spark, small_data):
    settings = Settings(feature_count=1, segment_count=2)
    result = segmentation.run_segmentation(
        spark, small_data, settings=settings
    ).toPandas()
    assert result.groupby("segment_id").total_spend.mean().is_monotonic_decreasing
    assert result.segment_name.isna().all() and result.customer_id.is_unique


def test_scoring_raises_when_model_is_missing(spark, small_data):
    with pytest.raises(ModelNotFoundError, match="retired"):
        scoring.score_request_batch(
            spark, small_data, settings=Settings(model_name="retired")
        )


def test_retraining_replaces_serving_model_only_on_success(spark, small_data, tmp_path):
    model_dir = Folder(spark, str(tmp_path))
    old_model = Tables(spark, small_data).model("current")
    save_model(old_model, model_dir)
    settings = Settings(model_locations=(model_dir.location,))
    with pytest.raises(ValueError, match="no rows"):
        updates.retrain_on_updates(
            spark, small_data, settings=replace(settings, income_cap=-1e9)
        )
    assert load_model(model_dir)[0] == old_model
    labels_df = updates.retrain_on_updates(spark, small_data, settings=settings)
    assert load_model(model_dir)[0].training_rows == labels_df.count()
