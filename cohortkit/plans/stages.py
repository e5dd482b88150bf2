"""The five segmentation stages. Each takes a DataFrame and overwrites its outputs in a folder.

Independent outputs are written concurrently. Table-level counts, ranges and means are collected
as observed metrics during the write to avoid extra scans.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cohortkit.frames import collect_summary, materialize_summary, run_concurrently
from cohortkit.functions.numeric import all_finite, non_finite_column_names
from cohortkit.model import Scaler, SegmentModel
from cohortkit.operators import cleaning, features, kmeans, pca, profiling, selection
from cohortkit.operators.assignment import assign
from cohortkit.operators.catalog import with_segment_names
from cohortkit.operators.quantiles import exact_median
from cohortkit.operators.reporting import segment_profiles
from cohortkit.operators.scaling import audit_scales
from cohortkit.operators.sweep import sweep_scores
from cohortkit.schema import (
    CAMPAIGN_SCHEMA,
    CATEGORY_COLUMNS,
    key_columns,
    require_columns,
)
from cohortkit.settings import Settings
from cohortkit.sources.csv_files import write_name_list
from cohortkit.sources.folder import Folder
from cohortkit.sources.model_store import load_model, save_model

CLEANED = "cleaned"
ENGINEERED = "engineered"
MODEL_READY = "model_ready"
LABELLED = "labelled"
SEGMENT_PROFILES = "segment_profiles"
MODEL = "model"
EXPORT = "export"

# Maps each table to the audit file and field that record its row count.
_ROW_COUNT_SOURCES = {
    EXPORT: ("audit/cleaning.json", "rows_in"),
    CLEANED: ("audit/cleaning.json", "rows_kept"),
    ENGINEERED: ("audit/derivation.json", "rows_after_age_filter"),
    MODEL_READY: ("audit/selection.json", "rows"),
    LABELLED: ("audit/training.json", "training_rows"),
    SEGMENT_PROFILES: ("audit/analysis.json", "num_segments"),
}


def audited_rows(out: Folder, table: str) -> int:
    """Return the audited row count of a completed stage's table or of `EXPORT`, without a scan."""
    audit_path, field = _ROW_COUNT_SOURCES[table]
    return out.read_document(audit_path)[field]


def clean(export: DataFrame, out: Folder, settings: Settings) -> DataFrame:
    """Audit and clean the export. Returns the `CLEANED` table."""
    require_columns(export, CAMPAIGN_SCHEMA.names, "The export")
    median_income = exact_median(export, "income")
    imputed = cleaning.fill_missing(export, "income", median_income)
    input_metrics = Observation()
    output_metrics = Observation()
    observed = export.observe(
        input_metrics,
        profiling.non_missing_counts(export).alias("counts"),
        profiling.finite_range("income").alias("incomes"),
    )
    cleaned, *_ = out.write_tables(
        {
            CLEANED: lambda: _observe_row_count(
                cleaning.clean_records(observed, median_income, settings),
                output_metrics,
            ),
            "audit/category_counts": lambda: profiling.value_counts(
                export, CATEGORY_COLUMNS
            ),
            "audit/income_box": lambda: profiling.box_statistics(imputed, "income"),
        }
    )
    counts = input_metrics.get["counts"]
    income_range = input_metrics.get["incomes"]
    out.write_tables(
        {
            "audit/column_info": lambda: profiling.column_info(export, counts),
            "audit/income_histogram": lambda: profiling.histogram(
                export, "income", settings.histogram_bins, income_range
            ),
        }
    )
    rows_in = counts[0]
    rows_kept = output_metrics.get["rows"]
    out.write_document(
        "audit/cleaning.json",
        {
            "median_income": median_income,
            "rows_in": rows_in,
            "rows_dropped": rows_in - rows_kept,
            "rows_kept": rows_kept,
        },
    )
    return cleaned


def derive(cleaned: DataFrame, out: Folder, settings: Settings) -> DataFrame:
    """Derive features, apply the age filter and drop the source columns. Returns `ENGINEERED`."""
    derived = features.drop_source_columns(
        features.engineer_features(cleaned, settings)
    )
    output_metrics = Observation()
    engineered, _ = out.write_tables(
        {
            ENGINEERED: lambda: _observe_row_count(derived, output_metrics),
            "audit/unreadable_dates": lambda: features.find_invalid_join_dates(cleaned),
        }
    )
    statistics = profiling.describe(engineered, features.DESCRIBED_COLUMNS)
    out.write_table("audit/feature_statistics", statistics)
    out.write_document(
        "audit/derivation.json",
        {
            "as_of": settings.as_of.isoformat(),
            "rows_after_age_filter": output_metrics.get["rows"],
        },
    )
    return engineered


def select(engineered: DataFrame, out: Folder, settings: Settings) -> DataFrame:
    """Write the highest-variance columns as `MODEL_READY`. Returns the full variance ranking."""
    ranking = materialize_summary(
        selection.rank_by_variance(engineered, settings.feature_count)
    )
    feature_columns = selection.selected_features(ranking)
    output_metrics = Observation()
    means_expr = profiling.means_where("_complete", feature_columns)
    model_ready = (
        engineered.select(*key_columns(engineered), *feature_columns)
        .withColumn("_complete", all_finite(feature_columns))
        .observe(output_metrics, F.count("*").alias("rows"), means_expr.alias("means"))
        .drop("_complete")
    )
    stored_df = out.write_table(MODEL_READY, model_ready)
    correlations = profiling.correlations(
        stored_df, feature_columns, complete_means=output_metrics.get["means"]
    )
    run_concurrently(
        out.spark,
        lambda: out.write_table("audit/variance_ranking", ranking.coalesce(1)),
        lambda: out.write_table("audit/correlations", correlations),
        lambda: write_name_list(feature_columns, out, "selected_features"),
    )
    out.write_document("audit/selection.json", {"rows": output_metrics.get["rows"]})
    return ranking


def train(
    table: DataFrame,
    feature_columns: Sequence[str],
    out: Folder,
    settings: Settings,
    sweep: Sequence[int] = (),
) -> DataFrame:
    """Fit and save the model, and label the complete rows. Returns the `LABELLED` table.

    Rows with missing features are quarantined. The cluster counts in `sweep` are fitted in the
    same passes and scored for comparison. The model is published to the `MODEL` folder last,
    after a saved copy has been verified.
    """
    complete_df = table.filter(all_finite(feature_columns))
    scaler, _, incomplete_count, scales = audit_scales(table, feature_columns)
    quarantine_source = table if incomplete_count else table.limit(0)
    clusterings, *_ = run_concurrently(
        out.spark,
        lambda: kmeans.fit_clusterings(
            complete_df,
            feature_columns,
            [settings.segment_count],
            settings,
            "customer_id",
            sweep,
            scaler,
        ),
        lambda: out.write_table("audit/feature_scales", scales.coalesce(1)),
        lambda: out.write_table(
            "quarantine/incomplete_rows",
            _incomplete_rows(quarantine_source, feature_columns),
        ),
    )
    model = kmeans.with_standard_ids(clusterings[settings.segment_count]).model

    outputs = {LABELLED: lambda: assign(complete_df, model)}
    if sweep_clusterings := {k: clusterings[k] for k in sweep if k in clusterings}:
        tolerance = settings.silhouette_tolerance
        outputs["audit/cluster_sweep"] = lambda: sweep_scores(
            complete_df, sweep_clusterings, tolerance
        )
    labelled, *_ = out.write_tables(outputs)

    segment_sizes = _save_and_verify_model(
        labelled, model, out.subfolder("model_candidate")
    )
    out.write_document(
        "audit/training.json",
        {"training_rows": model.training_rows, "segment_sizes": segment_sizes},
    )
    save_model(model, out.subfolder(MODEL))
    return labelled


def analyse(
    labelled: DataFrame,
    feature_columns: Sequence[str],
    catalog: DataFrame,
    out: Folder,
    scaler: Scaler | None = None,
) -> DataFrame:
    """Profile the segments and project customers to 2D with PCA. Returns `SEGMENT_PROFILES`.

    Pass `scaler` to reuse a scaler already fitted on the labelled rows.
    """
    pca_model = pca.fit_pca(labelled, feature_columns, scaler=scaler)
    segment_means = with_segment_names(
        segment_profiles(labelled, feature_columns), catalog
    )
    projected = with_segment_names(pca.project(labelled, pca_model), catalog)
    profile_metrics = Observation()
    profiles, _ = out.write_tables(
        {
            SEGMENT_PROFILES: lambda: _observe_row_count(
                segment_means, profile_metrics
            ).select("segment_id", "segment_name", "customers", *feature_columns),
            "customer_map": lambda: projected.select(
                *key_columns(projected), *pca_model.names, "segment_id", "segment_name"
            ),
        }
    )
    out.write_document(
        "audit/analysis.json",
        {
            "total_customers": pca_model.row_count,
            "num_segments": profile_metrics.get["rows"],
            "variance_ratios": pca_model.variance_ratios,
            "variance_explained": pca_model.variance_explained,
        },
    )
    return profiles


def _observe_row_count(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach a `rows` count metric to `df`, available from `observation` after the write."""
    return df.observe(observation, F.count("*").alias("rows"))


def _incomplete_rows(table: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    incomplete_df = table.filter(~all_finite(feature_columns))
    return incomplete_df.withColumn(
        "missing_features", non_finite_column_names(feature_columns)
    )


def _save_and_verify_model(
    labelled: DataFrame, model: SegmentModel, folder: Folder
) -> dict[int, int]:
    """Save and reload the model, verify it reproduces every label, and return segment sizes."""
    save_model(model, folder)
    reloaded_model, _ = load_model(folder)
    relabelled = assign(labelled, reloaded_model, "reloaded_id")
    counts = collect_summary(
        relabelled.groupBy("segment_id", "reloaded_id").agg(F.count("*"))
    )
    if any(segment_id != reloaded_id for segment_id, reloaded_id, _ in counts):
        raise RuntimeError(
            f"The model saved in {folder.location} gives other labels than the fit"
        )
    return {segment_id: size for segment_id, _, size in sorted(counts)}
