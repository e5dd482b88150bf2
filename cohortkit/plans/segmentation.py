"""Jobs that run the segmentation stages individually or end to end."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.frames import materialize_summary, create_local_df
from cohortkit.functions.numeric import all_finite
from cohortkit.operators import cleaning
from cohortkit.operators.assignment import assign
from cohortkit.operators.catalog import (
    select_catalog_entries,
    with_actions,
    with_segment_names,
)
from cohortkit.operators.features import clean_and_engineer, drop_source_columns
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.kmeans import fit_clusterings, with_standard_ids
from cohortkit.operators.quantiles import exact_median
from cohortkit.operators.reporting import revenue_ranking
from cohortkit.operators.selection import rank_by_variance, selected_features
from cohortkit.plans import stages
from cohortkit.plans.ingestion import ingest
from cohortkit.plans.runner import (
    Stage,
    StageFailedError,
    StageRecord,
    run_one_stage,
    run_stages,
)
from cohortkit.schema import FEATURES, KEY_COLUMNS, LINE_KEY, numeric_columns
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.csv_files import with_format
from cohortkit.sources.folder import Folder, materialize, output_folder, scratch_tables
from cohortkit.sources.model_store import load_model
from cohortkit.sources.tables import Tables

# Integer columns considered for feature selection in addition to the eight standard features.
_EXTRA_CANDIDATE_FEATURES = ("total_campaigns_accepted", "education_level")

_log = logging.getLogger(__name__)


def clean_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Audit the export, recode marital status, impute missing income and drop income outliers."""
    out = _stage_folder(spark, output_dir, "clean_campaign", settings)
    return stages.clean(Tables(spark, data_dir).export(), out, settings)


def engineer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Derive six behavioural features from the cleaned export and drop implausible ages."""
    export = Tables(spark, data_dir).export()
    cleaned = cleaning.clean_records(export, exact_median(export, "income"), settings)
    out = _stage_folder(spark, output_dir, "engineer_features", settings)
    return stages.derive(cleaned, out, settings)


def select_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank the engineered columns by variance and write the top features as the model input."""
    engineered = drop_source_columns(
        clean_and_engineer(Tables(spark, data_dir).export(), settings)
    )
    out = _stage_folder(spark, output_dir, "select_features", settings)
    return stages.select(engineered, out, settings)


def train_segment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit K-Means on the customer profiles, save the model and label every complete profile."""
    out = _stage_folder(spark, output_dir, "train_segment_model", settings)
    profiles = Tables(spark, data_dir).profiles()
    labelled = stages.train(profiles, FEATURES, out, settings, settings.sweep)
    return labelled.select("customer_id", "segment_id")


def analyse_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute feature means per segment of the active model and project customers to 2D."""
    tables = Tables(spark, data_dir)
    labelled = assign(tables.complete_profiles(), tables.model_in_service(settings))
    out = _stage_folder(spark, output_dir, "analyse_segments", settings)
    return stages.analyse(labelled, FEATURES, tables.catalog(), out)


def run_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    resume: bool = False,
    with_sweep: bool = False,
) -> DataFrame:
    """Run all five stages, from the raw export to a saved model, labels and segment profiles.

    Returns each clustered customer's spend and segment. With `resume`, an interrupted run
    continues after its last completed stage in `output_dir`. With `with_sweep`, the training
    stage also evaluates the cluster counts in `settings.sweep`.
    """
    out = _stage_folder(spark, output_dir, "run_segmentation", settings)
    pipeline = _SegmentationPipeline(
        data_dir, out, settings, settings.sweep if with_sweep else ()
    )
    pipeline.execute(pipeline.stages, resume=resume)
    return with_segment_names(
        _select_distinct_customers(pipeline.labelled()), pipeline.catalog()
    )


def run_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    stage: str = "clean",
    with_sweep: bool = False,
) -> DataFrame:
    """Run a single stage (clean, derive, select, train or analyse) and return its output table.

    Only clean reads the export. Every other stage reads the previous stage's output from
    `output_dir`, fails if it is missing, and leaves upstream tables unchanged.
    """
    out = _stage_folder(spark, output_dir, "run_stage", settings)
    return _SegmentationPipeline(
        data_dir, out, settings, settings.sweep if with_sweep else ()
    ).execute_one(stage)


def run_single_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    second_segment_count: int = 4,
) -> DataFrame:
    """Run each stage individually, then rerun train and analyse with `second_segment_count`.

    Returns each clustered customer's row count, spend and segment for both training runs.
    """
    location = output_folder(spark, output_dir, "run_single_stages").location
    for stage in ("clean", "derive", "select"):
        run_stage(spark, data_dir, location, settings, stage)
    results = []
    for segment_count in (settings.segment_count, second_segment_count):
        run_settings = replace(settings, segment_count=segment_count)
        labelled = run_stage(spark, data_dir, location, run_settings, "train")
        run_stage(spark, data_dir, location, run_settings, "analyse")
        customers = labelled.groupBy("customer_id", "total_spend", "segment_id").count()
        columns = ("customer_id", "count AS labelled_rows", "total_spend", "segment_id")
        # Materialize now because the next training run overwrites the labelled table.
        results.append(
            materialize(
                customers.selectExpr(f"{segment_count} AS segment_count", *columns)
            )
        )
    return reduce(DataFrame.union, results)


def segment_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(table_format="csv"),
) -> DataFrame:
    """Ingest CSV exports and write labelled customers and a marketing list, as CSV by default.

    Invalid lines are quarantined. Each valid line is treated as a customer and goes through all
    five stages, including the cluster count sweep. Overwrites `marketing_list` and returns the
    labelled lines with their selected features, segment and action.
    """
    tables = Tables(spark, data_dir)
    out = _stage_folder(spark, output_dir, "segment_csv_exports", settings)
    pipeline = _SegmentationPipeline(
        data_dir,
        out,
        settings,
        settings.sweep,
        lambda: ingest(tables.csv_lines(), out)[0],
    )
    pipeline.execute(pipeline.stages)

    labelled = with_actions(
        with_segment_names(pipeline.labelled(), pipeline.catalog()), tables.actions()
    )
    segment_columns = ("segment_id", "segment_name", "action_code")
    out.write_table(
        "marketing_list", labelled.select(*KEY_COLUMNS, "total_spend", *segment_columns)
    )
    selected_columns = out.read_table(stages.MODEL_READY).columns
    dtypes = dict(out.read_table(stages.ENGINEERED).dtypes)
    feature_exprs = (
        (
            F.col(name)
            if name in selected_columns
            else F.lit(None).cast(dtypes[name]).alias(name)
        )
        for name in (*FEATURES, *_EXTRA_CANDIDATE_FEATURES)
    )
    return labelled.select(*KEY_COLUMNS, *feature_exprs, *segment_columns)


def discover_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the customers in the export and report each segment's share of revenue.

    This exploratory job cleans, selects and fits like `run_segmentation`, but persists no model,
    audit or stage table. Each customer is counted once in the result.
    """
    tables = Tables(spark, data_dir)
    engineered = drop_source_columns(clean_and_engineer(tables.export(), settings))
    with scratch_tables(spark) as write_scratch:
        candidates = write_scratch(
            engineered.select("customer_id", *numeric_columns(engineered))
        )
        feature_columns = selected_features(
            rank_by_variance(candidates, settings.feature_count)
        )
        complete_df = candidates.filter(all_finite(feature_columns))
        k = settings.segment_count
        clustering = fit_clusterings(
            complete_df, feature_columns, [k], settings, "customer_id"
        )[k]
        model = with_standard_ids(clustering).model
        ranking = materialize_summary(
            revenue_ranking(_select_distinct_customers(assign(complete_df, model)))
        )
    named_ranking = with_segment_names(
        ranking, select_catalog_entries(tables.catalog(), len(model.centres))
    )
    return with_actions(named_ranking, tables.actions())


def restart_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    interrupted_stage: str = "select",
) -> DataFrame:
    """Inject a failure in one stage, resume, and return each stage's attempt and row counts."""
    out = _stage_folder(spark, output_dir, "restart_segmentation", settings)
    pipeline = _SegmentationPipeline(data_dir, out, settings)
    if interrupted_stage not in (stage.name for stage in pipeline.stages):
        raise ValueError(f"There is no stage '{interrupted_stage}'")

    def inject_failure(_: DataFrame) -> None:
        raise InterruptedError("interrupted for a recovery rehearsal")

    try:
        pipeline.execute(
            [
                s._replace(run=inject_failure) if s.name == interrupted_stage else s
                for s in pipeline.stages
            ]
        )
    except StageFailedError as error:
        if not isinstance(error.__cause__, InterruptedError):
            raise
        _log.info("%s", error)
    records = pipeline.execute(pipeline.stages, resume=True)
    schema = "stage_no int, stage string, attempt int, rows_in bigint, rows_out bigint"
    return create_local_df(spark, records, schema)


def _stage_folder(
    spark: SparkSession, output_dir: str | None, job: str, settings: Settings
) -> Folder:
    return with_format(output_folder(spark, output_dir, job), settings.table_format)


def _select_distinct_customers(labelled: DataFrame) -> DataFrame:
    return labelled.select("customer_id", "total_spend", "segment_id").distinct()


class _SegmentationPipeline:
    """The five-stage pipeline, configured with an input folder, an output folder and settings."""

    def __init__(
        self,
        data_dir: str,
        out: Folder,
        settings: Settings,
        sweep: Sequence[int] = (),
        read_lines: Callable[[], DataFrame] | None = None,
    ):
        self._tables = Tables(out.spark, data_dir)
        self._read_input = read_lines or self._tables.export
        self._out = out
        self._settings = settings
        self._sweep = sweep
        self._source = (
            f"{data_dir} {'lines' if read_lines else 'export'} {settings.table_format}"
        )

        def build_stage(
            name: str, output: str, stage_fn: Callable, *parameters: object
        ) -> Stage:
            rows_in = (
                partial(stages.audited_rows, out, stages.EXPORT)
                if name == "clean"
                else None
            )
            rows_out = partial(stages.audited_rows, out, output)
            return Stage(name, output, stage_fn, repr(parameters), rows_in, rows_out)

        clean, derive, select = (
            partial(stage_fn, out=out, settings=settings)
            for stage_fn in (stages.clean, stages.derive, stages.select)
        )
        cleaning_params = (
            settings.marital_recodes,
            settings.income_cap,
            settings.histogram_bins,
        )
        date_params = (settings.as_of, settings.max_age, settings.strict_dates)
        training_params = (
            settings.segment_count,
            settings.seed,
            settings.max_iterations,
        )
        sweep_params = (tuple(sweep), settings.silhouette_tolerance)
        self.stages = [
            build_stage("clean", stages.CLEANED, clean, cleaning_params),
            build_stage(
                "derive",
                stages.ENGINEERED,
                derive,
                date_params,
                settings.education_levels,
            ),
            build_stage("select", stages.MODEL_READY, select, settings.feature_count),
            build_stage(
                "train", stages.LABELLED, self._train, training_params, sweep_params
            ),
            build_stage("analyse", stages.SEGMENT_PROFILES, self._analyse),
        ]

    def execute(
        self, steps: Sequence[Stage], resume: bool = False
    ) -> list[StageRecord]:
        return run_stages(self._read_input, steps, self._out, self._source, resume)

    def execute_one(self, name: str) -> DataFrame:
        return run_one_stage(self._read_input, self.stages, name, self._out)

    def labelled(self) -> DataFrame:
        return self._out.read_table(stages.LABELLED)

    def catalog(self) -> DataFrame:
        model, _ = load_model(self._out.subfolder(stages.MODEL))
        return select_catalog_entries(self._tables.catalog(), len(model.centres))

    def _train(self, model_ready: DataFrame) -> None:
        feature_columns = numeric_columns(model_ready)
        if "total_spend" not in feature_columns:
            # Segment ids are assigned by spend, even if its variance was too low for selection.
            join_keys = (
                LINE_KEY if "line_no" in model_ready.columns else ["customer_id"]
            )
            spend_df = self._out.read_table(stages.ENGINEERED).select(
                *join_keys, "total_spend"
            )
            model_ready = lookup_join(model_ready, spend_df.distinct(), join_keys)
        stages.train(
            model_ready, feature_columns, self._out, self._settings, sweep=self._sweep
        )

    def _analyse(self, labelled: DataFrame) -> None:
        model, _ = load_model(self._out.subfolder(stages.MODEL))
        stages.analyse(
            labelled, model.features, self.catalog(), self._out, model.scaler
        )
