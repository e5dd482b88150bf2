"""Jobs that process campaign updates received after the export."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.assignment import assign
from cohortkit.operators.cleaning import clean_records
from cohortkit.operators.features import (
    clean_and_engineer,
    derive_features,
    engineer_features,
)
from cohortkit.operators.quantiles import exact_quantiles
from cohortkit.operators.versions import (
    UPDATE_VERSION_COLUMNS,
    get_current_records,
    get_baseline_records,
    get_latest_per_key,
    get_records_as_of_dates,
)
from cohortkit.plans import stages
from cohortkit.schema import CAMPAIGN_SCHEMA, FEATURES
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.folder import Folder, output_folder, scratch_tables
from cohortkit.sources.keyed_table import KeyedTable
from cohortkit.sources.model_store import load_model, save_model
from cohortkit.sources.tables import Tables

RUN_DATES = (*(date(2024, month, 1) for month in range(7, 13)), date(2025, 1, 1))

_HISTORY_COLUMNS = (
    "customer_id",
    "update_id",
    "income",
    "age",
    "customer_tenure",
    "total_spend",
)


def customer_table(export: DataFrame, out: Folder) -> KeyedTable:
    """Return the `customers` table, initializing it from the export if it does not exist."""
    table = KeyedTable(
        out.subfolder("customers"), "customer_id", UPDATE_VERSION_COLUMNS
    )
    table.create_if_absent(get_baseline_records(export))
    return table


def merge_campaign_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert campaign updates into the `customers` table and return the table.

    The latest record per customer is kept, so the job is idempotent and batches can be applied
    in any order.
    """
    tables = Tables(spark, data_dir)
    out = output_folder(spark, output_dir, "merge_campaign_updates")
    customers = customer_table(tables.export(), out)
    customers.upsert(tables.updates())
    return customers.read()


def rescore_updated_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rescore only the updated customers and report whether their segment changed."""
    tables = Tables(spark, data_dir)
    model = tables.model_in_service(settings)

    def score_records(
        records: DataFrame, label_column: str, *extra_columns: str
    ) -> DataFrame:
        labelled = assign(derive_features(records, settings), model, label_column)
        return labelled.select("customer_id", label_column, *extra_columns)

    updates = tables.updates()
    scored_updates = score_records(updates, "new_segment_id", *UPDATE_VERSION_COLUMNS)
    new_segments = get_latest_per_key(
        scored_updates, "customer_id", UPDATE_VERSION_COLUMNS
    )
    # With few updated ids, Spark pushes this semi join down to the export scan. Otherwise it
    # runs after `distinct`, where duplicate customer rows cannot cause skew.
    old_segments = (
        score_records(tables.export(), "old_segment_id")
        .distinct()
        .join(updates.select("customer_id").distinct(), "customer_id", "left_semi")
        .withColumn("known", F.lit(True))
    )
    return new_segments.join(old_segments, "customer_id", "left").selectExpr(
        "customer_id",
        "old_segment_id",
        "new_segment_id",
        """CASE WHEN known IS NULL THEN 'new'
                WHEN old_segment_id = new_segment_id THEN 'same'
                WHEN old_segment_id != new_segment_id THEN 'moved'
                ELSE 'unscored' END AS outcome""",
    )


def retrain_on_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain on each customer's latest record, preserving the meaning of the segment ids.

    The model is saved in `model`. If `settings.model_locations` is set, it also replaces the
    active model in the first location, once all other steps have succeeded.
    """
    tables = Tables(spark, data_dir)
    out = output_folder(spark, output_dir, "retrain_on_updates")
    export = tables.export().select(*CAMPAIGN_SCHEMA.names)
    records = out.write_table(
        "current_records", get_current_records(export, tables.updates())
    )
    model_ready = clean_and_engineer(records, settings).selectExpr(
        "customer_id", "update_id IS NOT NULL AS was_updated", *FEATURES
    )
    model_ready = out.write_table(stages.MODEL_READY, model_ready)
    labelled = stages.train(model_ready, FEATURES, out, settings)
    if settings.model_locations:
        model, _ = load_model(out.subfolder(stages.MODEL))
        save_model(model, Folder(spark, settings.model_locations[0]))
    return labelled.select("customer_id", "was_updated", "total_spend", "segment_id")


def backfill_segment_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    run_dates: Sequence[date] = RUN_DATES,
) -> DataFrame:
    """Score every customer using their record, age and tenure as of the start of each run date.

    Each snapshot is imputed with its own median income and is unaffected by later changes. The
    `history` table is partitioned by run date, so rerunning a date overwrites only that partition.
    Returns the full table.
    """
    sorted_dates = sorted(set(run_dates))
    if not sorted_dates:
        raise ValueError("Name at least one run date")
    tables = Tables(spark, data_dir)
    model = tables.model_in_service(settings)
    out = output_folder(spark, output_dir, "backfill_segment_history")
    export = tables.export().select(*CAMPAIGN_SCHEMA.names)

    with scratch_tables(spark) as write_scratch:
        records = write_scratch(
            get_records_as_of_dates(export, tables.updates(), sorted_dates)
        )
        incomes = records.selectExpr(
            "explode(sequence(first_day, last_day)) AS day", "income"
        )
        medians = exact_quantiles(incomes, ["income"], [0.5], by=["day"])

        def score_snapshot(date_index: int) -> DataFrame:
            (median_income,) = medians.get((date_index, "income"), [None])
            snapshot = records.filter(
                f"first_day <= {date_index} AND last_day >= {date_index}"
            )
            run_settings = replace(settings, as_of=sorted_dates[date_index])
            labelled = assign(
                engineer_features(
                    clean_records(snapshot, median_income, run_settings), run_settings
                ),
                model,
            )
            return labelled.select(*_HISTORY_COLUMNS, "segment_id")

        first_partition, *_ = out.write_tables(
            {
                f"history/run_date={run_date}": partial(score_snapshot, i)
                for i, run_date in enumerate(sorted_dates)
            }
        )
    return out.read_table("history").select(
        F.col("run_date").cast("date"), *first_partition.columns
    )
