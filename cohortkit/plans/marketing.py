"""Campaign planning jobs: segment response analysis and customer targeting."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import reporting
from cohortkit.operators.assignment import assign
from cohortkit.operators.catalog import with_actions, with_segment_names
from cohortkit.operators.features import clean_and_engineer
from cohortkit.operators.ordering import top_fraction
from cohortkit.operators.what_if import Scenario, scenario_impacts, find_switch_points
from cohortkit.plans.members import labelled_export, labelled_members
from cohortkit.schema import ACCEPTANCE_COLUMNS, CHANNEL_COLUMNS, SPEND_COLUMNS
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.folder import output_folder
from cohortkit.sources.tables import Tables

# The risks and goals that the recommended actions address in the three standard segments.
SCENARIOS = (
    Scenario("lose_top", segment_id=2, share=0.1, like=2, factors=(0, 0, 0)),
    Scenario("lose_low", segment_id=1, share=0.3, like=1, factors=(0, 0, 0)),
    Scenario("fewer_deals", segment_id=0, share=1.0, like=0, factors=(1, 1, 0.8)),
    Scenario("reengage", segment_id=1, share=0.1, like=0),
)


def segment_purchase_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each segment's purchases by channel and its spend by product category."""
    customers = labelled_export(
        Tables(spark, data_dir), settings, CHANNEL_COLUMNS + SPEND_COLUMNS
    )
    column_groups = {"channel": CHANNEL_COLUMNS, "category": SPEND_COLUMNS}
    return reporting.purchase_mix(customers, column_groups)


def segment_campaign_response(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the acceptance rate per segment for each of the five campaigns."""
    customers = labelled_export(Tables(spark, data_dir), settings, ACCEPTANCE_COLUMNS)
    return reporting.campaign_response(customers, ACCEPTANCE_COLUMNS)


def campaign_action_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean and score the export, and overwrite `marketing_list` with each customer's action."""
    tables = Tables(spark, data_dir)
    engineered = clean_and_engineer(tables.export(), settings)
    labelled = assign(engineered, tables.model_in_service(settings))
    customers = labelled.select("customer_id", "total_spend", "segment_id").distinct()
    actions = with_actions(
        with_segment_names(customers, tables.catalog()), tables.actions()
    )
    out = output_folder(spark, output_dir, "campaign_action_list")
    return out.write_table("marketing_list", actions)


def reengagement_targets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    action_code: str = "RE-ENGAGE",
    share: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Select the top `share` of re-engagement candidates by web visits for a test mailing."""
    tables = Tables(spark, data_dir)
    members = with_segment_names(labelled_members(tables, settings), tables.catalog())
    candidates = (
        with_actions(members, tables.actions())
        .filter(F.col("action_code") == action_code)
        .select("customer_id", "segment_id", "num_web_visits_month")
    )
    return top_fraction(
        candidates, "num_web_visits_month", "customer_id", share, "target_rank"
    )


def action_impact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Estimate the impact of scenarios such as churn, fewer deal purchases and re-engagement."""
    return scenario_impacts(
        labelled_members(Tables(spark, data_dir), settings), scenarios
    )


def segment_switch_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For every member, find the smallest change to each form slider that alters their segment."""
    tables = Tables(spark, data_dir)
    members = tables.complete_profiles()
    model = tables.model_in_service(settings)
    return find_switch_points(
        members, "customer_id", model, settings.form_bounds, settings.form_steps
    )
