"""Segment-labelled input DataFrames shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortkit.frames import with_pushdown_barrier, ensure_parallelism
from cohortkit.functions.numeric import all_finite
from cohortkit.operators.assignment import assign
from cohortkit.operators.features import clean_and_engineer
from cohortkit.operators.requests import extract_valid_profiles
from cohortkit.settings import Settings
from cohortkit.sources.tables import Tables


def labelled_members(tables: Tables, settings: Settings) -> DataFrame:
    """Assign a segment to each member with a complete profile, using the active model."""
    return assign(tables.complete_profiles(), tables.model_in_service(settings))


def labelled_export(
    tables: Tables, settings: Settings, keep_columns: Sequence[str]
) -> DataFrame:
    """Score the engineered export rows whose features are all finite, retaining `keep_columns`."""
    model = tables.model_in_service(settings)
    engineered = clean_and_engineer(tables.export(), settings).select(
        *keep_columns, *model.features
    )
    return assign(
        with_pushdown_barrier(engineered).filter(all_finite(model.features)), model
    )


def labelled_requests(
    tables: Tables, settings: Settings, keep_columns: Sequence[str]
) -> DataFrame:
    """Return `keep_columns` and the segment for each valid request row with a customer ID."""
    customer_requests = ensure_parallelism(
        tables.requests().filter("customer_id IS NOT NULL")
    )
    labelled = assign(
        extract_valid_profiles(customer_requests, keep_columns),
        tables.model_in_service(settings),
    )
    return labelled.select(*keep_columns, "segment_id")
