"""Tests that jobs on empty tables return a fixed result or raise a descriptive error."""

import pytest

from cohortkit.cli import discover_jobs
from tests.awkward_tables import FACT_TABLES, write_tables


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory, small_data) -> str:
    queries = {table: f"FROM {table} LIMIT 0" for table in FACT_TABLES}
    return write_tables(small_data, tmp_path_factory.mktemp("empty"), queries)


@pytest.mark.parametrize(
    "name",
    [
        "rfm_correlation_slice",
        "reengagement_targets",
        "density_segments",
        "stream_running_scaler",
    ],
)
def test_job_returns_no_rows_on_empty_input(spark, no_rows, name):
    assert discover_jobs()[name](spark, no_rows).isEmpty()


def test_run_segmentation_raises_on_empty_input(spark, no_rows):
    with pytest.raises(
        RuntimeError, match="Stage 'train' failed: There are no features"
    ):
        discover_jobs()["run_segmentation"](spark, no_rows)
