"""Tests for the scaler and feature statistics that training computes in a single scan."""

from math import inf, nan
from statistics import mean, pstdev, stdev

import pytest

from cohortkit.frames import create_local_df
from cohortkit.operators.scaling import audit_scales

FEATURES = ["age", "income", "visits"]
SCHEMA = "age bigint, income double, visits bigint"


def test_scaler_uses_complete_rows_and_audit_uses_all_finite_values(spark):
    complete = [(20, 10.0, 3), (30, 40.0, 3), (70, 25.0, 3)]
    incomplete = [(None, 900.0, 3), (90, nan, 3), (45, inf, None)]
    audit = audit_scales(
        create_local_df(spark, complete + incomplete, SCHEMA), FEATURES
    )

    assert (audit.complete_rows, audit.incomplete_rows) == (3, 3)
    assert audit.scaler.means == pytest.approx((40, 25, 3))
    assert audit.scaler.scales == pytest.approx(
        (pstdev([20, 30, 70]), pstdev([10, 40, 25]), 1)
    )
    finite_values = {
        "age": [20, 30, 70, 90, 45],
        "income": [10, 40, 25, 900],
        "visits": [3] * 5,
    }
    assert {row.feature: row[1:] for row in audit.statistics.collect()} == {
        feature: pytest.approx((mean(values), stdev(values), 6 - len(values)))
        for feature, values in finite_values.items()
    }


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], [(None, None, 0)] * 3),
        ([(20, None, 3)], [(20.0, None, 0), (None, None, 1), (3.0, None, 0)]),
    ],
)
def test_audit_reports_statistics_when_no_rows_are_complete(spark, rows, expected):
    audit = audit_scales(create_local_df(spark, rows, SCHEMA), FEATURES)
    assert (audit.complete_rows, audit.incomplete_rows) == (0, len(rows))
    assert [row[1:] for row in audit.statistics.collect()] == expected
