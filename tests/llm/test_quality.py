"""Tests for quality statistics and the robust MCD estimate used to filter. Texts are synthetic."""

import numpy as np
import pytest

from cohortkit.frames import create_local_df
from cohortkit.llm import jobs, mcd
from cohortkit.llm.quality import evaluate_quality
from cohortkit.sources.folder import materialize
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, generate_text


def test_statistics_match_brute_force_on_edge_cases(spark, odd_corpus, odd_texts):
    actual = collect_by_id(jobs.quality_verdicts(spark, odd_corpus))
    expected = {
        doc_id: brute_force.quality_statistics(text)
        for doc_id, text in odd_texts.items()
    }
    assert {doc_id: row[:6] for doc_id, row in actual.items()} == expected
    for *_, base_failed, is_kept, distance in actual.values():
        assert (distance is None) == base_failed
        assert is_kept is (not base_failed and distance <= 8)


def test_mcd_is_robust_to_20_percent_outliers_per_group(spark):
    rng, rows = np.random.default_rng(2), []
    covariances = {"rising": [[1, 0.8], [0.8, 1]], "falling": [[4, -1.2], [-1.2, 1]]}
    for group, covariance in covariances.items():
        inliers = rng.multivariate_normal([3, -2], covariance, 4000)
        rows += [
            (group, *point) for point in [*inliers, *rng.normal([9, 9], 0.3, (1000, 2))]
        ]
    points_df = create_local_df(
        spark, [*rows, ("lone", 1.0, 2.0)], "group string, x double, y double"
    )
    fitted = {
        r.group: r
        for r in mcd.fit(points_df, {"x": 0.01, "y": 0.01}, materialize).collect()
    }
    assert fitted["lone"].precision == pytest.approx([1e4, 0, 0, 1e4])
    for group, covariance in covariances.items():
        estimate = np.linalg.inv(np.reshape(fitted[group].precision, (2, 2)))
        assert fitted[group].centre == pytest.approx([3, -2], abs=0.1)
        assert estimate / estimate[1, 1] == pytest.approx(np.array(covariance), rel=0.1)
        assert fitted[group].log_determinant == pytest.approx(
            np.linalg.slogdet(estimate)[1]
        )


def test_detects_outliers_per_group_without_bias_from_duplicates(spark):
    def generate_table_text(seed):
        return generate_text(100, seed).replace(" ", " | ")

    rows = [(i, generate_text(200, i), "en", "books") for i in range(40)]
    rows += [(100 + i, generate_table_text(i), "en", "tables") for i in range(40)]
    outliers = [
        (200, generate_text(200, 99).upper(), "en", "books"),
        (201, generate_text(200, 0), "en", "tables"),
    ]
    outliers += [(300 + i, generate_table_text(0), "en", "books") for i in range(200)]
    docs_df = create_local_df(
        spark, rows + outliers, "doc_id long, text string, lang string, source string"
    )
    rejected_df = evaluate_quality(docs_df).filter("NOT kept AND NOT base_failed")
    assert {row.doc_id for row in rejected_df.collect()} == {row[0] for row in outliers}


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.quality_verdicts(spark, empty_corpus).collect() == []
