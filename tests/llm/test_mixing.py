"""Tests for mixing exponent selection and weighted source sampling."""

import math

import numpy as np
import pytest

from cohortkit.llm import jobs
from cohortkit.llm.mixing import MixTarget, choose_exponent, mix_sources
from tests.compare import collect_sorted_rows
from tests.llm import brute_force

SIZES = {1_000_000: 1, 10_000: 2, 100: 1}


def weights(exponent):
    powers = np.array([1_000_000, 10_000, 10_000, 100]) ** exponent
    return powers / powers.sum()


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    uncapped = weights(
        choose_exponent(SIZES, MixTarget(entropy=0.8, max_epochs=math.inf))
    )
    assert -uncapped @ np.log(uncapped) == pytest.approx(0.8 * math.log(4))
    capped = weights(
        choose_exponent(SIZES, MixTarget(entropy=0.8, max_epochs=3, budget=500_000))
    )
    assert capped[-1] * 500_000 / 100 == pytest.approx(3)


def test_default_target_reduces_kl_from_uniform_by_three_quarters():
    distributions = map(
        weights, (1, choose_exponent(SIZES, MixTarget(max_epochs=math.inf)))
    )
    original_kl, smoothed_kl = (
        math.log(4) + probs @ np.log(probs) for probs in distributions
    )
    assert smoothed_kl == pytest.approx(original_kl / 4)


def test_exponent_boundary_cases():
    assert choose_exponent(SIZES, MixTarget(entropy=0.01)) == 1
    assert choose_exponent({50: 1}, MixTarget()) == 1
    assert choose_exponent(SIZES, MixTarget(entropy=1, budget=100)) == pytest.approx(
        0, abs=1e-6
    )
    with pytest.raises(ValueError, match="cannot give"):
        choose_exponent(SIZES, MixTarget(max_epochs=2, budget=3_000_000))


def test_sampling_fills_quotas_evenly_and_is_independent_of_partitioning(spark):
    docs_df = spark.range(6000, numPartitions=8).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 30 = 0 THEN 'rare' WHEN id % 30 < 5 THEN NULL ELSE 'hot' END AS source",
        "1 + pmod(hash(id), 40) AS length",
    )
    target = MixTarget(entropy=0.8, max_epochs=10, budget=100_000)
    mixed_df = mix_sources(docs_df, target, "length")
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        mix_sources(docs_df.repartition(11), target, "length")
    )

    samples = mixed_df.toPandas().fillna({"source": "unknown"})
    source_weights = samples.groupby("source").source_weight.first()
    assert -source_weights @ np.log(source_weights) == pytest.approx(0.8 * math.log(3))
    for fraction in (0.25, 1):
        token_counts = (
            samples[samples.position <= fraction].groupby("source").n_tokens.sum()
        )
        assert list(token_counts) == pytest.approx(
            list(source_weights * 100_000 * fraction), abs=21
        )
    rare, hot = (samples[samples.source == source] for source in ("rare", "hot"))
    assert hot.doc_id.is_unique and rare.doc_id.nunique() == 200
    assert np.ptp(rare.doc_id.value_counts()) == 1
    first_epoch, second_epoch = (
        list(rare[rare.epoch == e].sort_values("position").doc_id) for e in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_samples_edge_case_documents_by_word_count(spark, odd_corpus, odd_texts):
    samples = jobs.source_mixture(spark, odd_corpus).collect()
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples) > 100
    assert all(
        0 < row.n_tokens == len(brute_force.split_words(odd_texts[row.doc_id]))
        for row in samples
    )
    assert {-5, 2**62 + 1} <= {row.doc_id for row in samples if row.source is None}


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.source_mixture(spark, empty_corpus).collect() == []
