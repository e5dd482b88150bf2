"""Tests for SimHash fingerprints, block-table and grid search, and near-duplicate grouping."""

import random

import pytest

from cohortkit.frames import create_local_df
from cohortkit.llm import jobs, simhash
from cohortkit.llm.corpus import read_table
from cohortkit.llm.fingerprints import (
    count_near_duplicates,
    fingerprint_documents,
    find_near_pairs,
)
from cohortkit.llm.near_dedup import drop_near_duplicates, find_grid_pairs
from cohortkit.sources.folder import materialize
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, create_documents_df, generate_text


@pytest.fixture(scope="module")
def crowds():
    """Return fingerprints within a few bits of several centres, including 64-bit boundaries."""
    rng, fingerprints = random.Random(8), set()
    for centre in (0, 2**63, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)):
        for _ in range(120):
            flipped_bits = rng.sample(
                [0, 1, 2, 3, 10, 21, 32, 43, 54, 62, 63], rng.randrange(4)
            )
            noise_mask = (1 << rng.randrange(90)) % 2**64
            fingerprints.add(
                centre ^ sum(1 << bit for bit in flipped_bits) ^ noise_mask
            )
    return sorted(value - (value >> 63 << 64) for value in fingerprints)


@pytest.mark.parametrize(("radius", "key_blocks"), [(3, 3), (5, 1)])
def test_block_tables_find_every_close_pair_once(spark, crowds, radius, key_blocks):
    fingerprints_df = create_local_df(
        spark, zip([*crowds, *crowds[:9], None]), "fingerprint long"
    )
    pairs_df = find_near_pairs(
        fingerprints_df, radius, key_blocks, tile_rows=16
    ).select("a", "b")
    assert sorted(pairs_df.collect()) == sorted(brute_force.close_pairs(crowds, radius))


def test_hot_keys_are_extended_until_buckets_fit_size_limit(spark, crowds, monkeypatch):
    max_bucket_sizes = []
    original_close_pairs = simhash.close_pairs

    def record_max_bucket_size(probes_df, buckets_df, *args):
        max_bucket_sizes.append(buckets_df.groupBy().max("count").first()[0] or 0)
        return original_close_pairs(probes_df, buckets_df, *args)

    monkeypatch.setattr(simhash, "close_pairs", record_max_bucket_size)
    fingerprints_df = create_local_df(spark, zip(crowds), "fingerprint long")
    pairs_df = find_near_pairs(fingerprints_df, crowd_rows=12).select("a", "b")
    assert sorted(pairs_df.collect()) == sorted(brute_force.close_pairs(crowds, 3))
    assert len(max_bucket_sizes) > 1 and max(max_bucket_sizes) <= 12


@pytest.mark.parametrize(("radius", "segment_bits"), [(2, 2), (1, 4), (3, 8)])
def test_grid_finds_every_close_pair_once(spark, crowds, radius, segment_bits):
    fingerprints_df = create_local_df(spark, zip(crowds), "fingerprint long")
    pairs_df = find_grid_pairs(fingerprints_df, radius, segment_bits, tile_rows=8)
    assert sorted(pairs_df.collect()) == sorted(brute_force.close_pairs(crowds, radius))


def test_weighted_fingerprints_and_neighbour_counts_match_brute_force(
    spark, odd_corpus, odd_texts
):
    expected = {
        i: brute_force.weighted_fingerprint(text) for i, text in odd_texts.items()
    }
    counts_df = count_near_duplicates(
        materialize(fingerprint_documents(read_table(spark, odd_corpus)))
    )
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.n_near) for row in counts_df.collect()
    } == {
        doc_id: (
            value,
            sum((value ^ other).bit_count() <= 3 for other in expected.values()) - 1,
        )
        for doc_id, value in expected.items()
    }


def test_near_duplicate_groups_match_brute_force_on_edge_cases(
    spark, odd_corpus, odd_texts
):
    assert collect_by_id(
        jobs.near_duplicates(spark, odd_corpus)
    ) == brute_force.near_duplicates(odd_texts)


def test_transitive_near_duplicates_keep_one_document_per_group(spark):
    words = generate_text(3400, "drifting").split()
    texts = {7 * step % 101: " ".join(words[4 * step :][:3000]) for step in range(100)}
    expected = brute_force.near_duplicates(texts)
    bit_diffs = [
        int(value, 16) ^ int(expected[canonical_id][0], 16)
        for value, canonical_id in expected.values()
    ]
    assert max(map(int.bit_count, bit_diffs)) > 2
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, texts))
    assert dict(deduplicated_df.collect()) == {
        canonical_id: texts[canonical_id] for _, canonical_id in expected.values()
    }


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.near_duplicates(spark, empty_corpus).collect() == []
    fingerprints_df = materialize(
        fingerprint_documents(read_table(spark, empty_corpus))
    )
    assert count_near_duplicates(fingerprints_df).collect() == []
