"""Tests for suffix sorting and byte-level deduplication, using synthetic texts."""

import os
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.llm import jobs, suffix_sort
from cohortkit.llm.suffix_dedup import SuffixSortConfig, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, create_documents_df, generate_text

STRINGS = st.lists(st.sampled_from([b"a", b"\0", b"a" * 20]), max_size=6).map(b"".join)


def merge_encoded_runs(runs):
    encoded_runs = [
        suffix_sort.front_code((string, string[::-1]) for string in sorted(run))
        for run in runs
    ]
    return suffix_sort.merge_runs(list(map(suffix_sort.read_run, encoded_runs)))


def collect_dedup_summary(result_df):
    return collect_by_id(
        result_df, "n_bytes", "n_removed", F.size("spans"), F.sha2("kept", 256)
    )


@given(st.lists(st.lists(STRINGS, max_size=8), max_size=9))
def test_loser_tree_returns_sorted_strings_and_common_prefix_lengths(runs):
    sorted_strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert list(merge_encoded_runs(runs)) == [
        (n, string, string[::-1]) for n, string in zip(prefix_lengths, sorted_strings)
    ]


def test_known_prefix_is_not_compared_again(monkeypatch):
    strings = [b"x" * 1000 + generate_text(3, seed).encode() for seed in range(400)]
    entries = merge_encoded_runs(strings[i::8] for i in range(8))
    start_offsets = []
    original_common_prefix = suffix_sort.common_prefix

    def record_and_compare(a, b, known_length):
        start_offsets.append(known_length)
        return original_common_prefix(a, b, known_length)

    monkeypatch.setattr(suffix_sort, "common_prefix", record_and_compare)
    assert [string for _, string, _ in entries] == sorted(strings)
    assert sum(offset < 1000 for offset in start_offsets) == 7


def test_edge_case_documents_match_brute_force(spark, odd_corpus, odd_texts):
    assert collect_by_id(
        jobs.repeated_bytes(spark, odd_corpus)
    ) == brute_force.repeated_bytes(odd_texts)


def test_minimum_repeat_length_is_inclusive(spark):
    texts = {}
    for seed in range(60):
        passage = generate_text(200, seed)[: 399 + seed % 3]
        texts[2 * seed], texts[2 * seed + 1] = (
            f"{seed}<{passage}>",
            f"[{passage}]{seed}",
        )
    removed_counts = collect_by_id(
        remove_repeated_bytes(create_documents_df(spark, texts)), "n_removed"
    )
    assert removed_counts == {
        doc_id: ((0, 400, 401)[doc_id // 2 % 3],) for doc_id in texts
    }


@pytest.mark.parametrize("length", [8, 19])
def test_overlapping_repeats_across_many_runs_and_split_blocks(spark, length):
    rng = random.Random(length)
    alphabet = "abcde" if length == 8 else "ab"
    texts = {
        i: "".join(rng.choices(alphabet, k=rng.randrange(200))) for i in range(300)
    }
    config = SuffixSortConfig(run_suffixes=150, crowd=12, sample_one_in=1)
    result_df = remove_repeated_bytes(create_documents_df(spark, texts), length, config)
    assert collect_dedup_summary(result_df) == brute_force.repeated_bytes(texts, length)


def test_periodic_substrings_with_partial_cycles_at_ends(spark):
    rng = random.Random(5)
    cycles = ["a", "ab", "aab ", "abcdefg", "é", "aaaaaaaaaaab"]

    def generate_periodic_text():
        return (rng.choice(cycles) * 99)[rng.randrange(9) : rng.randrange(20, 99)]

    texts = {
        i: f"{generate_periodic_text()}{rng.choice('abx')}{generate_periodic_text()}"
        for i in range(150)
    }
    texts[150] = "x" + "abc" * 30_000 + "y"
    for config in (SuffixSortConfig(), SuffixSortConfig(crowd=5, sample_one_in=1)):
        result_df = remove_repeated_bytes(create_documents_df(spark, texts), 40, config)
        assert collect_dedup_summary(result_df) == brute_force.repeated_bytes(texts, 40)


def test_duplicates_and_common_passage_do_not_skew_buckets(spark, monkeypatch):
    common_passage = generate_text(30, "common")[:90]
    texts = {
        i: f"{generate_text(4, i)} {common_passage} {generate_text(4, -i)}"
        for i in range(1, 2000)
    }
    texts |= dict.fromkeys(range(2000, 4000), generate_text(20, "copy"))
    bucket_entries = []
    original_merge = suffix_sort.merge_buckets

    def record_and_merge(runs, *args):
        for bucket, run in runs.collect():
            for _, _, payload in suffix_sort.read_run(run):
                bucket_entries.append((bucket, int.from_bytes(payload[:8], "little")))
        return original_merge(runs, *args)

    monkeypatch.setattr(suffix_sort, "merge_buckets", record_and_merge)
    config = SuffixSortConfig(
        run_suffixes=400, bucket_text_bytes=2000, crowd=100, sample_one_in=4
    )
    result_df = remove_repeated_bytes(create_documents_df(spark, texts), 100, config)
    assert collect_dedup_summary(result_df) == brute_force.repeated_bytes(texts, 100)
    assert max(Counter(bucket for bucket, _ in bucket_entries).values()) <= 600
    assert (
        len(
            {
                doc_id
                for bucket, doc_id in bucket_entries
                if bucket >= 0 and doc_id >= 2000
            }
        )
        == 1
    )


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert jobs.repeated_bytes(spark, empty_corpus).collect() == []
