"""Tests for the de Bruijn graph and word-level substring deduplication, using synthetic texts."""

import random
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import jobs, kmers, substring_dedup
from cohortkit.llm.kmers import KmerCountConfig, find_repeat_walks
from cohortkit.llm.substring_dedup import build_unitigs, remove_repeated_words
from cohortkit.sources.folder import materialize
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, create_documents_df
from tests.spark_settings import session_settings


def answer_bucket(size: int) -> tuple[list[dict], int]:
    """Return the repeats and peak memory (bytes) for a bucket whose last k-mer equals its first."""
    ids = np.arange(size)
    batch = kmers._group_into_lists(
        block=ids // 1000 * 1000,
        doc_id=ids,
        page=np.zeros(size, np.int32),
        entry=ids % (size - 1) << 16,
    )
    tracemalloc.start()
    (repeats,) = kmers._find_bucket_repeats([batch], size)
    peak_bytes = (
        tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()
    )
    return repeats.to_pylist(), peak_bytes


@pytest.fixture
def checked_runs(monkeypatch) -> list[tuple]:
    """Record (doc_id, start, end, verified) for each run checked against its source."""
    runs = []
    original_verify = substring_dedup._verified

    def verify_and_record(*args):
        checked_df = original_verify(*args)
        runs.extend(checked_df.select("doc_id", "start", "end", "verified").collect())
        return checked_df

    monkeypatch.setattr(substring_dedup, "_verified", verify_and_record)
    return runs


def test_edge_case_documents_match_brute_force(spark, odd_corpus, odd_texts):
    assert collect_by_id(
        jobs.repeated_words(spark, odd_corpus)
    ) == brute_force.repeated_words(odd_texts)


def test_unitigs_end_where_repeated_edges_branch(spark):
    long_path = " ".join(f"w{i}" for i in range(600))
    originals = ["a b c d e f g", "c d x y z", long_path]
    corpus_df = create_documents_df(
        spark, dict(enumerate([*originals, *originals, "e f once"]))
    )
    unitigs_df = build_unitigs(
        corpus_df,
        materialize(find_repeat_walks(corpus_df, 3, KmerCountConfig())),
        3,
        materialize,
    )
    rows = sorted(unitigs_df.drop("section").collect())
    assert rows[:2] == [(0, 0, 0, 2, "a b c d"), (0, 2, 2, 5, "c d e f g")]
    assert rows[2] == (1, 0, 0, 3, "c d x y z")
    assert [row[:4] for row in rows[3:]] == [
        (2, 0, 0, 256),
        (2, 0, 256, 512),
        (2, 0, 512, 598),
    ]


def test_duplicate_is_single_run_despite_source_branches(spark, checked_runs):
    passage = [f"w{i}" for i in range(60)]
    branches = [
        f"{first} {second} aside"
        for first, second in brute_force.sliding_windows(passage, 2)
    ]
    texts = dict(enumerate([" ".join(passage)] * 50 + branches * 2))
    result_df = remove_repeated_words(create_documents_df(spark, texts), 3)
    actual = collect_by_id(result_df, "n_words", "n_removed", F.sha2("kept", 256))
    assert actual == brute_force.repeated_words(texts, 3)
    duplicate_runs = sorted(run for run in checked_runs if run.doc_id < 50)
    assert duplicate_runs == [(doc_id, 0, 58, True) for doc_id in range(1, 50)]


def test_excerpts_are_verified_across_source_gaps_overlaps_and_sections(
    spark, checked_runs
):
    source = [f"wörd{i}" for i in range(300)]
    excerpt_spans = [
        (5, 12),
        (10, 15),
        (14, 20),
        (20, 23),
        (24, 30),
        (90, 99),
        (250, 270),
        (297, 300),
    ]
    texts = dict(
        enumerate(
            " ".join(source[start:end]) for start, end in [(0, 300), *excerpt_spans]
        )
    )
    result_df = remove_repeated_words(create_documents_df(spark, texts), 3)
    actual = collect_by_id(result_df, "n_words", "n_removed", F.sha2("kept", 256))
    assert actual == brute_force.repeated_words(texts, 3)
    assert [run.verified for run in checked_runs] == [True] * (len(excerpt_spans) + 1)


def test_repeated_cycle_produces_single_walk(spark):
    walks_df = find_repeat_walks(
        create_documents_df(spark, {7: "so " + "tick tock " * 50_000}),
        3,
        KmerCountConfig(),
    )
    assert walks_df.collect() == [(7, 3, 7, 1, 3, 49_998)]


def test_bucket_flushed_early_still_reports_first_occurrence(spark):
    rng = random.Random(9)
    texts = {
        i: f"w{rng.randrange(60)} on every page {rng.randrange(9)}" for i in range(400)
    }
    first_occurrences, expected = {}, []
    for doc_id, text in texts.items():
        for start, kmer in enumerate(
            brute_force.sliding_windows(tuple(text.split()), 3)
        ):
            if first_occurrences.setdefault(kmer, (doc_id, start)) != (doc_id, start):
                expected.append((doc_id, start, *first_occurrences[kmer]))
    config = KmerCountConfig(block_text_bytes=60, bucket_text_bytes=8)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        walks = find_repeat_walks(
            create_documents_df(spark, texts), 3, config
        ).collect()
    assert expected == sorted(
        (walk.doc_id, walk.start + offset, walk.source_id, position)
        for walk in walks
        for offset, position in enumerate(range(walk.source_start, walk.source_end))
    )


def test_bucket_memory_per_kmer_is_bounded():
    size = 1_200_000
    # Arrow's peak memory counter cannot be reset, so measure it in a new process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        (repeat,), peak_bytes = pool.submit(answer_bucket, size).result()
    assert (repeat["doc_id"], repeat["source_id"]) == ([size - 1], [0])
    assert peak_bytes < 80 * size


def test_fingerprint_collisions_are_detected_and_resolved(spark):
    rng = random.Random(3)
    texts = {
        i: " ".join(rng.choices("abcde", k=rng.randrange(60))) for i in range(-40, 120)
    }
    for i in range(120, 200):
        cycles = (rng.choices("abc", k=rng.randint(1, 3)) for _ in range(3))
        texts[i] = " ".join(
            word for cycle in cycles for word in cycle * rng.randrange(12)
        )
    config = KmerCountConfig(block_text_bytes=500, fingerprint_bits=5)
    result_df = remove_repeated_words(create_documents_df(spark, texts), 6, config)
    actual = collect_by_id(result_df, "n_words", "n_removed", F.sha2("kept", 256))
    assert actual == brute_force.repeated_words(texts, 6)


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert jobs.repeated_words(spark, empty_corpus).collect() == []
