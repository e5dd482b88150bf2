"""Tests for byte-level BPE, using tiktoken as the reference."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.frames import create_local_df
from cohortkit.llm import bpe, jobs
from cohortkit.llm.vocabulary import read_vocabulary
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text, read_parquet_rows


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return brute_force.build_tokenizer(vocabulary)


@settings(deadline=None, max_examples=300)
@given(word=st.text("aehnstéß語", min_size=1, max_size=60))
def test_encode_word_matches_tiktoken(vocabulary, tokenizer, word):
    assert vocabulary.encode_word(word.encode()) == tokenizer.encode_ordinary(word)


def test_encode_decode_round_trips_edge_cases(spark, odd_corpus, tokenizer):
    expected = []
    for doc_id, text, *_ in read_parquet_rows(odd_corpus):
        token_ids = tokenizer.encode_ordinary(text or "")
        digests = map(brute_force.sha256, (",".join(map(str, token_ids)), text or ""))
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(
        collect_sorted_rows(jobs.token_round_trip(spark, odd_corpus)), expected
    )


def test_encodes_multiple_blocks_in_single_pass(spark, vocabulary, tokenizer, capsys):
    texts = {i: generate_text(i % 40, i % 90) for i in range(400)}
    encoded_df = bpe.encode(
        create_documents_df(spark, texts, 9), vocabulary, block_bytes=300
    )
    assert dict(encoded_df.collect()) == {
        i: tokenizer.encode_ordinary(t) for i, t in texts.items()
    }
    encoded_df.explain()
    final_plan, _ = capsys.readouterr().out.split("Initial Plan")
    assert len(re.findall("MapInArrow", final_plan)) == 1


def test_preserves_rows_with_null_or_empty_text(spark, vocabulary):
    encoded_df = bpe.encode(create_documents_df(spark, {1: None, 2: ""}), vocabulary)
    assert collect_sorted_rows(bpe.decode(encoded_df, vocabulary)) == [
        (1, [], b""),
        (2, [], b""),
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ascii_id = vocabulary.ranks[b"a"]
    token_ids = {
        1: [ascii_id, 10**6],
        2: [None],
        3: None,
        4: [ascii_id, lead_byte_id],
        5: [-1],
    }
    tokens_df = create_local_df(
        spark, token_ids.items(), "position long, token_ids array<int>"
    )
    decoded_df = bpe.decode(tokens_df, vocabulary, keys=["position"]).drop("token_ids")
    assert collect_sorted_rows(decoded_df) == [
        (1, None),
        (2, None),
        (3, b""),
        (4, b"a\xc3"),
        (5, None),
    ]


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.token_round_trip(spark, empty_corpus).collect() == []
