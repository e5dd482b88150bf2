"""Tests for the GRU network and language identification on held-out documents."""

import zlib

import numpy as np
import pytest

from cohortkit.llm import gru, jobs
from cohortkit.llm.corpus import read_table
from cohortkit.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    read_parquet_rows,
    write_documents,
)


@pytest.fixture
def network():
    weights = gru.init_network(4, 3, np.random.default_rng(1))
    return gru.GruWeights(*(3 * tensor.astype(np.float64) - 0.1 for tensor in weights))


def test_backpropagation_matches_finite_differences(network):
    symbols = gru.pad_sequences([b"abcabc\0", b"ca", b"bbbac"], 7)
    labels = np.array([0, 2, 1])

    def compute_loss():
        target_probs = gru.probabilities(network, symbols)[labels, :, np.arange(3)]
        return -np.log(target_probs[symbols.T != gru.PADDING]).mean()

    rng = np.random.default_rng(2)
    for weights, gradients in zip(
        network, gru.compute_gradients(network, symbols, labels)
    ):
        for index in np.ndindex(weights.shape[:2]):
            delta = 1e-7 * rng.standard_normal(weights[index].shape)
            base_loss = compute_loss()
            weights[index] += delta
            assert compute_loss() - base_loss == pytest.approx(
                np.vdot(gradients[index], delta), 1e-3, 1e-13
            )


def test_predictions_are_bidirectional_and_ignore_padding(network):
    scores = gru.probabilities(network, gru.pad_sequences([b"abc", b"xbc", b"abx"], 3))
    assert len({tuple(middle_scores) for middle_scores in scores[:, 1].T}) == 3
    padded = gru.probabilities(network, gru.pad_sequences([b"abc"], 9))
    assert (
        padded[:, :3, 0] == pytest.approx(scores[:, :, 0]) and not padded[:, 3:].any()
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    rows = read_parquet_rows(medium_data)
    true_labels = {
        i: lang for i, _, lang, _ in rows if zlib.crc32(str(i).encode()) % 4 == 2
    }
    masked_rows = [
        (i, text, "leak" if i in true_labels else lang, source)
        for i, text, lang, source in rows
    ]
    predictions = collect_by_id(
        jobs.language_predictions(spark, write_documents(tmp_path, masked_rows))
    )
    assert {
        doc_id for doc_id, (held_out, _, _) in predictions.items() if held_out
    } == set(true_labels)
    assert (
        np.mean(
            [predictions[doc_id][1] == lang for doc_id, lang in true_labels.items()]
        )
        >= 0.98
    )
    assert "leak" not in {lang for _, lang, _ in predictions.values()}


def test_mixed_text_reports_dominant_language_and_byte_shares(spark, small_data):
    text_by_lang = {"en": "", "de": ""}
    for _, text, lang, _ in read_parquet_rows(small_data):
        text_by_lang[lang] = text_by_lang.get(lang, "") + text
    mixed_df = create_documents_df(
        spark, {1: text_by_lang["en"][:6_000] + text_by_lang["de"][:14_000]}
    )
    model = train_language_model(read_table(spark, small_data))
    (row,) = identify_languages(mixed_df, model).collect()
    assert (row.lang_pred, row.score) == ("de", row.probabilities["de"])
    assert row.byte_shares["en"] == pytest.approx(0.3, abs=0.1)


def test_documents_without_letters_are_undetermined(spark, odd_corpus, odd_texts):
    predictions = collect_by_id(
        jobs.language_predictions(spark, odd_corpus), "lang_pred", "score"
    )
    assert predictions.keys() == odd_texts.keys()
    for doc_id, (lang, score) in predictions.items():
        has_letter = any(map(str.isalpha, odd_texts[doc_id] or ""))
        assert (lang != "und") == (0 < score <= 1) == has_letter


def test_empty_input_or_untrained_model_predicts_no_language(spark, empty_corpus):
    assert jobs.language_predictions(spark, empty_corpus).collect() == []
    predictions_df = identify_languages(
        create_documents_df(spark, {1: "words"}), LanguageModel((), None)
    )
    assert predictions_df.collect() == [(1, "und", 0.0, {}, {})]
