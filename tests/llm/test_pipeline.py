"""End-to-end corpus pipeline tests, checking each stage on the previous stage's output."""

from pathlib import Path

import corpus_pipeline
from cohortkit.llm.corpus import read_table
from cohortkit.llm.vocabulary import read_vocabulary
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES


def test_applies_every_stage_to_edge_case_documents(
    spark, odd_corpus, odd_texts, monkeypatch
):
    stage_inputs = []

    def spy_on(stage):
        def record_and_run(spark, docs_df, data_dir):
            assert docs_df.dtypes == read_table(spark, data_dir).dtypes
            stage_inputs.append(docs_df.collect())
            return stage(spark, docs_df, data_dir)

        return record_and_run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = (
        corpus_pipeline.run(spark, odd_corpus).select("doc_id", "token_ids").collect()
    )
    assert all(
        row[5:] == CONFLICTING_COLUMN_NAMES for rows in stage_inputs for row in rows
    )
    _, filtered, deduplicated, redacted, _ = (
        {row.doc_id: row.text for row in rows} for rows in stage_inputs
    )

    passing_ids = {
        i
        for i, text in odd_texts.items()
        if not brute_force.quality_statistics(text)[-1]
    }
    assert filtered.items() <= odd_texts.items() and len(filtered) == len(
        stage_inputs[1]
    )
    assert filtered.keys() < passing_ids and len(filtered) > 0.9 * len(passing_ids)
    assert deduplicated.keys() == {
        canonical_id
        for _, canonical_id in brute_force.near_duplicates(filtered).values()
    }

    ids_with_secrets = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(brute_force.scan_base_secrets(text)[:3])
    }
    assert ids_with_secrets and ids_with_secrets == {
        i for i in deduplicated if deduplicated[i] != redacted[i]
    }
    assert not any(
        any(brute_force.scan_base_secrets(text)[:3]) for text in redacted.values()
    )

    samples = stage_inputs[4]
    assert all(
        (row.text, row.n_chars) == (redacted[row.doc_id], len(row.text))
        for row in samples
    )
    assert len(samples) > len({row.doc_id for row in samples})
    tokenizer = brute_force.build_tokenizer(read_vocabulary())
    assert sorted(encoded) == sorted(
        (r.doc_id, tokenizer.encode_ordinary(r.text)) for r in samples
    )
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("cohortkit/scratch-*")
    )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
