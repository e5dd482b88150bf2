"""Tests for secret scanning and the scan ledger. All credentials are synthetic."""

import random

import pytest

from cohortkit.frames import create_local_df
from cohortkit.llm import jobs
from cohortkit.llm.secret_scan import ScanLedger, Rule, find_secrets, redact_secrets
from cohortkit.sources.folder import Folder
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, read_parquet_rows, write_documents


@pytest.fixture
def ledger(spark, tmp_path):
    return ScanLedger(Folder(spark, f"{tmp_path}/ledger"))


def test_findings_match_brute_force_on_edge_cases_and_fuzzed_text(
    spark, odd_corpus, tmp_path
):
    rng = random.Random(4)
    fragments = [
        "token",
        "Api_Key",
        "ſecret",
        "PASSWD",
        "=",
        "=",
        ":",
        " ",
        '"',
        "𝄞",
        "\n",
        "x",
    ]
    fragments += ["AKIA", "12345678", "abcdef"]
    fuzzed_rows = [
        (-9 - i, "".join(rng.choices(fragments, k=80)), "en", "a") for i in range(500)
    ]
    rows = read_parquet_rows(odd_corpus) + fuzzed_rows
    findings_df = jobs.secret_findings(spark, write_documents(tmp_path, rows)).drop(
        "spans"
    )
    assert_same_rows(
        collect_sorted_rows(findings_df),
        [(i, *brute_force.scan_base_secrets(text)) for i, text, *_ in rows],
    )


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, ledger):
    def scan(history, rules):
        revisions_df = create_local_df(
            spark, history, "path string, revision int, text string"
        )
        rows = find_secrets(revisions_df, ledger, ["path", "revision"], rules).collect()
        n_scanned_pairs = sum(
            len(entry.rule_versions) for entry in ledger.entries().collect()
        )
        return {
            row[:2]: [(f.kind, f.start, f.end) for f in row.findings] for row in rows
        }, n_scanned_pairs

    pin_rule = Rule("pin", r"\d{4}")
    key_rule = Rule("key", "k-[a-z]+")
    history = [("a", 1, "é 1234"), ("a", 2, "gone"), ("b", 1, "é 1234")]
    expected_initial = {
        ("a", 1): [("pin", 2, 6)],
        ("a", 2): [],
        ("b", 1): [("pin", 2, 6)],
    }
    assert scan(history, [pin_rule, key_rule]) == (expected_initial, 4)

    history += [("a", 3, "é 1234"), ("c", 1, "k-x")]
    expected_updated = expected_initial | {
        ("a", 3): [("pin", 2, 6)],
        ("c", 1): [("key", 0, 3)],
    }
    assert scan(history, [pin_rule, key_rule]) == (expected_updated, 6)

    expected_strict = dict.fromkeys(expected_updated, []) | {("c", 1): [("key", 0, 3)]}
    assert scan(history, [Rule("pin", r"\d{5}"), key_rule]) == (expected_strict, 9)
    assert scan(history, [key_rule, pin_rule]) == (expected_updated, 9)


def test_failed_scan_writes_no_ledger_entries(spark, ledger):
    with pytest.raises(Exception, match="(?i)pattern|regex"):
        find_secrets(
            create_documents_df(spark, {1: "text"}), ledger, rules=[Rule("broken", "(")]
        )
    assert ledger.entries().isEmpty()


def test_redacts_overlapping_findings_and_additional_secret_types(spark, ledger):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        f"é𝄞 token={'0a' * 16} and {'1b' * 12}.": "é𝄞 [SECRET] and [SECRET].",
        f"{private_key}\nrest": "[SECRET]\nrest",
        f"ghp_{'Z' * 36} xoxb-made-up-for-a-test": "[SECRET] [SECRET]",
        f"(eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9})": "([SECRET])",
        "ftp://name:word@example.com/": "ftp[SECRET]example.com/",
        "password=short at https://example.com:80/@home": None,
        None: None,
    }
    redacted = dict(
        redact_secrets(
            create_documents_df(spark, dict(enumerate(cases))), ledger
        ).collect()
    )
    assert redacted == {
        i: expected or text for i, (text, expected) in enumerate(cases.items())
    }


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert jobs.secret_findings(spark, empty_corpus).collect() == []
