"""Jobs that run each operator on a data directory and report hashes instead of full texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.frames import create_local_df
from cohortkit.llm import bpe, simhash
from cohortkit.llm.corpus import read_table
from cohortkit.llm.language_id import identify_languages, train_language_model
from cohortkit.llm.mixing import DRAW_COLUMNS, mix_sources
from cohortkit.llm.near_dedup import find_near_duplicate_groups
from cohortkit.llm.quality import evaluate_quality
from cohortkit.llm.secret_scan import ScanLedger, find_secrets
from cohortkit.llm.substring_dedup import remove_repeated_words
from cohortkit.llm.suffix_dedup import remove_repeated_bytes
from cohortkit.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, filter_urls
from cohortkit.llm.vocabulary import read_vocabulary
from cohortkit.sources.folder import output_folder

# URL filter rules for the crawl, as (action, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Secret kinds that get their own count column in the report.
BASE_KINDS = ("assign", "access", "hex")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 20-word sequences that occur earlier."""
    return remove_repeated_words(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Report whether `URL_RULES` allow or block each page, directly or through an alias."""
    rules = create_local_df(spark, URL_RULES, RULE_SCHEMA)
    return filter_urls(read_table(spark, data_dir, "pages"), rules, redirects)


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document; report its token count and hashes of the ids and bytes."""
    vocabulary = read_vocabulary(rank_file)
    decoded = bpe.decode(
        bpe.encode(read_table(spark, data_dir), vocabulary), vocabulary
    )
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the rule and outlier checks."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, data_dir))
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "distance"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture, rebalanced so that no source dominates."""
    return mix_sources(read_table(spark, data_dir)).select(
        "doc_id", "source", *DRAW_COLUMNS
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = read_table(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", simhash.to_hex("fingerprint"))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report secrets per document. Given a previous run's `ledger`, only new texts are scanned."""
    scan_ledger = ScanLedger(output_folder(spark, ledger, "ledger"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    return find_secrets(read_table(spark, data_dir), scan_ledger).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )
