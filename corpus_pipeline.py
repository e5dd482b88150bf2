"""Five-stage pipeline that turns raw documents into a tokenized training mixture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.sql import quoted
from cohortkit.llm import bpe
from cohortkit.llm.corpus import read_table
from cohortkit.llm.mixing import mix_sources
from cohortkit.llm.near_dedup import drop_near_duplicates
from cohortkit.llm.quality import drop_low_quality
from cohortkit.llm.secret_scan import ScanLedger, redact_secrets
from cohortkit.llm.vocabulary import read_vocabulary
from cohortkit.sources.folder import materialize, output_folder, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or outliers within their group.

    This stage and the next three also drop rows with a null ID and deduplicate by ID.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. No document is dropped."""
    redacted_df = redact_secrets(docs, ScanLedger(output_folder(spark, None, "ledger")))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance the sources, one row per sample. Documents may repeat or be omitted."""
    document_struct = F.struct(*map(quoted, docs.columns)).alias("document")
    return mix_sources(docs.select("doc_id", "text", "source", document_struct)).select(
        "document.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each sampled document as token IDs. Null or empty text produces no tokens."""
    encoded_df = bpe.encode(docs, read_vocabulary(), keys=("doc_id", "lang", "source"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
