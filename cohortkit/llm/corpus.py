"""Utilities for reading, deduplicating and joining document tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.sql import quoted
from cohortkit.operators.joins import fits_broadcast
from cohortkit.session import unless_set
from cohortkit.sources.folder import Folder, Store, scratch_tables

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return Folder(spark, str(data_dir)).read_table(f"{name}.parquet")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by `doc_id`, keeping the row whose `text` sorts last.

    The ids are scanned first to determine whether the documents need a shuffle. A table with too
    few partitions to keep the cluster busy is repartitioned.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    max_rows_per_id, num_partitions = (
        docs.select("doc_id", F.spark_partition_id().alias("partition"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.min("partition").alias("partition"))
        .agg(F.max("rows"), F.approx_count_distinct("partition"))
        .first()
    )
    if max_rows_per_id and max_rows_per_id > 1:
        row = F.struct(*map(quoted, docs.columns))
        max_row = F.max_by(row, F.struct("text", F.to_json(row)))
        return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(cores, "doc_id") if 2 * num_partitions <= cores else docs


def select_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `doc_id`, `text` and `columns`, deduplicate by id and replace null text with ''."""
    projected = docs.select(F.col("doc_id").cast("long"), "text", *map(quoted, columns))
    return deduplicate_documents(projected).withColumn(
        "text", F.coalesce("text", F.lit(""))
    )


def join_by_doc_id(
    docs: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join deduplicated documents to a materialized table on `doc_id`, minimizing shuffled text."""
    if fits_broadcast(lookup_df):
        return docs.join(F.broadcast(lookup_df), "doc_id", how)
    if how == "inner":
        docs = prefilter_for_join(docs, lookup_df, "doc_id")
    return docs.join(lookup_df, "doc_id", how)


def prefilter_for_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop unmatched rows before an inner join, if the join keys fit in a broadcast semi join."""
    keys = lookup_df.select(key)
    return df.join(F.broadcast(keys), key, "semi") if fits_broadcast(keys) else df


def exclude_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate documents and anti join them to the materialized `ids`, keeping all columns."""
    return join_by_doc_id(deduplicate_documents(docs), ids, "anti").select(
        *map(quoted, docs.columns)
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a scratch table writer that cleans up shuffle files after each write.

    Shuffle files can be as large as the corpus and would otherwise stay on executor disks until
    a later garbage collection.
    """
    with scratch_tables(spark) as store:

        def store_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
            with unless_set(spark, {_SHUFFLE_CLEANUP: "true"}):
                return store(df)

        yield store_with_shuffle_cleanup
