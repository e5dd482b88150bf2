"""DataFrame utilities for materialization, caching and parallelism."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SUMMARY_ROWS = 1_000_000


def collect_summary(df: DataFrame, max_rows: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect a small result to the driver, raising ValueError if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} summary rows of {df.columns}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_summary(df: DataFrame) -> DataFrame:
    """Materialize a small result on the driver so later actions do not rescan its input."""
    return create_local_df(df.sparkSession, collect_summary(df), df.schema)


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows with a barrier that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions. For parsed
    columns, that would repeat the parsing for every reference to the column.
    """
    return df.selectExpr("inline(array(struct(*)))")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the scan would leave cores idle.

    A table with more partitions than cores is returned unchanged, so large tables are never
    shuffled. Call this on scans only: counting partitions executes any shuffle in the plan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    # A file gets one split per core, even if it has a single row group and most splits are empty.
    if num_partitions > cores or (
        num_partitions == cores and len(df.inputFiles()) >= cores
    ):
        return df
    return df.repartition(cores)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
