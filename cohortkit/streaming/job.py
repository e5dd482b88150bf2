"""Streaming job definition: a transformation and the output table it maintains."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortkit.session import is_single_machine, unless_set
from cohortkit.sources.folder import Folder

# Deduplication state holds every request ID and outgrows the heap, so keep it on disk in RocksDB
# and checkpoint only the changelog.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Maintains a table in the `out` folder from any stream with the expected columns.

    `write_batch` must be idempotent: after a failure, Spark retries the last micro-batch with
    the same batch ID.
    """

    name: str
    out: Folder
    transform: Callable[[DataFrame], DataFrame]
    write_batch: Callable[[DataFrame, int], object]
    read_result: Callable[[], DataFrame]
    output_mode: str = "append"

    def has_started(self) -> bool:
        """Return whether the job has a checkpoint from an earlier run."""
        return self.out.exists(f"checkpoints/{self.name}")

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. `trigger` is forwarded to Spark."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.out.path(f"checkpoints/{self.name}"))
            .foreachBatch(self.write_batch)
        )
        spark = stream_df.sparkSession
        spark_conf = dict(_STATE_STORE_CONFIG)
        if is_single_machine(spark):
            # Each shuffle partition has its own state store, and AQE cannot coalesce them.
            spark_conf["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        # A streaming query copies the session configuration when it starts.
        with _START_LOCK, unless_set(spark, spark_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()


def summary_job(
    name: str, out: Folder, aggregate: Callable[[DataFrame], DataFrame]
) -> StreamJob:
    """Build a job that publishes a small running aggregate to subfolder `name` after each batch."""
    summary_folder = out.subfolder(name)
    return StreamJob(
        name,
        out,
        aggregate,
        lambda summary_df, _: summary_folder.publish_table(summary_df.repartition(1)),
        summary_folder.latest_table,
        output_mode="complete",
    )
