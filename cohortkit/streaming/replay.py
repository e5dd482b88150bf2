"""Replay a stored log through a streaming job in multiple micro-batches."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.sources.folder import Folder
from cohortkit.streaming.job import StreamJob

_MIN_BATCHES = 3
_MAX_FILES_PER_BATCH = 2_000


class LogReplacedError(ValueError):
    """Raised when previously ingested files have been modified or deleted."""


def replay(
    job: StreamJob, log_df: DataFrame, source_folder: Folder, schema: StructType
) -> DataFrame:
    """Run `job` over all of `log_df`, stored in `source_folder`, and return its output table.

    A rerun with the same output folder ingests only new files, and fails if a previously ingested
    file was modified or deleted. The first run stops after one batch and resumes from its
    checkpoint, so a backfill verifies recovery early.

    Parquet files are streamed in place. If there are too few new files for multiple batches, or
    the source is text, a repartitioned copy is streamed instead. Text logs do not support appends,
    because their records are numbered across files.
    """
    ingest_folder = job.out.subfolder(f"intake/{job.name}")
    state = _register_new_files(log_df.to(schema), source_folder, ingest_folder)
    files_per_batch = max(len(state["newest"]) // _MIN_BATCHES, 1)

    def read_stream(path_glob: str) -> DataFrame:
        reader = log_df.sparkSession.readStream.schema(schema).options(
            pathGlobFilter=path_glob,
            maxFilesPerTrigger=files_per_batch,
            # By default, Spark skips files more than a week older than the latest one seen.
            maxFileAge="36500d",
        )
        copies_df = reader.parquet(
            ingest_folder.path(f"copies/{_build_glob(['none', *state['copies']])}")
        )
        if not _is_parquet(source_folder):
            return copies_df
        source_df = reader.parquet(_stream_source_path(source_folder)).filter(
            ~_file_id().isin(state["copied"])
        )
        return source_df.select(*schema.names).unionByName(copies_df)

    # Filtering files out of a batch that is retried after a crash would lose their rows.
    path_globs = (
        ["*"]
        if job.has_started()
        else [_build_glob(state["newest"][:files_per_batch]), "*"]
    )
    for path_glob in path_globs:
        job.start(read_stream(path_glob), availableNow=True).awaitTermination()
    return job.read_result()


def _register_new_files(
    log_df: DataFrame, source_folder: Folder, ingest_folder: Folder
) -> dict:
    """Register new log files, repartitioning them if needed, and return the ingestion state."""
    state = ingest_folder.latest_version() or {
        "files": None,
        "copied": [],
        "copies": [],
        "newest": [],
    }
    ingest_id = uuid.uuid4().hex
    listing_df = log_df.sparkSession.read.format("binaryFile").load(
        source_folder.location
    )
    file_name = F.substring_index("path", "/", -1).alias("name")
    listing_df = listing_df.select(
        _file_id().alias("file_id"), file_name, "length", "modificationTime"
    )
    files_df = ingest_folder.write_table(f"files/{ingest_id}", listing_df)
    if state["files"]:
        registered_df = ingest_folder.read_table(state["files"], files_df.schema)
        missing_df = registered_df.subtract(files_df)
        files_df = files_df.subtract(registered_df)
        if changed_file := (
            missing_df if _is_parquet(source_folder) else missing_df.union(files_df)
        ).first():
            raise LogReplacedError(
                f"{source_folder.location} is not the log that was streamed before: it differs in"
                f" {changed_file.name}. Use a new output folder."
            )
    # Glob characters in a file name would make Spark's file source read its whole batch repeatedly.
    if invalid_file := files_df.filter(F.col("name").rlike(r"[{}\[\]*?\\]")).first():
        raise ValueError(
            f"Cannot stream {invalid_file.name}: its name has characters of a glob"
        )
    new_files = files_df.take(_MIN_BATCHES * _MAX_FILES_PER_BATCH)
    new_file_names = [file.name for file in new_files]
    file_ids = [file.file_id for file in new_files]
    if state["files"] and not new_file_names:
        return state

    if len(new_file_names) < _MIN_BATCHES or not _is_parquet(source_folder):
        if _is_parquet(source_folder):
            source_df = log_df.sparkSession.read.schema(log_df.schema).parquet(
                source_folder.location
            )
            log_df = source_df.filter(_file_id().isin(file_ids))
        parallelism = log_df.sparkSession.sparkContext.defaultParallelism
        ingest_folder.write_table(
            f"copies/{ingest_id}", log_df.repartition(_MIN_BATCHES * parallelism)
        )
        state |= {
            "copied": state["copied"] + file_ids,
            "copies": [*state["copies"], ingest_id],
        }
        new_file_names = ingest_folder.subfolder(f"copies/{ingest_id}").data_files(
            _MIN_BATCHES * _MAX_FILES_PER_BATCH
        )
    state |= {"files": f"files/{ingest_id}", "newest": new_file_names}
    ingest_folder.publish_version(state)
    return state


def _is_parquet(source_folder: Folder) -> bool:
    return source_folder.location.endswith(".parquet")


def _stream_source_path(source_folder: Folder) -> str:
    """Return the path for `readStream`, which accepts a folder or glob but not a single file."""
    parent, separator, name = source_folder.location.rpartition("/")
    return (
        parent
        + separator
        + (_build_glob([name]) if source_folder.data_files(1) == [name] else name)
    )


def _file_id() -> Column:
    """Return a row's file path without the scheme, which differs in batch and streaming reads."""
    return F.regexp_replace("_metadata.file_path", "^[^/]*/+", "")


def _build_glob(names: Iterable[str]) -> str:
    """Build a glob pattern that matches exactly the given names."""
    return "{" + ",".join(re.sub(r"([^\w.-])", r"\\\1", name) for name in names) + "}"
