"""Storage for tables and JSON documents on any Hadoop-compatible file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortkit.frames import run_concurrently
from cohortkit.session import is_single_machine

# Writes a DataFrame to the shared folder and reads it back.
Store = Callable[[DataFrame], DataFrame]

_SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
_VERSION_FILE_PATTERN = re.compile(r"/(version-(\d+)\.json)[,}]")


@dataclass(frozen=True)
class Folder:
    """A location such as an HDFS directory or an object store prefix. It need not exist yet."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    def subfolder(self, name: str) -> "Folder":
        return Folder(self.spark, self.path(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table with `df` and read it back, truncating the lineage."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.read_table(name, df.schema)

    def write_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> list[DataFrame]:
        """Build and overwrite independent tables concurrently, and read them back."""

        def build_and_write(name: str) -> DataFrame:
            return self.write_table(name, builders[name]())

        return run_concurrently(
            self.spark, *(partial(build_and_write, name) for name in builders)
        )

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write_document(self, name: str, document: Any) -> None:
        """Overwrite a small JSON file."""
        content = json.dumps(document, indent=2, ensure_ascii=False).encode()
        file_system, path = self._resolve(name)
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_document(self, name: str) -> Any:
        file_system, path = self._resolve(name)
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_version(self, document: Any) -> None:
        """Atomically publish `document` as the folder's latest version.

        The document is written to a temporary file, then renamed. Earlier versions are retained.
        """
        temp_name = f"_draft-{uuid.uuid4().hex}.json"
        self.write_document(temp_name, document)
        name = f"version-{max(self._versions(), default=0) + 1:06d}.json"
        file_system, path = self._resolve(name)
        if not file_system.rename(self._resolve(temp_name)[1], path):
            raise OSError(
                f"Cannot publish {self.path(name)}; is another job writing there?"
            )

    def latest_version(self) -> Any | None:
        """Return the most recently published document, or None if there is none."""
        versions = self._versions()
        return self.read_document(versions[max(versions)]) if versions else None

    def publish_table(self, df: DataFrame, **metadata: Any) -> None:
        """Atomically publish `df` as the latest table, so readers never see a partial write."""
        name = f"table-{uuid.uuid4().hex}"
        self.write_table(name, df)
        self.publish_version({"table": name, **metadata})

    def latest_table(self) -> DataFrame:
        """Read the most recently published table."""
        version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"No table has been published in {self.location}")
        return self.read_table(version["table"])

    def exists(self, name: str) -> bool:
        file_system, path = self._resolve(name)
        return file_system.exists(path)

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        file_system, path = self._resolve(name)
        return file_system.getContentSummary(path).getLength()

    def data_files(self, limit: int) -> list[str]:
        """Recursively list up to `limit` file names, excluding hidden files."""
        file_system, path = self._resolve("")
        files = file_system.listFiles(path, True) if file_system.exists(path) else None
        names = []
        while files is not None and len(names) < limit and files.hasNext():
            if not (name := files.next().getPath().getName()).startswith(("_", ".")):
                names.append(name)
        return names

    def _versions(self) -> dict[int, str]:
        file_system, path = self._resolve("")
        if not file_system.exists(path):
            return {}
        # Fetch the listing from the JVM as one string: a stream may publish thousands of versions.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return {
            int(version): name
            for name, version in _VERSION_FILE_PATTERN.findall(listing)
        }

    def _resolve(self, name: str) -> tuple[Any, Any]:
        path = self._java("org.apache.hadoop.fs.Path")(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    location = spark.conf.get(_SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not location:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {_SHARED_FOLDER_CONFIG_KEY} to a folder that executors share"
            )
        location = _get_process_temp_dir().name
    return Folder(spark, location)


def output_folder(spark: SparkSession, location: str | None, job_name: str) -> Folder:
    """Return the folder at `location`, defaulting to a unique subfolder of the shared folder."""
    if location is not None:
        return Folder(spark, str(location))
    return shared_folder(spark).subfolder(f"cohortkit/{job_name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and write it to the shared folder, so it survives executor loss.

    Use this for tables that a returned result depends on. Otherwise, use `scratch_tables`.
    """
    return output_folder(df.sparkSession, None, "result").write_table("rows", df)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a temporary folder, deleted on exit."""
    folder = output_folder(spark, None, "scratch")
    try:
        yield lambda df: folder.write_table(uuid.uuid4().hex, df)
    finally:
        file_system, path = folder._resolve("")
        file_system.delete(path, True)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="cohortkit-", ignore_cleanup_errors=True)
