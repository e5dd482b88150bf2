"""A merge-on-read Parquet table that keeps the latest version of each key."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.frames import collect_summary
from cohortkit.operators.versions import get_latest_per_key
from cohortkit.sources.folder import Folder

# Rewrite the base table once the pending changes reach this fraction of its size.
_COMPACTION_THRESHOLD = 0.5
_BUCKET_COLUMN = "key_bucket"


class KeyedTable:
    """A base table plus change sets, tracked in a manifest. Supports one writer at a time.

    An upsert writes only its own rows and then publishes a new manifest, so its cost scales with
    the batch size and an interrupted upsert leaves the table unchanged. The row with the highest
    `version_columns` values is kept, making upserts idempotent and order-independent. All parts
    are hash-partitioned by key into buckets of about `bucket_rows` rows.

    Parts no longer referenced by the latest manifest are retained for active readers; a
    retention policy may remove them later.
    """

    def __init__(
        self,
        folder: Folder,
        key: str,
        version_columns: Sequence[str],
        max_change_sets: int = 16,
        bucket_rows: int = 2_000_000,
    ):
        self._folder = folder
        self._manifests = folder.subfolder("manifest")
        self._key = key
        self._version = version_columns
        self._max_change_sets = max_change_sets
        self._bucket_rows = bucket_rows

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist. Keys in `df` must be unique."""
        if self._manifests.latest_version() is None:
            self._manifests.publish_version(self._based_on(df, df.count()))

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert new keys, and update existing keys when the incoming version is higher."""
        manifest = self._manifest()
        changes_df = changes_df.to(StructType.fromJson(manifest["schema"]))
        manifest["changes"].append(
            self._write(self._newest(changes_df), manifest["buckets"])
        )
        self._manifests.publish_version(self._compacted(manifest))

    def read(self) -> DataFrame:
        """Return a snapshot of the table with one row per key, unaffected by later upserts."""
        manifest = self._manifest()
        df = self._parts(manifest, [manifest["base"], *manifest["changes"]]).drop(
            _BUCKET_COLUMN
        )
        return self._newest(df) if manifest["changes"] else df

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `lookup_df`, scanning only their buckets."""
        manifest = self._manifest()
        keys_df = lookup_df.select(self._key)
        matching_buckets = collect_summary(
            keys_df.select(self._bucket(manifest["buckets"])).distinct()
        )
        df = self._parts(manifest, [manifest["base"], *manifest["changes"]])
        pruned_df = df.filter(
            F.col(_BUCKET_COLUMN).isin([bucket for (bucket,) in matching_buckets])
        ).drop(_BUCKET_COLUMN)
        return self._newest(pruned_df.join(keys_df, self._key, "semi"))

    def _manifest(self) -> dict:
        manifest = self._manifests.latest_version()
        if manifest is None:
            raise FileNotFoundError(f"No table in {self._folder.location}")
        return manifest

    def _compacted(self, manifest: dict) -> dict:
        base_part = manifest["base"]
        change_parts = manifest["changes"]
        if sum(
            map(self._folder.size, change_parts)
        ) >= _COMPACTION_THRESHOLD * self._folder.size(base_part):
            df = self._parts(manifest, [base_part, *change_parts]).drop(_BUCKET_COLUMN)
            return self._based_on(self._newest(df), df.count())
        if len(change_parts) > self._max_change_sets:
            merged_df = self._newest(
                self._parts(manifest, change_parts).drop(_BUCKET_COLUMN)
            )
            return {
                **manifest,
                "changes": [self._write(merged_df, manifest["buckets"])],
            }
        return manifest

    def _based_on(self, df: DataFrame, max_rows: int) -> dict:
        num_buckets = max_rows // self._bucket_rows + 1
        schema = df.schema.toNullable().jsonValue()
        base_part = self._write(df, num_buckets)
        return {
            "schema": schema,
            "buckets": num_buckets,
            "base": base_part,
            "changes": [],
        }

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self._key, self._version)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(num_buckets)).cast("int")

    def _parts(self, manifest: dict, part_names: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"]).add(_BUCKET_COLUMN, "integer")
        return reduce(
            DataFrame.union,
            (self._folder.read_table(name, schema) for name in part_names),
        )

    def _write(self, df: DataFrame, num_buckets: int) -> str:
        name = f"parts/{uuid.uuid4().hex}"
        df = df.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets))
        rebalanced_df = df.hint("rebalance", _BUCKET_COLUMN) if num_buckets > 1 else df
        rebalanced_df.write.parquet(self._folder.path(name), partitionBy=_BUCKET_COLUMN)
        return name
