"""Readers for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit import schema
from cohortkit.functions.numeric import all_finite
from cohortkit.model import SegmentModel
from cohortkit.settings import Settings
from cohortkit.sources.csv_files import read_campaign_csv
from cohortkit.sources.folder import Folder, materialize
from cohortkit.sources.model_store import (
    ModelNotFoundError,
    load_model,
    models_from_table,
)
from cohortkit.sources.text_files import read_json_requests, read_lines

_BROADCAST_FILE_BYTES = 4 << 20

# Text fallbacks for missing Parquet tables: table name -> (file or folder name, reader).
_TEXT_SOURCES = {
    "campaign_customers": ("campaign_customers.csv", read_campaign_csv),
    "campaign_lines": ("campaign_deliveries", read_lines),
    "score_requests": ("score_requests.jsonl", read_json_requests),
}


class Tables:
    """Reads `<data_dir>/<table>.parquet`, which may be one file or a folder of files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = Folder(spark, str(data_dir))

    def export(self) -> DataFrame:
        """Read the raw marketing export."""
        return self._facts("campaign_customers", schema.CAMPAIGN_SCHEMA)

    def updates(self) -> DataFrame:
        """Read the full-record campaign updates received after the export."""
        return self._facts("campaign_updates", schema.UPDATE_SCHEMA)

    def csv_lines(self) -> DataFrame:
        """Read the raw CSV files with one row per line of text."""
        return self._facts("campaign_lines", schema.LINE_SCHEMA)

    def profiles(self) -> DataFrame:
        """Read the member profiles with their eight features."""
        return self._facts("customer_profiles", schema.PROFILE_SCHEMA)

    def complete_profiles(self) -> DataFrame:
        """Read the member profiles whose features are all non-null and finite."""
        return self.profiles().filter(all_finite(schema.FEATURES))

    def requests(self) -> DataFrame:
        """Read the scoring request log."""
        return self._facts("score_requests", schema.REQUEST_SCHEMA)

    def history(self) -> DataFrame:
        """Read the segment labels assigned to members in previous runs."""
        return self._facts("segment_history", schema.HISTORY_SCHEMA)

    def catalog(self) -> DataFrame:
        """Read the marketing metadata for each segment."""
        return self._dimension("segment_catalog", schema.CATALOG_SCHEMA)

    def actions(self) -> DataFrame:
        """Read the marketing action for each segment name."""
        return self._dimension("segment_actions", schema.ACTION_SCHEMA)

    def models(self) -> dict[str, SegmentModel]:
        """Load all stored models, keyed by name."""
        models_df = self._folder.read_table(
            "segment_models.parquet", schema.MODEL_SCHEMA
        )
        return models_from_table(models_df)

    def model(self, name: str) -> SegmentModel:
        """Load a stored model by name."""
        models = self.models()
        if name not in models:
            raise ModelNotFoundError(f"No model '{name}' in {self._folder.location}")
        return models[name]

    def model_in_service(self, settings: Settings) -> SegmentModel:
        """Load the serving model from `settings.model_locations`, or the model table if unset."""
        if not settings.model_locations:
            return self.model(settings.model_name)
        model, _ = load_model(
            *(Folder(self._spark, path) for path in settings.model_locations)
        )
        return model

    def files_of(self, name: str) -> Folder:
        """Return the location of a table's Parquet or text source files."""
        return self._folder.subfolder(self._delivery(name) or f"{name}.parquet")

    def _facts(self, name: str, required_schema: StructType) -> DataFrame:
        return schema.require_columns(self._read(name), required_schema.names, name)

    def _read(self, name: str) -> DataFrame:
        if text_source := self._delivery(name):
            return materialize(
                _TEXT_SOURCES[name][1](self._spark, self._folder.path(text_source))
            )
        return self._folder.read_table(f"{name}.parquet")

    def _delivery(self, name: str) -> str | None:
        """Return the name of the fallback text source for a missing Parquet table, if any."""
        if name not in _TEXT_SOURCES or self._folder.exists(f"{name}.parquet"):
            return None
        text_source, _ = _TEXT_SOURCES[name]
        return text_source if self._folder.exists(text_source) else None

    def _dimension(self, name: str, table_schema: StructType) -> DataFrame:
        """Read a dimension table, adding a broadcast hint only if it is small on disk."""
        df = self._folder.read_table(f"{name}.parquet", table_schema)
        is_small = self._folder.size(f"{name}.parquet") <= _BROADCAST_FILE_BYTES
        return F.broadcast(df) if is_small else df
