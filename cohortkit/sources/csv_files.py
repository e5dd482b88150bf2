"""Read and write tables as UTF-8 CSV files with a header row."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortkit.frames import create_local_df
from cohortkit.functions.numeric import nan_to_null
from cohortkit.functions.parsing import (
    csv_fields,
    finite_number,
    narrowest_type,
    null_if_missing,
    whole_number,
)
from cohortkit.functions.sql import quoted
from cohortkit.schema import CAMPAIGN_SCHEMA, require_columns
from cohortkit.sources.folder import Folder

# Escape quotes by doubling them instead of with a backslash, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task per file), so cap the records per file.
_RECORDS_PER_FILE = 1_000_000
_SCHEMA_FILE = "_schema.json"


class CsvFolder(Folder):
    """A folder that stores each table as CSV, with its schema in a hidden sidecar file."""

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        write_csv(df, self, name)
        self.write_document(f"{name}/{_SCHEMA_FILE}", df.schema.jsonValue())
        return self.read_table(name, df.schema)

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        stored_schema = StructType.fromJson(
            self.read_document(f"{name}/{_SCHEMA_FILE}")
        )
        string_schema = StructType(
            [StructField(column, StringType()) for column in stored_schema.names]
        )
        raw_df = _read_as_strings(
            self.spark, self.path(name), string_schema, multiLine=True, lineSep="\n"
        )
        return _cast_to_schema(raw_df, schema or stored_schema)


def with_format(folder: Folder, table_format: str) -> Folder:
    """Return a folder at the same location that stores tables as 'parquet' or 'csv'."""
    folder_classes = {"parquet": Folder, "csv": CsvFolder}
    if table_format not in folder_classes:
        raise ValueError(
            f"Tables are stored as parquet or csv, not as '{table_format}'"
        )
    return folder_classes[table_format](folder.spark, folder.location)


def write_csv(
    df: DataFrame, folder: Folder, table_name: str, mode: str = "overwrite"
) -> None:
    """Write a table as CSV, serializing arrays and other nested types as JSON.

    Nulls, NaNs and empty strings are all written as empty fields.
    """
    float_columns = {
        name: nan_to_null(name)
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }
    json_columns = {
        name: F.to_json(quoted(name)) for name, dtype in df.dtypes if "<" in dtype
    }
    writer = df.withColumns(float_columns | json_columns).write.options(
        **_CSV_OPTIONS, lineSep="\n"
    )
    writer.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(
        folder.path(table_name), mode=mode
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by `write_csv`, matching columns to `schema` by name, not position."""
    raw_df = _read_as_strings(spark, path, multiLine=True, lineSep="\n")
    return _cast_to_schema(require_columns(raw_df, schema.names, path), schema)


def read_campaign_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a campaign export whose files share the same header, failing on invalid numbers.

    Column names are converted to snake case (`MntWines` becomes `mnt_wines`), and `ID` becomes
    `customer_id`. Columns outside the campaign schema get the narrowest type that fits all values.

    Files are read in splits unless a line has an unclosed quote. That requires multiline mode,
    in which each file is read by a single task.
    """
    quoted_lines_df = spark.read.text(path).filter(F.col("value").contains('"'))
    is_multiline = not quoted_lines_df.filter(
        csv_fields(F.col("value")).isNull()
    ).isEmpty()
    raw_df = _read_as_strings(spark, path, multiLine=is_multiline)
    raw_df = raw_df.select(
        *(
            null_if_missing(F.col(quoted(name))).alias(_normalize_column_name(name))
            for name in raw_df.columns
        )
    )
    column_types = {
        field.name: field.dataType.simpleString() for field in CAMPAIGN_SCHEMA
    }
    if extra_columns := [name for name in raw_df.columns if name not in column_types]:
        inferred_types = raw_df.agg(
            *(F.max(narrowest_type(F.col(name))) for name in extra_columns)
        ).first()
        column_types.update(zip(extra_columns, inferred_types))

    numeric_columns = {}
    for name in raw_df.columns:
        if parse := {"bigint": whole_number, "double": finite_number}.get(
            column_types[name]
        ):
            field = F.col(name)
            parse_error = F.raise_error(
                F.format_string(f"Bad number in {name}: '%s'", field)
            )
            numeric_columns[name] = F.coalesce(
                parse(field), F.when(field.isNotNull(), parse_error)
            )
    return raw_df.withColumns(numeric_columns)


def write_name_list(names: Sequence[str], folder: Folder, table_name: str) -> None:
    """Overwrite a table with one CSV file that lists `names` in order, without a header."""
    names_df = create_local_df(folder.spark, [(name,) for name in names], "name string")
    names_df.coalesce(1).write.csv(
        folder.path(table_name), mode="overwrite", escape='"'
    )


def _read_as_strings(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    **options: str | bool,
) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS, **options).csv(
        path, schema, enforceSchema=False
    )


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    return raw_df.selectExpr(
        *(
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def _normalize_column_name(header: str) -> str:
    underscored = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", header)
    name = re.sub(r"\W+", "_", underscored).strip("_").lower()
    return "customer_id" if name == "id" else name
