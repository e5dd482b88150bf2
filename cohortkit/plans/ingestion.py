"""Jobs that ingest and export CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.frames import cached, ensure_parallelism
from cohortkit.operators.csv_lines import infer_types, parse_lines
from cohortkit.schema import CAMPAIGN_SCHEMA
from cohortkit.sources.csv_files import read_csv, write_csv
from cohortkit.sources.folder import Folder, output_folder
from cohortkit.sources.tables import Tables


def ingest_campaign_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse input CSV files with the campaign schema and quarantine invalid lines.

    Overwrites `campaign_raw` with the valid rows and `quarantine/bad_lines` with each invalid
    line's file ID, line number, text and rejection reason. Returns every line with its status.
    """
    out = output_folder(spark, output_dir, "ingest_campaign_csv")
    valid_df, invalid_df = ingest(Tables(spark, data_dir).csv_lines(), out)
    accepted = valid_df.select(
        "file_id", "line_no", F.expr("'ok' AS status"), *CAMPAIGN_SCHEMA.names
    )
    rejected = invalid_df.selectExpr("file_id", "line_no", "reason AS status")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def ingest(lines: DataFrame, out: Folder) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return `campaign_raw` and `quarantine/bad_lines`."""
    with cached(parse_lines(lines, CAMPAIGN_SCHEMA)) as parsed:
        valid_df = parsed.filter("status = 'ok'").drop("status", "line_text")
        invalid_df = parsed.filter("status != 'ok'").selectExpr(
            "file_id", "line_no", "line_text", "status AS reason"
        )
        return out.write_table("campaign_raw", valid_df), out.write_table(
            "quarantine/bad_lines", invalid_df
        )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input CSV file, for use when no schema is provided."""
    return infer_types(Tables(spark, data_dir).csv_lines())


def stage_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the export through CSV to check that the write is lossless and idempotent.

    Writes the export to `campaign_customers_csv` twice and returns the data read back.
    """
    export = Tables(spark, data_dir).export()
    out = output_folder(spark, output_dir, "stage_csv_round_trip")
    table_name = "campaign_customers_csv"
    for _ in range(2):
        write_csv(ensure_parallelism(export), out, table_name)
    return read_csv(spark, out.path(table_name), export.schema)
