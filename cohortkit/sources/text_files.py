"""Read text files as tables with one row per line. Files of any size are read in splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.parsing import whole_number
from cohortkit.operators.ordering import rank_rows

_FILE_ORDER_COLUMNS = ("split_start", "place_in_split")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as `file_id` (the file path), `line_no` (1-based) and `line_text`."""
    numbered_df = rank_rows(
        _read_lines(spark, path), _FILE_ORDER_COLUMNS, "line_no", by=["file_path"]
    )
    return numbered_df.selectExpr("file_path AS file_id", "line_no", "line_text")


def read_json_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files of profiles as a scoring request log.

    Request IDs start at 1 in file name and line order, so for a single file they match the line
    numbers. Timestamps are the file's modification time, and `customer_id` is optional.
    """
    numbered_df = rank_rows(
        _read_lines(spark, path), ["file_path", *_FILE_ORDER_COLUMNS], "request_id"
    )
    return numbered_df.filter("line_text != ''").select(
        "request_id",
        whole_number(F.get_json_object("line_text", "$.customer_id")).alias(
            "customer_id"
        ),
        F.col("modified_at").alias("sent_at"),
        F.col("modified_at").alias("received_at"),
        F.lit("file").alias("channel"),
        F.col("line_text").alias("body"),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place_in_split",
        "value AS line_text",
    )
