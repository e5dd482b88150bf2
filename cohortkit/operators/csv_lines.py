"""Parsing and type inference for CSV files that each have their own header.

The input has one row per line of text: `file_id`, `line_no` (1 for the header) and `line_text`.
Spark's CSV reader assumes the same column order in every file, so it cannot be used here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.frames import with_pushdown_barrier, ensure_parallelism
from cohortkit.functions.parsing import (
    csv_fields,
    finite_number,
    narrowest_type,
    null_if_missing,
    whole_number,
)
from cohortkit.functions.sql import quoted, text
from cohortkit.operators.joins import lookup_join

_TYPES = ["bigint", "double", "string"]
_NUMBER_PARSERS = {"bigint": whole_number, "double": finite_number}


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-empty data line into the columns of `schema`, with a parse `status`.

    Columns are matched by exact header name and may be bigint, double or string. The status is the
    first that applies of 'bad_header' (a missing or duplicate column), 'bad_shape' (an unclosed
    quote or the wrong field count), 'bad_number' and 'ok'. Values are populated only for 'ok'
    rows, and `line_text` only for malformed rows.
    """
    names_by_type = {
        dtype: [
            field.name for field in schema if field.dataType.simpleString() == dtype
        ]
        for dtype in _TYPES
    }
    if sum(map(len, names_by_type.values())) != len(schema):
        raise ValueError(
            f"Only bigint, double and string columns can be read: {schema}"
        )

    is_valid_header = f"forall({_string_array_sql(schema.names)}, n -> size(filter(header, h -> h = n)) = 1)"
    layouts = _parse_headers(lines).filter(is_valid_header)
    layouts = layouts.selectExpr(
        "file_id",
        "size(header) AS width",
        *(
            f"transform({_string_array_sql(names)}, n -> int(array_position(header, n))) AS {dtype}_places"
            for dtype, names in names_by_type.items()
        ),
    )
    raw_fields = lookup_join(_parse_records(lines), layouts, ["file_id"]).selectExpr(
        "*",
        *(
            f"transform({dtype}_places, place -> try_element_at(fields, place)) AS {dtype}_texts"
            for dtype in names_by_type
        ),
    )
    parsed = raw_fields.withColumnRenamed("string_texts", "string_values")
    for dtype, parser in _NUMBER_PARSERS.items():
        parsed = parsed.withColumn(
            f"{dtype}_values", F.transform(f"{dtype}_texts", parser)
        )

    has_invalid_number = " OR ".join(
        f"size(array_compact({dtype}_values)) < size(array_compact({dtype}_texts))"
        for dtype in _NUMBER_PARSERS
    )
    status_sql = f"""CASE WHEN width IS NULL THEN 'bad_header'
                      WHEN fields IS NULL OR size(fields) != width THEN 'bad_shape'
                      WHEN {has_invalid_number} THEN 'bad_number'
                      ELSE 'ok' END"""
    value_exprs = {
        name: f"{dtype}_values[{idx}]"
        for dtype, names in names_by_type.items()
        for idx, name in enumerate(names)
    }
    return parsed.withColumn("status", F.expr(status_sql)).selectExpr(
        "file_id",
        "line_no",
        "status",
        *(
            f"if(status = 'ok', {value_exprs[name]}, NULL) AS {quoted(name)}"
            for name in schema.names
        ),
        "if(status = 'ok', NULL, line_text) AS line_text",
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Return the non-null count and narrowest compatible type for each column of each file.

    Lines whose field count differs from the header's are ignored. Lines are pre-aggregated by
    field count before joining to the headers, so large files do not skew the join.
    """
    join_keys = ["file_id", "width", "place"]
    values = _parse_records(lines).selectExpr(
        "file_id", "size(fields) AS width", "posexplode(fields) AS (place, value)"
    )
    column_stats = values.groupBy(*join_keys).agg(
        F.count("value").alias("present"),
        F.max(_type_rank(F.col("value"))).alias("type_rank"),
    )
    columns = _parse_headers(lines).selectExpr(
        "file_id", "size(header) AS width", "posexplode(header) AS (place, column_name)"
    )
    return columns.join(column_stats, join_keys, "left").selectExpr(
        "file_id",
        "place + 1 AS column_no",
        "column_name",
        "coalesce(present, 0) AS present",
        f"coalesce(element_at({_string_array_sql(_TYPES)}, int(type_rank)), 'string') AS inferred_type",
    )


def _type_rank(value: Column) -> Column:
    """Encode the narrowest type as a numeric rank so `max` avoids a sort-based aggregation."""
    return F.array_position(F.lit(_TYPES), narrowest_type(value))


def _parse_headers(lines: DataFrame) -> DataFrame:
    without_bom = F.regexp_replace("line_text", "^\ufeff", "")
    header_lines = lines.filter("line_no = 1 AND line_text != ''")
    return with_pushdown_barrier(
        header_lines.select("file_id", csv_fields(without_bom).alias("header"))
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    data_lines = ensure_parallelism(lines.filter("line_no > 1 AND line_text != ''"))
    fields = F.transform(csv_fields(F.col("line_text")), null_if_missing)
    return with_pushdown_barrier(data_lines.withColumn("fields", fields))


def _string_array_sql(names: list[str]) -> str:
    return f"CAST(array({', '.join(map(text, names))}) AS array<string>)"
