"""Tests for CSV files, model persistence and keyed tables. The malformed CSV data is synthetic."""

import itertools
import math
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit import Scaler, SegmentModel
from cohortkit.frames import create_local_df
from cohortkit.operators.csv_lines import infer_types, parse_lines
from cohortkit.plans.ingestion import ingest_campaign_csv
from cohortkit.plans.ingestion_sql import TYPED_LINES
from cohortkit.schema import LINE_SCHEMA
from cohortkit.sources.csv_files import read_campaign_csv, read_csv, write_csv
from cohortkit.sources.folder import Folder, shared_folder
from cohortkit.sources.keyed_table import KeyedTable
from cohortkit.sources.model_store import ModelNotFoundError, load_model, save_model
from cohortkit.sources.tables import Tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.spark_settings import session_settings

MODEL = SegmentModel(
    "first",
    Scaler(("a", "b"), (0.1, 1 / 3), (2.0, 1e-9)),
    {4: (0.7, -1.0)},
    12,
    date(2025, 1, 1),
)


def create_lines_df(spark, lines_by_file: dict[int, list[str | None]]):
    rows = [
        (file_id, line_no, line)
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    return create_local_df(spark, rows, LINE_SCHEMA)


def test_csv_round_trip_preserves_precision_and_special_characters(spark, tmp_path):
    tokens = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "é𝄞",
        "\ufeff",
        "\0",
        "NA",
        "null",
    ]
    texts = ["x" * 99_999]
    for size in (1, 2, 3):
        texts += map("".join, itertools.product(tokens, repeat=size))
    numbers = itertools.cycle(
        [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, None]
    )
    rows = [
        (text, 2**63 - 1 - index, next(numbers)) for index, text in enumerate(texts)
    ]
    df = create_local_df(
        spark, [*rows, ("", None, math.nan)], "text string, id long, x double"
    )
    for _ in range(2):
        write_csv(df, Folder(spark, str(tmp_path)), "table")
    reversed_schema = StructType(df.schema.fields[::-1])
    actual_df = read_csv(spark, f"{tmp_path}/table", reversed_schema).select(
        *df.columns
    )
    assert_same_rows(collect_sorted_rows(actual_df), [*rows, (None, None, None)])


def test_camel_case_export_columns_are_mapped_by_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    header = "\ufeffMntWines,ID,Z_CostContact,Income,Kidhome,Note"
    path.write_bytes(f"{header}\r\n7.0,1,3,NA,2,x\r\n,2,3,5.5,N/A,7\r\n".encode())
    df = read_campaign_csv(spark, str(path))
    assert (
        df.columns == "mnt_wines customer_id z_cost_contact income kidhome note".split()
    )
    assert_same_rows(
        collect_sorted_rows(df), [(7, 1, 3, None, 2, "x"), (None, 2, 3, 5.5, None, "7")]
    )

    path.write_text("ID,Recency\n1,soon\n")
    with pytest.raises(Exception, match="Bad number in recency: 'soon'"):
        read_campaign_csv(spark, str(path)).collect()


def test_export_is_read_in_splits_unless_it_has_multiline_records(spark, tmp_path):
    path = tmp_path / "export.csv"
    lines = "".join(f'{n},"a, ""b"""\n' for n in range(500))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        path.write_text(f"ID,Note\n{lines}")
        df = read_campaign_csv(spark, str(path))
        assert df.rdd.getNumPartitions() > 1
        assert sorted(df.collect()) == [(n, 'a, "b"') for n in range(500)]
        path.write_text(f'ID,Note\n{lines}500,"two\nlines"\n')
        assert max(read_campaign_csv(spark, str(path)).collect()) == (500, "two\nlines")


def test_parse_lines_assigns_first_matching_status(spark):
    lines_by_file = {
        1: [
            '\ufeff"n",extra,s',
            '7.0,x," a,b "',
            "",
            '"NA",,NULL',
            "7.5,,",
            "1,2",
            '1,2,"x',
        ],
        2: ["s,n,n", "a,1,1"],
        3: ["s, n", "a,1"],
        4: [None, "a,1"],
        5: ["s,e,e,n", " NA,,, 2 ", "a,,, ", "s,e,e,n"],
    }
    parsed_df = parse_lines(
        create_lines_df(spark, lines_by_file), StructType.fromDDL("n bigint, s string")
    )
    expected = [
        (1, 2, "ok", 7, " a,b "),
        (1, 4, "ok", None, None),
        (5, 2, "ok", 2, " NA"),
    ]
    for status, line_keys in {
        "bad_number": [(1, 5), (5, 3), (5, 4)],
        "bad_shape": [(1, 6), (1, 7)],
        "bad_header": [(2, 2), (3, 2), (4, 2)],
    }.items():
        expected += [(*line_key, status, None, None) for line_key in line_keys]
    assert_same_rows(collect_sorted_rows(parsed_df.drop("line_text")), expected)


def test_ingestion_preserves_line_numbers_across_splits(spark, small_data, tmp_path):
    lines_pdf = Tables(spark, small_data).csv_lines().orderBy("line_no").toPandas()
    (tmp_path / "campaign_deliveries").mkdir()
    for file_id, lines in lines_pdf.groupby("file_id").line_text:
        (tmp_path / f"campaign_deliveries/{file_id}").write_bytes(
            "\r\n".join(lines).encode()
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        ingested_df = ingest_campaign_csv(spark, tmp_path)
    actual_df = ingested_df.withColumn(
        "file_id", F.substring_index("file_id", "/", -1).cast("long")
    )
    assert_matches_sql(actual_df, TYPED_LINES, small_data)


def test_jsonl_requests_use_line_number_as_request_id(spark, tmp_path):
    (tmp_path / "score_requests.jsonl").write_text(
        '{"customer_id": 7, "age": 45}\n\n{"age": 4\n'
    )
    requests_df = (
        Tables(spark, tmp_path).requests().select("request_id", "customer_id", "body")
    )
    assert collect_sorted_rows(requests_df) == [
        (1, 7, '{"customer_id": 7, "age": 45}'),
        (3, None, '{"age": 4'),
    ]


def test_type_inference_ignores_malformed_lines(spark):
    lines_by_file = {
        1: ["a,b,c,NA", '"1",1,1,', "-2,1e3,30d,NaN", "x,x"],
        2: ["only"],
        3: [None, "1"],
    }
    expected = [
        (1, 1, "a", 2, "bigint"),
        (1, 2, "b", 2, "double"),
        (1, 3, "c", 2, "string"),
    ]
    expected += [(1, 4, "NA", 0, "string"), (2, 1, "only", 0, "string")]
    assert (
        collect_sorted_rows(infer_types(create_lines_df(spark, lines_by_file)))
        == expected
    )


def test_load_model_uses_first_location_with_complete_model(spark, tmp_path):
    primary, fallback = (
        Folder(spark, f"{tmp_path}/{name}") for name in ("primary", "fallback")
    )
    with pytest.raises(ModelNotFoundError, match="primary or .*fallback"):
        load_model(primary, fallback)

    save_model(MODEL, fallback)
    primary.write_document("_draft-interrupted.json", {"name": "half"})
    assert load_model(primary, fallback) == (MODEL, fallback)

    save_model(MODEL, primary)
    save_model(replace(MODEL, name="second"), primary)
    assert load_model(primary, fallback) == (replace(MODEL, name="second"), primary)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///x"}
    )
    assert shared_folder(configured_spark).location == "hdfs:///x"


@pytest.mark.parametrize(
    "base_rows", [3, 50_000], ids=["base rewritten", "changes folded"]
)
def test_keyed_table_keeps_latest_version_after_compaction(spark, tmp_path, base_rows):
    table = KeyedTable(
        Folder(spark, str(tmp_path)), "id", ["version"], max_change_sets=2
    )
    base_df = spark.range(base_rows).selectExpr(
        "id", "int(NULL) AS version", "'base' AS value"
    )
    table.create_if_absent(base_df)
    batches = [
        [(0, 5, "new"), (-1, 1, "added")],
        [(1, 2, None)],
        [(0, 5, "new")],
        [(0, 4, "late")],
    ]
    for batch in batches:
        table.upsert(
            create_local_df(spark, batch, "id long, version int, value string")
        )
    table.create_if_absent(base_df)
    expected = [(-1, 1, "added"), (0, 5, "new"), (1, 2, None), (2, None, "base")]
    assert_same_rows(collect_sorted_rows(table.read().where("id < 3")), expected)
    assert table.read().count() == base_rows + 1


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(Folder(spark, str(tmp_path)), "id", ["version"])
    table.create_if_absent(spark.range(4).withColumn("version", F.lit(1)))
    failing_df = spark.range(4).selectExpr(
        "id", "if(id < 3, 2, raise_error('lost')) AS version"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert collect_sorted_rows(table.read()) == [(key, 1) for key in range(4)]
    table.upsert(spark.range(4).withColumn("version", F.lit(2)))
    assert collect_sorted_rows(table.read()) == [(key, 2) for key in range(4)]
