"""Tests for loading (warehouse, CSV, ERP exports, directories), exports and data quality checks."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cuadre import Settings, plans
from cuadre.sources.books import Books
from cuadre.sources.csv_files import read_csv, write_csv
from cuadre.sources.schemas import SETTLEMENTS_SCHEMA, SchemaError
from tests.comparison import assert_same_rows
from tests.rows import (
    change,
    export,
    folder_file,
    fiscal_doc,
    invoice,
    market_order,
    move_line,
    order,
    order_line,
    settlement,
)

SETTLEMENT_HEADER = "order_id,date_text,total,fees\n"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        " 007 ",
        'a"b',
        '""',
        "a,b",
        "a\r\nb\n",
        "\\",
        "\\N",
        "#ñ😀",
        "null",
        " ",
        None,
    ]
    df = spark.createDataFrame(list(zip(texts, range(99))), "text string, number int")
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), df.schema).drop("source_file"), df
    )


def test_large_csv_is_partitioned_unless_it_has_multiline_fields(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    path = tmp_path / "feed.csv"
    text = SETTLEMENT_HEADER + '"M,""1""",5/1/2024,1,2\n' * 1000
    path.write_text(text)
    df = read_csv(spark, str(path), SETTLEMENTS_SCHEMA, line_breaks=None)
    assert df.rdd.getNumPartitions() > 3
    assert_same_rows(df.select("order_id"), [('M,"1"',)] * 1000)

    path.write_text(text + '"M\n2",5/1/2024,1,2\n')
    df = read_csv(spark, str(path), SETTLEMENTS_SCHEMA, line_breaks=None)
    assert_same_rows(df.select("order_id"), [('M,"1"',)] * 1000 + [("M\n2",)])


@pytest.mark.usefixtures("as_if_large")
def test_long_documents_are_exported_as_paginated_json(spark, make_books, out_dir):
    lines = [move_line(id, 1, sequence=-id) for id in range(1, 8)] + [move_line(8, 2)]
    data_dir = make_books(moves=[invoice(1), invoice(2), invoice(3)], move_lines=lines)
    plans.export_nested_documents(spark, data_dir, out_dir, Settings(batch_size=3))

    files = Path(out_dir).glob("document_pages/*/*.json")
    pages = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    line_ids_by_page = {
        (page["move_id"], page["page_no"], page["page_count"]): [
            x["id"] for x in page["lines"]
        ]
        for page in pages
    }
    assert line_ids_by_page == {
        (1, 1, 3): [7, 6, 5],
        (1, 2, 3): [4, 3, 2],
        (1, 3, 3): [1],
        (2, 1, 1): [8],
        (3, 1, 1): [],
    }
    assert len(pages) == len(line_ids_by_page)


def test_provenance_messages_are_idempotent(spark, make_books, out_dir):
    data_dir = make_books(moves=[invoice(1, "PV1"), invoice(2, move_type="entry")])
    plans.provenance_messages(spark, data_dir, out_dir)
    assert_same_rows(
        plans.provenance_messages(spark, data_dir, out_dir).select("move_id"), [(1,)]
    )


def test_quality_report_writes_failing_rows(spark, make_books, out_dir):
    data_dir = make_books(
        market_orders=[market_order("M1", pack_id=None), market_order("M2")]
    )
    report = plans.source_quality_report(spark, data_dir, out_dir)
    assert report.count() == 10
    assert_same_rows(report.filter("failed > 0"), [("market_pack", 2, 1)])
    (failure,) = Books(spark, out_dir)["quality_failures"].collect()
    assert (failure.check_name, json.loads(failure.row)["order_id"]) == (
        "market_pack",
        "M1",
    )


def test_quality_report_raises_on_missing_columns_and_type_mismatches(
    spark, make_books
):
    data_dir = make_books()
    invalid_table = pa.table({"id": ["1"], "default_code": ["A"], "name": ["Lamp"]})
    pq.write_table(invalid_table, Path(data_dir) / "products.parquet")
    message = (
        r"products.id is string, expected bigint; products lacks the column category"
    )
    with pytest.raises(SchemaError, match=message):
        plans.source_quality_report(spark, data_dir)
