"""Tests for edit sheets: outcomes, table updates and export to the ERP."""

import csv
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cuadre import plans
from cuadre.cli import main
from cuadre.corrections.edits import EDIT_SHEET_SCHEMA, parse_edit_requests
from cuadre.sources.books import Books
from cuadre.sources.id_ranges import IDS_PER_RANGE_KEY
from tests.comparison import assert_same_rows
from tests.metering import capture_io_metrics
from tests.rows import (
    credit_note,
    invoice,
    generate_incompressible_text,
    move_line,
    order,
    order_line,
)


@pytest.fixture
def make_sheet(tmp_path):
    def write_sheet(rows):
        with (tmp_path / "edits.csv").open("w", newline="") as csv_file:
            csv.writer(csv_file, lineterminator="\n").writerows(
                [EDIT_SHEET_SCHEMA.names, *rows]
            )
        return str(tmp_path / "edits.csv")

    return write_sheet


def test_reports_each_outcome_and_applies_only_valid_edits(
    spark, make_books, make_sheet, out_dir
):
    data_dir = make_books(
        sale_orders=[order(1, pack_id="None"), order(2, pack_id="P2"), order(3)],
        order_lines=[order_line(1, 1)],
        moves=[
            invoice(1),
            credit_note(2),
            invoice(3, state="draft"),
            credit_note(4),
            invoice(5),
        ],
        move_lines=[
            move_line(10, 1),
            move_line(20, 2),
            move_line(21, 2),
            move_line(90, 99),
        ],
    )
    note = 'two "quoted",\nlines'
    outcomes = {
        ("sale_orders", "1", "pack_id", "None", ""): "updated",
        ("sale_orders", "1", "note", "", note): "updated",
        ("sale_orders", "2", "pack_id", "None", ""): "stale",
        ("sale_orders", "2", "reference", "", "x"): "held_back",
        ("sale_orders", "3", "pack_id", "None", ""): "unchanged",
        ("sale_orders", "PV3", "note", "", "x"): "record_missing",
        ("order_lines", "1", "sequence", "10", "3"): "updated",
        ("moves", "1", "invoice_date", "", "2024-01-31"): "locked",
        ("moves", "2", "invoice_date", "2/5/2023", "31/1/2024"): "updated",
        ("moves", "3", "usage", "", "G01"): "locked",
        ("moves", "4", "ref", "", "a"): "conflicting",
        ("moves", "4", "ref", "", ""): "conflicting",
        ("moves", "4", "state", "", "posted"): "not_editable",
        ("moves", "5", "ref", "", "paid"): "updated",
        ("moves", "6", "ref", "", "paid"): "record_missing",
        ("move_lines", "10", "price_unit", "", "7"): "locked",
        ("move_lines", "20", "price_unit", "100", "7"): "updated",
        ("move_lines", "20", "price_unit", "", "+7.000"): "updated",
        ("move_lines", "21", "quantity", "", ""): "bad_value",
        ("move_lines", "90", "discount", "", "5"): "locked",
        ("payments", "1", "paid_amt", "", "5"): "not_editable",
    }
    sheet_path = make_sheet(outcomes)
    expected = list({(*edit[:3], outcome) for edit, outcome in outcomes.items()})
    updates = {
        ("sale_orders", 1): {"pack_id": None, "note": note},
        ("order_lines", 1): {"sequence": 3},
        ("moves", 2): {"invoice_date": date(2024, 1, 31)},
        ("moves", 5): {"ref": "paid"},
        ("move_lines", 20): {"price_unit": Decimal(7)},
    }
    for _ in range(2):
        report_df = plans.apply_edit_sheet(spark, data_dir, sheet_path, out_dir)
        assert_same_rows(
            report_df.select("table_name", "record_id", "field", "outcome"), expected
        )
    price_df = report_df.filter("record_id = '20'").select(
        "sheet_rows", "old_value", "new_value"
    )
    assert_same_rows(price_df, [(2, "100.00", "7.00")])
    for table in {table for table, _ in updates}:
        original_rows = Books(spark, data_dir)[table].collect()
        expected_rows = [
            row.asDict() | updates.get((table, row.id), {}) for row in original_rows
        ]
        assert_same_rows(Books(spark, out_dir)[table], expected_rows)


def test_validates_values_strictly_against_field_type(spark):
    cases = {
        ("price_unit", "1.005"): "bad_value",
        ("price_unit", "1e3"): "bad_value",
        ("price_unit", " 1"): "bad_value",
        ("price_unit", "-1.50"): None,
        ("quantity", "1.0005"): None,
        ("discount", "1000"): "bad_value",
        ("sequence", "1.5"): "bad_value",
        ("sequence", str(2**31)): "bad_value",
        ("date_maturity", "2024"): "bad_value",
        ("date_maturity", "2023-02-29"): "bad_value",
        ("date_maturity", "29/2/2024"): None,
        ("date_maturity", None): None,
        (None, None): "not_editable",
    }
    rows = [
        ("move_lines", str(i), field, None, value)
        for i, (field, value) in enumerate(cases)
    ]
    requests_df = parse_edit_requests(spark.createDataFrame(rows, EDIT_SHEET_SCHEMA))
    assert_same_rows(requests_df.select("id", "fault"), list(enumerate(cases.values())))


def test_reads_and_writes_only_affected_partitions(
    spark, make_books, make_sheet, configure
):
    configure({IDS_PER_RANGE_KEY: "100"})
    data_dir = make_books(sale_orders=[order(id) for id in range(5000)])
    snapshot_path = f"{data_dir}/sale_orders.parquet"
    pq.write_table(pq.read_table(snapshot_path), snapshot_path, row_group_size=100)
    notes = {1205: "call", 1206: "call", 3799: ""}
    sheet_path = make_sheet(
        ("sale_orders", id, "note", "", note) for id, note in notes.items()
    )
    with capture_io_metrics(spark) as metrics:
        plans.apply_edit_sheet(spark, data_dir, sheet_path)
    assert (
        metrics.rows_by_table["sale_orders"],
        metrics.rows_written["sale_orders"],
    ) == (300, 100)


def test_empty_sheet_changes_nothing(spark, make_books, make_sheet, out_dir):
    data_dir = make_books(sale_orders=[order(1)])
    assert plans.apply_edit_sheet(spark, data_dir, make_sheet([]), out_dir).isEmpty()
    assert Books(spark, data_dir, out_dir).output.tables == ["reports/apply_edit_sheet"]


def test_exports_edit_and_new_totals_to_erp(
    spark, make_books, make_sheet, out_dir, tmp_path
):
    data_dir = make_books(
        moves=[credit_note(1)], move_lines=[move_line(1, 1, tax_ids=[])]
    )
    sheet_path = make_sheet([("move_lines", 1, "quantity", "", 2)])
    main(
        ["apply_edit_sheet", "--data", data_dir, "--csv", sheet_path, "--out", out_dir]
    )
    main(["retotal_drafts", "--data", data_dir, "--out", out_dir])
    dir_args = [
        "--old",
        data_dir,
        "--data",
        out_dir,
        "--out",
        str(tmp_path / "commands"),
    ]
    main(
        [
            "export_erp_changes",
            *dir_args,
            "--with-edits",
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    exported_df = spark.read.parquet(str(tmp_path / "saved")).filter("action = 'write'")
    amounts = [
        (field, "200.00") for field in ("balance", "amount_untaxed", "amount_total")
    ]
    assert_same_rows(
        exported_df.select("field", "new_value"), [("quantity", "2.0000"), *amounts]
    )


def test_large_sheet_shuffles_only_referenced_records_and_fields(
    spark, make_books, make_sheet, out_dir, configure
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", IDS_PER_RANGE_KEY: "20000"}
    )
    lines = [
        order_line(id, id, name=generate_incompressible_text(id), sequence=0)
        for id in range(55_000)
    ]
    edited_ids = range(0, len(lines), 5)
    sheet_path = make_sheet(
        [("order_lines", id, "sequence", "", 1) for id in edited_ids]
    )
    with capture_io_metrics(spark) as metrics:
        plans.apply_edit_sheet(
            spark, make_books(order_lines=lines), sheet_path, out_dir
        )
    # Edited rows are shuffled in full to join the edits and to repartition, but not for validation.
    assert metrics.shuffled_bytes < 3 * len(edited_ids) * len(
        generate_incompressible_text(0)
    )
    updated_df = Books(spark, out_dir)["order_lines"].filter("sequence = 1")
    assert_same_rows(updated_df.select("id"), [(id,) for id in edited_ids])
