"""Tests for crediting saved refund candidates after the books change, with hand-computed results."""

from dataclasses import replace

import pytest

from cuadre import plans, reports
from cuadre.cli import main
from cuadre.refunds.rules import ALL_RULES
from cuadre.sources.books import Books
from tests.comparison import assert_same_rows
from tests.rows import (
    GENERIC_PARTNER,
    credit_note,
    invoice,
    work_list_rows,
    market_order,
    move_line,
    order,
    order_line,
    payment,
    product,
    settlement,
    write_tables,
)


@pytest.fixture
def saved_dir(tmp_path):
    return str(tmp_path / "saved")


def test_outcomes_reflect_changes_since_candidates_were_saved(
    spark, make_books, saved_dir, out_dir
):
    def make_global_invoice(id, origin):
        return invoice(id, origin, 9000, partner_name=GENERIC_PARTNER)

    invoice_ids_by_order = {5: "[50]", 6: "[50]", 7: "[70]", 10: "[50]"}
    orders = [
        order(id, 232, invoice_ids=invoice_ids_by_order.get(id, "[]"))
        for id in range(1, 14)
    ]
    lines = [order_line(id, id, quantity=2) for id in range(1, 14)]
    order_invoices = {
        id: invoice(id, f"PV{id}", 232) for id in (1, 2, 3, 4, 8, 9, 10, 11, 12, 13)
    }
    data_dir = make_books(
        sale_orders=orders,
        order_lines=lines,
        products=[product(7)],
        moves=[
            *order_invoices.values(),
            make_global_invoice(50, "PV5, PV6, PV10"),
            make_global_invoice(70, "PV7"),
            credit_note(80, "PV13"),
        ],
        settlements=[
            *(settlement(f"M{id}", 232) for id in (1, 2, 3, 4, 5, 6, 7, 10, 11, 13)),
            *(settlement(f"M{id}", 116) for id in (9, 12)),
        ],
        market_orders=[market_order("M8"), market_order("M10")],
        payments=[payment("M8", 116), payment("M10", 232)],
    )
    plans.save_refund_candidates(spark, data_dir, saved_dir)

    make_books(
        sale_orders=[row for row in orders if row["id"] != 11],
        order_lines=[row for row in lines if row["id"] != 12],
        moves=[
            *(order_invoices[id] for id in (1, 3, 8, 11, 12, 13)),
            *(order_invoices[id] | {"state": "draft"} for id in (4, 10)),
            invoice(20, "PV1", 58),
            invoice(21, "PV9", 232),
            credit_note(30, "PV3"),
            make_global_invoice(50, "PV5,PV66,PV10"),
            credit_note(80, "PV13", state="cancel"),
        ],
        move_lines=[
            move_line(1, 1, quantity=2),
            move_line(2, 20, price=50),
            move_line(3, 13),
        ],
        settlements=[],
        payments=[],
    )
    expected = [
        ("PV1", 3, None, "created", 2, 290),
        ("PV2", 3, None, "invoice_missing", 0, 0),
        ("PV3", 3, None, "already_credited", 0, 0),
        ("PV4", 3, None, "not_posted", 0, 0),
        ("PV5", 4, 50, "created", 1, 232),
        ("PV6", 4, 50, "not_in_invoice", 0, 0),
        ("PV7", 4, 70, "invoice_missing", 0, 0),
        ("PV8", 5, 8, "created", 1, 116),
        ("PV9", 7, 9, "invoice_missing", 0, 0),
        ("PV10", 1, None, "not_posted", 0, 0),
        ("PV10", 2, 50, "created", 1, 232),
        ("PV10", 3, None, "already_credited", 0, 0),
        ("PV10", 4, 50, "already_credited", 0, 0),
        ("PV11", 3, None, "order_missing", 0, 0),
        ("PV12", 7, 12, "line_missing", 0, 0),
        ("PV13", 3, None, "created", 1, 116),
    ]
    for _ in range(2):
        report_df = plans.credit_saved_candidates(spark, data_dir, saved_dir, out_dir)
        assert_same_rows(report_df, expected)
    assert_same_rows(
        Books(spark, out_dir)["documents"].select(
            "invoice_origin", "reversed_entry_id"
        ),
        [("PV1", 1), ("PV1", 20), ("PV5", 50), ("PV8", 8), ("PV10", 50), ("PV13", 13)],
    )


def test_credit_notes_match_direct_run_when_books_are_unchanged(
    spark, small_sample_dir, saved_dir, tmp_path
):
    direct_dir = str(tmp_path / "direct")
    deferred_dir = str(tmp_path / "later")
    candidates_df = plans.save_refund_candidates(spark, small_sample_dir, saved_dir)
    report_df = reports.refund_candidates(spark, small_sample_dir)
    assert_same_rows(candidates_df.select(report_df.columns), report_df)

    plans.credit_note_run(spark, small_sample_dir, direct_dir)
    plans.credit_saved_candidates(spark, small_sample_dir, saved_dir, deferred_dir)
    for table in ("documents", "moves", "move_lines", "messages", "sale_orders"):
        assert_same_rows(
            Books(spark, deferred_dir)[table], Books(spark, direct_dir)[table]
        )


def test_reviewed_sheet_determines_credited_candidates(spark, tmp_path, saved_dir):
    data_dir = write_tables(
        tmp_path / "books",
        sale_orders=[order(id, 232) for id in (1, 2, 3)],
        order_lines=[order_line(id, id, quantity=2) for id in (1, 2, 3)],
        moves=[invoice(id, f"PV{id}", 232) for id in (1, 2, 3)],
        settlements=[settlement(f"M{id}", 116) for id in (1, 2, 3)],
        work_lists=work_list_rows("disputed", "so_name", "PV3"),
    )
    path_args = [
        "--data",
        data_dir,
        "--out",
        saved_dir,
        "--save",
        str(tmp_path / "sheet"),
    ]
    main(["save_refund_candidates", *path_args, "--format", "csv"])
    csv_parts = [
        path.read_text().splitlines() for path in (tmp_path / "sheet").glob("*.csv")
    ]
    approved = [
        row for _, *rows in csv_parts for row in rows if not row.startswith("PV2,")
    ]
    (tmp_path / "reviewed.csv").write_text(
        "\n".join([csv_parts[0][0], *approved, *approved])
    )

    rules = [replace(rule, deny_list="disputed") for rule in ALL_RULES]
    assert_same_rows(
        plans.credit_saved_candidates(
            spark, data_dir, str(tmp_path / "reviewed.csv"), rules=rules
        ),
        [("PV1", 7, 1, "created", 1, 116), ("PV3", 7, 3, "rule_not_run", 0, 0)],
    )
