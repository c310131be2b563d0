"""Tests for change detection on saved refund candidates, with hand-computed expected results."""

from cuadre import plans, reports
from cuadre.sources.csv_files import write_csv
from tests.comparison import assert_same_rows
from tests.rows import (
    GENERIC_PARTNER,
    invoice,
    order,
    order_line,
    product,
    settlement,
    write_tables,
)


def test_detects_each_change_type_since_review(spark, tmp_path, out_dir):
    def make_billed_order(id, invoice_id):
        return order(id, 348, invoice_ids=f"[{invoice_id}]", invoice_count=1)

    def make_invoice(id, **columns):
        return invoice(id, f"PV{id}", 348, **columns)

    global_invoices = [
        invoice(id, "PV5, PV99", 999, partner_name=GENERIC_PARTNER) for id in (50, 51)
    ]
    lines = [order_line(id, id, quantity=3) for id in range(1, 8)]
    refunds = [settlement(f"M{id}", 348) for id in (1, 4, 5)]
    refunds += [settlement(f"M{id}", 116) for id in (2, 3, 6)]
    reviewed_dir = write_tables(
        tmp_path / "reviewed",
        sale_orders=[
            *(make_billed_order(id, id) for id in (1, 2, 3, 4, 6, 7)),
            make_billed_order(5, 50),
        ],
        order_lines=lines,
        products=[product(7)],
        moves=[*map(make_invoice, (1, 2, 3, 4, 6, 7)), *global_invoices],
        settlements=refunds,
    )
    later_dir = write_tables(
        tmp_path / "later",
        sale_orders=[
            *(make_billed_order(id, id) for id in (1, 2, 3, 4, 6, 7)),
            make_billed_order(5, 51),
        ],
        order_lines=[line | {"id": 60} if line["id"] == 6 else line for line in lines],
        products=[product(7)],
        moves=[
            *map(make_invoice, (1, 2, 3, 6, 7)),
            make_invoice(4, state="draft"),
            *global_invoices,
        ],
        settlements=[
            *refunds,
            settlement("M2", 116),
            settlement("M3", 232),
            settlement("M7", 348),
        ],
    )
    plans.save_refund_candidates(spark, reviewed_dir, out_dir)
    assert_same_rows(
        reports.saved_candidate_changes(spark, later_dir, out_dir),
        [
            ("PV1", 3, "unchanged", 348, 348, "created", "created"),
            ("PV2", 7, "refund_changed", 116, 232, "created", "created"),
            ("PV3", 7, "withdrawn", 116, None, "created", None),
            ("PV3", 3, "new", None, 348, None, "created"),
            ("PV4", 3, "outcome_changed", 348, 348, "created", "not_posted"),
            ("PV5", 4, "invoice_changed", 348, 348, "created", "created"),
            ("PV6", 7, "units_changed", 116, 116, "created", "created"),
            ("PV7", 3, "new", None, 348, None, "created"),
        ],
    )


def test_csv_with_duplicate_rows_reports_no_changes_on_same_snapshot(
    spark, messy_dir, tmp_path
):
    saved_df = plans.save_refund_candidates(spark, messy_dir)
    csv_dir = str(tmp_path / "sheet")
    write_csv(saved_df.union(saved_df), csv_dir)
    changes_df = reports.saved_candidate_changes(spark, messy_dir, csv_dir)
    assert_same_rows(
        changes_df.groupBy("change").count(), [("unchanged", saved_df.count())]
    )
