"""Tests that correction jobs update only the expected cells and are idempotent."""

from datetime import date
from pathlib import Path

import pytest

from cuadre import Settings, plans
from cuadre.sources.books import Books
from tests.comparison import assert_same_rows
from tests.rows import (
    GENERIC_PARTNER,
    credit_note,
    folder_file,
    invoice,
    work_list_rows,
    move_line,
    order,
    order_line,
)

RUN_DATE = date(2024, 3, 1)
REAL_DATE = date(2023, 4, 30)
NEXT_DAY_SETTINGS = Settings(run_date=date(2024, 3, 2))
CFDI, OWN = "CFDI (3.3)", "account.move"


@pytest.fixture
def faulty_books(make_books):
    """Write a snapshot with one or two records per correction, plus some not on any work list."""
    broken_edi_fields = {
        "partner_name": GENERIC_PARTNER,
        "attachments": [
            {"id": 5, "name": "order.xml", "res_model": "sale.order"},
            {"id": 6, "name": "stamp.xml", "res_model": OWN},
        ],
        "edi_records": [
            {"id": 7, "edi_format_name": CFDI},
            {"id": 8, "edi_format_name": "Other"},
            {"id": 9, "edi_format_name": CFDI},
        ],
    }
    pickings = [{"id": 1, "state": "assigned"}, {"id": 1, "state": "draft"}, {"id": 2}]
    return make_books(
        sale_orders=[
            order(1, invoice_ids="[3]", invoice_count=1, pickings=pickings),
            order(2),
        ],
        order_lines=[order_line(id, id, quantity=2, qty_delivered=0) for id in (1, 2)],
        moves=[credit_note(1), invoice(2), invoice(3, **broken_edi_fields)],
        move_lines=[
            move_line(1, 2),
            move_line(2, 2, account_name="501-001-001"),
            move_line(3, 3),
        ],
        folder_files=[folder_file("xml/UUID-2.xml"), folder_file("xml/uuid-3.xml")],
        work_lists=[
            *work_list_rows("redate", "move_id", 1, 1, 2, 99, None),
            *work_list_rows("payment_term", "move_id", 3, 99),
            *work_list_rows("post", "move_id", 1, 2),
            *work_list_rows("repair_edi", "move_id", 2, 3),
            *work_list_rows("sync_delivered", "so_name", "PV1", "PV1", "pv2"),
            *work_list_rows("validate_picking", "picking_id", 1),
            {"list_name": "real_date", "move_id": 2, "new_date": "2023-01-01"},
            {"list_name": "real_date", "move_id": 2, "new_date": REAL_DATE},
            {"list_name": "real_date", "move_id": 2},
            {"list_name": "link", "so_name": "PV1", "move_id": 2},
            {"list_name": "link", "so_name": "PV2", "move_id": 99},
        ],
    )


EXPECTED_CHANGES = {
    plans.redate_drafts: {
        ("moves", 1): {"invoice_date": RUN_DATE, "invoice_payment_term_id": 1},
    },
    plans.set_payment_term: {("moves", 3): {"invoice_payment_term_id": 1}},
    plans.post_documents: {
        ("moves", 1): {"state": "posted", "name": "RINV-J1/2023/00001"}
    },
    plans.cascade_invoice_date: {
        ("moves", 2): {"invoice_date": REAL_DATE, "invoice_payment_term_id": 1},
        ("move_lines", 1): {"date": REAL_DATE, "date_maturity": REAL_DATE},
        ("move_lines", 2): {"date_maturity": REAL_DATE},
    },
    plans.correction_run: {
        ("moves", 1): {
            "invoice_date": RUN_DATE,
            "invoice_payment_term_id": 1,
            "state": "posted",
            "name": "RINV-J1/2024/00001",
        },
        ("moves", 2): {"invoice_date": REAL_DATE, "invoice_payment_term_id": 1},
        ("moves", 3): {"invoice_payment_term_id": 1},
    },
    plans.attach_fiscal_files: {
        ("moves", 2): {
            "attachments": [(7, "UUID-2.xml", OWN)],
            "edi_records": [(10, 2, CFDI, 7, "sent")],
        },
    },
    plans.repair_edi_records: {
        ("moves", 3): {
            "usage": "S01",
            "edi_state": "sent",
            "edi_records": [
                (8, None, "Other", None, None),
                (10, 2, CFDI, 6, "sent"),
                (11, 2, CFDI, 6, "sent"),
            ],
        },
    },
    plans.link_documents: {
        ("sale_orders", 1): {"invoice_ids": "[3, 2]", "invoice_count": 2}
    },
    plans.validate_pickings: {
        ("sale_orders", 1): {
            "pickings": [(1, None, "done"), (1, None, "draft"), (2, None, None)]
        },
    },
    plans.sync_delivered_qty: {("order_lines", 1): {"qty_delivered": 2}},
    plans.fix_undelivered_orders: {("order_lines", 2): {"qty_delivered": 2}},
}


def get_changed_cells(before: Books, after: Books) -> dict:
    """Return the new value of each changed cell, keyed by table and row ID."""
    changes = {}
    for table in ("sale_orders", "order_lines", "moves", "move_lines"):
        assert after[table].schema == before[table].schema
        old_rows, new_rows = (
            sorted(books[table].collect()) for books in (before, after)
        )
        for old, new in zip(old_rows, new_rows, strict=True):
            if cells := {
                name: new[name] for name in old.asDict() if new[name] != old[name]
            }:
                changes[table, old.id] = cells
    return changes


@pytest.mark.parametrize("job", EXPECTED_CHANGES)
def test_correction_changes_only_expected_cells_and_is_idempotent(
    spark, faulty_books, tmp_path, job
):
    first_dir = str(tmp_path / "once")
    second_dir = str(tmp_path / "twice")
    job(spark, faulty_books, first_dir)
    job(spark, first_dir, second_dir)
    assert (
        get_changed_cells(Books(spark, faulty_books), Books(spark, first_dir))
        == EXPECTED_CHANGES[job]
    )
    assert get_changed_cells(Books(spark, first_dir), Books(spark, second_dir)) == {}


def test_extended_work_list_does_not_duplicate_audit_rows(
    spark, faulty_books, make_books, out_dir
):
    plans.sync_delivered_qty(spark, faulty_books, out_dir)
    make_books(work_lists=work_list_rows("sync_delivered", "so_name", "PV1", "PV2"))
    report_df = plans.sync_delivered_qty(spark, faulty_books, out_dir)

    audit_log_df = Books(spark, out_dir)["qty_audit_log"]
    assert len(audit_log_df.columns) == 15
    assert_same_rows(
        audit_log_df.select("order_line", "qty_delivered"), [(1, 0), (2, 0)]
    )
    assert_same_rows(report_df.select(audit_log_df.columns), audit_log_df)


def test_rerun_preserves_reports_for_other_run_dates(spark, faulty_books, out_dir):
    first_df = plans.correction_run(spark, faulty_books, out_dir, lists=["redate"])
    plans.correction_run(
        spark, faulty_books, out_dir, NEXT_DAY_SETTINGS, ["payment_term"]
    )
    plans.correction_run(
        spark, faulty_books, out_dir, NEXT_DAY_SETTINGS, ["payment_term", "post"]
    )
    assert_same_rows(
        plans.correction_run(spark, faulty_books, out_dir, lists=["redate"]), first_df
    )
    assert_same_rows(
        Books(spark, out_dir)["reports/correction_run"].selectExpr(
            "day(run_date)", "list_name"
        ),
        [(1, "redate"), (1, "redate"), (2, "payment_term"), (2, "post"), (2, "post")],
    )
    assert any(
        Path(out_dir).glob("reports/correction_run/*/run_date=2024-03-01/*.parquet")
    )


def test_correction_run_numbers_drafts_in_work_list_order(spark, make_books):
    draft = {"name": "/", "state": "draft"}
    data_dir = make_books(
        moves=[invoice(1, **draft), invoice(2, **draft), invoice(9, state="cancel")],
        work_lists=work_list_rows("post", "move_id", 2, 9, 1, 2)
        + work_list_rows("payment_term", "move_id", 9),
    )
    assert_same_rows(
        plans.correction_run(spark, data_dir).drop("run_date"),
        [
            (2, "state", "draft", "posted", "INV-J1/2023/00010", "post"),
            (2, "name", "/", "10", "INV-J1/2023/00010", "post"),
            (1, "state", "draft", "posted", "INV-J1/2023/00011", "post"),
            (1, "name", "/", "11", "INV-J1/2023/00011", "post"),
            (9, "invoice_payment_term_id", None, "1", "INV/2023/00009", "payment_term"),
        ],
    )


def test_work_lists_are_applied_in_given_order(spark, faulty_books):
    report_df = plans.correction_run(spark, faulty_books, lists=["post", "redate"])
    assert_same_rows(report_df.select("move_id", "field"), [(1, "state"), (1, "name")])
    with pytest.raises(ValueError, match="unknown correction lists"):
        plans.correction_run(spark, faulty_books, lists=["link"])


def test_crash_between_log_and_line_commits_causes_no_loss_or_duplicates(
    spark, faulty_books, out_dir, monkeypatch
):
    original_commit = Books.commit

    def commit_or_crash(books, writes, marks=None):
        if "order_lines" in writes:
            raise OSError("crash made up for the test")
        original_commit(books, writes, marks)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Books, "commit", commit_or_crash)
        plans.sync_delivered_qty(spark, faulty_books, out_dir)
    audit_log_df = Books(spark, out_dir)["qty_audit_log"]
    assert_same_rows(audit_log_df.select("order_line", "qty_delivered"), [(1, 0)])

    plans.sync_delivered_qty(spark, faulty_books, out_dir)
    books = Books(spark, out_dir)
    assert_same_rows(books["qty_audit_log"], audit_log_df)
    assert_same_rows(
        books["order_lines"].select("id", "qty_delivered"), [(1, 2), (2, 0)]
    )
