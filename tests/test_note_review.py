"""Tests for the credit note review against hand-computed results."""

from decimal import Decimal

from cuadre.reports import credit_note_review
from tests.comparison import assert_same_rows
from tests.rows import credit_note, invoice


def reversal_note(id, invoice_id, order_name, total, **columns):
    """Build a draft credit note that reverses an invoice and references its UUID."""
    defaults = {"reversed_entry_id": invoice_id, "origin": f"03|UUID-{invoice_id}"}
    return credit_note(id, order_name, total, **(defaults | columns))


def test_review_reports_findings_and_remaining_invoice_balance(
    spark, make_books, as_if_large
):
    data_dir = make_books(
        moves=[
            invoice(1, "PV123, PV2,PV3,", 100),
            invoice(2, None, 10, state="cancel", cfdi_uuid=None),
            invoice(3, "PV9", 10, partner_id=None),
            reversal_note(10, 1, "PV2", 60, state="posted"),
            reversal_note(11, 1, "PV2", 500, state="cancel"),
            reversal_note(12, 1, "PV3", 41, origin="01|uuid-1"),
            reversal_note(13, 1, "PV12", "0.01"),
            reversal_note(14, 2, "PV5", 12, partner_id=None),
            reversal_note(15, 3, "PV9", 4, partner_id=None, origin="04|uuid-3"),
            reversal_note(16, 10, "PV2", 1),
            reversal_note(17, None, "PV2", 1),
        ]
    )
    all_findings = [
        "invoice_not_posted",
        "not_in_invoice",
        "other_customer",
        "wrong_relation",
        "invoice_exceeded",
    ]
    assert_same_rows(
        credit_note_review(spark, data_dir),
        [
            (10, "posted", 1, 40, []),
            (12, "draft", 1, -1, []),
            (13, "draft", 1, Decimal("-1.01"), ["not_in_invoice", "invoice_exceeded"]),
            (14, "draft", 2, -2, all_findings),
            (15, "draft", 3, 6, ["wrong_relation"]),
            (16, "draft", None, None, ["no_invoice"]),
            (17, "draft", None, None, ["no_invoice"]),
        ],
    )


def test_review_is_empty_without_credit_notes(spark, make_books):
    assert credit_note_review(spark, make_books(moves=[invoice(1)])).isEmpty()
