"""Tests for reconciling payments with invoice lines against hand-computed results."""

from cuadre import reports
from tests.comparison import assert_same_rows
from tests.rows import invoice, market_order, move_line, order, order_line, payment


def test_deduplicates_payments_and_allocates_invoice_lines_to_orders(spark, make_books):
    def make_payment(order_id, amount, **columns):
        return payment(order_id, None, paid_amt=amount, **columns)

    data_dir = make_books(
        sale_orders=[
            *map(order, (1, 2, 3, 4)),
            *(order(id, pack_id="P") for id in (5, 6)),
            order(7, channel_order_id="M1", pack_id="None"),
        ],
        order_lines=[order_line(10, 1), order_line(20, 2), order_line(90, 99)],
        market_orders=[
            *(market_order(id, "P") for id in ("a", "a", "b", "M2")),
            market_order("c"),
        ],
        payments=[
            *[make_payment("M1", 116)] * 2,
            make_payment("M1", 500, pay_status="rejected"),
            make_payment("M2", 262, shipping=30),
            make_payment("M3", 115, refunded_amt=15),
            make_payment("M4", None),
            *(make_payment(id, 100) for id in ("a", "b", "c")),
        ],
        moves=[
            invoice(1, "PV1, PV2, PV4"),
            invoice(2, "PV3"),
            invoice(3, "PV4", state="draft"),
            invoice(4, "PV5"),
        ],
        move_lines=[
            move_line(1, 1, sale_line_ids=[10, 20]),
            move_line(2, 1, sale_line_ids=[20]),
            move_line(3, 1),
            move_line(4, 2, sale_line_ids=[20]),
            move_line(5, 2, sale_line_ids=[90]),
            move_line(6, 2, on_document=False),
            move_line(7, 3),
            move_line(8, 4),
        ],
    )
    assert_same_rows(
        reports.payment_billing_reconciliation(spark, data_dir),
        [
            ("PV1", 116, 0, 0, 116, 1, "matched"),
            ("PV2", 262, 30, 0, 232, 2, "matched"),
            ("PV3", 115, 0, 15, 116, 1, "overbilled"),
            ("PV4", 0, 0, 0, 0, 0, "not_invoiced"),
            ("PV5", 200, 0, 0, 116, 1, "underbilled"),
        ],
    )
