"""Tests for each credit note job on a few orders, with hand-computed expected rows."""

from decimal import Decimal

import pytest

from cuadre import plans, reports
from cuadre.sources.books import Books
from tests.comparison import assert_same_rows
from tests.rows import (
    GENERIC_PARTNER,
    credit_note,
    invoice,
    work_list_rows,
    market_order,
    order,
    order_line,
    payment,
    product,
    settlement,
)

# A unit costs 116 including tax. Orders 1 to 4 are refunded 2, 20, 21 and 1.5 units respectively.
UNIT_REFUNDS = {1: 232, 2: 2320, 3: 2436, 4: 174, 5: 116, 6: 116, 7: 116, 12: 116}


def global_invoice(id, order_ids, total=99_999, **columns):
    order_names = ", ".join(f"PV{order_id}" for order_id in order_ids)
    return invoice(
        id,
        order_names,
        total,
        **({"partner_id": 7, "partner_name": GENERIC_PARTNER} | columns),
    )


def read_note_lines(spark, out_dir):
    """Read new credit note lines as `(order, product, quantity, price, discount, order lines)`."""
    books = Books(spark, out_dir)
    notes_df = books["documents"].selectExpr("id AS move_id", "invoice_origin")
    return (
        books["move_lines"]
        .filter("on_document")
        .join(notes_df, "move_id")
        .select(
            "invoice_origin",
            "product_id",
            "quantity",
            "price_unit",
            "discount",
            "sale_line_ids",
        )
    )


@pytest.fixture
def partly_refunded(make_books):
    """Return a factory that writes a snapshot of partially refunded orders.

    Each order has 30 units of product 7 across two lines, plus shipping. Order 7 also has
    product 8. The first line by sequence is priced at 125 with a 20% discount. Order 5 has a
    draft credit note and order 6 has a cancelled one.
    """

    def write_snapshot(invoices, invoice_ids="[]"):
        lines = [order_line(700, 7, product_id=8)]
        for id in UNIT_REFUNDS:
            lines += [
                order_line(10 * id, id, quantity=20, sequence=2),
                order_line(
                    10 * id + 1,
                    id,
                    quantity=10,
                    price_unit=125,
                    discount=20,
                    sequence=1,
                ),
                order_line(10 * id + 2, id, product_id=1, price=0),
            ]
        return make_books(
            sale_orders=[
                order(id, 3480, invoice_ids=invoice_ids) for id in UNIT_REFUNDS
            ],
            order_lines=lines,
            products=[product(1), product(7), product(8)],
            moves=[
                *invoices,
                credit_note(95, "PV5"),
                credit_note(96, "PV6", state="cancel"),
            ],
            market_orders=[market_order(f"M{id}") for id in UNIT_REFUNDS],
            payments=[payment(f"M{id}", refund) for id, refund in UNIT_REFUNDS.items()],
            settlements=[
                settlement(f"M{id}", refund) for id, refund in UNIT_REFUNDS.items()
            ],
        )

    return write_snapshot


@pytest.fixture
def billed_alone(partly_refunded):
    """Invoice each order individually. Totals differ by 0.99 for order 1 and 1.00 for order 12."""
    totals = dict.fromkeys(UNIT_REFUNDS, 3480) | {1: "3480.99", 12: 3481}
    return partly_refunded(
        [invoice(id, f"PV{id}", total) for id, total in totals.items()]
    )


@pytest.fixture
def billed_together(partly_refunded):
    """Link all orders to one global invoice whose origin includes PV123 but not PV12."""
    return partly_refunded([global_invoice(50, [1, 2, 3, 4, 5, 6, 7, 123])], "[50, 51]")


def test_partial_payment_refunds(spark, billed_alone):
    assert_same_rows(
        reports.partial_payment_refunds(spark, billed_alone),
        [("PV1", 7, 232, 116, 2), ("PV2", 7, 2320, 116, 20)]
        + [(name, 7, 116, 116, 1) for name in ("PV5", "PV6", "PV7", "PV12")],
    )


def test_partial_individual_payments_divide_refund_by_quantity(
    spark, billed_alone, out_dir
):
    assert_same_rows(
        plans.credit_partial_individual_payments(spark, billed_alone, out_dir),
        [
            ("PV1", 7, 1, 2, "created", 11, 100, "03|uuid-1"),
            ("PV2", 7, 2, 20, "created", 21, 100, "03|uuid-2"),
            ("PV5", 7, 5, 1, "already_credited", None, None, None),
            ("PV6", 7, 6, 1, "created", 61, 100, "03|uuid-6"),
            ("PV7", 7, 7, 1, "created", 71, 100, "03|uuid-7"),
        ],
    )
    totals_df = Books(spark, out_dir)["documents"].select(
        "invoice_origin", "amount_total"
    )
    assert_same_rows(
        totals_df, [("PV1", 232), ("PV2", 2320), ("PV6", 116), ("PV7", 116)]
    )


def test_partial_global_payments(spark, billed_together, out_dir):
    assert_same_rows(
        plans.credit_partial_global_payments(spark, billed_together, out_dir),
        [
            ("PV1", 7, 50, 2, "created", 11, 125, "03|uuid-50"),
            ("PV2", 7, 50, 20, "created", 21, 125, "03|uuid-50"),
            ("PV5", 7, 50, 1, "already_credited", None, None, None),
            ("PV6", 7, 50, 1, "created", 61, 125, "03|uuid-50"),
            ("PV7", 7, 50, 1, "created", 71, 125, "03|uuid-50"),
            ("PV12", 7, 50, 1, "not_in_invoice", None, None, None),
        ],
    )
    assert_same_rows(
        read_note_lines(spark, out_dir),
        [
            ("PV1", 7, 2, 125, 0, [11]),
            ("PV2", 7, 20, 125, 0, [21]),
            ("PV6", 7, 1, 125, 0, [61]),
            ("PV7", 7, 1, 125, 0, [71]),
        ],
    )


def test_partial_individual_settlements(spark, billed_alone, out_dir):
    assert_same_rows(
        plans.credit_partial_individual_settlements(spark, billed_alone, out_dir),
        [
            ("PV1", 1, 7, 232, 2, "created", 125),
            ("PV2", 2, 7, 2320, 20, "created", 125),
            ("PV5", 5, 7, 116, 1, "already_credited", None),
            ("PV6", 6, 7, 116, 1, "created", 125),
        ],
    )
    assert_same_rows(
        read_note_lines(spark, out_dir),
        [
            ("PV1", 7, 2, 125, 0, [11]),
            ("PV2", 7, 20, 125, 0, [21]),
            ("PV6", 7, 1, 125, 0, [61]),
        ],
    )


def test_partial_global_settlements(spark, billed_together):
    assert_same_rows(
        plans.credit_partial_global_settlements(spark, billed_together),
        [
            ("PV1", 50, 7, 232, 2, "created", 125),
            ("PV2", 50, 7, 2320, 20, "created", 125),
            ("PV5", 50, 7, 116, 1, "already_credited", None),
            ("PV6", 50, 7, 116, 1, "created", 125),
            ("PV12", 50, 7, 116, 1, "not_in_invoice", None),
        ],
    )


def test_full_global_settlements(spark, make_books, out_dir):
    refunds = {
        1: "116.99",
        2: 117,
        3: 116,
        4: 116,
        5: 116,
        6: 116,
        7: 116,
        8: 116,
        12: 116,
    }
    invoice_ids_by_order = dict.fromkeys(refunds, "[50]") | {
        6: "[51]",
        7: "[52, 50]",
        8: "[53]",
    }
    data_dir = make_books(
        sale_orders=[
            order(id, invoice_ids=ids) for id, ids in invoice_ids_by_order.items()
        ],
        order_lines=[
            order_line(10, 1, quantity="1.5", price="0.03", qty_delivered=0),
            order_line(11, 1, product_id=8, price=200, discount=50),
        ],
        moves=[
            global_invoice(50, [1, 2, 3, 4, 5, 7, 123]),
            global_invoice(51, [6], total=117),
            invoice(52, "PV7", 999),
            global_invoice(
                53, [8], partner_name=GENERIC_PARTNER.lower(), cfdi_uuid=None
            ),
            credit_note(60, "PV3"),
            credit_note(61, "PV4", state="cancel"),
            credit_note(62, "PV5", state="cancel", name="rinv/1"),
        ],
        settlements=[settlement(f"M{id}", refund) for id, refund in refunds.items()],
    )
    ref = "Reversión de: INV/2023/00050"
    # Both tolerance checks are strict: a difference of exactly 1.00 counts as neither matching
    # the order total (PV2) nor differing from the invoice total (PV6).
    assert_same_rows(
        plans.credit_full_global_settlements(spark, data_dir, out_dir),
        [
            (
                "PV1",
                50,
                Decimal("116.99"),
                "created",
                ref,
                "03|uuid-50",
                Decimal("200.05"),
            ),
            ("PV3", 50, 116, "already_credited", None, None, None),
            ("PV4", 50, 116, "created", ref, "03|uuid-50", 0),
            ("PV8", 53, 116, "created", "Reversión de: INV/2023/00053", None, 0),
            ("PV12", 50, 116, "not_in_invoice", None, None, None),
        ],
    )
    assert_same_rows(
        read_note_lines(spark, out_dir),
        [
            ("PV1", 7, Decimal("1.5"), Decimal("0.03"), 0, [10]),
            ("PV1", 8, 1, 200, 0, [11]),
        ],
    )


def test_credit_global_second_profile(spark, make_books):
    order_ids = (1, 2, 3, 12)
    data_dir = make_books(
        sale_orders=[order(id, invoice_ids="[50]", team_id=4) for id in order_ids],
        moves=[
            global_invoice(50, [1, 2, 3, 123], usage="S01", payment_method_id=9),
            credit_note(60, "PV3", state="cancel"),
        ],
        market_orders=[market_order(f"M{id}") for id in order_ids],
        payments=[payment(f"M{id}", 116) for id in order_ids],
        settlements=[settlement(f"M{id}", 116) for id in (1, 2, 3)],
        work_lists=work_list_rows("refund_deny", "so_name", "PV2", "pv1", " PV1"),
    )
    null_fields = (None,) * 4
    assert_same_rows(
        plans.credit_global_second_profile(spark, data_dir),
        [
            ("payments", "PV1", 50, "created", "G02", "01|uuid-50", 9, 4),
            ("settlements", "PV1", 50, "already_credited", *null_fields),
            ("settlements", "PV2", 50, "created", "S01", None, None, None),
            ("payments", "PV3", 50, "already_credited", *null_fields),
            ("settlements", "PV3", 50, "already_credited", *null_fields),
            ("payments", "PV12", 50, "not_in_invoice", *null_fields),
        ],
    )
