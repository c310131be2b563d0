"""Tests for each report on small inputs against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from cuadre import Period, Settings, plans, reports
from tests.comparison import assert_same_rows
from tests.rows import (
    GENERIC_PARTNER,
    credit_note,
    fiscal_doc,
    invoice,
    work_list_rows,
    market_order,
    move_line,
    order,
    order_line,
    payment,
    product,
    settlement,
    shipment,
)

JUNE = date(2023, 6, 1)


def may_datetime(day):
    return datetime(2023, 5, day)


def test_order_refund_totals(spark, make_books):
    data_dir = make_books(
        sale_orders=[order(1, pack_id="P"), order(2, pack_id="P"), order(3)],
        market_orders=[market_order("M1"), market_order("M1"), market_order("x", "P")],
        payments=[payment("M1", 10, None), payment("x", 50, 5, "2024-01-31 23:59:59")],
        settlements=[
            *(
                settlement("M3", 7, day)
                for day in ("1/6/2023", "02/07/2023", "1/2/2024")
            ),
            settlement("M3", 7, "31/6/2023"),
            settlement("M3", -3),
        ],
        moves=[
            credit_note(1, "PV1"),
            credit_note(2, "PV3", name="RINV/1", state="cancel"),
        ],
    )
    assert_same_rows(
        reports.order_refund_totals(spark, data_dir),
        [
            ("PV1", "payments", "order", 20, 45, JUNE, False, True),
            ("PV2", "payments", "pack", 50, 45, date(2024, 1, 31), False, False),
            ("PV3", "settlements", "order", 14, 14, date(2023, 7, 2), True, False),
        ],
    )


def test_payment_refunds_by_sku(spark, make_books):
    data_dir = make_books(
        market_orders=[
            market_order("a", sku_unit_price=10),
            market_order("b", "P", None, sku_unit_price=0),
            market_order("c", "P", None),
            market_order("d", None),
        ],
        payments=[
            payment("a", 20),
            payment("a", 30, 4),
            *(payment(id, 5, None) for id in "bcde"),
        ],
    )
    refund_time = datetime(2023, 6, 1)
    assert_same_rows(
        reports.payment_refunds_by_sku(spark, data_dir),
        [
            ("order", "a", "SKU7", refund_time, 50, 50, 4, 2.5, 3),
            ("pack", "P", None, refund_time, 10, 10, None, None, None),
        ],
    )


def test_refunds_by_status(spark, make_books):
    duplicates = [payment("a", 5, time=None, pay_status="refunded")] * 2
    other_payments = [
        payment("a", 1, pay_status="Refunded", paid_amt=None),
        payment("a", 0),
    ]
    assert_same_rows(
        reports.refunds_by_status(
            spark, make_books(payments=duplicates + other_payments)
        ),
        [("a", None, "refunded", 2, 10, 10), ("a", None, "Refunded", 1, None, 1)],
    )


def test_orphan_refunds(spark, make_books):
    packs = {"M1": "None", "in": "P", "out": "Q", "lost": None, "M2": "Q"}
    data_dir = make_books(
        sale_orders=[order(1, pack_id="P"), order(2), order(3)],
        market_orders=[market_order(*entry) for entry in packs.items()] * 2,
        payments=[payment(id, 5) for id in [*packs, "out", "M3"]],
        settlements=[settlement(id, 7) for id in ("M3", "x", None)]
        + [settlement("y", -7)],
    )
    assert_same_rows(
        reports.orphan_refunds(spark, data_dir),
        [
            ("payments", "out", 2, 10, "no_sale_order"),
            ("payments", "M2", 1, 5, "no_sale_order"),
            ("payments", "lost", 1, 5, "null_pack"),
            ("payments", "M3", 1, 5, "no_market_order"),
            ("settlements", "x", 1, 7, "no_sale_order"),
        ],
    )


def test_feed_repeat_inflation(spark, make_books):
    data_dir = make_books(
        market_orders=[market_order(id) for id in "aab"] + [market_order("b", None)],
        payments=[payment("a", 5, None)] * 2 + [payment("a", 1), payment("b", 9)],
    )
    assert_same_rows(
        reports.feed_repeat_inflation(spark, data_dir), [("a", 3, 2, 2, 6, 22, 16)]
    )


def test_unmatched_refunds(spark, make_books):
    refunds = {1: 116, 2: "116.99", 3: 117, 4: "117.01", 5: 50, 6: 116, 7: 50}
    data_dir = make_books(
        sale_orders=[order(id, invoice_count=int(id > 1)) for id in refunds],
        settlements=[settlement(f"M{id}", refund) for id, refund in refunds.items()],
        moves=[invoice(6, "PV6"), credit_note(7, "PV7")],
    )
    assert_same_rows(
        reports.unmatched_refunds(spark, data_dir),
        [
            ("PV1", "settlements", 116, 116, "not_invoiced"),
            ("PV2", "settlements", Decimal("116.99"), 116, "invoice_mismatch"),
            ("PV3", "settlements", 117, 116, "borderline"),
            ("PV4", "settlements", Decimal("117.01"), 116, "over_refunded"),
            ("PV5", "settlements", 50, 116, "unexplained_partial"),
        ],
    )


def test_uncredited_refund_ageing(spark, make_books):
    # These dates are 60, 61, 90, 91, 180, 181 and 181 days before 1 March 2024.
    dates = [
        "1/1/2024",
        "31/12/2023",
        "2/12/2023",
        "1/12/2023",
        "3/9/2023",
        "2/9/2023",
        "2/9/2023",
    ]
    data_dir = make_books(
        sale_orders=[order(id) for id in range(7)],
        settlements=[settlement(f"M{id}", 10, day) for id, day in enumerate(dates)],
        moves=[
            credit_note(1, "PV1", name="RINV/1", state="cancel"),
            credit_note(2, "PV6"),
        ],
    )
    assert_same_rows(
        reports.uncredited_refund_ageing(spark, data_dir),
        [
            ("settlements", None, "0-60", 1, 10, date(2024, 1, 1), 0),
            ("settlements", None, "61-90", 2, 20, date(2023, 12, 2), 1),
            ("settlements", None, "91-180", 2, 20, date(2023, 9, 3), 0),
            ("settlements", None, "181+", 1, 10, date(2023, 9, 2), 0),
        ],
    )


def test_global_invoice_refunded_orders(spark, make_books):
    invoice_ids_by_order = {1: "[10]", 2: "[11]", 3: "[11, 10]", 4: "[10]", 5: "[12]"}
    data_dir = make_books(
        sale_orders=[
            order(id, invoice_ids=ids) for id, ids in invoice_ids_by_order.items()
        ],
        moves=[
            *(invoice(id, partner_name=GENERIC_PARTNER) for id in (10, 11)),
            invoice(12, partner_name="PUBLICO EN GENERAL"),
            credit_note(13, "PV4", name="RINV/1"),
        ],
        fiscal_docs=[fiscal_doc(uuid) for uuid in ("UUID-10", "uuid-10", "uuid-12")],
        payments=[
            payment(f"M{id}", 3, time="2020-01-01") for id in invoice_ids_by_order
        ]
        * 2,
    )
    actual = reports.global_invoice_refunded_orders(spark, data_dir)
    assert_same_rows(actual, [("PV1", 10, "INV/2023/00010", 2, 6)])


def test_credit_refund_mismatches(spark, make_books):
    data_dir = make_books(
        sale_orders=[order(id) for id in (1, 2, 3, 4)],
        market_orders=[market_order(f"M{id}") for id in (1, 2, 3, 4)],
        payments=[payment(f"M{id}", 100, shipping=20) for id in (1, 2, 3, 4)],
        moves=[
            *(
                credit_note(*note)
                for note in [(1, "PV1", 100), (2, "PV2", 80), (3, "PV3", 49)]
            ),
            credit_note(4, "PV3", 50),
            credit_note(5, "PV4", 5, state="cancel"),
        ],
    )
    actual = reports.credit_refund_mismatches(spark, data_dir)
    assert_same_rows(actual, [("PV3", 100, 80, 2, 99, 1)])


def test_product_refund_rates(spark, make_books):
    order_product_pairs = [
        (1, 7),
        (1, 7),
        (2, 7),
        (2, 8),
        (3, 9),
        (4, 7),
        (1, 1),
        (2, 10),
    ]
    data_dir = make_books(
        sale_orders=[
            order(1),
            order(2),
            order(3, pack_id="P"),
            order(4, state="cancel"),
        ],
        order_lines=[
            order_line(id, *pair) for id, pair in enumerate(order_product_pairs)
        ],
        products=[product(id, category="Lamps") for id in (1, 7, 8, 9)] + [product(10)],
        market_orders=[market_order("x", "P")],
        payments=[payment("x", 1)],
        settlements=[
            settlement("M1", 1, "never"),
            settlement("M2", -1),
            settlement("M4", 1),
        ],
    )
    assert_same_rows(
        reports.product_refund_rates(spark, data_dir),
        [
            (9, "Lamps", 1, 1, 1.0, 1),
            (7, "Lamps", 2, 1, 0.5, 2),
            (8, "Lamps", 1, 0, 0.0, 3),
            (10, None, 1, 0, 0.0, 1),
        ],
    )


def test_refund_unit_combinations(spark, make_books):
    # Including tax, product 7 has two units at 116 each and product 8 has three units at 58 each.
    data_dir = make_books(
        sale_orders=[order(id, 406) for id in (1, 2)],
        order_lines=[order_line(id, id, 7, 2, 100) for id in (1, 2)]
        + [order_line(10 + id, id, 8, 3, 50) for id in (1, 2)],
        settlements=[settlement("M1", "231.50"), settlement("M2", 233)],
    )
    amount_diff = Decimal("-0.50")
    assert_same_rows(
        reports.refund_unit_combinations(spark, data_dir),
        [("PV1", 7, 2, None, 0, amount_diff, 2), ("PV1", 7, 1, 8, 2, amount_diff, 2)],
    )


def test_sku_unit_prices(spark, make_books):
    lines = [(1, 7, 1, 100), (1, 7, 2, 50), (1, 1, 1, 9), (1, None, 1, 9)]
    lines += [(2, 7, 0, 5), (2, 8, 1, 5)]
    data_dir = make_books(
        order_lines=[order_line(id, *line) for id, line in enumerate(lines)],
        products=[product(7)],
    )
    assert_same_rows(
        reports.sku_unit_prices(spark, data_dir),
        [
            (1, 7, "SKU7", 3, Decimal("77.33"), True),
            (2, 7, "SKU7", 0, None, False),
            (2, 8, None, 1, Decimal("5.80"), False),
        ],
    )


def test_orders_without_fiscal_doc(spark, make_books):
    data_dir = make_books(
        order_xref=[
            *(
                shipment(f"PV{id}", f"F{id}", f"2024-01-0{9 - id}")
                for id in (1, 2, 3, 4, 4)
            ),
            shipment("PV1", "F1", "2024-02-01"),
            shipment("PV5", None, "2024-01-01", out_timestamp_local=None),
            shipment("PV6", team_name="Counter"),
        ],
        fiscal_docs=[
            fiscal_doc("a", "F1", "2023-12-01"),
            fiscal_doc("b", "F2", "2023-11-30"),
            fiscal_doc("c", "F3", "2024-01-31"),
            fiscal_doc("d", "F4", "2024-01-05", series="LQ"),
            fiscal_doc("e", None, "2024-01-05"),
        ],
    )
    assert_same_rows(
        reports.orders_without_fiscal_doc(spark, data_dir),
        [
            (202401, "PV4", datetime(2024, 1, 5), 1),
            (202401, "PV2", datetime(2024, 1, 7), 2),
            (202401, "PV5", None, 3),
            (202402, "PV1", datetime(2024, 2, 1), 1),
        ],
    )


def test_oldest_uninvoiced_shipments(spark, make_books):
    other_orders = [order(1), order(2, invoice_count=1), order(3, state="sale")]
    data_dir = make_books(
        sale_orders=[order(id, team_id=4) for id in range(9, 20)] + other_orders,
        order_xref=[shipment(f"PV{id}", time="2024-02-28 23:00") for id in range(20)]
        + [shipment("PV1", time="2024-02-01"), shipment("PV1", time=None)],
    )
    # PV9 sorts lexicographically after PV19, so it ranks 11th in its team and is excluded.
    tied_rows = [
        (4, id - 9, f"PV{id}", datetime(2024, 2, 28, 23), 116, 2)
        for id in range(10, 20)
    ]
    assert_same_rows(
        reports.oldest_uninvoiced_shipments(spark, data_dir),
        [*tied_rows, (None, 1, "PV1", datetime(2024, 2, 1), 116, 29)],
    )


def test_unbilled_backlog_daily(spark, make_books):
    data_dir = make_books(
        sale_orders=[
            order(1, 1, date_order="2023-04-01", invoice_ids="[11, 10]"),
            order(2, 10, date_order="2023-05-02 23:00", invoice_ids="[11]"),
            order(3, 100, date_order="2023-05-04", invoice_ids="[10]", team_id=4),
            order(4, 1000, state="cancel"),
        ],
        moves=[invoice(10, invoice_date="2023-05-03"), invoice(11, state="draft")],
    )
    settings = Settings(date(2023, 5, 4), Period(date(2023, 5, 1), date(2023, 5, 2)))
    days = [date(2023, 5, day) for day in (1, 2, 3)]
    assert_same_rows(
        reports.unbilled_backlog_daily(spark, data_dir, settings),
        [(None, days[0], 1, 1), (None, days[1], 2, 11), (None, days[2], 1, 10)]
        + [(4, day, 0, 0) for day in days],
    )


def test_order_line_billing_balance(spark, make_books):
    data_dir = make_books(
        order_lines=[order_line(id, 9, quantity=2) for id in (1, 2, 3)]
        + [order_line(4, 9, None)],
        moves=[
            invoice(1),
            invoice(2),
            credit_note(3, state="posted"),
            invoice(4, state="draft"),
        ],
        move_lines=[
            move_line(1, 1, 2, sale_line_ids=[1, 2, 2]),
            move_line(2, 2, 1, sale_line_ids=[1, 2]),
            move_line(3, 3, 1, sale_line_ids=[2]),
            move_line(4, 4, 2, sale_line_ids=[3]),
            move_line(5, 1, 2, sale_line_ids=[3], on_document=False),
        ],
    )
    assert_same_rows(
        reports.order_line_billing_balance(spark, data_dir),
        [(1, 9, 2, 2, 3, 0, 2, "overbilled"), (3, 9, 2, 2, 0, 0, 0, "underbilled")],
    )


def test_fiscal_docs_per_order_and_invoice_worklist(spark, make_books):
    per_unit_fields = {
        "channel": "Bodrexa",
        "team_name": "bodrexa",
        "channel_order_reference": "R",
    }
    data_dir = make_books(
        sale_orders=[
            order(10, invoice_count=1, **per_unit_fields),
            order(9, **per_unit_fields),
        ],
        order_xref=[shipment("PV10", "R"), shipment("PV5", "X")],
        fiscal_docs=[
            *(
                fiscal_doc(uuid, "R", may_datetime(day))
                for uuid, day in [("b", 3), ("B", 9), ("a", 4)]
            ),
            fiscal_doc("c", "L", may_datetime(5)),
        ],
        work_lists=[
            {"list_name": "folio_bridge", "marketplace_order_id": "X", "folio": "L"},
            *work_list_rows("reinvoice", "folio", "R"),
        ],
    )
    expected_docs = [("B", may_datetime(3)), ("A", may_datetime(4))]
    assert_same_rows(
        reports.fiscal_docs_per_order(spark, data_dir),
        [(route, "PV10", 2, expected_docs) for route in ("direct", "xref")]
        + [("bridge", "PV5", 1, [("C", may_datetime(5))])],
    )
    assert_same_rows(
        reports.fiscal_invoice_worklist(spark, data_dir),
        [
            ("per_unit", "PV10", 2, may_datetime(3), "already_invoiced"),
            ("reinvoice", "PV10", 2, may_datetime(3), "eligible"),
            ("bridge", "PV5", 1, may_datetime(5), "order_missing"),
        ],
    )


def test_fiscal_ledger_reconciliation(spark, make_books):
    moves = [("a", "116.99"), ("b", 117), ("c", 1), ("C", 2), ("x", 3)]
    data_dir = make_books(
        fiscal_docs=[
            *map(fiscal_doc, "Abcde"),
            fiscal_doc("a", None, may_datetime(9), total=1),
        ],
        moves=[
            invoice(id, None, total, cfdi_uuid=uuid)
            for id, (uuid, total) in enumerate(moves)
        ]
        + [invoice(9, cfdi_uuid="d", state="cancel")],
    )
    assert_same_rows(
        reports.fiscal_ledger_reconciliation(spark, data_dir),
        [
            ("A", 116, 1, 0, Decimal("116.99"), "matched"),
            ("B", 116, 1, 1, 117, "amount_differs"),
            ("C", 116, 2, 2, 1, "uuid_reused"),
            ("D", 116, 0, None, None, "cancelled_in_books"),
            ("E", 116, 0, None, None, "not_in_books"),
            ("X", None, 1, 4, 3, "not_in_registry"),
        ],
    )


def test_invoice_date_drift(spark, make_books):
    dates = {1: "2023-05-02", 2: "2024-05-03", 3: "2023-05-03", 4: None}
    accounts = [None, "401.01 Sales", "107.05.01 Transit", "501-001-001 Cost"]
    data_dir = make_books(
        moves=[invoice(id, invoice_date=day) for id, day in dates.items()],
        fiscal_docs=[
            fiscal_doc(f"UUID-{id}", None, may_datetime(day))
            for id in dates
            for day in (3, 9)
        ],
        move_lines=[
            move_line(id, 1, account_name=name) for id, name in enumerate(accounts)
        ]
        + [move_line(9, 1, date="2023-05-03")],
    )
    issue_date = date(2023, 5, 3)
    assert_same_rows(
        reports.invoice_date_drift(spark, data_dir),
        [
            (1, date(2023, 5, 2), issue_date, -1, False, 2),
            (2, date(2024, 5, 3), issue_date, 366, True, 0),
        ],
    )


def test_stuck_e_invoices(spark, make_books):
    edi_fields = {
        "attachments": [
            {"id": 4, "res_model": "other"},
            {"id": 5, "res_model": "account.move"},
        ],
        "edi_records": [{"id": id, "edi_format_name": "CFDI (3.3)"} for id in (6, 7)],
    }
    data_dir = make_books(
        moves=[
            *(invoice(id, **edi_fields) for id in (1, 2)),
            invoice(3, edi_state="sent", **edi_fields),
            invoice(4, state="draft", **edi_fields),
            invoice(5),
        ],
        work_lists=work_list_rows("repair_edi", "move_id", 2, 2, 3),
    )
    assert_same_rows(
        reports.stuck_e_invoices(spark, data_dir), [(1, 5, 2, False), (2, 5, 2, True)]
    )


def test_monthly_billing_summary(spark, make_books):
    moves = [
        invoice(1),
        invoice(2, total=232, partner_name=GENERIC_PARTNER.lower()),
        credit_note(3, total=58, state="posted"),
        credit_note(4, state="posted", invoice_date="2023-09-30", team_id=4),
        *(
            invoice(5, state="draft"),
            invoice(6, invoice_date=None),
            invoice(7, move_type="entry"),
        ),
    ]
    assert_same_rows(
        reports.monthly_billing_summary(spark, make_books(moves=moves)),
        [
            (202305, None, "mayo", 2, 1, 348, 232, 58, 250, 40),
            (202309, 4, "septiembre", 0, 1, 0, 0, 116, -100, -16),
        ],
    )


def test_document_number_gaps(spark, make_books):
    names = ["INV/2023/002", "INV/2024/2", "INV/2024/6", "INV/2024/7", "/", "INV/9a"]
    moves = [invoice(id, name=name) for id, name in enumerate(names)] + [
        invoice(40, journal_id=2)
    ]
    assert_same_rows(
        reports.document_number_gaps(spark, make_books(moves=moves)),
        [(1, "out_invoice", 2, 2, "repeat", 2), (1, "out_invoice", 3, 5, "gap", 3)],
    )


def test_account_month_balances(spark, make_books):
    lines = [(1, 10, "05"), (1, -3, "05"), (2, 1, "05"), (2, -20, "07"), (3, 99, "07")]
    data_dir = make_books(
        moves=[invoice(1), invoice(2), invoice(3, state="draft")],
        move_lines=[
            move_line(
                id,
                move_id,
                account_name=f"401 {id}",
                balance=amount,
                date=f"2023-{month}-01",
            )
            for id, (move_id, amount, month) in enumerate(lines)
        ]
        + [move_line(9, 1, balance=5)],
    )
    assert_same_rows(
        reports.account_month_balances(spark, data_dir),
        [("401", 202305, 3, 2, 11, 3, 8), ("401", 202307, 1, 1, 0, 20, -12)],
    )


def test_split_list_batches(spark, make_books):
    rows = (
        work_list_rows("a", "folio", "x", None)
        + work_list_rows("b", "folio", "y")
        + work_list_rows("a", "folio", "x")
    )
    assert_same_rows(
        plans.split_list_batches(
            spark, make_books(work_lists=rows), Settings(batch_size=2)
        ),
        [
            (10, "a", 1, 1, 2),
            (20, "a", 1, 2, 2),
            (40, "a", 2, 1, 1),
            (30, "b", 1, 1, 1),
        ],
    )
