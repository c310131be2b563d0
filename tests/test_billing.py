"""Tests for the invoices written by the billing jobs."""

import base64
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cuadre import Settings, plans, reports
from cuadre.invoicing.pairing import build_unit_items
from cuadre.ledger import origins
from cuadre.sources.books import Books
from tests.comparison import assert_same_rows
from tests.rows import (
    GENERIC_PARTNER,
    folder_file,
    fiscal_doc,
    invoice,
    work_list_rows,
    order,
    order_line,
    shipment,
)

NEXT_DAY_SETTINGS = Settings(run_date=date(2024, 3, 2))


@pytest.fixture
def documented_books(make_books):
    """Create a three-line, four-unit order with three fiscal documents matched by every route."""
    header = {"partner_id": 51, "team_id": 3, "currency_id": 33, "payment_term_id": 4}
    return make_books(
        sale_orders=[order(1, channel="Bodrexa", team_name="BODREXA", **header)],
        order_lines=[
            order_line(10, 1, product_id=7, quantity=2, price=100),
            order_line(11, 1, product_id=8, quantity=1, price=50, discount=10),
            order_line(12, 1, product_id=7, quantity=1, price=100),
        ],
        moves=[invoice(41, attachments=[{"id": 70}], edi_records=[{"id": 80}])],
        fiscal_docs=[
            fiscal_doc("aa", "R1", "2023-05-03"),
            fiscal_doc("AA", "R1", "2023-05-09"),
            fiscal_doc("bb", "R1", "2023-05-04"),
            fiscal_doc("cc", "R1", "2023-05-05"),
        ],
        folder_files=[
            folder_file("xml/1/aa.xml", b"old"),
            folder_file("xml/2/AA.XML", b"new"),
            folder_file("bb.xml"),
        ],
        order_xref=[shipment("PV1", "R1")],
        work_lists=[
            {"list_name": "folio_bridge", "marketplace_order_id": "R1", "folio": "R1"},
            *work_list_rows("reinvoice", "folio", "R1"),
        ],
    )


def test_per_unit_invoicing_posts_invoices_with_attachments(
    spark, documented_books, out_dir
):
    result_df = plans.invoice_per_unit(spark, documented_books, out_dir)
    assert_same_rows(
        result_df.select("ordinal", "outcome", "order_line_id", "uuid"),
        [
            (1, "created", 10, "AA"),
            (2, "created", 10, "BB"),
            (3, "file_missing", 11, "CC"),
            (4, "no_fiscal_doc", 12, None),
        ],
    )
    books = Books(spark, out_dir)
    assert_same_rows(
        books["moves"]
        .filter("id > 41")
        .select("id", "name", "cfdi_uuid", "invoice_date"),
        [
            (42, "INV-J1/2023/00042", "AA", date(2023, 5, 3)),
            (43, "INV-J1/2023/00043", "BB", date(2023, 5, 4)),
        ],
    )
    document = books["documents"].filter("id = 42").first()
    assert (document.state, document.journal_id, document.invoice_payment_term_id) == (
        "posted",
        1,
        1,
    )
    assert (document.partner_id, document.team_id, document.currency_id) == (51, 3, 33)
    assert document.attachments == [(71, "AA.XML", "account.move")]
    assert document.edi_records == [(81, 2, "CFDI (3.3)", 71, "sent")]
    assert_same_rows(
        books["attachments"].filter("res_id = 42"),
        [(71, "AA.XML", "account.move", 42, base64.b64encode(b"new").decode())],
    )
    assert_same_rows(
        books["move_lines"]
        .filter("move_id = 42")
        .select("on_document", "quantity", "balance"),
        [(True, 1, -100), (False, 1, -16), (False, 1, 116)],
    )
    assert_same_rows(books["messages"].select("move_id"), [(42,), (43,)])
    assert_same_rows(
        books["sale_orders"].select("invoice_ids", "invoice_count"), [("[42, 43]", 2)]
    )

    rerun_df = plans.invoice_per_unit(
        spark, documented_books, out_dir, NEXT_DAY_SETTINGS
    )
    assert_same_rows(rerun_df.select("ordinal", "outcome"), [(0, "already_invoiced")])


def test_reinvoicing_does_not_reuse_fiscal_documents(spark, documented_books, out_dir):
    plans.reinvoice_per_unit(spark, documented_books, out_dir)
    rerun_df = plans.reinvoice_per_unit(
        spark, documented_books, out_dir, NEXT_DAY_SETTINGS
    )
    assert_same_rows(
        rerun_df.filter("ordinal <= 2").select("outcome"), [("already_invoiced",)] * 2
    )
    assert_same_rows(
        Books(spark, out_dir)["documents"].select(
            "cfdi_uuid", "invoice_payment_term_id"
        ),
        [("AA", 4), ("BB", 4)],
    )


@pytest.mark.parametrize(
    ("job", "billed"),
    [
        (plans.invoice_per_order, [(42, [10], 2), (42, [11], 1), (42, [12], 1)]),
        (plans.invoice_per_sku, [(42, [10], 2), (43, [11], 1), (42, [12], 1)]),
    ],
)
def test_assigns_order_lines_to_correct_invoice(
    spark, documented_books, out_dir, job, billed
):
    job(spark, documented_books, out_dir)
    lines_df = Books(spark, out_dir)["move_lines"].filter("on_document")
    assert_same_rows(lines_df.select("move_id", "sale_line_ids", "quantity"), billed)


@pytest.mark.parametrize(
    ("key", "routes"), [("R1", ["per_unit", "bridge"]), ("R2", [])]
)
def test_key_lists_filter_routes(spark, documented_books, make_books, key, routes):
    bridge_row = {
        "list_name": "folio_bridge",
        "marketplace_order_id": "R1",
        "folio": "R1",
    }
    key_rows = work_list_rows("folios", "folio", key) + work_list_rows(
        "ids", "marketplace_order_id", key
    )
    make_books(work_lists=[bridge_row, *key_rows])
    settings = Settings(per_unit_list="folios", bridge_list="ids")
    worklist_df = reports.fiscal_invoice_worklist(spark, documented_books, settings)
    assert_same_rows(worklist_df.select("route"), [(route,) for route in routes])


@pytest.fixture
def shipped_books(make_books):
    """Create five single-line orders, shipped and listed in descending ID order."""
    ids = range(5, 0, -1)
    return make_books(
        sale_orders=[order(id) for id in ids],
        order_lines=[order_line(id, id) for id in ids],
        order_xref=[shipment(f"PV{id}", time=f"2023-05-0{9 - id}") for id in ids],
        work_lists=work_list_rows(
            "global_invoice", "so_name", *(f"PV{id}" for id in ids), "PV5", "PV9"
        ),
    )


def test_global_invoice_bills_each_listed_order_once(spark, shipped_books, out_dir):
    plans.invoice_global(spark, shipped_books, out_dir)
    rerun_df = plans.invoice_global(spark, shipped_books, out_dir, NEXT_DAY_SETTINGS)

    books = Books(spark, out_dir)
    assert_same_rows(
        books["moves"].select(
            "state", "partner_name", "invoice_origin", "amount_total"
        ),
        [("draft", GENERIC_PARTNER, "PV5, PV4, PV3, PV2, PV1", 580)],
    )
    assert "PV5, PV4, PV3, PV2, PV1" in books["messages"].first().body
    assert_same_rows(books["sale_orders"].select("invoice_ids"), [("[1]",)] * 5)
    outcome_counts = dict(rerun_df.groupBy("outcome").count().collect())
    assert outcome_counts == {"already_invoiced": 5, "order_missing": 1}


def test_long_origin_list_is_not_truncated_in_header_or_message(
    spark, make_books, out_dir
):
    ids = range(100_050, 0, -1)
    names = [f"PV{id}" for id in ids]
    line_defaults = {"qty_delivered": 1, "price_unit": 1}
    data_dir = make_books(
        sale_orders=[{"id": id, "name": f"PV{id}", "state": "done"} for id in ids],
        order_lines=[{"id": id, "order_id": id} | line_defaults for id in ids],
        work_lists=work_list_rows("global_invoice", "so_name", *names),
    )
    plans.invoice_global(spark, data_dir, out_dir)
    books = Books(spark, out_dir)
    (move,), (document,), (message,) = (
        books[table].collect() for table in ("moves", "documents", "messages")
    )
    assert (
        move.invoice_origin.split(", ") == document.invoice_origin.split(", ") == names
    )
    assert (
        message.order_count == len(names)
        and message.body.count(move.invoice_origin) == 1
    )


def test_job_fails_when_origin_exceeds_size_limit(
    spark, shipped_books, out_dir, monkeypatch
):
    monkeypatch.setattr(origins, "_MAX_ORIGIN_BYTES", 20)
    with pytest.raises(PySparkException, match="invoice_global_batches"):
        plans.invoice_global(spark, shipped_books, out_dir)
    assert "documents" not in Books(spark, shipped_books, out_dir)


def test_order_with_null_state_is_not_billed(spark, make_books):
    data_dir = make_books(
        sale_orders=[order(1, state=None)],
        order_lines=[order_line(1, 1)],
        work_lists=work_list_rows("global_invoice", "so_name", "PV1"),
    )
    assert_same_rows(
        plans.invoice_global(spark, data_dir).select("outcome"), [("wrong_state",)]
    )


def test_large_quantity_line_is_exploded_across_partitions(spark, make_books):
    lines = [
        order_line(1, 1, quantity=5),
        order_line(2, 1, quantity=3_000_000),
        order_line(3, 1),
    ]
    units_df = build_unit_items(
        Books(spark, make_books(order_lines=lines))["order_lines"]
    )
    partition_sizes = [
        count for _, count in units_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 1_000_000
    ordinal_stats_df = units_df.groupBy("order_line_id").agg(
        *(f("ordinal") for f in (F.min, F.max, F.sum))
    )
    expected = [(1, 1, 5), (2, 6, 3_000_005), (3, 3_000_006, 3_000_006)]
    assert_same_rows(
        ordinal_stats_df,
        [(id, lo, hi, sum(range(lo, hi + 1))) for id, lo, hi in expected],
    )


@pytest.mark.usefixtures("as_if_large")
def test_batches_invoice_oldest_shipments_first(spark, shipped_books, out_dir):
    batches_df = plans.invoice_global_batches(
        spark, shipped_books, out_dir, Settings(batch_size=2)
    )
    assert_same_rows(
        batches_df.select("batch_no", "invoice_origin", "amount_total"),
        [(1, "PV5, PV4", 232), (2, "PV3, PV2", 232), (3, "PV1", 116)],
    )
    assert plans.invoice_global_batches(
        spark, shipped_books, out_dir, NEXT_DAY_SETTINGS
    ).isEmpty()
    assert_same_rows(
        Books(spark, out_dir)["sale_orders"].select("id", "invoice_ids"),
        [(5, "[1]"), (4, "[1]"), (3, "[2]"), (2, "[2]"), (1, "[3]")],
    )
