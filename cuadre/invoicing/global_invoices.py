"""Draft invoices that consolidate multiple orders under the generic customer."""

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from cuadre.functions.erp import INVOICE
from cuadre.ledger.documents import (
    NewDocuments,
    finalize_documents,
    build_lines_from_order,
    build_document_writes,
)
from cuadre.ledger.ids import get_last_ids
from cuadre.ledger.origins import build_invoice_origins
from cuadre.operators.ranking import Ordering, batch_number, with_row_number
from cuadre.settings import Settings
from cuadre.sources.books import Books
from cuadre.sources.output import TableWrite


@dataclass(frozen=True)
class GlobalInvoices:
    """The global invoices created by a run and the table writes that persist them."""

    # Billed orders with `position` (overall rank), `move_id` and `place` (rank within the invoice).
    orders: DataFrame
    # Headers also include `batch_no` and `order_count`.
    documents: NewDocuments
    writes: dict[str, TableWrite]


def draft_global_invoices(
    books: Books,
    orders: DataFrame,
    order_by: Ordering,
    settings: Settings,
    batch_size: int = sys.maxsize,
) -> GlobalInvoices:
    """Bill every line of `orders` at its delivered quantity, on one invoice or in batches.

    `orders` must have one row per `order_id` and `order_name`. Empty input produces no invoices.
    """
    last_ids = get_last_ids(books, settings)
    batch_no = batch_number("position", batch_size)
    billed_orders = with_row_number(orders, order_by).withColumns(
        {
            "move_id": batch_no + last_ids.move,
            "place": col("position") - (batch_no - 1) * batch_size,
        }
    )
    header_values = {
        "name": "/",
        "state": "draft",
        "partner_id": settings.generic_partner_id,
        "partner_name": settings.generic_customer,
        "journal_id": settings.sales_journal_id,
        "company_id": settings.company_id,
        "invoice_date": settings.run_date,
        "ref": "",
    }
    headers = (
        billed_orders.groupBy("move_id")
        .agg(count("*").alias("order_count"))
        .withColumn("batch_no", col("move_id") - last_ids.move)
        .join(build_invoice_origins(billed_orders), "move_id")
        .withColumns({name: lit(value) for name, value in header_values.items()})
    )
    order_positions = billed_orders.select("order_id", "move_id", "place")
    order_lines = books["order_lines"].join(order_positions, "order_id")
    lines = build_lines_from_order(order_lines, col("qty_delivered"), "place")
    dated_lines = lines.withColumn("invoice_date", lit(settings.run_date))
    line_order = ["place", "sequence", "source_line_id"]
    documents = finalize_documents(
        headers, dated_lines, INVOICE, last_ids, settings, line_order
    )
    return GlobalInvoices(
        billed_orders, documents, build_document_writes(books, documents, billed_orders)
    )
