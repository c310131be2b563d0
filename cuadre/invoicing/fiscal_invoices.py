"""Posted invoices for fiscal documents that a marketplace has already issued."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from cuadre.functions.erp import INVOICE
from cuadre.ledger.documents import (
    NewDocuments,
    finalize_documents,
    build_lines_from_order,
)
from cuadre.ledger.e_invoices import attachment_entry, sent_edi_record
from cuadre.ledger.ids import get_last_ids
from cuadre.ledger.numbering import document_name
from cuadre.operators.ranking import with_row_number
from cuadre.settings import Settings
from cuadre.sources.books import Books

_INHERITED_ORDER_COLUMNS = (
    "partner_id",
    "partner_name",
    "partner_shipping_id",
    "team_id",
    "team_name",
    "user_id",
    "currency_id",
    "medium_id",
    "source_id",
    "fiscal_position_id",
    "transaction_ids",
)


def post_fiscal_invoices(
    books: Books,
    created_pairings: DataFrame,
    join_keys: list[str],
    quantity: Column,
    settings: Settings,
    payment_term_id: int | None = None,
) -> NewDocuments:
    """Build one posted invoice per pairing, using its fiscal document's UUID, date and XML.

    Each invoice bills `quantity` of every order line that matches the pairing on `join_keys`. The
    payment term defaults to the order's. Headers retain `attachment_id` and the XML `path`.
    """
    last_ids = get_last_ids(books, settings)
    payment_term = (
        col("payment_term_id") if payment_term_id is None else lit(payment_term_id)
    )
    orders = books["sale_orders"].select(
        col("id").alias("order_id"),
        col("name").alias("invoice_origin"),
        col("reference").alias("payment_reference"),
        payment_term.alias("invoice_payment_term_id"),
        *_INHERITED_ORDER_COLUMNS,
    )
    pairings = created_pairings.select(
        *sorted({"order_id", *join_keys}), "uuid", "invoice_date", "path"
    )
    # All invoices belong to one series, so a single ranking by date assigns both IDs and numbers.
    ranked = with_row_number(
        pairings.join(orders, "order_id"), ["invoice_date", "order_id", "uuid"]
    )
    ranked = ranked.withColumns(
        {
            "move_id": col("position") + last_ids.move,
            "attachment_id": col("position") + last_ids.attachment,
            "number": col("position") + last_ids.sales_invoice,
        }
    )
    headers = ranked.withColumns(
        {
            "move_type": lit(INVOICE),
            "state": lit("posted"),
            "journal_id": lit(settings.sales_journal_id).cast("long"),
            "company_id": lit(settings.company_id),
            "partner_bank_id": lit(settings.partner_bank_id),
            "ref": lit(""),
            "cfdi_uuid": col("uuid"),
            "narration": col("uuid"),
            "edi_state": lit("sent"),
            "attachments": array(attachment_entry()),
            "edi_records": array(
                sent_edi_record(col("position") + last_ids.edi_record)
            ),
        }
    ).withColumn("name", document_name(settings.run_date))

    order_lines = books["order_lines"].withColumn("order_line_id", col("id"))
    billed_lines = order_lines.join(
        ranked.select(*join_keys, "move_id", "invoice_date"), join_keys
    )
    lines = build_lines_from_order(billed_lines, quantity, "invoice_date")
    return finalize_documents(headers, lines, INVOICE, last_ids, settings)
