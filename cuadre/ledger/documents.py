"""Build new invoices and credit notes from headers and lines.

Headers and lines stay in flat tables throughout, so a document can have any number of lines. IDs
continue the existing sequences in an explicit sort order, so ID assignment is deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from cuadre.functions.amounts import coalesce_zero
from cuadre.functions.erp import INVOICE
from cuadre.ledger.ids import LastIds
from cuadre.ledger.linking import build_link_changes, append_invoice_ids
from cuadre.ledger.messages import MESSAGES, build_audit_messages
from cuadre.ledger.totals import price_lines, aggregate_line_totals
from cuadre.operators.changes import conform_to_schema
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import Ordering, with_row_number
from cuadre.settings import Settings
from cuadre.sources import schemas
from cuadre.sources.books import Books, Update
from cuadre.sources.output import Append, TableWrite

# Table of all headers created by jobs, including fields that are not in the `moves` schema.
DOCUMENTS = "documents"

# A document's own lines (`on_document`) are followed by a tax line and a receivable line.
_CLOSING_LINE_COUNT = 2

_MESSAGE_INPUT_SCHEMA = schemas.make_struct(
    id=schemas.ID,
    move_type=schemas.TEXT,
    invoice_origin=schemas.TEXT,
    source_invoice=schemas.TEXT,
    source_uuid=schemas.TEXT,
)


@dataclass(frozen=True)
class NewDocuments:
    """Finalized headers, keyed by `move_id`, and all their ledger lines."""

    headers: DataFrame
    lines: DataFrame


def build_lines_from_order(
    order_lines: DataFrame, quantity: Column, *extra_cols: str
) -> DataFrame:
    """Build document lines that bill `quantity` of each order line and link back to it.

    `order_lines` must include the document's `move_id`. `extra_cols` are passed through unchanged.
    """
    return order_lines.select(
        "move_id",
        *extra_cols,
        col("id").alias("source_line_id"),
        "sequence",
        "display_type",
        "name",
        "product_id",
        col("product_uom").alias("product_uom_id"),
        quantity.cast(schemas.QUANTITY).alias("quantity"),
        "price_unit",
        "discount",
        F.slice("tax_ids", 1, 1).alias("tax_ids"),
        "analytic_tag_ids",
        array("id").alias("sale_line_ids"),
    )


def finalize_documents(
    headers: DataFrame,
    lines: DataFrame,
    move_type: str,
    last_ids: LastIds,
    settings: Settings,
    line_order: Ordering = ("sequence", "source_line_id"),
) -> NewDocuments:
    """Price the lines, assign line IDs, balance each document and add totals to its header.

    Header `move_id`s must continue from `last_ids.move`. Headers without lines get zero totals.
    Credit notes refund tax as originally charged, so their lines must have the invoice's `tax_day`.
    """
    accounts = settings.accounts
    # Debits are positive: an invoice credits revenue and tax, and a credit note reverses that.
    sign = -1 if move_type == INVOICE else 1
    closing_line_offset = (col("move_id") - last_ids.move - 1) * _CLOSING_LINE_COUNT
    ranked = with_row_number(lines, ["move_id", *line_order])
    tax_date_col = "invoice_date" if move_type == INVOICE else "tax_day"
    document_lines = price_lines(ranked, settings, tax_date_col).withColumns(
        {
            "id": col("position") + closing_line_offset + last_ids.line,
            "on_document": lit(True),
            "account_name": when(
                col("display_type").isNull() | (col("net") != 0),
                accounts.revenue if move_type == INVOICE else accounts.returns,
            ),
            "balance": col("net") * sign,
            "date": col("invoice_date"),
        }
    )
    amounts = {
        name: coalesce_zero(name)
        for name in ("amount_untaxed", "amount_tax", "amount_total")
    }
    headers = stage(
        headers.join(
            aggregate_line_totals(document_lines), "move_id", "left"
        ).withColumns(
            amounts
            | {
                "line_count": coalesce_zero("line_count", "long"),
                "move_type": lit(move_type),
            }
        )
    )
    closing_lines = build_closing_lines(headers, sign, settings)
    ledger_lines = conform_to_schema(
        document_lines, schemas.MOVE_LINES_SCHEMA
    ).unionByName(conform_to_schema(closing_lines, schemas.MOVE_LINES_SCHEMA))
    return NewDocuments(headers, ledger_lines)


def build_closing_lines(
    headers: DataFrame, sign: int | Column, settings: Settings
) -> DataFrame:
    """Build the tax and receivable lines that bring each document's balance to zero."""

    def build_line(
        offset: int, account: str, balance: Column, due_date: Column
    ) -> Column:
        return struct(
            (col("last_line_id") + offset).alias("id"),
            lit(account).alias("account_name"),
            balance.alias("balance"),
            due_date.cast("date").alias("date_maturity"),
        )

    accounts = settings.accounts
    tax = build_line(1, accounts.tax, col("amount_tax") * sign, lit(None))
    receivable = build_line(
        2, accounts.receivable, col("amount_total") * -sign, col("invoice_date")
    )
    line_structs = when(col("amount_tax") != 0, array(tax, receivable)).otherwise(
        array(receivable)
    )
    return headers.filter(col("line_count") > 0).select(
        "move_id",
        inline(line_structs),
        lit(False).alias("on_document"),
        lit(1).alias("quantity"),
        *(lit(0).alias(name) for name in ("sequence", "price_unit", "discount")),
        col("invoice_date").alias("date"),
    )


def build_document_writes(
    books: Books, documents: NewDocuments, links: DataFrame | None = None
) -> dict[str, TableWrite]:
    """Build the table writes for the documents' headers, lines, messages and order links.

    `links` contains `(order_id, move_id)` pairs. By default, each header links to its `order_id`.
    """
    headers = documents.headers.withColumn("id", col("move_id"))
    messages = build_audit_messages(conform_to_schema(headers, _MESSAGE_INPUT_SCHEMA))
    linked_orders = append_invoice_ids(
        books["sale_orders"], headers if links is None else links
    )
    return {
        DOCUMENTS: Append(conform_to_schema(headers, schemas.DOCUMENTS_SCHEMA)),
        "moves": Append(conform_to_schema(headers, schemas.MOVES_SCHEMA)),
        "move_lines": Append(documents.lines),
        MESSAGES: Append(messages),
        "sale_orders": Update(build_link_changes(linked_orders)),
    }
