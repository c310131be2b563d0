"""Billing status derived from the ledger, independent of the orders' invoice counts.

Each table is computed on first access and cached for the rest of the run. Invoices created later
in the run are tracked through the orders' invoice counts and the `documents` table instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode

from cuadre.functions.erp import is_invoice
from cuadre.operators.lineage import stage
from cuadre.sources.books import Books


def get_billed_lines(books: Books) -> DataFrame:
    """Return `(order_line_id, order_id, billed)`: each line's quantity on non-cancelled invoices."""
    return books.about_orders(books.once("billed_lines", _compute_billed_lines))


def get_used_uuids(books: Books) -> DataFrame:
    """Return the uppercased, non-null `uuid` values of all non-cancelled moves."""
    return books.once("held_uuids", _compute_used_uuids)


def _compute_billed_lines(books: Books) -> DataFrame:
    def select_invoice_lines(moves: DataFrame, lines: DataFrame) -> DataFrame:
        invoices = moves.filter(is_invoice() & _is_not_cancelled()).selectExpr(
            "id AS move_id"
        )
        order_line_id = explode(array_distinct("sale_line_ids")).alias("order_line_id")
        document_lines = lines.filter("on_document").select(
            "move_id", "quantity", order_line_id
        )
        return document_lines.join(invoices, "move_id", "left_semi")

    return stage(
        books.with_lines("moves", select_invoice_lines)
        .groupBy("order_line_id")
        .agg(F.sum("quantity").alias("billed"))
        .filter(col("billed") > 0)
        .join(
            books["order_lines"].selectExpr("id AS order_line_id", "order_id"),
            "order_line_id",
        )
    )


def _compute_used_uuids(books: Books) -> DataFrame:
    return stage(
        books["moves"]
        .filter(_is_not_cancelled())
        .selectExpr("upper(cfdi_uuid) AS uuid")
        .dropna()
    )


def _is_not_cancelled() -> Column:
    return ~col("state").eqNullSafe("cancel")
