"""Reconciliation of payments collected by the marketplace with amounts invoiced to buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    get,
    min_by,
    struct,
    when,
)

from cuadre.functions.amounts import matches, coalesce_zero
from cuadre.functions.erp import is_invoice, is_posted
from cuadre.ledger.totals import price_lines, tax_day
from cuadre.operators.joins import skew_join
from cuadre.refunds.feeds import NO_PACK, REFUND_GROUP_KEYS, with_refund_keys
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books

_COLLECTED_AMOUNT_COLUMNS = {
    "paid": "paid_amt",
    "shipping": "shipping_amt",
    "refunded": "refunded_amt",
}


def payment_billing_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile collected payments with posted invoice lines, per order.

    Rejected payments are excluded and the rest are deduplicated. Each payment is assigned to one
    order: the first with its marketplace id, or else the first in its packs. An invoice line is
    attributed to the order of its first order line, which gives each order its share of a global
    invoice; without that link, it falls back to the order whose name equals the invoice's origin.

    An order is `not_invoiced`, `matched` with or without the buyer's shipping, `overbilled` or
    `underbilled`. Refunds are reported but not netted.
    """
    books = Books(spark, data_dir)
    status = (
        when(col("invoices") == 0, "not_invoiced")
        .when(matches("invoiced", "paid", settings.tolerance), "matched")
        .when(matches("invoiced", "paid_for_goods", settings.tolerance), "matched")
        .when(col("invoiced") > col("paid"), "overbilled")
        .otherwise("underbilled")
    )
    derived_columns = {
        "invoiced": coalesce_zero("invoiced"),
        "invoices": coalesce_zero("invoices", "long"),
        "paid_for_goods": col("paid") - col("shipping"),
    }
    return (
        _aggregate_collected_amounts(books)
        .join(_aggregate_invoiced_amounts(books, settings), "order_id", "left")
        .withColumns(derived_columns)
        .select(
            "order_name",
            *_COLLECTED_AMOUNT_COLUMNS,
            "invoiced",
            "invoices",
            status.alias("status")
        )
    )


def _aggregate_collected_amounts(books: Books) -> DataFrame:
    """Sum the `_COLLECTED_AMOUNT_COLUMNS` per `(order_id, order_name)`."""
    payment_totals = (
        books["payments"]
        .filter(~col("pay_status").eqNullSafe("rejected"))
        .distinct()
        .groupBy("order_id")
        .agg(
            *(
                F.sum(source_col).alias(name)
                for name, source_col in _COLLECTED_AMOUNT_COLUMNS.items()
            )
        )
    )
    pack_orders = books["market_orders"].filter(col("pack_id") != NO_PACK)
    join_keys = books["payments"].selectExpr(
        "order_id", "'order' AS level", "order_id AS refund_key"
    )
    join_keys = join_keys.union(
        pack_orders.selectExpr("order_id", "'pack'", "pack_id")
    ).distinct()
    orders_by_key = with_refund_keys(books["sale_orders"]).groupBy(*REFUND_GROUP_KEYS)
    first_orders = orders_by_key.agg(F.min(struct("id", "name")).alias("owner"))
    preferred_order = min_by("owner", struct(col("level") != "order", "owner")).alias(
        "owner"
    )
    order_mapping = (
        skew_join(join_keys, first_orders, REFUND_GROUP_KEYS)
        .groupBy("order_id")
        .agg(preferred_order)
    )
    return (
        payment_totals.join(order_mapping, "order_id")
        .groupBy(
            col("owner.id").alias("order_id"), col("owner.name").alias("order_name")
        )
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in _COLLECTED_AMOUNT_COLUMNS
            )
        )
    )


def _aggregate_invoiced_amounts(books: Books, settings: Settings) -> DataFrame:
    """Return the invoiced amount and invoice count per order: `(order_id, invoiced, invoices)`.

    Invoice origins can be long, so they are dropped before the join with the invoice lines.
    """
    orders_by_name = books["sale_orders"].groupBy(col("name").alias("invoice_origin"))
    orders_by_name = orders_by_name.agg(F.min("id").alias("named_id"))

    def get_invoice_lines(moves: DataFrame, lines: DataFrame) -> DataFrame:
        invoices = moves.filter(is_invoice() & is_posted()).select(
            col("id").alias("move_id"), "invoice_origin", tax_day(settings)
        )
        invoices_with_order = skew_join(
            invoices, orders_by_name, "invoice_origin", "left"
        )
        return lines.filter("on_document").join(
            invoices_with_order.drop("invoice_origin"), "move_id"
        )

    def map_lines_to_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
        matched_lines = lines.join(
            orders.selectExpr("id AS order_id"), "order_id", "left_semi"
        )
        return matched_lines.selectExpr("id AS order_line_id", "order_id")

    billed_lines = price_lines(
        books.with_lines("moves", get_invoice_lines), settings, "tax_day"
    ).select(
        "move_id",
        "named_id",
        get("sale_line_ids", 0).alias("order_line_id"),
        (col("net") + col("tax")).alias("gross"),
    )
    return (
        skew_join(
            billed_lines,
            books.with_lines("sale_orders", map_lines_to_orders),
            "order_line_id",
            "left",
        )
        .groupBy(coalesce("order_id", "named_id").alias("order_id"))
        .agg(
            F.sum("gross").alias("invoiced"),
            count_distinct("move_id").alias("invoices"),
        )
    )
