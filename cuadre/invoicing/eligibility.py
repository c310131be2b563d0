"""Invoicing eligibility checks and queries for shipped but uninvoiced orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from cuadre.functions.erp import awaits_invoice
from cuadre.functions.text import contains_ci
from cuadre.ledger.billed import get_billed_lines
from cuadre.operators.joins import anti_join, with_match_flag, semi_join
from cuadre.operators.sieves import KeyFilter
from cuadre.settings import Settings
from cuadre.sources.books import Books


def check_order_eligibility(
    order_names: DataFrame, orders: DataFrame, allow_invoiced: bool = False
) -> DataFrame:
    """Add `order_id` and `rejection` (null if eligible) to rows that are unique by `order_name`."""
    rejection = when(col("order_id").isNull(), "order_missing").when(
        ~col("state").eqNullSafe("done"), "wrong_state"
    )
    if not allow_invoiced:
        rejection = rejection.when(col("invoice_count") > 0, "already_invoiced")
    order_lookup = orders.selectExpr(
        "name AS order_name", "id AS order_id", "state", "invoice_count"
    )
    return order_names.join(order_lookup, "order_name", "left").select(
        *order_names.columns, "order_id", rejection.alias("rejection")
    )


def get_candidate_orders(books: Books, check_ledger: bool) -> DataFrame:
    """Return all orders. With `check_ledger`, orders with a billed line also count as invoiced."""
    orders = books["sale_orders"]
    if not check_ledger:
        return orders
    billed_ids = get_billed_lines(books).selectExpr("order_id AS id")
    return with_match_flag(
        orders, billed_ids, "id", "is_billed", skewed=False
    ).withColumn(
        "invoice_count", greatest("invoice_count", col("is_billed").cast("int"))
    )


def get_marketplace_ids(books: Books) -> DataFrame:
    """Return the distinct `(order_name, marketplace_order_id)` pairs in `order_xref`."""
    return books["order_xref"].select("order_name", "marketplace_order_id").distinct()


def get_channel_shipments(books: Books, settings: Settings) -> DataFrame:
    """Return the `order_xref` rows for the per-unit marketplace's teams."""
    return books["order_xref"].filter(
        contains_ci("team_name", settings.per_unit_channel)
    )


def get_channel_documents(books: Books, settings: Settings) -> DataFrame:
    """Return the per-unit marketplace's fiscal documents, with `folio` as `marketplace_order_id`."""
    channel_docs = books["fiscal_docs"].filter(
        col("series") == settings.per_unit_series
    )
    return channel_docs.withColumnRenamed("folio", "marketplace_order_id")


def find_uninvoiced_shipments(books: Books, order_xref: DataFrame) -> DataFrame:
    """Return closed, uninvoiced orders that `order_xref` shows as shipped, adding `shipped_at`."""
    shipments = (
        order_xref.filter(col("out_timestamp_local").isNotNull())
        .groupBy("order_name")
        .agg(F.min("out_timestamp_local").alias("shipped_at"))
    )
    uninvoiced = books["sale_orders"].filter(awaits_invoice())
    return uninvoiced.withColumnsRenamed({"id": "order_id", "name": "order_name"}).join(
        shipments, "order_name"
    )


def find_pending_orders(books: Books, settings: Settings) -> DataFrame:
    """Return `(order_id, order_name, shipped_at)` for uninvoiced per-unit marketplace shipments."""
    pending_orders = find_uninvoiced_shipments(
        books, get_channel_shipments(books, settings)
    )
    return pending_orders.select("order_id", "order_name", "shipped_at")


def filter_sweep_eligible_orders(
    books: Books, settings: Settings, pending_orders: DataFrame
) -> DataFrame:
    """Keep pending orders that have order lines and no fiscal document from their marketplace.

    `pending_orders` is the materialized result of `find_pending_orders`.
    """
    marketplace_ids = KeyFilter(pending_orders, "order_name").matching(
        get_marketplace_ids(books)
    )
    matched = semi_join(
        marketplace_ids, get_channel_documents(books, settings), "marketplace_order_id"
    )
    unmatched = anti_join(pending_orders, matched, "order_name", skewed=False)
    billable = semi_join(unmatched, books["order_lines"], "order_id", skewed=False)
    return billable.select(pending_orders.columns)
