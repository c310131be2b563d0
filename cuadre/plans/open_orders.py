"""Prefilter the orders relevant to a month-end close, computed once and shared by all steps.

Most historical orders are settled: invoiced, delivered, not refunded in the period and not on any
work list. No step of the close would report or change them, so false positives are harmless.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, nullif, when

from cuadre.corrections.deliveries import is_closed_in_period, is_undelivered
from cuadre.functions.erp import awaits_invoice
from cuadre.invoicing import routes
from cuadre.invoicing.eligibility import get_channel_shipments
from cuadre.operators.lineage import stage
from cuadre.operators.sieves import KeyFilter
from cuadre.plans.correcting import plan_delivery_sync
from cuadre.plans.steps import StepResult, Plan
from cuadre.refunds.feeds import NO_PACK, get_refunded_keys
from cuadre.settings import Settings
from cuadre.sources.books import Books

_DELIVERY_KINDS = ("undelivered", "to_deliver")


def on_open_orders(plan: Plan) -> Plan:
    """Wrap a step of the close so that it reads only its candidate orders and their lines."""
    get_orders = get_delivery_orders if plan is plan_delivery_sync else get_open_orders

    def filtered_plan(books: Books, settings: Settings, **options) -> StepResult:
        orders = books.once(
            (get_orders, settings), lambda full_books: get_orders(full_books, settings)
        )
        return plan(books.narrowed_to(orders), settings, **options)

    return filtered_plan


def get_delivery_orders(books: Books, settings: Settings) -> DataFrame:
    """Return the orders whose delivered quantities may need correcting, staged without notes."""
    id_filter = KeyFilter(
        _get_candidate_orders(books, settings).filter(
            col("kind").isin(*_DELIVERY_KINDS)
        )
    )
    return stage(id_filter.narrow(books["sale_orders"].drop("note")))


def get_open_orders(books: Books, settings: Settings) -> DataFrame:
    """Return the orders that may need invoicing or crediting, staged without notes or pickings."""
    id_filter = KeyFilter(
        _get_candidate_orders(books, settings).filter(
            ~col("kind").isin(*_DELIVERY_KINDS)
        )
    )
    return stage(id_filter.narrow(books["sale_orders"].drop("note", "pickings")))


def _get_candidate_orders(books: Books, settings: Settings) -> DataFrame:
    return books.once(
        ("leads", settings),
        lambda full_books: _find_candidate_orders(full_books, settings),
    )


def _find_candidate_orders(books: Books, settings: Settings) -> DataFrame:
    """Return the `id` of each order referenced by any step's input, with the `kind` of that input.

    The inputs reference orders by different keys. Prefixing each key with its kind and unioning
    them lets a single key filter cover all inputs.
    """
    key_sources = [
        (
            "undelivered",
            books["order_lines"].filter(is_undelivered(settings)),
            "order_id",
        ),
        ("to_deliver", books.work_list("sync_delivered"), "so_name"),
        ("name", books.work_list("global_invoice"), "so_name"),
        (
            "name",
            routes.get_cached_worklist(
                books, settings, routes.build_reinvoice_worklist
            ),
            "order_name",
        ),
        (
            "name",
            routes.get_cached_worklist(books, settings, routes.build_bridge_worklist),
            "order_name",
        ),
        ("uninvoiced", get_channel_shipments(books, settings), "order_name"),
        ("folio", routes.get_period_documents(books, settings), "folio"),
    ]
    input_keys = get_refunded_keys(books, settings.period).selectExpr(
        "level AS kind", "refund_key AS key"
    )
    for kind, source_df, key in key_sources:
        input_keys = input_keys.union(
            source_df.select(lit(kind), col(key).cast("string"))
        )
    key_exprs = {
        "undelivered": when(is_closed_in_period(settings), col("id").cast("string")),
        "to_deliver": col("name"),
        "name": col("name"),
        "uninvoiced": when(awaits_invoice(), col("name")),
        "folio": when(
            routes.is_billed_per_unit(settings), col("channel_order_reference")
        ),
        "order": col("channel_order_id"),
        "pack": nullif(col("pack_id"), lit(NO_PACK)),
    }
    key_filter = KeyFilter(
        stage(input_keys.selectExpr("kind || ':' || key AS key")), "key"
    )
    prefixed_keys = array(
        *(concat(lit(f"{kind}:"), key) for kind, key in key_exprs.items())
    )
    order_keys = (
        books["sale_orders"].select("id", explode(prefixed_keys).alias("key")).dropna()
    )
    return stage(
        key_filter.narrow(order_keys).selectExpr(
            "id", "substring_index(key, ':', 1) AS kind"
        )
    )
