"""Map fiscal documents to the orders they were issued for.

A route is a `(folio, order_name)` lookup table with one row per folio. If a folio maps to several
orders, the lowest order name is kept. Routes are deduplicated before they are joined to documents,
so a frequently reused folio cannot cause join fan-out.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper

from cuadre.functions.dates import in_period
from cuadre.functions.text import contains_ci
from cuadre.operators.joins import semi_join, skew_join
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import first_per_key, filter_oldest_keys
from cuadre.operators.sieves import KeyFilter
from cuadre.settings import Settings
from cuadre.sources.books import Books


def direct_route(orders: DataFrame) -> DataFrame:
    """Map folios to orders by the customer-facing `channel_order_reference`."""
    return _min_order_per_folio(orders, "channel_order_reference", "name")


def is_billed_per_unit(settings: Settings) -> Column:
    """Check whether the order is confirmed and belongs to the marketplace that bills per unit."""
    return (
        contains_ci("channel", settings.per_unit_channel)
        & contains_ci("team_name", settings.per_unit_channel)
        & ~col("state").isin("draft", "sent", "cancel")
    )


def per_unit_route(books: Books, settings: Settings) -> DataFrame:
    """Build the direct route for the per-unit marketplace's confirmed orders."""
    return direct_route(books["sale_orders"].filter(is_billed_per_unit(settings)))


def register_route(books: Books) -> DataFrame:
    """Map folios to orders by marketplace order ID in the warehouse's `order_xref` table."""
    return _min_order_per_folio(
        books["order_xref"], "marketplace_order_id", "order_name"
    )


def bridge_route(books: Books, list_name: str | None = None) -> DataFrame:
    """Map folios to orders by joining `folio_bridge` to `order_xref` on marketplace order ID.

    If `list_name` is given, only marketplace order IDs on that worklist are included.
    """
    bridge = books.work_list("folio_bridge")
    join_key = "marketplace_order_id"
    order_lookup = KeyFilter(bridge, join_key).matching(
        register_route(books).withColumnRenamed("folio", join_key)
    )
    joined = skew_join(
        _filter_by_work_list(bridge, books, list_name, join_key), order_lookup, join_key
    )
    return _min_order_per_folio(joined, "folio", "order_name")


def _filter_by_work_list(
    df: DataFrame, books: Books, list_name: str | None, join_key: str
) -> DataFrame:
    return semi_join(df, books.work_list(list_name), join_key) if list_name else df


def _min_order_per_folio(
    df: DataFrame, folio_col: str, order_name_col: str
) -> DataFrame:
    return df.groupBy(col(folio_col).alias("folio")).agg(
        F.min(order_name_col).alias("order_name")
    )


def build_fiscal_worklist(
    fiscal_docs: DataFrame, route: DataFrame, *group_cols: str
) -> DataFrame:
    """Return `(uuid, order_name, issued_at)`, deduplicated by uppercased UUID.

    The row with the lowest order name, then the earliest issue time, is kept. To apply several
    routes in one join, union them and pass the discriminator column in `group_cols`.
    """
    matched_docs = skew_join(fiscal_docs, route, "folio").select(
        *group_cols, upper("uuid").alias("uuid"), "order_name", "issued_at"
    )
    return first_per_key(
        matched_docs, [*group_cols, "uuid"], ["order_name", "issued_at"]
    )


def build_per_unit_worklist(books: Books, settings: Settings) -> DataFrame:
    """Build a worklist of the period's documents for confirmed per-unit marketplace orders."""
    period_docs = _filter_by_work_list(
        get_period_documents(books, settings), books, settings.per_unit_list, "folio"
    )
    return _build_worklist(period_docs, per_unit_route(books, settings), settings)


def build_reinvoice_worklist(books: Books, settings: Settings) -> DataFrame:
    """Build a worklist of documents whose folio is on the `reinvoice` list, regardless of date."""
    folio_filter = KeyFilter(books.work_list("reinvoice"), "folio")
    reinvoice_docs = _filter_by_work_list(
        folio_filter.matching(books["fiscal_docs"]), books, "reinvoice", "folio"
    )
    return _build_worklist(
        reinvoice_docs, folio_filter.matching(register_route(books)), settings
    )


def build_bridge_worklist(books: Books, settings: Settings) -> DataFrame:
    """Build a worklist of the period's documents that map to an order through `folio_bridge`."""
    route = bridge_route(books, settings.bridge_list)
    folio_filter = KeyFilter(books.work_list("folio_bridge"), "folio")
    return _build_worklist(
        folio_filter.matching(get_period_documents(books, settings)), route, settings
    )


def get_cached_worklist(
    books: Books, settings: Settings, builder: Callable[[Books, Settings], DataFrame]
) -> DataFrame:
    """Materialize the worklist from `builder` once and reuse it across all steps of a run."""
    return books.once(
        (builder, settings), lambda full_books: stage(builder(full_books, settings))
    )


def get_period_documents(books: Books, settings: Settings) -> DataFrame:
    """Return the fiscal documents issued during the invoicing period."""
    return books["fiscal_docs"].filter(in_period("issued_at", settings.period))


def _build_worklist(
    fiscal_docs: DataFrame, route: DataFrame, settings: Settings
) -> DataFrame:
    worklist = build_fiscal_worklist(fiscal_docs, route)
    return filter_oldest_keys(
        worklist, "order_name", "issued_at", settings.trial_orders
    )
