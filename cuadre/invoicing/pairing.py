"""Pair an order's billable items one-to-one with its fiscal documents, by ordinal position.

The pairing functions return one row per pair or unmatched record, with an `outcome` column. Rows
with outcome `created` include the `order_id`, the document's `uuid` and `invoice_date`, and the
`path` of its XML file.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, struct, when

from cuadre.functions.amounts import QUANTITY, billable_units, total
from cuadre.functions.dates import day_of
from cuadre.invoicing.eligibility import get_candidate_orders, check_order_eligibility
from cuadre.ledger.billed import get_used_uuids
from cuadre.ledger.documents import DOCUMENTS
from cuadre.operators.joins import with_match_flag, skew_join, union_all
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import (
    explode_range,
    first_per_key,
    with_group_row_number,
    with_running_total,
)
from cuadre.operators.sieves import KeyFilter
from cuadre.settings import Settings
from cuadre.sources.books import Books
from cuadre.sources.shared_folder import build_fiscal_file_index, shared_folder

_DOCUMENT_SORT_COLUMNS = ["issued_at", "uuid"]
_ORDER_KEY = ["order_id", "order_name"]


def build_unit_items(lines: DataFrame, billed: DataFrame | None = None) -> DataFrame:
    """Return one item per billable unit. Lines are ranked before they are exploded into units.

    If `billed` (from `get_billed_lines`) is given, the first units of each line, up to its billed
    quantity, are flagged `is_billed`.
    """
    billable_lines = lines.select(
        *_ORDER_KEY,
        "sequence",
        col("id").alias("order_line_id"),
        "price_unit",
        billable_units().alias("units"),
    ).filter(col("units") > 0)
    ranked = with_running_total(
        billable_lines,
        ["order_id"],
        ["sequence", "order_line_id"],
        col("units"),
        "last_unit",
    )
    offset = col("last_unit") - col("units")
    is_billed = lit(False)
    if billed is not None:
        ranked = ranked.join(billed.drop("order_id"), "order_line_id", "left")
        is_billed = col("ordinal") - offset <= ceil("billed")
    return explode_range(ranked, offset + 1, col("last_unit"), "ordinal").select(
        *_ORDER_KEY,
        "order_line_id",
        "price_unit",
        "ordinal",
        is_billed.alias("is_billed"),
    )


def build_product_items(lines: DataFrame) -> DataFrame:
    """Return one item per order and product, ranked by each product's first line."""
    products = (
        lines.filter(col("product_id").isNotNull())
        .groupBy(*_ORDER_KEY, "product_id")
        .agg(
            total("product_qty", QUANTITY).alias("quantity"),
            F.min(struct("sequence", "id")).alias("first_line"),
            lit(False).alias("is_billed"),
        )
    )
    return with_group_row_number(
        products, ["order_id"], ["first_line"], "ordinal"
    ).drop("first_line")


def pair_by_ordinal(
    books: Books,
    settings: Settings,
    worklist: DataFrame,
    build_items: Callable[[DataFrame], DataFrame],
    allow_invoiced: bool = False,
    check_ledger: bool = False,
    check_uuids: bool = False,
) -> DataFrame:
    """Pair each order's nth item with its nth document. Rejected orders get one row, ordinal 0."""
    order_names = worklist.select("order_name").distinct()
    orders = stage(
        check_order_eligibility(
            order_names, get_candidate_orders(books, check_ledger), allow_invoiced
        )
    )
    eligible = orders.filter(col("rejection").isNull()).select(_ORDER_KEY)

    items = build_items(
        skew_join(books["order_lines"].drop("order_name"), eligible, "order_id")
    )
    documents = skew_join(worklist, eligible, "order_name")
    documents = _with_file_status(
        books, settings, worklist, documents, check_ledger or check_uuids
    )
    documents = with_group_row_number(
        documents, ["order_id"], _DOCUMENT_SORT_COLUMNS, "ordinal"
    )
    outcome = (
        when(col("uuid").isNull(), "no_fiscal_doc")
        .when(col("has_item").isNull(), "unused_fiscal_doc")
        .when(col("is_billed"), "already_invoiced")
        .otherwise(_document_outcome())
    )
    pairs = (
        items.withColumn("has_item", lit(True))
        .join(documents, [*_ORDER_KEY, "ordinal"], "full")
        .select(
            *items.columns, outcome.alias("outcome"), "uuid", "invoice_date", "path"
        )
        .drop("is_billed")
    )
    rejected = orders.filter(col("rejection").isNotNull()).select(
        *_ORDER_KEY, col("rejection").alias("outcome"), lit(0).alias("ordinal")
    )
    return pairs.unionByName(rejected, allowMissingColumns=True).withColumn(
        "ordinal", col("ordinal").cast("int")
    )


def pair_whole_orders(
    books: Books,
    settings: Settings,
    worklist: DataFrame,
    check_ledger: bool = False,
    check_uuids: bool = False,
) -> DataFrame:
    """Pair each whole order with its earliest fiscal document."""
    first_docs = first_per_key(worklist, ["order_name"], _DOCUMENT_SORT_COLUMNS)
    first_docs = _with_file_status(
        books, settings, worklist, first_docs, check_ledger or check_uuids
    )
    orders = check_order_eligibility(
        first_docs, get_candidate_orders(books, check_ledger)
    )
    outcome = coalesce(
        "rejection", when(~col("has_lines"), "no_lines"), _document_outcome()
    )
    return with_match_flag(
        orders, books["order_lines"], "order_id", "has_lines", skewed=False
    ).select(*_ORDER_KEY, outcome.alias("outcome"), "uuid", "invoice_date", "path")


def _with_file_status(
    books: Books,
    settings: Settings,
    worklist: DataFrame,
    documents: DataFrame,
    check_uuids: bool,
) -> DataFrame:
    """Add `invoice_date`, the XML `path` and a `used` flag to documents from the worklist.

    A document is `used` if an earlier job invoiced it or, with `check_uuids`, if any non-cancelled
    move has its UUID.
    """
    uuid_filter = KeyFilter(worklist, "uuid")
    file_index = uuid_filter.matching(
        build_fiscal_file_index(shared_folder(books, settings))
    )
    documents = documents.join(file_index, "uuid", "left")
    documents = documents.withColumn("invoice_date", day_of("issued_at"))
    used_uuid_dfs = [get_used_uuids(books)] if check_uuids else []
    if DOCUMENTS in books:
        used_uuid_dfs.append(books[DOCUMENTS].selectExpr("cfdi_uuid AS uuid"))
    if not used_uuid_dfs:
        return documents.withColumn("used", lit(False))
    return with_match_flag(
        documents,
        uuid_filter.matching(union_all(used_uuid_dfs)),
        "uuid",
        "used",
        skewed=False,
    )


def _document_outcome() -> Column:
    return (
        when(col("used"), "already_invoiced")
        .when(col("path").isNull(), "file_missing")
        .otherwise("created")
    )
