"""Jobs that create invoices.

When a marketplace has already issued the fiscal documents, each invoice is posted with one
document's uuid and date, and its XML is attached. Other orders are billed on draft global
invoices. Every job writes the invoices, their ledger lines, audit messages, order links and a
run report in a single commit.

An order is rejected as `order_missing`, `wrong_state` (not closed), `already_invoiced` or
`no_lines`. A pairing fails as `no_fiscal_doc`, `unused_fiscal_doc` or `file_missing`.

By default, the jobs rely on an order's invoice count. The `check_ledger` plan option also rejects
anything the ledger lines show as billed, and any uuid already used by an uncancelled move;
`check_uuids` applies only the uuid check.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cuadre.functions.amounts import first_tax, line_net
from cuadre.invoicing.eligibility import (
    get_candidate_orders,
    check_order_eligibility,
    filter_sweep_eligible_orders,
    find_pending_orders,
)
from cuadre.invoicing.fiscal_invoices import post_fiscal_invoices
from cuadre.invoicing.global_invoices import draft_global_invoices
from cuadre.invoicing.pairing import (
    pair_by_ordinal,
    pair_whole_orders,
    build_product_items,
    build_unit_items,
)
from cuadre.invoicing.routes import (
    build_bridge_worklist,
    build_per_unit_worklist,
    build_reinvoice_worklist,
    get_cached_worklist,
)
from cuadre.ledger.billed import get_billed_lines
from cuadre.ledger.documents import build_document_writes
from cuadre.ledger.e_invoices import ATTACHMENTS, build_attachment_rows
from cuadre.operators.joins import anti_join, with_match_flag, semi_join
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import filter_oldest_keys
from cuadre.plans.steps import StepResult, has_outcome, run_step
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.output import Append
from cuadre.sources.shared_folder import shared_folder

_PER_UNIT_COLUMNS = (
    "order_name",
    "ordinal",
    "outcome",
    "order_line_id",
    "price_unit",
    "uuid",
    "invoice_date",
)


def plan_per_unit(
    books: Books,
    settings: Settings,
    check_ledger: bool = False,
    check_uuids: bool = False,
) -> StepResult:
    """Invoice the per-unit marketplace's orders against the period's fiscal documents."""
    worklist = stage(build_per_unit_worklist(books, settings))
    books = books.of_orders(worklist)
    pairs = pair_by_ordinal(
        books,
        settings,
        worklist,
        build_unit_items,
        check_ledger=check_ledger,
        check_uuids=check_uuids,
    )
    return _post_invoices(
        books, settings, pairs, ["order_line_id"], lit(1), settings.immediate_term_id
    )


def plan_reinvoice(
    books: Books, settings: Settings, check_ledger: bool = False
) -> StepResult:
    """Invoice the listed folios per unit, even if their orders already have invoices.

    With `check_ledger`, units that are already billed are skipped.
    """
    worklist = get_cached_worklist(books, settings, build_reinvoice_worklist)
    books = books.of_orders(worklist)
    build_items = partial(
        build_unit_items, billed=get_billed_lines(books) if check_ledger else None
    )
    pairs = pair_by_ordinal(
        books,
        settings,
        worklist,
        build_items,
        allow_invoiced=True,
        check_ledger=check_ledger,
    )
    return _post_invoices(books, settings, pairs, ["order_line_id"], lit(1))


def plan_per_order(
    books: Books,
    settings: Settings,
    check_ledger: bool = False,
    check_uuids: bool = False,
) -> StepResult:
    """Invoice whole orders against the fiscal documents matched through the folio bridge."""
    worklist = get_cached_worklist(books, settings, build_bridge_worklist)
    books = books.of_orders(worklist)
    pairs = pair_whole_orders(books, settings, worklist, check_ledger, check_uuids)
    return _post_invoices(books, settings, pairs, ["order_id"], col("product_qty"))


def plan_per_sku(
    books: Books, settings: Settings, min_documents: int = 1, check_ledger: bool = False
) -> StepResult:
    """Invoice bridged orders per product if they have at least `min_documents` documents."""
    worklist = get_cached_worklist(books, settings, build_bridge_worklist)
    if min_documents > 1:
        eligible = (
            worklist.groupBy("order_name").count().filter(col("count") >= min_documents)
        )
        worklist = stage(semi_join(worklist, eligible, "order_name"))
    books = books.of_orders(worklist)
    pairs = pair_by_ordinal(
        books, settings, worklist, build_product_items, check_ledger=check_ledger
    )
    return _post_invoices(
        books, settings, pairs, ["order_id", "product_id"], col("product_qty")
    )


def _post_invoices(
    books: Books,
    settings: Settings,
    pairs: DataFrame,
    line_key: list[str],
    quantity: Column,
    payment_term_id: int | None = None,
) -> StepResult:
    """Post an invoice for each `created` pairing, and report every pairing."""
    pairs = stage(pairs)
    created = pairs.filter(has_outcome("created"))
    invoices = post_fiscal_invoices(
        books, created, line_key, quantity, settings, payment_term_id
    )
    attachments = build_attachment_rows(
        invoices.headers, shared_folder(books, settings)
    )
    invoice_summaries = invoices.headers.selectExpr(
        "uuid",
        "move_id",
        "name AS invoice_name",
        "line_count",
        "amount_untaxed",
        "amount_total",
    )
    report = created.join(invoice_summaries, "uuid").unionByName(
        pairs.filter(~has_outcome("created")), allowMissingColumns=True
    )
    writes = build_document_writes(books, invoices) | {ATTACHMENTS: Append(attachments)}
    return StepResult(writes, report, ["order_name"], has_outcome("created"))


def plan_global_invoice(
    books: Books, settings: Settings, check_ledger: bool = False
) -> StepResult:
    """Bill the eligible orders in the `global_invoice` work list on one invoice, in list order."""
    worklist = (
        books.work_list("global_invoice")
        .filter(col("so_name").isNotNull())
        .groupBy(col("so_name").alias("order_name"))
        .agg(F.min("row_no").alias("row_no"))
    )
    worklist = stage(
        filter_oldest_keys(worklist, "order_name", "row_no", settings.trial_orders)
    )
    books = books.of_orders(worklist)
    checked = check_order_eligibility(
        worklist, get_candidate_orders(books, check_ledger)
    )
    outcome = coalesce(
        "rejection", when(col("has_lines"), "billed").otherwise("no_lines")
    )
    orders = stage(
        with_match_flag(
            checked, books["order_lines"], "order_id", "has_lines", skewed=False
        ).select("order_id", "order_name", "row_no", outcome.alias("outcome"))
    )
    invoice = draft_global_invoices(
        books, orders.filter(has_outcome("billed")), ["row_no"], settings
    )
    billed_lines = (
        books["order_lines"].drop("order_name").join(invoice.orders, "order_id")
    )
    report_lines = billed_lines.select(
        "order_name",
        "outcome",
        col("position").alias("order_position"),
        col("id").alias("order_line_id"),
        "product_id",
        col("qty_delivered").alias("quantity"),
        "price_unit",
        "discount",
        first_tax().alias("tax_id"),
        line_net("qty_delivered", "price_unit", "discount").alias("amount_untaxed"),
        "move_id",
    )
    rejected = orders.filter(~has_outcome("billed")).select("order_name", "outcome")
    report = report_lines.unionByName(rejected, allowMissingColumns=True)
    return StepResult(invoice.writes, report, ["order_name"], has_outcome("billed"))


def plan_global_batches(
    books: Books, settings: Settings, check_ledger: bool = False
) -> StepResult:
    """Batch shipped orders with no invoice or fiscal document into global invoices, oldest first."""
    shipped = stage(find_pending_orders(books, settings))
    books = books.of_orders(shipped)
    eligible = filter_sweep_eligible_orders(books, settings, shipped)
    if check_ledger:
        eligible = anti_join(
            eligible, get_billed_lines(books), "order_id", skewed=False
        )
    orders = stage(
        filter_oldest_keys(eligible, "order_name", "shipped_at", settings.trial_orders)
    )
    invoices = draft_global_invoices(
        books, orders, ["shipped_at", "order_name"], settings, settings.batch_size
    )
    report = invoices.documents.headers.select(
        "batch_no",
        "order_count",
        "line_count",
        "invoice_origin",
        "amount_untaxed",
        "amount_total",
        "move_id",
        lit("created").alias("outcome"),
    )
    return StepResult(invoices.writes, report, ["move_id"], has_outcome("created"))


def invoice_per_unit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create one invoice per billable unit, each linked to a marketplace-issued fiscal document.

    Documents are joined to orders on the buyer-facing reference. An order's n-th unit is paired
    with its n-th document. Returns one row per unit or document, numbered by `ordinal`.
    """
    books = Books(spark, data_dir, out_dir)
    return run_step(books, "invoice_per_unit", settings, plan_per_unit).select(
        *_PER_UNIT_COLUMNS
    )


def reinvoice_per_unit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Invoice the folios in the `reinvoice` work list per unit, even for already invoiced orders.

    Documents of any date are eligible and are joined to orders through the order register. The
    check against document reuse covers only invoices created by these jobs, not those in the ERP
    snapshot, so remove a folio from the list once its invoices have been loaded into the ERP.
    """
    books = Books(spark, data_dir, out_dir)
    report = run_step(books, "reinvoice_per_unit", settings, plan_reinvoice)
    return report.select(*_PER_UNIT_COLUMNS)


def invoice_per_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create one invoice, with all lines, per order matched to a document by the folio bridge."""
    books = Books(spark, data_dir, out_dir)
    return run_step(books, "invoice_per_order", settings, plan_per_order).select(
        "order_name",
        "uuid",
        "invoice_date",
        "outcome",
        "line_count",
        "amount_untaxed",
        "amount_total",
    )


def invoice_per_sku(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create one invoice per product of a bridged order, each linked to one of its documents.

    Products are ranked by their first line, and the n-th product is paired with the n-th document.
    """
    books = Books(spark, data_dir, out_dir)
    return run_step(books, "invoice_per_sku", settings, plan_per_sku).select(
        "order_name",
        "ordinal",
        "outcome",
        "product_id",
        "quantity",
        "uuid",
        "invoice_date",
    )


def invoice_global(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Bill the eligible listed orders on one draft invoice to the generic customer.

    Returns one row per billed line and one per rejected order.
    """
    books = Books(spark, data_dir, out_dir)
    return run_step(books, "invoice_global", settings, plan_global_invoice).drop(
        "move_id"
    )


def invoice_global_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Batch shipped orders with no invoice or fiscal document into draft global invoices.

    Returns one row per invoice. Each bills `settings.batch_size` orders; the last may have fewer.
    """
    books = Books(spark, data_dir, out_dir)
    report = run_step(books, "invoice_global_batches", settings, plan_global_batches)
    return report.drop("move_id", "outcome")
