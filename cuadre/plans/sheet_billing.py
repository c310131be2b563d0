"""Create invoices from the accountants' inputs: key sheets, the registry and the XML folder."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, min_by, struct, when

from cuadre.functions.amounts import total
from cuadre.invoicing.routes import get_period_documents, per_unit_route, register_route
from cuadre.ledger.e_invoices import ATTACHMENTS
from cuadre.ledger.totals import price_lines
from cuadre.operators.changes import conform_to_schema
from cuadre.operators.joins import with_match_flag, semi_join, skew_join, union_all
from cuadre.plans import billing
from cuadre.plans.loading import FISCAL_REGISTRY, unregistered_documents
from cuadre.plans.steps import StepResult, Plan, has_outcome, run_step
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.csv_files import read_header
from cuadre.sources.key_lists import read_sheet
from cuadre.sources.output import Append, Replace
from cuadre.sources.schemas import DATE, ID, MONEY, TEXT, SchemaError, make_struct

INVOICE_SHEETS = "invoice_sheets"

_BILLED_ORDERS_SCHEMA = make_struct(
    route=TEXT,
    order_name=TEXT,
    uuid=TEXT,
    invoice_date=DATE,
    file_name=TEXT,
    datas=TEXT,
    line_count=ID,
    amount_total=MONEY,
)
_INVOICED_OUTCOMES = ("created", "billed")


@dataclass(frozen=True)
class InvoicingRoute:
    """An invoicing method and the sheet that lists the keys it may process."""

    column: str
    list_name: str
    plan: Plan
    # Enriches the sheet's distinct keys with the matching `order_name` and a `has_document` flag.
    trace: Callable[[DataFrame, Books, Settings], DataFrame]


def _trace_folios(keys: DataFrame, books: Books, settings: Settings) -> DataFrame:
    period_documents = get_period_documents(books, settings)
    flagged_keys = with_match_flag(
        keys, period_documents, "folio", "has_document", skewed=False
    )
    return flagged_keys.join(per_unit_route(books, settings), "folio", "left")


def _trace_marketplace_ids(
    keys: DataFrame, books: Books, settings: Settings
) -> DataFrame:
    join_key = "marketplace_order_id"
    issued_folios = semi_join(
        books.work_list("folio_bridge"), get_period_documents(books, settings), "folio"
    )
    flagged_keys = with_match_flag(
        keys, issued_folios, join_key, "has_document", skewed=False
    )
    return flagged_keys.join(
        register_route(books).withColumnRenamed("folio", join_key), join_key, "left"
    )


def _trace_order_names(keys: DataFrame, books: Books, settings: Settings) -> DataFrame:
    """A global invoice waits for no fiscal document."""
    return keys.withColumns({"order_name": col("so_name"), "has_document": lit(True)})


# In execution order: orders with their own fiscal documents are billed before the rest.
ROUTES = {
    "unit": InvoicingRoute(
        "folio",
        "unit_sheet",
        partial(billing.plan_per_unit, check_uuids=True),
        _trace_folios,
    ),
    "order": InvoicingRoute(
        "marketplace_order_id",
        "order_sheet",
        partial(billing.plan_per_order, check_uuids=True),
        _trace_marketplace_ids,
    ),
    "global": InvoicingRoute(
        "so_name", "global_invoice", billing.plan_global_invoice, _trace_order_names
    ),
}


def invoice_run(
    spark: SparkSession,
    data_dir: str,
    sheets: Mapping[str, str],
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    xml_dir: str | None = None,
) -> DataFrame:
    """Invoice the keys listed in single-column CSV sheets: per unit, then per order, then globally.

    `sheets` maps each route to run to the path of its sheet: `unit` has the column `folio`, `order`
    has `marketplace_order_id` and `global` has `so_name`. The books' fiscal documents are appended
    to the registry, and invoices are created from the registry. Their XML is read from the
    directory tree `xml_dir` if given, opening only the files of new invoices, and otherwise from
    the books. An order billed by one route counts as invoiced for later routes, and no invoice
    reuses the uuid of an uncancelled move.

    Returns one row per new invoice and order, with its attachment and that order's line count and
    total. `reports/invoice_run` has an outcome per key, and `reports/invoice_run_<route>` one per
    pairing or line.
    """
    if not sheets or sheets.keys() - ROUTES.keys():
        raise ValueError(f"give sheets for some of the routes {', '.join(ROUTES)}")
    books = _stage_sheet_inputs(Books(spark, data_dir, out_dir), sheets)
    settings = replace(
        settings,
        per_unit_list=ROUTES["unit"].list_name,
        bridge_list=ROUTES["order"].list_name,
        shared_folder=xml_dir or settings.shared_folder,
    )
    reports = {
        name: run_step(books, f"invoice_run_{name}", settings, route.plan)
        for name, route in ROUTES.items()
        if name in sheets
    }
    run_step(books, "invoice_run", settings, plan_key_report, reports=reports)
    billed_orders = union_all(
        _get_billed_orders(name, report, books, settings).withColumn("route", lit(name))
        for name, report in reports.items()
    )
    return conform_to_schema(billed_orders, _BILLED_ORDERS_SCHEMA)


def _stage_sheet_inputs(books: Books, sheets: Mapping[str, str]) -> Books:
    """Write the sheets and the new fiscal documents, and return books that read from them."""
    spark = books.spark
    output = books.output
    sheet_dfs = []
    for name, path in sheets.items():
        if ROUTES[name].column not in read_header(spark, path):
            raise SchemaError(f"{path} lacks the column {ROUTES[name].column}")
        sheet_dfs.append(read_sheet(spark, path, ROUTES[name].list_name, after_row=0))
    delivery_no = 1
    if FISCAL_REGISTRY in output:
        delivery_no += (
            output.read(FISCAL_REGISTRY).agg(F.max("delivery")).first()[0] or 0
        )
    new_documents = unregistered_documents(books["fiscal_docs"], delivery_no, output)
    books.commit(
        {
            INVOICE_SHEETS: Replace(union_all(sheet_dfs)),
            FISCAL_REGISTRY: Append(new_documents),
        }
    )

    is_sheet_list = col("list_name").isin(
        [route.list_name for route in ROUTES.values()]
    )
    return books.with_inputs(
        work_lists=books["work_lists"]
        .filter(~is_sheet_list)
        .unionByName(output.read(INVOICE_SHEETS)),
        fiscal_docs=output.read(FISCAL_REGISTRY).drop("delivery"),
    )


def plan_key_report(
    books: Books, settings: Settings, reports: dict[str, DataFrame]
) -> StepResult:
    """Report an outcome for each distinct sheet key, given the report of each route that ran.

    A key takes its order's outcome, preferring a successful one if any pairing succeeded. Otherwise
    it gets `no_fiscal_doc` if it has no document in the period, `no_order` if it matches no order
    on the route, or `other_order` if its documents were assigned to a different order.
    """
    report = union_all(
        _get_key_outcomes(name, df, books, settings) for name, df in reports.items()
    )
    return StepResult(
        {}, report, ["route", "key"], col("outcome").isin(*_INVOICED_OUTCOMES)
    )


def _get_key_outcomes(
    route_name: str, report: DataFrame, books: Books, settings: Settings
) -> DataFrame:
    route = ROUTES[route_name]
    grouped_keys = books.work_list(route.list_name).groupBy(route.column)
    resolved_keys = route.trace(
        grouped_keys.agg(F.min("row_no").alias("row_no")).dropna(), books, settings
    )
    best_outcome = min_by(
        "outcome", struct(~col("outcome").isin(*_INVOICED_OUTCOMES), "outcome")
    )
    order_outcomes = report.groupBy("order_name").agg(best_outcome.alias("outcome"))
    outcome = (
        when(~col("has_document"), "no_fiscal_doc")
        .when(col("order_name").isNull(), "no_order")
        .otherwise(coalesce("outcome", lit("other_order")))
    )
    return skew_join(resolved_keys, order_outcomes, "order_name", "left").select(
        lit(route_name).alias("route"),
        "row_no",
        col(route.column).alias("key"),
        "order_name",
        outcome.alias("outcome"),
    )


def _get_billed_orders(
    route_name: str, report: DataFrame, books: Books, settings: Settings
) -> DataFrame:
    """Return one row per invoice and order, aggregating the global route's line-level report."""
    if route_name == "global":
        lines = report.filter(has_outcome("billed")).withColumns(
            {"tax_ids": array("tax_id"), "invoice_date": lit(settings.run_date)}
        )
        return (
            price_lines(lines, settings)
            .withColumn("gross", col("net") + col("tax"))
            .groupBy("move_id", "order_name")
            .agg(count("*").alias("line_count"), total("gross").alias("amount_total"))
        )
    attachments = books[ATTACHMENTS].selectExpr(
        "res_id AS move_id", "name AS file_name", "datas"
    )
    return report.filter(has_outcome("created")).join(attachments, "move_id")
