"""Reports that reconcile the tax registry and its XML files with the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    length,
    lit,
    min_by,
    split,
    struct,
    upper,
    when,
)

from cuadre.functions.amounts import matches
from cuadre.functions.dates import day_of, year_month
from cuadre.functions.erp import is_cost_line, is_invoice, is_posted
from cuadre.invoicing.routes import (
    bridge_route,
    direct_route,
    build_fiscal_worklist,
    register_route,
)
from cuadre.operators.graphs import find_roots
from cuadre.operators.joins import anti_join, with_match_flag, skew_join, union_all
from cuadre.operators.lineage import checkpoint
from cuadre.operators.near_match import find_one_edit_pairs
from cuadre.operators.ranking import first_per_key, collect_ordered_list
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.fiscal_xml import with_file_status, with_xml_fields
from cuadre.sources.shared_folder import shared_folder, filter_xml_files


def _get_normalized_registry(books: Books) -> DataFrame:
    """Return the tax registry with UUIDs upper-cased, since they are case-insensitive."""
    return books["fiscal_docs"].withColumn("uuid", upper("uuid"))


def _get_stamped_moves(books: Books) -> DataFrame:
    """Return the moves that reference a fiscal document, with its upper-cased `uuid`."""
    stamped_moves = books["moves"].filter(col("cfdi_uuid").isNotNull())
    return stamped_moves.withColumn("uuid", upper("cfdi_uuid"))


def fiscal_docs_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each order's fiscal documents, sorted by issue time, per folio-to-order route."""
    books = Books(spark, data_dir)
    routes = {
        "direct": direct_route(books["sale_orders"]),
        "xref": register_route(books),
        "bridge": bridge_route(books),
    }
    orders_by_folio = union_all(
        route.withColumn("route", lit(name)) for name, route in routes.items()
    )
    return (
        build_fiscal_worklist(books["fiscal_docs"], orders_by_folio, "route")
        .groupBy("route", "order_name")
        .agg(
            count("*").cast("int").alias("document_count"),
            collect_ordered_list(
                struct("uuid", "issued_at"), ["issued_at", "uuid"]
            ).alias("documents"),
        )
    )


def fiscal_ledger_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile registry and ledger by UUID; flag missing, cancelled, reused or mismatched ones."""
    books = Books(spark, data_dir)
    registry = _get_normalized_registry(books).selectExpr(
        "uuid", "issued_at", "total AS fiscal_total"
    )
    is_active = col("state") != "cancel"
    active_move_id = when(is_active, col("id"))
    ledger_by_uuid = (
        _get_stamped_moves(books)
        .groupBy("uuid")
        .agg(
            count_if(is_active).alias("live_moves"),
            F.min(active_move_id).alias("move_id"),
            min_by("amount_total", active_move_id).alias("ledger_total"),
        )
    )
    status = (
        when(col("issued_at").isNull(), "not_in_registry")
        .when(col("live_moves").isNull(), "not_in_books")
        .when(col("live_moves") == 0, "cancelled_in_books")
        .when(col("live_moves") > 1, "uuid_reused")
        .when(matches("fiscal_total", "ledger_total", settings.tolerance), "matched")
        .otherwise("amount_differs")
    )
    deduplicated_registry = first_per_key(
        registry, ["uuid"], ["issued_at", "fiscal_total"]
    )
    return deduplicated_registry.join(ledger_by_uuid, "uuid", "full").select(
        "uuid",
        "fiscal_total",
        coalesce("live_moves", lit(0)).alias("live_moves"),
        "move_id",
        "ledger_total",
        status.alias("status"),
    )


def fiscal_file_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Verify that each XML file in the shared folder is readable and matches its file name."""
    books = Books(spark, data_dir)
    files = with_xml_fields(filter_xml_files(shared_folder(books, settings).files))
    files_with_status = with_file_status(files, books["fiscal_docs"])
    return files_with_status.select("path", "uuid", "xml_uuid", "xml_total", "status")


def invoice_date_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find posted invoices whose date differs from their fiscal document's issue date.

    `lines_to_move` counts the ledger lines that `cascade_invoice_date` would re-date.
    """
    books = Books(spark, data_dir)
    fiscal_date = F.min(day_of("issued_at")).alias("fiscal_date")
    issue_dates = _get_normalized_registry(books).groupBy("uuid").agg(fiscal_date)
    drifted_invoices = checkpoint(
        skew_join(
            _get_stamped_moves(books).filter(is_invoice() & is_posted()),
            issue_dates,
            "uuid",
        )
        .filter(col("invoice_date") != col("fiscal_date"))
        .selectExpr("id AS move_id", "invoice_date", "fiscal_date")
    )
    drifted_line_counts = (
        books["move_lines"]
        .filter(~is_cost_line(settings))
        .join(drifted_invoices, "move_id")
        .filter(col("date") != col("fiscal_date"))
        .groupBy("move_id")
        .count()
    )
    return drifted_invoices.join(drifted_line_counts, "move_id", "left").select(
        *drifted_invoices.columns,
        datediff("invoice_date", "fiscal_date").alias("days_off"),
        (year_month("invoice_date") != year_month("fiscal_date")).alias("other_month"),
        coalesce("count", lit(0)).alias("lines_to_move"),
    )


def fiscal_relation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each replacement and credit note back to its original document, at any depth.

    A chain is `resolved` if it ends at a move with no reference, `broken` if it ends at a
    dangling reference, and a `ring` if it runs into a cycle.
    """
    books = Books(spark, data_dir)
    parents_by_uuid = (
        _get_stamped_moves(books).groupBy("uuid").agg(F.min("id").alias("parent"))
    )
    child_moves = (
        books["moves"]
        .filter(col("origin").isNotNull())
        .select(
            col("id").alias("node"),
            upper(get(split("origin", r"\|", 2), 1)).alias("uuid"),
        )
    )
    edges = checkpoint(
        skew_join(child_moves, parents_by_uuid, "uuid", "left").drop("uuid")
    )
    has_parent = col("parent").isNotNull()
    dangling_nodes = edges.filter(~has_parent).selectExpr(
        "node", "node AS root", "0 AS depth"
    )
    node_roots = find_roots(edges.filter(has_parent)).unionByName(dangling_nodes)
    status = (
        when(col("root").isNull(), "ring")
        .when(col("is_broken"), "broken")
        .otherwise("resolved")
    )
    return with_match_flag(node_roots, dangling_nodes, "root", "is_broken").select(
        col("node").alias("move_id"),
        status.alias("status"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
    )


def near_folio_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest orders for unmatched document folios at edit distance 1 from an order reference."""
    books = Books(spark, data_dir)
    orders = books["sale_orders"].selectExpr(
        "name AS order_name", "channel_order_reference AS known"
    )
    references = orders.select("known").dropna().distinct()
    documents = _get_normalized_registry(books).filter(
        col("series") == settings.per_unit_series
    )
    unmatched_folios = checkpoint(
        anti_join(documents.dropna(subset="folio"), references.toDF("folio"), "folio")
        .groupBy("folio")
        .agg(count_distinct("uuid").alias("document_count"))
    )
    near_matches = find_one_edit_pairs(unmatched_folios.select("folio"), references)
    suggestions = checkpoint(orders.join(near_matches, "known"))
    suggestion_counts = suggestions.groupBy("folio").agg(count("*").alias("choices"))
    folio_stats = unmatched_folios.join(suggestion_counts, "folio")
    edit_type = (
        when(length("folio") > length("known"), "inserted")
        .when(length("folio") < length("known"), "deleted")
        .otherwise("replaced")
    )
    return skew_join(suggestions, folio_stats, "folio").select(
        "folio", "order_name", edit_type.alias("edit"), "document_count", "choices"
    )
