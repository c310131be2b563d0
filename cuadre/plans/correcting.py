"""Jobs that bulk-correct existing records, driven by the accountants' work lists.

Each job rewrites the partitions containing changed rows and writes its run report in one commit.
Blank, duplicate and unknown list entries never fail a job.
"""

import sys
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit, size, when

from cuadre.corrections import deliveries, fiscal_records
from cuadre.corrections.move_fields import (
    CORRECTED_FIELDS,
    CORRECTION_LISTS,
    cascade_dates,
    build_field_change_log,
    correct_moves,
    draft_outcome,
    build_move_changes,
    get_listed_moves,
    post_drafts,
)
from cuadre.functions.erp import is_invoice, is_posted
from cuadre.ledger.documents import DOCUMENTS
from cuadre.ledger.e_invoices import ATTACHMENTS, build_attachment_rows
from cuadre.ledger.ids import get_last_ids
from cuadre.ledger.linking import build_link_changes, append_invoice_ids
from cuadre.ledger.numbering import SERIES_KEY
from cuadre.operators.changes import apply_changes
from cuadre.operators.joins import anti_join, semi_join, union_all
from cuadre.operators.lineage import checkpoint, stage
from cuadre.operators.sieves import KeyFilter
from cuadre.plans.steps import StepResult, has_outcome, run_step
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.output import Append, Replace, TableWrite
from cuadre.sources.shared_folder import shared_folder

QTY_AUDIT_LOG = "qty_audit_log"

# Move columns needed by the corrections and their reports.
_MOVE_FIELDS = ("id", *SERIES_KEY, *CORRECTED_FIELDS, "team_name", "edi_state")


def _apply_corrections(
    books: Books, settings: Settings, *lists: str
) -> tuple[DataFrame, TableWrite]:
    """Return the listed moves with their old and new values, and the write for the changed rows."""
    moves = books["moves"].select(*_MOVE_FIELDS)
    corrected = stage(correct_moves(moves, books["work_lists"], lists, settings))
    return corrected, books.set_fields("moves", build_move_changes(corrected))


def plan_corrections(
    books: Books, settings: Settings, lists: Sequence[str]
) -> StepResult:
    """Apply correction lists in order and report each field whose final value changed."""
    corrected, moves_write = _apply_corrections(books, settings, *lists)
    return StepResult(
        {"moves": moves_write},
        build_field_change_log(corrected),
        ["move_id", "field"],
        lit(True),
    )


def correction_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    lists: Sequence[str] = CORRECTION_LISTS,
) -> DataFrame:
    """Apply several correction lists to the moves in one snapshot and report every changed field.

    The `post` list numbers its drafts like `post_documents`, using the dates corrected so far.
    """
    books = Books(spark, data_dir, out_dir)
    report = run_step(
        books, "correction_run", settings, plan_corrections, lists=tuple(lists)
    )
    return report.withColumn("run_date", lit(settings.run_date))


def plan_redate(books: Books, settings: Settings) -> StepResult:
    """Set the drafts on the `redate` list to the run date and the immediate payment term."""
    corrected, moves_write = _apply_corrections(books, settings, "redate")
    report = get_listed_moves(books.work_list("redate"), corrected).select(
        "move_id",
        draft_outcome("redated").alias("outcome"),
        "team_name",
        "edi_state",
        col("old_invoice_date").alias("old_date"),
        col("invoice_date").alias("new_date"),
        col("invoice_payment_term_id").alias("new_term"),
    )
    return StepResult(
        {"moves": moves_write}, report, ["move_id"], ~equal_null("old_date", "new_date")
    )


def redate_drafts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Set listed drafts to the run date so they can still be stamped, and report skipped moves."""
    return run_step(
        Books(spark, data_dir, out_dir), "redate_drafts", settings, plan_redate
    )


def plan_payment_term(books: Books, settings: Settings) -> StepResult:
    """Set the moves on the `payment_term` list to the immediate payment term."""
    corrected, moves_write = _apply_corrections(books, settings, "payment_term")
    return StepResult(
        {"moves": moves_write},
        build_field_change_log(corrected),
        ["move_id"],
        lit(True),
    )


def set_payment_term(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Set listed moves, in any state, to immediate payment. Returns all moves after the update."""
    books = Books(spark, data_dir, out_dir)
    report = run_step(books, "set_payment_term", settings, plan_payment_term)
    moves = books["moves"].selectExpr(
        "id AS move_id",
        "name",
        "invoice_date",
        "invoice_payment_term_id AS payment_term_id",
    )
    changed_moves = report.select("move_id", lit(True).alias("changed"))
    return moves.join(changed_moves, "move_id", "left").fillna(False, ["changed"])


def plan_date_cascade(books: Books, settings: Settings) -> StepResult:
    """Update the dates of the moves on the `real_date` list and of their ledger lines."""
    corrected, moves_write = _apply_corrections(books, settings, "real_date")
    apply_cascade = partial(cascade_dates, corrected=corrected, settings=settings)
    lines = books["move_lines"]
    report = stage(
        apply_cascade(lines)
        .filter(col("real_date").isNotNull())
        .select(
            "id",
            "move_id",
            "exempt",
            "old_date",
            "old_maturity",
            "date",
            "date_maturity",
        )
    )
    is_changed = (col("date") != col("old_date")) | ~equal_null(
        "date_maturity", "old_maturity"
    )
    lines_write = books.rewrite(
        "move_lines",
        report.filter(is_changed),
        lambda df: apply_cascade(df).select(lines.columns),
    )
    writes = {"moves": moves_write, "move_lines": lines_write}
    return StepResult(
        writes, report.withColumnRenamed("id", "line_id"), ["line_id"], is_changed
    )


def cascade_invoice_date(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Set listed invoices to their actual date and propagate it to their ledger lines.

    That date becomes the due date of every line. Lines on cost accounts keep their posting date.
    """
    books = Books(spark, data_dir, out_dir)
    return run_step(books, "cascade_invoice_date", settings, plan_date_cascade)


def plan_posting(
    books: Books, settings: Settings, own_invoices: bool = False
) -> StepResult:
    """Post and number the drafts on the `post` list, then optionally job-generated invoices."""
    moves = books["moves"]
    drafts = books.work_list("post").select("move_id", "row_no")
    own_invoices = own_invoices and DOCUMENTS in books
    if own_invoices:
        generated_drafts = books[DOCUMENTS].filter(is_invoice() & ~is_posted())
        drafts = drafts.union(generated_drafts.select("id", lit(sys.maxsize)))
    report = stage(post_drafts(drafts, moves, settings))
    posted = report.filter(has_outcome("posted")).selectExpr(
        "move_id AS id", "name", "'posted' AS state"
    )
    writes = {"moves": books.set_fields("moves", posted)}
    if own_invoices:
        writes[DOCUMENTS] = Replace(apply_changes(books[DOCUMENTS], posted))
    return StepResult(writes, report, ["move_id"], has_outcome("posted"))


def post_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Post listed drafts with gapless sequential numbers per journal and document type."""
    return run_step(
        Books(spark, data_dir, out_dir), "post_documents", settings, plan_posting
    )


def plan_attachments(books: Books, settings: Settings) -> StepResult:
    """Attach the fiscal XML to every stamped move that is missing it."""
    folder = shared_folder(books, settings)
    candidates = fiscal_records.find_missing_files(books["moves"], folder)
    last_ids = get_last_ids(books, settings, with_lines=False)
    attached = stage(
        fiscal_records.attach_files(
            candidates.filter(has_outcome("attached")), last_ids
        )
    )
    changes = attached.selectExpr("move_id AS id", "attachments", "edi_records")
    writes = {
        ATTACHMENTS: Append(build_attachment_rows(attached, folder)),
        "moves": books.set_fields("moves", changes),
    }
    report = attached.unionByName(
        candidates.filter(~has_outcome("attached")), allowMissingColumns=True
    )
    report = report.select("move_id", "uuid", "outcome", "attachment_id")
    return StepResult(writes, report, ["move_id"], has_outcome("attached"))


def attach_fiscal_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Attach the fiscal XML from the shared folder to each document that is still missing it.

    Returns an outcome per move with a uuid, and the name and Base64 content of each new file.
    """
    books = Books(spark, data_dir, out_dir)
    report = run_step(books, "attach_fiscal_files", settings, plan_attachments)
    attachments = books[ATTACHMENTS].selectExpr(
        "res_id AS move_id", "id AS attachment_id", "name AS file_name", "datas"
    )
    return report.join(attachments, ["move_id", "attachment_id"], "left").drop(
        "attachment_id"
    )


def plan_edi_repair(books: Books, settings: Settings) -> StepResult:
    """Replace the stuck e-invoice records of the moves on the `repair_edi` list."""
    repair_list = books.work_list("repair_edi")
    listed_moves = get_listed_moves(
        repair_list, KeyFilter(repair_list, "move_id").matching(books["moves"], "id")
    )
    candidates = checkpoint(fiscal_records.find_stuck_records(listed_moves, settings))
    last_ids = get_last_ids(books, settings, with_lines=False)
    changes = fiscal_records.replace_records(
        candidates.filter(has_outcome("repaired")), last_ids
    )
    writes = {"moves": books.set_fields("moves", stage(changes))}
    return StepResult(
        writes, candidates.drop("kept"), ["move_id"], has_outcome("repaired")
    )


def repair_edi_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Mark listed invoices as sent, so that the ERP stops trying to stamp them a second time.

    Each fiscal e-invoice record is replaced by a sent one linked to the invoice's first attachment.
    """
    books = Books(spark, data_dir, out_dir)
    return run_step(books, "repair_edi_records", settings, plan_edi_repair)


def plan_links(books: Books, settings: Settings) -> StepResult:
    """Link each move on the `link` list to the order named in the same row."""
    orders = books["sale_orders"]
    links = (
        books.work_list("link")
        .join(orders.selectExpr("name AS so_name", "id AS order_id"), "so_name")
        .join(books["moves"].selectExpr("id AS move_id"), "move_id", "left_semi")
    )
    linked_orders = stage(append_invoice_ids(orders, links))
    report = linked_orders.select(
        col("name").alias("order_name"),
        col("new_ids").alias("invoice_ids"),
        (size("new_ids") - size("old_ids")).alias("added"),
        size("new_ids").alias("invoice_count"),
    )
    writes = {
        "sale_orders": books.set_fields(
            "sale_orders", build_link_changes(linked_orders)
        )
    }
    return StepResult(writes, report, ["order_name"], col("added") > 0)


def link_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append listed documents to their orders' invoice ids and refresh the invoice counts."""
    return run_step(
        Books(spark, data_dir, out_dir), "link_documents", settings, plan_links
    )


def plan_delivery_sync(
    books: Books, settings: Settings, listed: bool = True, undelivered: bool = False
) -> StepResult:
    """Mark orders as fully delivered: those on `sync_delivered`, undelivered ones, or both."""
    orders = books["sale_orders"]
    lines = books["order_lines"]
    order_name_dfs = []
    if listed:
        order_name_dfs.append(
            books.work_list("sync_delivered").selectExpr("so_name AS name")
        )
    if undelivered:
        find_undelivered = partial(
            deliveries.find_undelivered_orders, settings=settings
        )
        undelivered_orders = books.with_lines("sale_orders", find_undelivered)
        order_name_dfs.append(
            stage(undelivered_orders.selectExpr("order_name AS name"))
        )
    target_orders = semi_join(orders, union_all(order_name_dfs), "name", skewed=False)
    before_images = unlogged = stage(
        deliveries.build_before_images(target_orders, lines, settings)
    )
    if QTY_AUDIT_LOG in books:
        unlogged = anti_join(
            before_images, books[QTY_AUDIT_LOG], ["order_line", "date_modified"]
        )
    audit_writes = {QTY_AUDIT_LOG: Append(unlogged.select(before_images.columns))}
    is_delivered = col("qty_delivered") == col("product_uom_qty")
    changes = deliveries.build_full_delivery_changes(
        before_images.filter(~is_delivered)
    )
    writes = {"order_lines": books.set_fields("order_lines", changes)}
    report = before_images.withColumns(
        {
            "new_qty_delivered": col("product_uom_qty"),
            "outcome": when(is_delivered, "already_delivered").otherwise("delivered"),
        }
    )
    return StepResult(
        writes,
        report,
        ["order_line"],
        has_outcome("delivered"),
        write_ahead=audit_writes,
    )


def sync_delivered_qty(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Set delivered quantity to ordered quantity on all lines of listed orders; log old values.

    The audit log is committed first, so no line changes without its before-image.
    """
    books = Books(spark, data_dir, out_dir)
    return run_step(books, "sync_delivered_qty", settings, plan_delivery_sync).drop(
        "outcome"
    )


def fix_undelivered_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply the `sync_delivered_qty` correction to orders found by `undelivered_done_orders`."""
    books = Books(spark, data_dir, out_dir)
    step_kwargs = {"listed": False, "undelivered": True}
    report = run_step(
        books, "fix_undelivered_orders", settings, plan_delivery_sync, **step_kwargs
    )
    return report.selectExpr(
        "name AS order_name",
        "order_line",
        "qty_delivered",
        "new_qty_delivered",
        "outcome",
    )


def plan_pickings(books: Books, settings: Settings) -> StepResult:
    """Mark the stock transfers on the `validate_picking` list as done."""
    orders = books["sale_orders"]
    pickings = stage(
        deliveries.find_pickings(books.work_list("validate_picking"), orders)
    )
    validated = pickings.filter(has_outcome("validated"))
    mark_done = partial(deliveries.mark_pickings_done, validated=validated)
    orders_write = books.rewrite(
        "sale_orders", validated.selectExpr("order_id AS id"), mark_done
    )
    report = pickings.drop("order_id", "place")
    return StepResult(
        {"sale_orders": orders_write}, report, ["picking_id"], has_outcome("validated")
    )


def validate_pickings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Mark listed stock transfers as done, skipping those already done or cancelled."""
    return run_step(
        Books(spark, data_dir, out_dir), "validate_pickings", settings, plan_pickings
    )
