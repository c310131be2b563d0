"""Dry-run reports that preview the credit, invoicing and repair jobs without writing changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cuadre.corrections.fiscal_records import find_stuck_records
from cuadre.functions.erp import is_document, is_posted
from cuadre.invoicing.eligibility import check_order_eligibility
from cuadre.invoicing.routes import (
    build_bridge_worklist,
    build_per_unit_worklist,
    build_reinvoice_worklist,
)
from cuadre.operators.joins import with_match_flag, union_all
from cuadre.refunds.rules import ALL_RULES, Rule, evaluate_refunds
from cuadre.refunds.saved import (
    build_candidate_records,
    compare_candidates,
    read_candidates,
)
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books


def refund_candidates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = ALL_RULES,
) -> DataFrame:
    """Return each order and rule that a credit run would select, with its expected outcome.

    `invoice_id` is null for the rules that reverse all of an order's own invoices.
    """
    evaluated_df = evaluate_refunds(Books(spark, data_dir), rules, settings).verdicts
    return evaluated_df.selectExpr(
        "order_name",
        "rule",
        "feed",
        "gross AS refund",
        "refund_date",
        "invoice_id",
        "outcome",
    )


def saved_candidate_changes(
    spark: SparkSession,
    data_dir: str,
    candidates_path: str,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = ALL_RULES,
) -> DataFrame:
    """Compare saved refund candidates with the current feeds and books to flag those to re-review.

    `credit_saved_candidates` credits the reviewed amounts even if more has been refunded since.
    This report recomputes the candidates, so pass the period and rules they were saved with.
    It returns one row per order and rule, with `change` set to the first value that applies:

    - `new`: the candidate was not saved, or was removed from the saved list;
    - `withdrawn`: the rule no longer selects it, e.g. a partial refund has become a full refund;
    - `invoice_changed`, `refund_changed`, `units_changed`, `outcome_changed`;
    - `unchanged`.
    """
    current_df = build_candidate_records(
        evaluate_refunds(Books(spark, data_dir), rules, settings), rules
    )
    return compare_candidates(read_candidates(spark, candidates_path), current_df)


def fiscal_invoice_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the orders with fiscal documents and their billing eligibility, per invoicing route."""
    books = Books(spark, data_dir)

    def summarize_route(
        route: str, worklist_df: DataFrame, allow_invoiced: bool = False
    ) -> DataFrame:
        orders_df = worklist_df.groupBy(lit(route).alias("route"), "order_name").agg(
            count("*").alias("document_count"), F.min("issued_at").alias("first_issued")
        )
        eligibility = coalesce("rejection", lit("eligible")).alias("eligibility")
        checked_df = check_order_eligibility(
            orders_df, books["sale_orders"], allow_invoiced
        )
        return checked_df.select(*orders_df.columns, eligibility)

    return union_all(
        [
            summarize_route("per_unit", build_per_unit_worklist(books, settings)),
            summarize_route(
                "reinvoice",
                build_reinvoice_worklist(books, settings),
                allow_invoiced=True,
            ),
            summarize_route("bridge", build_bridge_worklist(books, settings)),
        ]
    )


def stuck_e_invoices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find all posted documents that `repair_edi_records` could fix, on its work list or not."""
    books = Books(spark, data_dir)
    posted_df = (
        books["moves"]
        .filter(is_document() & is_posted())
        .withColumn("move_id", col("id"))
    )
    stuck_df = (
        find_stuck_records(posted_df, settings)
        .filter(col("outcome") == "repaired")
        .selectExpr("move_id", "attachment_id", "replaced_records AS stuck_records")
    )
    return with_match_flag(
        stuck_df, books.work_list("repair_edi"), "move_id", "listed", skewed=False
    )
