"""Incrementally ingest settlement files and create credit notes, one delivery at a time."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cuadre.operators.joins import union_all
from cuadre.plans.crediting import plan_credit_notes
from cuadre.plans.loading import SETTLEMENT_FILES, settlement_writes
from cuadre.plans.steps import StepResult, has_outcome, report_table_name, run_step
from cuadre.refunds.feeds import SETTLEMENTS, get_order_refunds
from cuadre.refunds.rules import ALL_RULES, CREATED
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.output import Replace

SETTLEMENT_RULES = tuple(rule for rule in ALL_RULES if rule.feed == SETTLEMENTS)

_JOB_NAME = "settlement_intake_run"
# Progress markers that store the numbers of the last loaded and last credited deliveries.
_LOADED_MARKER = "settlement_delivery_loaded"
_CREDITED_MARKER = "settlement_delivery_credited"


def settlement_intake_run(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Load a delivery of settlement files and credit the orders that have become eligible.

    Run it with the same `out_dir` whenever files arrive: the new rows in `csv_dir` form the next
    delivery, and if there are none the last delivery is re-evaluated. The settlement rules use all
    valid rows loaded so far. These replace the snapshot's `settlements` to avoid double counting.
    An order that has a credit note is not credited again, even if its refund increases. Loaded
    files are append-only; any other change to them raises `ChangedFileError`.

    Returns all notes so far, one row per order and invoice, with the `refund` at evaluation time
    and the current `final_refund`. Rows where the two differ need manual review.
    """
    books = Books(spark, data_dir, out_dir)
    if books.output.mark(_LOADED_MARKER) != books.output.mark(_CREDITED_MARKER):
        # Finish an interrupted run first, so that newer files cannot change its result.
        _credit_delivery(books, settings)
    _load_delivery(books, csv_dir, line_breaks)
    _credit_delivery(books, settings)

    notes = books.output.read(report_table_name(_JOB_NAME)).filter(has_outcome(CREATED))
    refunds = get_order_refunds(books, settings.period, [SETTLEMENTS])
    final_refunds = refunds.selectExpr("order_name", "gross AS final_refund")
    return notes.join(final_refunds, "order_name", "left").select(
        "order_name",
        "invoice_id",
        "delivery",
        "rule",
        "refund",
        "final_refund",
        "amount_total",
    )


def plan_delivery_notes(books: Books, settings: Settings, delivery: int) -> StepResult:
    """Apply the settlement rules, keeping all rows of earlier deliveries in the day's report."""
    result = plan_credit_notes(books, settings, SETTLEMENT_RULES)
    return replace(
        result,
        report=result.report.withColumn("delivery", lit(delivery)),
        subject=["delivery", *result.subject],
        acted=result.acted | (col("delivery") < delivery),
    )


def _load_delivery(books: Books, csv_dir: str, line_breaks: bool | None) -> None:
    output = books.output
    writes = settlement_writes(output, csv_dir, line_breaks)
    last_delivery = output.mark(_LOADED_MARKER) or 0
    if last_delivery and writes[SETTLEMENT_FILES].rows.isEmpty():
        return
    if not last_delivery:
        valid_rows_write = writes[SETTLEMENTS]
        existing_dfs = [output.read(SETTLEMENTS)] if SETTLEMENTS in output else []
        writes[SETTLEMENTS] = Replace(
            union_all([valid_rows_write.rows, *existing_dfs]),
            valid_rows_write.partition_by,
        )
    books.commit(writes, {_LOADED_MARKER: last_delivery + 1})


def _credit_delivery(books: Books, settings: Settings) -> None:
    delivery = books.output.mark(_LOADED_MARKER)
    run_step(books, _JOB_NAME, settings, plan_delivery_notes, delivery=delivery)
    books.commit({}, {_CREDITED_MARKER: delivery})
