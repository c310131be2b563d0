"""Month-end close pipeline, which runs every routine job in dependency order."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cuadre.operators.joins import union_all
from cuadre.operators.lineage import temporary_stages
from cuadre.plans import billing, correcting, crediting
from cuadre.plans.open_orders import on_open_orders
from cuadre.plans.steps import resume_step
from cuadre.refunds.rules import ALL_RULES
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.schemas import SOURCE_TABLES

# A credit note must reference its invoice's fiscal document, so defer refunds until one exists.
CLOSE_RULES = tuple(replace(rule, waits_for_stamp=True) for rule in ALL_RULES)

# Routine steps run without manual review, so they check the ledger to prevent double billing.
_LEDGER_CHECK_OPTIONS = {"check_ledger": True}

# Each entry is (job name, plan function, plan options).
CLOSE_STEPS = (
    # Invoices bill delivered quantities, so correct those first.
    ("sync_delivered_qty", correcting.plan_delivery_sync, {"undelivered": True}),
    # Only this step accepts invoiced orders, so run it before other steps change the ledger.
    ("reinvoice_per_unit", billing.plan_reinvoice, _LEDGER_CHECK_OPTIONS),
    # Invoice orders that have their own fiscal documents before the rest go on global invoices.
    ("invoice_per_unit", billing.plan_per_unit, _LEDGER_CHECK_OPTIONS),
    # A bridged order was billed per product if it has several documents, or whole if it has one.
    (
        "invoice_per_sku",
        billing.plan_per_sku,
        _LEDGER_CHECK_OPTIONS | {"min_documents": 2},
    ),
    ("invoice_per_order", billing.plan_per_order, _LEDGER_CHECK_OPTIONS),
    ("invoice_global", billing.plan_global_invoice, _LEDGER_CHECK_OPTIONS),
    ("invoice_global_batches", billing.plan_global_batches, _LEDGER_CHECK_OPTIONS),
    # Only posted invoices can be reversed.
    ("post_documents", correcting.plan_posting, {"own_invoices": True}),
    ("credit_note_run", crediting.plan_credit_notes, {"rules": CLOSE_RULES}),
    # A repaired e-invoice record must reference an existing attachment.
    ("attach_fiscal_files", correcting.plan_attachments, {}),
    ("repair_edi_records", correcting.plan_edi_repair, {}),
)


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Close the books: fix deliveries, run all invoicing routes, post, credit, and repair records.

    Units and uuids already in the ledger are never billed or used again. Global invoices created
    by the close are posted and numbered. A refund whose invoice has no fiscal document yet is
    reported as `not_stamped` and deferred to a later close.

    Each step reads the output of earlier steps and commits independently, so an interrupted close
    resumes where it stopped when rerun with the same `out_dir`. Returns the number of report rows
    per step and outcome; the full reports are under `reports/` in the output directory.
    """
    books = Books(spark, data_dir, out_dir)
    books.check_schemas(list(SOURCE_TABLES))
    outcomes = []
    with temporary_stages():
        for step_no, (job, plan, options) in enumerate(CLOSE_STEPS, start=1):
            report = resume_step(books, job, settings, on_open_orders(plan), **options)
            outcomes.append(
                report.select(
                    lit(step_no).alias("step_no"), lit(job).alias("step"), "outcome"
                )
            )
    return (
        union_all(outcomes)
        .groupBy("step_no", "step", "outcome")
        .agg(count("*").alias("row_count"))
        .withColumn("run_date", lit(settings.run_date))
    )
