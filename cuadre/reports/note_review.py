"""Validation of credit notes against the invoices they reverse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    equal_null,
    lit,
    upper,
    when,
)

from cuadre.functions.amounts import MONEY
from cuadre.functions.erp import is_invoice, is_active_credit_note, is_posted
from cuadre.ledger.origins import explode_invoice_origins
from cuadre.operators.joins import with_match_flag, skew_join
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import with_running_total
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books

# The tax authority's relation codes under which one document credits another.
_CREDIT_RELATION_CODES = ("01", "03")


def credit_note_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate each active credit note against its invoice to show which to post or recreate.

    `remaining` is the invoice balance after this note and those with lower ids. `findings` is
    empty for a valid note, holds only `no_invoice` if it reverses no invoice, or else lists:

    - `invoice_not_posted`: the invoice is a draft or was cancelled;
    - `not_in_invoice`: the invoice's origin does not include the note's order;
    - `other_customer`: the note and the invoice have different customers;
    - `wrong_relation`: the note's fiscal origin does not credit the invoice's UUID;
    - `invoice_exceeded`: the cumulative credit exceeds the invoice by more than the tolerance.
    """
    moves = Books(spark, data_dir)["moves"]
    invoices = moves.filter(is_invoice())
    credit_notes = moves.filter(is_active_credit_note()).selectExpr(
        "id AS note_id",
        "state",
        "reversed_entry_id AS invoice_id",
        "invoice_origin AS order_name",
        "partner_id",
        "origin",
        "amount_total",
    )
    invoice_details = invoices.select(
        col("id").alias("invoice_id"),
        lit(True).alias("has_invoice"),
        is_posted().alias("invoice_posted"),
        col("partner_id").alias("invoice_partner_id"),
        col("amount_total").alias("invoice_total"),
        "cfdi_uuid",
    )
    # Avoid a window partitioned by invoice: one global invoice can have a large share of all
    # notes, which would skew it.
    notes_with_totals = with_running_total(
        stage(credit_notes),
        ["invoice_id"],
        ["note_id"],
        col("amount_total"),
        "credited",
    )
    flagged_notes = with_match_flag(
        notes_with_totals,
        explode_invoice_origins(invoices),
        ["invoice_id", "order_name"],
        "is_named",
    )
    has_invoice = col("has_invoice")
    no_invoice_finding = array(lit("no_invoice"))
    return (
        skew_join(flagged_notes, invoice_details, "invoice_id", "left")
        .withColumn("remaining", (col("invoice_total") - col("credited")).cast(MONEY))
        .select(
            "note_id",
            "state",
            when(has_invoice, col("invoice_id")).alias("invoice_id"),
            "remaining",
            when(has_invoice, _failed_checks(settings))
            .otherwise(no_invoice_finding)
            .alias("findings"),
        )
    )


def _failed_checks(settings: Settings) -> Column:
    """Return the failed check names for a note joined to its invoice. Null counts as a failure."""
    valid_origins = [
        concat(lit(f"{code}|"), upper("cfdi_uuid")) for code in _CREDIT_RELATION_CODES
    ]
    pass_conditions = {
        "invoice_not_posted": col("invoice_posted"),
        "not_in_invoice": col("is_named"),
        "other_customer": equal_null("partner_id", "invoice_partner_id"),
        "wrong_relation": upper("origin").isin(valid_origins),
        "invoice_exceeded": col("remaining") >= -settings.tolerance,
    }
    failures = (
        when(~condition.eqNullSafe(True), name)
        for name, condition in pass_conditions.items()
    )
    return array_compact(array(*failures))
