"""Audit messages that record each document's origin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    size,
    translate,
    upper,
    when,
)

from cuadre.functions.erp import is_credit_note
from cuadre.functions.text import split_names
from cuadre.operators.joins import skew_join

MESSAGES = "messages"


def with_source_invoice(documents: DataFrame, moves: DataFrame) -> DataFrame:
    """Add the name and UUID of the move that each credit note reverses; null for other moves."""
    source_invoices = moves.select(
        col("id").alias("reversed_entry_id"),
        col("name").alias("source_invoice"),
        upper("cfdi_uuid").alias("source_uuid"),
    )
    is_reversal = is_credit_note() & col("reversed_entry_id").isNotNull()
    credit_notes = skew_join(
        documents.filter(is_reversal), source_invoices, "reversed_entry_id", "left"
    )
    return credit_notes.unionByName(
        documents.filter(~is_reversal), allowMissingColumns=True
    )


def build_audit_messages(documents: DataFrame) -> DataFrame:
    """Build one message per document, listing its orders and any invoice that it reverses."""
    kind = (
        when(is_credit_note(), "credit_note")
        .when(size("orders") > 1, "global_invoice")
        .otherwise("invoice")
    )
    body = concat_ws(
        " ",
        _optional_sentence("Document type: ", translate(kind, "_", " ")),
        _optional_sentence("Orders: ", nullif(array_join("orders", ", "), lit(""))),
        _optional_sentence("Reverses invoice ", col("source_invoice")),
        _optional_sentence("Fiscal document of that invoice: ", col("source_uuid")),
    )
    return documents.withColumn(
        "orders", array_distinct(split_names("invoice_origin"))
    ).select(
        col("id").alias("move_id"),
        kind.alias("kind"),
        size("orders").alias("order_count"),
        "source_invoice",
        "source_uuid",
        lit("comment").alias("message_type"),
        body.alias("body"),
    )


def _optional_sentence(prefix: str, value: Column) -> Column:
    """Format a sentence, or return null if `value` is null so that `concat_ws` skips it."""
    return concat(lit(prefix), value, lit("."))
