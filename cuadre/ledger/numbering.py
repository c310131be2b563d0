"""Sequential document numbering. Series are keyed by journal and move type and span years."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, crc32, format_string, lit, when

from cuadre.functions.erp import document_number, is_credit_note, is_invoice
from cuadre.operators.joins import skew_join
from cuadre.operators.ranking import Ordering, with_group_row_number

SERIES_KEY = ["journal_id", "move_type"]


def number_documents(
    drafts: DataFrame, moves: DataFrame, order_by: Ordering, run_date: date
) -> DataFrame:
    """Assign each draft the next `number` in its series, by `order_by`, and a matching `name`."""
    ranked = with_group_row_number(drafts, SERIES_KEY, order_by)
    last_numbers = moves.groupBy(*SERIES_KEY).agg(
        F.max(document_number()).alias("last_number")
    )
    return (
        skew_join(ranked, last_numbers, SERIES_KEY, "left")
        .withColumn("number", coalesce("last_number", lit(0)) + col("position"))
        .withColumn("name", document_name(run_date))
        .drop("last_number", "position")
    )


def document_name(run_date: date) -> Column:
    """Format `number` as a name such as `RINV-J1/2024/00042`. Each series has a unique prefix."""
    prefix = (
        when(is_invoice(), "INV")
        .when(is_credit_note(), "RINV")
        .when(col("move_type") == "entry", "POL")
        .otherwise(concat(lit("MOV"), F.hex(crc32(col("move_type").cast("binary")))))
    )
    year = F.year(coalesce("invoice_date", lit(run_date)))
    return format_string("%s-J%d/%d/%05d", prefix, "journal_id", year, "number")
