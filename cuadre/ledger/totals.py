"""Calculate line amounts and aggregate them per document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cuadre.functions.amounts import (
    MONEY,
    first_tax,
    line_net,
    line_tax,
    coalesce_zero,
    percent_of,
    total,
)
from cuadre.functions.erp import is_credit_note
from cuadre.ledger.taxes import TaxRates
from cuadre.settings import Settings


def price_lines(
    lines: DataFrame, settings: Settings, date_col: str = "invoice_date"
) -> DataFrame:
    """Add `net` and `tax` (for the line's first tax), both rounded to cents per line.

    If a tax rate table is configured, the rate is looked up as of `date_col`, and a tax with no
    matching rate contributes zero.
    """
    with_net = lines.withColumn("net", line_net("quantity", "price_unit", "discount"))
    rates = TaxRates.of(lines.sparkSession, settings)
    if rates is None:
        return with_net.withColumn("tax", line_tax("net", settings))
    with_rate = rates.with_rate(with_net, first_tax(), col(date_col))
    return with_rate.withColumn("tax", coalesce_zero(percent_of("net", "rate"))).drop(
        "rate"
    )


def tax_day(settings: Settings) -> Column:
    """Return a move's date for tax rate lookups: its invoice date, falling back to the run date."""
    return coalesce("invoice_date", lit(settings.run_date)).alias("tax_day")


def with_tax_day(
    documents: DataFrame, moves: DataFrame, settings: Settings
) -> DataFrame:
    """Add `tax_day`. A credit note inherits it from the move it reverses, if that is in `moves`."""
    tax_dates = moves.select(
        col("id").alias("_reversed"), tax_day(settings).alias("_charged")
    )
    # Other documents join on their own id, which avoids skew on a null join key.
    join_key = coalesce(when(is_credit_note(), col("reversed_entry_id")), "id")
    joined = documents.withColumn("_reversed", join_key).join(
        tax_dates, "_reversed", "left"
    )
    tax_date = coalesce("_charged", tax_day(settings))
    return joined.withColumn("tax_day", tax_date).drop("_reversed", "_charged")


def aggregate_line_totals(priced_lines: DataFrame) -> DataFrame:
    """Return the line count, maximum line id, and untaxed, tax and total amounts per `move_id`."""
    totals = priced_lines.groupBy("move_id").agg(
        count("*").alias("line_count"),
        F.max("id").alias("last_line_id"),
        total("net").alias("amount_untaxed"),
        total("tax").alias("amount_tax"),
    )
    return totals.withColumn(
        "amount_total", (col("amount_untaxed") + col("amount_tax")).cast(MONEY)
    )
