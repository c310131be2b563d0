"""Compute the monthly tax return per rate, with the supporting document totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    lit,
    posexplode_outer,
    when,
)

from cuadre.functions.amounts import MONEY, line_net, coalesce_zero, percent_of, total
from cuadre.functions.dates import year_month
from cuadre.functions.erp import is_credit_note, is_document, is_posted
from cuadre.ledger.taxes import TaxRates
from cuadre.operators.lineage import stage
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.output import Replace

TAX_RETURN = "tax_return"
DOCUMENT_TAXES = "document_taxes"
DOCUMENT_TAX_TOTALS = "document_tax_totals"
UNRATED_LINES = "unrated_lines"

_DOCUMENT_COLUMNS = ["move_id", "move_type", "invoice_date"]


def tax_return_by_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    rates: DataFrame | None = None,
) -> DataFrame:
    """Compute each month's taxable base and tax per rate, using effective-dated tax rates.

    `rates` has `(tax_id, percent, first_day, last_day)`; by default it is read from the CSV files
    of `settings.tax_rates`. The printed lines of posted, dated invoices and credit notes count once
    under each of their taxes, at the rate in effect on the document's date. Tax is rounded per line
    and never compounds, and credit notes are subtracted. A line without taxes has a null `tax_id`,
    and where a tax has no rate, `rate` and `tax` are null.

    Besides `tax_return`, it writes these tables, in which credit notes are positive:

    - `document_taxes`: each document's base and tax per tax and rate;
    - `document_tax_totals`: each document's untaxed amount, tax and total;
    - `unrated_lines`: the lines with a tax that has no rate on their date, for manual review.
    """
    tax_rates = TaxRates.of(spark, settings) if rates is None else TaxRates(rates)
    if tax_rates is None:
        raise ValueError("give a table of tax rates")
    books = Books(spark, data_dir, out_dir)
    tax_sums = stage(
        books.with_lines("moves", partial(_aggregate_by_tax, rates=tax_rates))
    )
    document_taxes = tax_sums.drop("untaxed")
    sign = when(is_credit_note(), -1).otherwise(1)
    monthly_totals = document_taxes.groupBy(
        year_month("invoice_date").alias("ym"), "tax_id", "rate"
    ).agg(
        count("*").alias("documents"),
        *(total(col(c) * sign).alias(c) for c in ("base", "tax")),
    )

    is_unrated = col("tax_id").isNotNull() & col("rate").isNull()
    unrated_lines = books.with_lines(
        "moves", partial(_explode_line_taxes, rates=tax_rates)
    ).filter(is_unrated)
    # Avoid a second scan of the lines when no rate is missing.
    if document_taxes.filter(is_unrated).isEmpty():
        unrated_lines = unrated_lines.limit(0)
    books.commit(
        {
            TAX_RETURN: Replace(monthly_totals),
            DOCUMENT_TAXES: Replace(document_taxes),
            DOCUMENT_TAX_TOTALS: Replace(
                _compute_document_totals(
                    _select_declared_documents(books["moves"]), tax_sums
                )
            ),
            UNRATED_LINES: Replace(
                unrated_lines.select("line_id", *_DOCUMENT_COLUMNS, "tax_id", "net")
            ),
        }
    )
    return books[TAX_RETURN]


def _select_declared_documents(moves: DataFrame) -> DataFrame:
    documents = moves.filter(
        is_document() & is_posted() & col("invoice_date").isNotNull()
    )
    return documents.withColumnRenamed("id", "move_id").select(_DOCUMENT_COLUMNS)


def _explode_line_taxes(
    moves: DataFrame, lines: DataFrame, rates: TaxRates
) -> DataFrame:
    """Return one row per printed line and tax, indexed by `tax_no`."""
    printed_lines = lines.filter("on_document").select(
        "move_id",
        col("id").alias("line_id"),
        line_net("quantity", "price_unit", "discount").alias("net"),
        array_distinct(array_compact("tax_ids")).alias("tax_ids"),
    )
    exploded_taxes = posexplode_outer("tax_ids").alias("tax_no", "tax_id")
    line_taxes = printed_lines.join(
        _select_declared_documents(moves), "move_id"
    ).select("*", exploded_taxes)
    return rates.with_rate(line_taxes, col("tax_id"), col("invoice_date"))


def _aggregate_by_tax(moves: DataFrame, lines: DataFrame, rates: TaxRates) -> DataFrame:
    """Aggregate by document, tax and rate.

    A line's net counts in `base` for each of its taxes, but in `untaxed` only once.
    """
    is_first_tax = coalesce("tax_no", lit(0)) == 0
    return (
        _explode_line_taxes(moves, lines, rates)
        .groupBy(*_DOCUMENT_COLUMNS, "tax_id", "rate")
        .agg(
            count("*").alias("line_count"),
            total("net").alias("base"),
            total(percent_of("net", "rate")).alias("tax"),
            total(when(is_first_tax, col("net"))).alias("untaxed"),
        )
    )


def _compute_document_totals(documents: DataFrame, tax_sums: DataFrame) -> DataFrame:
    """Sum each document's amounts across its taxes. Documents without lines get 0."""
    document_sums = tax_sums.groupBy("move_id").agg(
        *(total(c).alias(c) for c in ("untaxed", "tax"))
    )
    untaxed = coalesce_zero("untaxed")
    tax = coalesce_zero("tax")
    return documents.join(document_sums, "move_id", "left").select(
        *_DOCUMENT_COLUMNS,
        untaxed.alias("amount_untaxed"),
        tax.alias("amount_tax"),
        (untaxed + tax).cast(MONEY).alias("amount_total"),
    )
