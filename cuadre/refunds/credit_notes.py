"""Draft the credit notes required by the refund rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, upper, when

from cuadre.functions.amounts import first_tax, net_of_tax
from cuadre.functions.erp import CREDIT_NOTE, is_invoice, is_posted
from cuadre.ledger.documents import (
    NewDocuments,
    finalize_documents,
    build_lines_from_order,
)
from cuadre.ledger.ids import get_last_ids
from cuadre.ledger.taxes import TaxRates
from cuadre.ledger.totals import tax_day
from cuadre.operators.joins import skew_join, union_all
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import with_row_number
from cuadre.operators.sieves import KeyFilter
from cuadre.refunds.rules import CASE_KEYS, CREATED, FROM_INVOICE, Rule, value_by_rule
from cuadre.settings import Settings
from cuadre.sources.books import Books

_ORDER_COLUMNS = [*CASE_KEYS, "rule", "order_name", "order_team_id", "order_team_name"]
# Columns that every line inherits from its credit note header.
_NOTE_COLUMNS = ("move_id", "tax_day")


def draft_credit_notes(
    books: Books,
    outcomes: DataFrame,
    units: DataFrame | None,
    rules: Sequence[Rule],
    settings: Settings,
) -> NewDocuments:
    """Draft one credit note per credited order and invoice. Headers keep `rule` and `order_id`."""
    last_ids = get_last_ids(books, settings)
    credited_orders = outcomes.filter(col("outcome") == CREATED)
    credited_invoices = _join_credited_invoices(books["moves"], credited_orders, rules)
    headers = with_row_number(
        _build_headers(credited_invoices, rules, settings),
        ["rule", "order_id", "reversed_entry_id"],
    ).withColumn("move_id", col("position") + last_ids.move)

    line_dfs = []
    if reversal_rules := [rule for rule in rules if rule.mirrors_invoices]:
        line_dfs.append(
            stage(
                _build_reversal_lines(
                    books, headers.filter(_matches_rules(reversal_rules))
                )
            )
        )
    if full_rules := [rule for rule in rules if rule.is_global and not rule.is_partial]:
        line_dfs.append(
            _build_full_order_lines(
                books, headers.filter(_matches_rules(full_rules)), full_rules
            )
        )
    if partial_rules := [rule for rule in rules if rule.is_partial]:
        line_dfs.append(
            _build_unit_lines(
                books,
                headers.filter(_matches_rules(partial_rules)),
                units,
                partial_rules,
                settings,
            )
        )
    lines = union_all(line_dfs).withColumn("invoice_date", lit(settings.run_date))
    return finalize_documents(headers, lines, CREDIT_NOTE, last_ids, settings)


def _matches_rules(rules: Sequence[Rule]) -> Column:
    return col("rule").isin([rule.number for rule in rules])


def _join_credited_invoices(
    moves: DataFrame, credited_orders: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Join each order to the move to credit or, for a reversal, to all of its posted invoices."""
    invoices = moves.withColumnRenamed("id", "invoice_id")
    joined_dfs = []
    if reversal_rules := [rule for rule in rules if rule.mirrors_invoices]:
        orders = credited_orders.filter(_matches_rules(reversal_rules)).select(
            _ORDER_COLUMNS
        )
        order_moves = KeyFilter(orders, "order_name").matching(
            invoices, "invoice_origin"
        )
        posted_invoices = order_moves.filter(is_invoice() & is_posted())
        joined_dfs.append(
            posted_invoices.join(orders, col("invoice_origin") == col("order_name"))
        )
    if other_rules := [rule for rule in rules if not rule.mirrors_invoices]:
        orders = credited_orders.filter(_matches_rules(other_rules)).select(
            *_ORDER_COLUMNS, "invoice_id"
        )
        joined_dfs.append(
            orders.join(
                KeyFilter(orders, "invoice_id").matching(invoices), "invoice_id"
            )
        )
    return union_all(joined_dfs)


def _build_headers(
    credited_invoices: DataFrame, rules: Sequence[Rule], settings: Settings
) -> DataFrame:
    """Build headers with the invoice's customer and journal, and the rule's fiscal fields."""

    def fiscal_field(name: str) -> Column:
        def get_value(rule: Rule) -> Column:
            setting = getattr(rule.profile, name)
            return col(name) if setting == FROM_INVOICE else lit(setting)

        return (
            value_by_rule(rules, get_value)
            .cast(credited_invoices.schema[name].dataType)
            .alias(name)
        )

    def team_field(name: str) -> Column:
        def get_value(rule: Rule) -> Column:
            source_col = col(name if rule.mirrors_invoices else f"order_{name}")
            return when(lit(rule.profile.sets_team), source_col)

        return value_by_rule(rules, get_value).alias(name)

    relation = value_by_rule(
        rules, lambda rule: lit(rule.profile.relation).cast("string")
    )
    return credited_invoices.select(
        *CASE_KEYS,
        "rule",
        lit("/").alias("name"),
        lit("draft").alias("state"),
        tax_day(settings),
        lit(settings.run_date).alias("invoice_date"),
        col("order_name").alias("invoice_origin"),
        "partner_id",
        "partner_name",
        "journal_id",
        team_field("team_id"),
        team_field("team_name"),
        concat(lit("Reversión de: "), "name").alias("ref"),
        col("name").alias("payment_reference"),
        col("invoice_id").alias("reversed_entry_id"),
        fiscal_field("usage"),
        fiscal_field("payment_method_id"),
        concat(relation, lit("|"), "cfdi_uuid").alias("origin"),
        lit(settings.company_id).alias("company_id"),
        col("name").alias("source_invoice"),
        upper("cfdi_uuid").alias("source_uuid"),
        col("amount_total").alias("invoice_total"),
    )


def _build_reversal_lines(books: Books, headers: DataFrame) -> DataFrame:
    """Copy the printed lines of each reversed invoice."""
    ledger_columns = ("on_document", "account_name", "balance", "date", "date_maturity")
    printed_lines = books["move_lines"].filter("on_document").drop(*ledger_columns)
    source_lines = printed_lines.withColumnsRenamed(
        {"id": "source_line_id", "move_id": "reversed_entry_id"}
    )
    reversed_lines = KeyFilter(headers, "reversed_entry_id").matching(source_lines)
    return reversed_lines.join(
        headers.select("reversed_entry_id", *_NOTE_COLUMNS), "reversed_entry_id"
    )


def _build_full_order_lines(
    books: Books, headers: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Build a credit note line for every order line, at the ordered quantity."""
    lines = books["order_lines"].join(
        headers.select("order_id", "rule", *_NOTE_COLUMNS), "order_id"
    )
    repriced_lines = lines.withColumn("discount", _line_discount(rules))
    return build_lines_from_order(repriced_lines, col("product_uom_qty"), "tax_day")


def _build_unit_lines(
    books: Books,
    headers: DataFrame,
    units: DataFrame,
    rules: Sequence[Rule],
    settings: Settings,
) -> DataFrame:
    """Build one line per refunded product, based on the order's first line for that product."""
    refunded_units = skew_join(
        units, headers.select(*CASE_KEYS, "rule", *_NOTE_COLUMNS), CASE_KEYS
    ).select(
        col("order_line_id").alias("id"),
        "rule",
        *_NOTE_COLUMNS,
        "quantity",
        "refunded_amt",
    )
    lines = books["order_lines"].join(refunded_units, "id")
    rate = settings.vat_rate
    if tax_rates := TaxRates.of(books.spark, settings):
        lines = tax_rates.with_rate(lines, first_tax(), col("tax_day"))
        rate = coalesce("rate", lit(0)) / 100
    refund_price = net_of_tax("refunded_amt", "quantity", rate)
    price = value_by_rule(
        rules,
        lambda rule: refund_price if rule.prices_from_refund else col("price_unit"),
    )
    repriced_lines = lines.withColumns(
        {"price_unit": price, "discount": _line_discount(rules)}
    )
    return build_lines_from_order(repriced_lines, col("quantity"), "tax_day")


def _line_discount(rules: Sequence[Rule]) -> Column:
    """Return the line's discount if the rule carries it over, otherwise 0.

    Lines priced from the refund always get 0, because the refunded amount is already discounted.
    """
    discount_rules = [
        rule for rule in rules if rule.carries_discount and not rule.prices_from_refund
    ]
    return (
        when(_matches_rules(discount_rules), col("discount"))
        .otherwise(0)
        .cast("decimal(5,2)")
    )
