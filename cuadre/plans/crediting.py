"""Jobs that create draft credit notes from marketplace refunds.

Each job writes the notes with their ledger lines, an audit message per note, the links from the
orders to the notes, and a run report, all in one commit. An order is always excluded if it is the
origin of a move with RINV in its name. Other matched orders get one of these outcomes:

- `not_in_invoice`: the order's linked global invoice does not reference it;
- `already_credited`: the order has a credit note, or an earlier rule is creating one for it;
- `not_posted`: the order has no posted invoice to reverse;
- `not_stamped`: the rule waits for the invoice's fiscal document, as in the month-end close;
- `created`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, get, struct, when

from cuadre.ledger.documents import NewDocuments, build_document_writes
from cuadre.operators.changes import conform_to_schema
from cuadre.operators.joins import skew_join
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import filter_oldest_keys
from cuadre.plans.steps import StepResult, has_outcome, run_step
from cuadre.refunds import rules as credit_rules
from cuadre.refunds.credit_notes import draft_credit_notes
from cuadre.refunds.rules import ALL_RULES, CASE_KEYS, CREATED, Rule, evaluate_refunds
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.schemas import DATE, ID, INT, MONEY, TEXT, make_struct

# One row per order and rule; per reversed invoice for reversals, per product for partial refunds.
CREDIT_REPORT_SCHEMA = make_struct(
    rule=INT,
    feed=TEXT,
    order_name=TEXT,
    marketplace_reference=TEXT,
    refund=MONEY,
    refund_date=DATE,
    outcome=TEXT,
    invoice_id=ID,
    source_invoice=TEXT,
    invoice_total=MONEY,
    move_id=ID,
    partner_id=ID,
    journal_id=ID,
    team_id=ID,
    ref=TEXT,
    usage=TEXT,
    fiscal_origin=TEXT,
    payment_method_id=ID,
    amount_untaxed=MONEY,
    amount_total=MONEY,
    product_id=ID,
    quantity=INT,
    order_line_id=ID,
    price_unit=MONEY,
)


def plan_credit_notes(
    books: Books, settings: Settings, rules: Sequence[Rule]
) -> StepResult:
    """Evaluate the period's refunds against `rules` and draft credit notes for eligible ones."""
    evaluation = evaluate_refunds(books, rules, settings)
    outcomes = stage(
        filter_oldest_keys(
            evaluation.verdicts, "order_name", "refund_date", settings.trial_orders
        )
    )
    if any(rule.is_partial for rule in rules):
        books = books.of_orders(outcomes.filter(has_outcome(CREATED)))
    notes = draft_credit_notes(books, outcomes, evaluation.units, rules, settings)
    report = _build_report(outcomes, evaluation.units, notes, rules)
    return StepResult(
        build_document_writes(books, notes),
        report,
        ["order_name"],
        has_outcome(CREATED),
    )


def _build_report(
    outcomes: DataFrame,
    units: DataFrame | None,
    notes: NewDocuments,
    rules: Sequence[Rule],
) -> DataFrame:
    headers = notes.headers.drop("feed").withColumnsRenamed(
        {"reversed_entry_id": "invoice_id", "origin": "fiscal_origin"}
    )
    created = skew_join(headers, outcomes.drop("invoice_id"), ["order_id", "rule"])
    report = created.unionByName(
        outcomes.filter(~has_outcome(CREATED)), allowMissingColumns=True
    )
    if units is not None:
        is_partial = col("rule").isin(
            [rule.number for rule in rules if rule.is_partial]
        )
        lines = notes.lines.filter("on_document").select(
            "move_id",
            "product_id",
            get("sale_line_ids", 0).alias("order_line_id"),
            "price_unit",
        )
        quantities = units.select(*CASE_KEYS, "product_id", "quantity")
        products = skew_join(quantities, report.filter(is_partial), CASE_KEYS)
        priced_products = products.join(lines, ["move_id", "product_id"], "left")
        report = report.filter(~is_partial).unionByName(
            priced_products, allowMissingColumns=True
        )
    return conform_to_schema(
        report.withColumnRenamed("gross", "refund"), CREDIT_REPORT_SCHEMA
    )


def _run_credit_step(
    books: Books, job_name: str, settings: Settings, *rules: Rule
) -> DataFrame:
    return run_step(books, job_name, settings, plan_credit_notes, rules=rules)


def credit_note_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Sequence[Rule] = ALL_RULES,
) -> DataFrame:
    """Run all refund rules in order, so that each order is credited by at most one rule.

    Returns one row per order matched by any rule: the rule that credited it, or else the first
    matching rule, with that rule's outcome and the invoices referenced by its credit notes.
    """
    report = _run_credit_step(
        Books(spark, data_dir, out_dir), "credit_note_run", settings, *rules
    )
    credited_invoice = when(has_outcome(CREATED), col("invoice_id"))
    return (
        report.groupBy("order_name")
        .agg(
            F.min(struct(~has_outcome(CREATED), "rule", "outcome")).alias("decisive"),
            count_distinct(credited_invoice).alias("note_count"),
            F.min(credited_invoice).alias("invoice_id"),
        )
        .select(
            "order_name",
            "decisive.rule",
            "decisive.outcome",
            "note_count",
            "invoice_id",
        )
    )


def credit_full_individual_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reverse every posted invoice of the orders fully refunded in the payment feed.

    The refund, with or without shipping, must match one of the order's own moves.
    """
    books = Books(spark, data_dir, out_dir)
    rule = credit_rules.FULL_INDIVIDUAL_PAYMENTS
    return _run_credit_step(
        books, "credit_full_individual_payments", settings, rule
    ).selectExpr(
        "order_name",
        "outcome",
        "invoice_id",
        "invoice_total AS amount_total",
        "fiscal_origin",
    )


def credit_full_global_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Credit orders fully refunded in the payment feed against their global invoice.

    The refund must match the order and differ from the invoice, which bills other orders too.
    """
    books = Books(spark, data_dir, out_dir)
    rule = credit_rules.FULL_GLOBAL_PAYMENTS
    return _run_credit_step(
        books, "credit_full_global_payments", settings, rule
    ).select("order_name", "invoice_id", "outcome", "amount_untaxed")


def credit_full_individual_settlements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reverse every posted invoice of the orders fully refunded in the settlement feed."""
    books = Books(spark, data_dir, out_dir)
    rule = credit_rules.FULL_INDIVIDUAL_SETTLEMENTS
    return _run_credit_step(
        books, "credit_full_individual_settlements", settings, rule
    ).selectExpr(
        "order_name",
        "refund",
        "refund_date",
        "outcome",
        "invoice_id",
        "partner_id",
        "journal_id",
        "team_id",
        "invoice_total AS amount_total",
        "fiscal_origin",
    )


def credit_full_global_settlements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Credit orders fully refunded in the settlement feed against their global invoice."""
    books = Books(spark, data_dir, out_dir)
    rule = credit_rules.FULL_GLOBAL_SETTLEMENTS
    return _run_credit_step(
        books, "credit_full_global_settlements", settings, rule
    ).select(
        "order_name",
        "invoice_id",
        "refund",
        "outcome",
        "ref",
        "fiscal_origin",
        "amount_untaxed",
    )


def credit_partial_individual_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Credit the units refunded in the payment feed on individually billed orders.

    Units are priced at the refund net of tax, so the note total equals the amount refunded.
    """
    books = Books(spark, data_dir, out_dir)
    rule = credit_rules.PARTIAL_INDIVIDUAL_PAYMENTS
    return _per_product_report(
        _run_credit_step(books, "credit_partial_individual_payments", settings, rule)
    )


def credit_partial_global_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Credit the units refunded in the payment feed on globally billed orders, at line price."""
    books = Books(spark, data_dir, out_dir)
    rule = credit_rules.PARTIAL_GLOBAL_PAYMENTS
    return _per_product_report(
        _run_credit_step(books, "credit_partial_global_payments", settings, rule)
    )


def credit_partial_individual_settlements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Credit the units refunded in settlements on individually billed single-product orders."""
    books = Books(spark, data_dir, out_dir)
    rule = credit_rules.PARTIAL_INDIVIDUAL_SETTLEMENTS
    return _single_product_report(
        _run_credit_step(books, "credit_partial_individual_settlements", settings, rule)
    )


def credit_partial_global_settlements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Credit the units refunded in settlements on globally billed single-product orders."""
    books = Books(spark, data_dir, out_dir)
    rule = credit_rules.PARTIAL_GLOBAL_SETTLEMENTS
    return _single_product_report(
        _run_credit_step(books, "credit_partial_global_settlements", settings, rule)
    )


def credit_global_second_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Credit fully refunded, globally billed orders from both feeds using the stricter profile.

    Orders on the `refund_deny` list are excluded from the payment feed, even a cancelled note
    blocks an order, and the notes inherit more of their fiscal fields from the invoice.
    """
    books = Books(spark, data_dir, out_dir)
    rules = credit_rules.SECOND_PROFILE_RULES
    return _run_credit_step(
        books, "credit_global_second_profile", settings, *rules
    ).select(
        "feed",
        "order_name",
        "invoice_id",
        "outcome",
        "usage",
        "fiscal_origin",
        "payment_method_id",
        "team_id",
    )


def _per_product_report(report: DataFrame) -> DataFrame:
    return report.select(
        "order_name",
        "product_id",
        "invoice_id",
        "quantity",
        "outcome",
        "order_line_id",
        "price_unit",
        "fiscal_origin",
    )


def _single_product_report(report: DataFrame) -> DataFrame:
    return report.select(
        "order_name",
        "invoice_id",
        "product_id",
        "refund",
        "quantity",
        "outcome",
        "price_unit",
    )
