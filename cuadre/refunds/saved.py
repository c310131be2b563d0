"""Refund candidates that are saved for review and re-evaluated before they are credited.

A saved row holds everything derived from the feeds: the rule, the invoice and the refunded units.
Any later change is in the books, so only the guards are re-applied; amounts are never rechecked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    equal_null,
    from_json,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from cuadre.ledger.origins import explode_invoice_origins
from cuadre.operators.changes import conform_to_schema
from cuadre.operators.joins import with_match_flag, semi_join, skew_join
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import first_per_key
from cuadre.refunds import rules as credit_rules
from cuadre.refunds.rules import CASE_KEYS, CREATED, RefundEvaluation, Rule
from cuadre.sources.books import Books
from cuadre.sources.csv_files import read_csv
from cuadre.sources.output import OutputFolder
from cuadre.sources.schemas import DATE, ID, INT, MONEY, TEXT, make_struct

CANDIDATES_TABLE = "refund_candidates"
CANDIDATE_KEYS = ["order_id", "order_name", "rule"]

_UNIT_SCHEMA = make_struct(
    product_id=ID, order_line_id=ID, quantity=INT, refunded_amt=MONEY
)
_SCALAR_COLUMNS = {
    "order_name": TEXT,
    "rule": INT,
    "feed": TEXT,
    "refund": MONEY,
    "refund_date": DATE,
    "invoice_id": ID,
    "outcome": TEXT,
    "order_id": ID,
}
SAVED_CANDIDATES_SCHEMA = make_struct(**_SCALAR_COLUMNS, units=ArrayType(_UNIT_SCHEMA))


def build_candidate_records(
    evaluation: RefundEvaluation, rules: Sequence[Rule]
) -> DataFrame:
    """Build one row per order and rule, with each product's refunded `units` for partial rules."""
    candidates = evaluation.verdicts.withColumnRenamed("gross", "refund")
    if evaluation.units is not None:
        units = sort_array(collect_list(struct(*_UNIT_SCHEMA.names))).alias("units")
        is_partial = col("rule").isin(
            [rule.number for rule in rules if rule.is_partial]
        )
        candidates = candidates.join(
            evaluation.units.groupBy(*CASE_KEYS).agg(units), CASE_KEYS, "left"
        )
        candidates = candidates.withColumn("units", when(is_partial, col("units")))
    return conform_to_schema(candidates, SAVED_CANDIDATES_SCHEMA)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Read saved candidates from their output folder or from a reviewed CSV copy."""
    folder = OutputFolder(spark, path)
    if CANDIDATES_TABLE in folder:
        return folder.read(CANDIDATES_TABLE)
    csv_df = read_csv(spark, path, make_struct(**_SCALAR_COLUMNS, units=TEXT))
    units = from_json("units", ArrayType(_UNIT_SCHEMA), {"mode": "FAILFAST"})
    return csv_df.select(*_SCALAR_COLUMNS, units.alias("units"))


def reevaluate_candidates(
    books: Books, saved: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Deduplicate saved candidates and return verdicts with an `outcome` from the current books."""
    saved = stage(
        first_per_key(
            saved.drop("feed", "outcome"), CANDIDATE_KEYS, ["invoice_id", "units"]
        )
    )
    orders = books["sale_orders"].selectExpr(
        "id AS order_id",
        "name AS order_name",
        "team_id AS order_team_id",
        "team_name AS order_team_name",
        "true AS has_order",
    )
    cases = saved.join(orders, ["order_id", "order_name"], "left")
    cases = _with_invoice_flags(
        _with_order_move_flags(cases, saved, books["moves"]), saved, books["moves"]
    )
    cases = with_match_flag(
        cases,
        _find_candidates_with_missing_lines(saved, books),
        CANDIDATE_KEYS,
        "lost_line",
        skewed=False,
    )
    cases = credit_rules.with_work_lists(cases, books, rules)

    def evaluate_outcome(rule: Rule) -> Column:
        has_invoice = col("has_move" if rule.mirrors_invoices else "has_invoice")
        has_missing_lines = col("lost_line") | get("units", 0).isNull()
        guard_outcome = credit_rules.guarded_outcome(rule, col("invoice_stamped"))
        return (
            when(~credit_rules.passes_list_filters(rule), "rule_not_run")
            .when(col("has_order").isNull(), "order_missing")
            .when(has_invoice.isNull(), "invoice_missing")
            .when(
                (guard_outcome == CREATED) & has_missing_lines & rule.is_partial,
                "line_missing",
            )
            .otherwise(guard_outcome)
        )

    evaluated = cases.withColumns(
        {
            "feed": credit_rules.value_by_rule(rules, lambda rule: lit(rule.feed)),
            "outcome": credit_rules.value_by_rule(rules, evaluate_outcome),
        }
    ).fillna("rule_not_run", ["outcome"])
    return _apply_rule_precedence(evaluated).select(
        *saved.columns, "feed", "order_team_id", "order_team_name", "outcome"
    )


def get_credited_units(verdicts: DataFrame) -> DataFrame:
    """Explode the saved units of `created` verdicts into one row per order, feed and product."""
    return verdicts.filter(col("outcome") == CREATED).select(
        *CASE_KEYS, inline("units")
    )


def compare_candidates(saved: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per saved or current candidate, with its `change`, refunds and outcomes."""
    change_labels = {
        "invoice_id": "invoice_changed",
        "refund": "refund_changed",
        "units": "units_changed",
        "outcome": "outcome_changed",
    }
    old = col("saved")
    new = col("now")
    compared_fields = struct(*change_labels)
    change = when(old.isNull(), "new").when(new.isNull(), "withdrawn")
    for field, label in change_labels.items():
        change = change.when(~equal_null(old[field], new[field]), label)
    return (
        first_per_key(saved, CANDIDATE_KEYS, ["invoice_id", "units"])
        .select(*CANDIDATE_KEYS, compared_fields.alias("saved"))
        .join(
            current.select(*CANDIDATE_KEYS, compared_fields.alias("now")),
            CANDIDATE_KEYS,
            "full",
        )
        .select(
            "order_name",
            "rule",
            change.otherwise("unchanged").alias("change"),
            old.refund.alias("saved_refund"),
            "now.refund",
            old.outcome.alias("saved_outcome"),
            "now.outcome",
        )
    )


def _with_order_move_flags(
    cases: DataFrame, saved: DataFrame, moves: DataFrame
) -> DataFrame:
    flags = credit_rules.own_move_flags()
    order_moves = semi_join(
        moves.withColumnRenamed("invoice_origin", "order_name"), saved, "order_name"
    )
    summary = order_moves.groupBy("order_name").agg(
        lit(True).alias("has_move"),
        *(bool_or(predicate).alias(name) for name, predicate in flags.items()),
    )
    return cases.join(summary, "order_name", "left").fillna(False, list(flags))


def _with_invoice_flags(
    cases: DataFrame, saved: DataFrame, moves: DataFrame
) -> DataFrame:
    """Add flags for whether the saved invoice still exists, is stamped, and lists the order."""
    invoices = semi_join(
        moves, saved.selectExpr("invoice_id AS id"), "id", skewed=False
    )
    stamped = credit_rules.is_stamped().alias("invoice_stamped")
    invoices = stage(invoices.select("id", "invoice_origin", stamped))
    invoice_flags = invoices.selectExpr(
        "id AS invoice_id", "invoice_stamped", "true AS has_invoice"
    )
    origins = explode_invoice_origins(invoices)
    cases = skew_join(cases, invoice_flags, "invoice_id", "left")
    return with_match_flag(
        cases, origins, origins.columns, "named_in_global", skewed=False
    )


def _find_candidates_with_missing_lines(saved: DataFrame, books: Books) -> DataFrame:
    """Find candidates with a saved unit that no longer matches an order line and its product."""
    lines = books["order_lines"].selectExpr(
        "id AS order_line_id", "order_id", "product_id"
    )
    return saved.select(*CANDIDATE_KEYS, inline("units")).join(
        lines, lines.columns, "left_anti"
    )


def _apply_rule_precedence(verdicts: DataFrame) -> DataFrame:
    """Mark candidates `already_credited` when a lower-numbered rule credits the same order.

    The new credit note blocks a candidate just as an existing one in the books would.
    """
    outcome = col("outcome")
    crediting_rule = F.min(when(outcome == CREATED, col("rule"))).over(
        Window.partitionBy("order_id")
    )
    is_overridable = outcome.isin(CREATED, "not_posted", "not_stamped", "line_missing")
    blocked_outcome = when(
        is_overridable & (col("rule") > crediting_rule), "already_credited"
    )
    return verdicts.withColumn("outcome", coalesce(blocked_outcome, outcome))
