"""Credit rules that determine which refunds get a credit note, and against which invoice.

A rule combines a feed, individual or global billing, and a full or partial refund. All rules are
evaluated in one pass: their inputs are joined to the refunded orders once, and each rule is a
predicate on the resulting row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
    when,
)

from cuadre.functions.amounts import differs, matches
from cuadre.functions.erp import (
    has_reversal_name,
    is_credit_note,
    is_generic_customer,
    is_invoice,
    is_active_credit_note,
    is_posted,
)
from cuadre.ledger.origins import explode_invoice_origins
from cuadre.operators.joins import with_match_flag, skew_join, union_all
from cuadre.operators.lineage import checkpoint, stage
from cuadre.operators.sieves import KeyFilter
from cuadre.refunds.feeds import (
    PAYMENTS,
    SETTLEMENTS,
    get_order_refunds,
    get_sku_refunds,
)
from cuadre.refunds.units import (
    get_partially_refunded_products,
    infer_payment_refund_units,
    infer_settlement_refund_units,
)
from cuadre.settings import Settings
from cuadre.sources.books import Books

CREATED = "created"
FROM_INVOICE = "from_invoice"


@dataclass(frozen=True)
class FiscalProfile:
    """The fiscal fields of a credit note. None leaves a field unset; `FROM_INVOICE` copies it.

    The defaults are the tax authority's codes for a return: usage G02, relation 03 to the original
    document, and payment by transfer.
    """

    usage: str | None = "G02"
    relation: str | None = "03"
    payment_method_id: int | str | None = 3
    sets_team: bool = True


@dataclass(frozen=True)
class Rule:
    """The conditions under which a refund gets a credit note. Lower numbers take precedence."""

    number: int
    feed: str
    is_global: bool = False
    is_partial: bool = False
    profile: FiscalProfile = FiscalProfile()
    # Ignore invoices with the generic customer or no customer (partial, individual rules).
    needs_named_customer: bool = False
    # Price the units at the refund net of tax rather than at the order's price (partial rules).
    prices_from_refund: bool = False
    # Apply the order lines' discounts to the credit note (rules that credit order lines).
    carries_discount: bool = False
    # Treat an order as credited even if its credit note was cancelled.
    counts_cancelled_notes: bool = False
    # Defer the credit note while its invoice is a draft or has no fiscal document to reference.
    waits_for_stamp: bool = False
    # Work lists of order names: include only orders on `allow_list`, exclude those on `deny_list`.
    allow_list: str | None = None
    deny_list: str | None = None

    @property
    def mirrors_invoices(self) -> bool:
        """Whether the rule reverses the order's own invoices rather than crediting its lines."""
        return not self.is_global and not self.is_partial


FULL_INDIVIDUAL_PAYMENTS = Rule(1, PAYMENTS)
FULL_GLOBAL_PAYMENTS = Rule(2, PAYMENTS, is_global=True)
FULL_INDIVIDUAL_SETTLEMENTS = Rule(3, SETTLEMENTS)
FULL_GLOBAL_SETTLEMENTS = Rule(4, SETTLEMENTS, is_global=True)
PARTIAL_INDIVIDUAL_PAYMENTS = Rule(
    5, PAYMENTS, is_partial=True, needs_named_customer=True, prices_from_refund=True
)
PARTIAL_GLOBAL_PAYMENTS = Rule(6, PAYMENTS, is_global=True, is_partial=True)
PARTIAL_INDIVIDUAL_SETTLEMENTS = Rule(7, SETTLEMENTS, is_partial=True)
PARTIAL_GLOBAL_SETTLEMENTS = Rule(8, SETTLEMENTS, is_global=True, is_partial=True)

ALL_RULES = (
    FULL_INDIVIDUAL_PAYMENTS,
    FULL_GLOBAL_PAYMENTS,
    FULL_INDIVIDUAL_SETTLEMENTS,
    FULL_GLOBAL_SETTLEMENTS,
    PARTIAL_INDIVIDUAL_PAYMENTS,
    PARTIAL_GLOBAL_PAYMENTS,
    PARTIAL_INDIVIDUAL_SETTLEMENTS,
    PARTIAL_GLOBAL_SETTLEMENTS,
)

SECOND_PROFILE_RULES = (
    replace(
        FULL_GLOBAL_PAYMENTS,
        profile=FiscalProfile(relation="01", payment_method_id=FROM_INVOICE),
        counts_cancelled_notes=True,
        deny_list="refund_deny",
    ),
    replace(
        FULL_GLOBAL_SETTLEMENTS,
        profile=FiscalProfile(
            FROM_INVOICE, relation=None, payment_method_id=None, sets_team=False
        ),
        counts_cancelled_notes=True,
    ),
)

CASE_KEYS = ["order_id", "feed"]


@dataclass(frozen=True)
class RefundEvaluation:
    """The result of evaluating the credit rules against the refunds."""

    # One row per refunded order and feed, excluding reversed orders; `verdicts` lists rule matches.
    cases: DataFrame
    # One row per order and matching rule, with `rule`, `outcome` and `invoice_id`.
    verdicts: DataFrame
    # The units of partial refunds, per order, feed and product; None if no rule is partial.
    units: DataFrame | None


def evaluate_refunds(
    books: Books, rules: Sequence[Rule], settings: Settings
) -> RefundEvaluation:
    """Apply `rules` to the period's refunds. Each order is credited by at most one rule."""
    if not rules or len({rule.number for rule in rules}) != len(rules):
        raise ValueError("give at least one rule, and no two with the same number")
    refunds, units = _load_refunds_and_units(books, rules, settings)
    order_filter = KeyFilter(refunds, "order_name")
    order_moves = order_filter.matching(books["moves"], "invoice_origin")
    cases = _with_own_moves(refunds, order_moves, settings).filter(~col("has_rinv"))
    if units is not None:
        cases = with_match_flag(cases, units, CASE_KEYS, "has_units", skewed=False)
    if any(rule.is_global for rule in rules):
        cases = _with_global_invoice(cases, order_filter, books, settings)
    cases = with_work_lists(cases, books, rules)

    rule_matches = array_compact(
        array(*(_evaluate_rule(rule, settings) for rule in rules))
    )
    cases = cases.withColumn("verdicts", rule_matches)
    verdicts = cases.select(*refunds.columns, inline(rule_matches))
    return RefundEvaluation(
        cases, _apply_rule_precedence(verdicts) if len(rules) > 1 else verdicts, units
    )


def _load_refunds_and_units(
    books: Books, rules: Sequence[Rule], settings: Settings
) -> tuple[DataFrame, DataFrame | None]:
    """Load the refunded orders and units, reading each feed and the order lines only once."""
    partial_feeds = {rule.feed for rule in rules if rule.is_partial}
    sku_refunds = (
        stage(get_sku_refunds(books, settings.period))
        if PAYMENTS in partial_feeds
        else None
    )
    refunds = stage(
        get_order_refunds(
            books, settings.period, {rule.feed for rule in rules}, sku_refunds
        )
    )
    if not partial_feeds:
        return refunds, None
    products = get_partially_refunded_products(books, refunds, settings)
    if len(partial_feeds) > 1:
        products = checkpoint(products)
    units = []
    if PAYMENTS in partial_feeds:
        units.append(infer_payment_refund_units(books, products, sku_refunds, settings))
    if SETTLEMENTS in partial_feeds:
        units.append(infer_settlement_refund_units(products, settings))
    return refunds, checkpoint(union_all(units))


def value_by_rule(rules: Sequence[Rule], value_fn: Callable[[Rule], Column]) -> Column:
    """Return a column that evaluates to `value_fn(rule)` for each row's `rule`."""
    return coalesce(
        *(when(col("rule") == rule.number, value_fn(rule)) for rule in rules)
    )


def own_move_flags() -> dict[str, Column]:
    """Return the predicates for `guarded_outcome`'s flags, each set if any order move matches."""
    return {
        "has_note": is_active_credit_note(),
        "had_note": is_credit_note(),
        "has_posted_invoice": is_invoice() & is_posted(),
        "has_unstamped_invoice": is_invoice() & is_posted() & ~is_stamped(),
    }


def _with_own_moves(
    refunds: DataFrame, moves: DataFrame, settings: Settings
) -> DataFrame:
    """Add to each case a summary of the moves whose origin is exactly the order's name."""
    tolerance = settings.tolerance
    matches_order_total = matches("amount_total", "order_total", tolerance)
    flags = own_move_flags() | {
        "has_rinv": has_reversal_name(),
        "refund_matches_move": _refund_matches_amount("amount_total", settings),
    }
    move = struct("id", is_stamped().alias("stamped"))
    order_moves = skew_join(
        moves.withColumnRenamed("invoice_origin", "order_name"), refunds, "order_name"
    )
    summary = order_moves.groupBy(*CASE_KEYS).agg(
        *(bool_or(predicate).alias(name) for name, predicate in flags.items()),
        F.min(when(matches_order_total, move)).alias("own_invoice"),
        F.min(when(matches_order_total & ~is_generic_customer(settings), move)).alias(
            "named_invoice"
        ),
    )
    return refunds.join(summary, CASE_KEYS, "left").fillna(False, list(flags))


def _with_global_invoice(
    cases: DataFrame, order_filter: KeyFilter, books: Books, settings: Settings
) -> DataFrame:
    """Add the total and stamp status of the order's first move, and whether it lists the order.

    Only moves for the generic customer are considered.
    """
    generic_moves = books["moves"].filter(is_generic_customer(settings))
    totals = generic_moves.select(
        col("id").alias("first_invoice_id"),
        col("amount_total").alias("global_total"),
        is_stamped().alias("global_stamped"),
    )
    refunded_origins = order_filter.matching(explode_invoice_origins(generic_moves))
    origins = refunded_origins.withColumnRenamed("invoice_id", "first_invoice_id")
    cases = cases.join(totals, "first_invoice_id", "left")
    return with_match_flag(
        cases, origins, origins.columns, "named_in_global", skewed=False
    )


def with_work_lists(cases: DataFrame, books: Books, rules: Sequence[Rule]) -> DataFrame:
    """Add `lists`, the rules' work lists that contain the order. No-op if the rules use none."""
    list_names = {
        name for rule in rules for name in (rule.allow_list, rule.deny_list) if name
    }
    if not list_names:
        return cases
    lists_by_order = (
        books["work_lists"]
        .filter(col("list_name").isin(sorted(list_names)))
        .groupBy(col("so_name").alias("order_name"))
        .agg(collect_set("list_name").alias("lists"))
    )
    joined = cases.join(lists_by_order, "order_name", "left")
    return joined.withColumn("lists", coalesce("lists", array()))


def passes_list_filters(rule: Rule) -> Column:
    """Check that the order is on the rule's allow list, if it has one, and not on its deny list."""
    is_allowed = (
        array_contains("lists", rule.allow_list) if rule.allow_list else lit(True)
    )
    return (
        is_allowed & ~array_contains("lists", rule.deny_list)
        if rule.deny_list
        else is_allowed
    )


def _refund_matches_amount(amount_column: str, settings: Settings) -> Column:
    """Check that the refund matches the amount, with or without the buyer's shipping."""
    return matches("gross", amount_column, settings.tolerance) | matches(
        "net", amount_column, settings.tolerance
    )


def _evaluate_rule(rule: Rule, settings: Settings) -> Column:
    """Return a `(rule, invoice_id, outcome)` struct if the rule matches the case, else null."""
    tolerance = settings.tolerance
    if rule.mirrors_invoices:
        invoice_id = lit(None).cast("long")
        is_match = col("refund_matches_move")
    elif not rule.is_global:
        invoice_id = _own_invoice(rule)["id"]
        is_match = col("has_units") & invoice_id.isNotNull()
    elif rule.is_partial:
        invoice_id = col("first_invoice_id")
        is_match = col("has_units") & differs("global_total", "order_total", tolerance)
    else:
        invoice_id = col("first_invoice_id")
        is_match = (
            _refund_matches_amount("order_total", settings)
            & differs("global_total", "gross", tolerance)
            & differs("global_total", "net", tolerance)
        )
    stamped = col("global_stamped") if rule.is_global else _own_invoice(rule)["stamped"]
    verdict = struct(
        lit(rule.number).alias("rule"),
        invoice_id.alias("invoice_id"),
        guarded_outcome(rule, stamped).alias("outcome"),
    )
    return when(
        (col("feed") == rule.feed) & is_match & passes_list_filters(rule), verdict
    )


def guarded_outcome(rule: Rule, invoice_stamped: Column) -> Column:
    """Return the outcome of the first guard that blocks the credit note, or `created` if none does.

    Requires the `own_move_flags` columns and, for a global rule, `named_in_global`.
    """
    guards = []
    if rule.is_global:
        guards.append(when(~col("named_in_global"), "not_in_invoice"))
    credited = col("had_note" if rule.counts_cancelled_notes else "has_note")
    guards.append(when(credited, "already_credited"))
    if rule.mirrors_invoices:
        guards.append(when(~col("has_posted_invoice"), "not_posted"))
    if rule.waits_for_stamp:
        unstamped = (
            col("has_unstamped_invoice") if rule.mirrors_invoices else ~invoice_stamped
        )
        guards.append(when(unstamped, "not_stamped"))
    return coalesce(*guards, lit(CREATED))


def _own_invoice(rule: Rule) -> Column:
    return col("named_invoice" if rule.needs_named_customer else "own_invoice")


def is_stamped() -> Column:
    """Check that the move is not a draft and has a fiscal document a credit note can reference."""
    return col("cfdi_uuid").isNotNull() & ~col("state").eqNullSafe("draft")


def _apply_rule_precedence(verdicts: DataFrame) -> DataFrame:
    """Keep each order's lowest-numbered `created` verdict and mark later ones `already_credited`.

    Each window partition is small, since an order has at most one row per rule.
    """
    is_created = col("outcome") == CREATED
    crediting_rule = F.min(when(is_created, col("rule"))).over(
        Window.partitionBy("order_id")
    )
    blocked_outcome = when(
        is_created & (col("rule") > crediting_rule), "already_credited"
    )
    return verdicts.withColumn("outcome", coalesce(blocked_outcome, "outcome"))
