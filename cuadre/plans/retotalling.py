"""Recompute draft amounts from their printed lines and the tax rates in effect on their tax date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, when

from cuadre.functions.amounts import MONEY, coalesce_zero
from cuadre.functions.erp import account_code, is_document, is_invoice, is_open_draft
from cuadre.ledger.documents import DOCUMENTS, build_closing_lines
from cuadre.ledger.ids import get_last_ids
from cuadre.ledger.totals import price_lines, tax_day, with_tax_day
from cuadre.operators.changes import apply_changes, conform_to_schema
from cuadre.operators.joins import anti_join
from cuadre.operators.lineage import stage
from cuadre.operators.ranking import with_row_number
from cuadre.plans.steps import StepResult, has_outcome, run_step
from cuadre.settings import DEFAULT_SETTINGS, Settings
from cuadre.sources.books import Books
from cuadre.sources.output import Replace
from cuadre.sources.schemas import MOVE_LINES_SCHEMA

_AMOUNT_COLUMNS = ("amount_untaxed", "amount_tax", "amount_total")


def plan_retotal(books: Books, settings: Settings) -> StepResult:
    """Recompute every draft and plan writes for the headers and ledger lines that changed."""
    drafts = stage(_select_drafts(books["moves"], settings))
    lines = stage(_price_lines(drafts, books["move_lines"], settings))
    evaluated = stage(_evaluate_drafts(drafts, lines))
    retotalled = evaluated.filter(has_outcome("retotalled"))

    header_updates = retotalled.selectExpr(
        "move_id AS id", "amount_untaxed", "amount_total"
    )
    balance_updates = stage(_compute_balance_updates(retotalled, lines))
    new_lines = _build_missing_lines(retotalled, lines, books, settings)
    writes = {
        "moves": books.set_fields("moves", header_updates),
        "move_lines": books.rewrite(
            "move_lines",
            balance_updates.select("id").union(new_lines.select("id")),
            lambda df: apply_changes(df, balance_updates).unionByName(new_lines),
        ),
    }
    if DOCUMENTS in books:
        writes[DOCUMENTS] = Replace(apply_changes(books[DOCUMENTS], header_updates))
    report = evaluated.select(
        "move_id", "outcome", "old_untaxed", "old_tax", "old_total", *_AMOUNT_COLUMNS
    )
    return StepResult(writes, report, ["move_id"], has_outcome("retotalled"))


def retotal_drafts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute the totals and ledger lines of draft invoices and credit notes before posting.

    Run this after editing lines, or after moving a draft's date across a tax rate change. Amounts
    are computed as in `document_totals` and written to the header and to the balances of the
    printed, tax and receivable lines; a missing tax or receivable line is added. Lines on other
    accounts are left unchanged.

    Returns each draft with its old and recomputed amounts, and the first outcome that applies:
    `no_lines`; `already_right`; `stamped`, if a fiscal document has locked its amounts;
    `split_lines`, if an amount must be allocated manually across several tax or receivable lines;
    or `retotalled`. Only `retotalled` drafts are updated.
    """
    return run_step(
        Books(spark, data_dir, out_dir), "retotal_drafts", settings, plan_retotal
    )


def _select_drafts(moves: DataFrame, settings: Settings) -> DataFrame:
    drafts = moves.filter(is_document() & (col("state") == "draft"))
    return with_tax_day(drafts, moves, settings).select(
        col("id").alias("move_id"),
        "tax_day",
        tax_day(settings).alias("invoice_date"),
        is_open_draft().alias("is_open"),
        # Debits are positive: an invoice credits revenue and tax, and a credit note reverses that.
        when(is_invoice(), -1).otherwise(1).alias("sign"),
        col("amount_untaxed").alias("old_untaxed"),
        col("amount_total").alias("old_total"),
    )


def _line_role(settings: Settings) -> Column:
    """Classify a ledger line as `printed`, `tax` or `receivable`, or null for any other line."""
    accounts = settings.accounts
    return (
        when(col("on_document"), "printed")
        .when(account_code() == accounts.tax.partition(" ")[0], "tax")
        .when(account_code() == accounts.receivable.partition(" ")[0], "receivable")
    )


def _has_role(role: str) -> Column:
    return col("role") == role


def _price_lines(drafts: DataFrame, lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the draft lines that have a role, with `net` and `tax` computed for printed lines."""
    draft_lines = lines.join(
        drafts.select("move_id", "tax_day", "sign"), "move_id"
    ).withColumns(
        {
            "role": _line_role(settings),
            "quantity": when(col("on_document"), col("quantity")),
        }
    )
    priced_lines = price_lines(draft_lines.dropna(subset="role"), settings, "tax_day")
    return priced_lines.select("id", "move_id", "role", "sign", "balance", "net", "tax")


def _evaluate_drafts(drafts: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the recomputed amounts and the outcome to each draft."""
    booked_amount = col("balance") * col("sign")
    amounts = {
        "amount_untaxed": col("net"),
        "amount_tax": col("tax"),
        "amount_total": col("net") + col("tax"),
        "old_tax": when(_has_role("tax"), booked_amount),
        "old_receivable": when(_has_role("receivable"), -booked_amount),
    }
    sums = lines.groupBy("move_id").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        count("net").alias("line_count"),
        count_if(booked_amount != col("net")).alias("misbooked"),
        (
            greatest(count_if(_has_role("tax")), count_if(_has_role("receivable"))) > 1
        ).alias("is_split"),
    )
    amounts_match = expr(
        "misbooked = 0 AND old_untaxed = amount_untaxed AND old_tax = amount_tax"
        " AND old_total = amount_total AND old_receivable = amount_total"
    )
    outcome = (
        when(coalesce_zero("line_count", "long") == 0, "no_lines")
        .when(amounts_match, "already_right")
        .when(~col("is_open"), "stamped")
        .when(col("is_split"), "split_lines")
        .otherwise("retotalled")
    )
    draft_totals = drafts.join(sums, "move_id", "left").withColumns(
        {c: coalesce_zero(c) for c in amounts}
    )
    return draft_totals.withColumn("outcome", outcome)


def _compute_balance_updates(retotalled: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `(id, balance)` updates for the existing lines whose balance is incorrect."""
    amount = (
        when(_has_role("printed"), col("net"))
        .when(_has_role("tax"), col("amount_tax"))
        .otherwise(-col("amount_total"))
    )
    expected_balance = (amount * col("sign")).cast(MONEY)
    draft_lines = lines.join(retotalled.select("move_id", *_AMOUNT_COLUMNS), "move_id")
    return draft_lines.filter(expected_balance != col("balance")).select(
        "id", expected_balance.alias("balance")
    )


def _build_missing_lines(
    retotalled: DataFrame, lines: DataFrame, books: Books, settings: Settings
) -> DataFrame:
    """Build the drafts' missing tax and receivable lines, assigning the next available ids."""
    expected = build_closing_lines(
        retotalled.withColumn("last_line_id", lit(0)), col("sign"), settings
    )
    expected = expected.withColumn("role", _line_role(settings))
    missing = anti_join(
        expected, lines.filter(~_has_role("printed")), ["move_id", "role"], skewed=False
    )
    numbered = with_row_number(missing, ["move_id", "id"])
    last_id = 0 if numbered.isEmpty() else get_last_ids(books, settings).line
    return conform_to_schema(
        numbered.withColumn("id", col("position") + last_id), MOVE_LINES_SCHEMA
    )
