"""Tests for recomputing draft totals against hand-computed ledgers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadre import Settings, plans, reports
from cuadre.settings import LedgerAccounts
from cuadre.sources.books import Books
from tests.comparison import assert_same_rows
from tests.rows import credit_note, invoice, work_list_rows, move_line

TAX = LedgerAccounts.tax
RECEIVABLE = LedgerAccounts.receivable


def draft_invoice(id, total=116, **columns):
    return invoice(id, total=total, **({"state": "draft", "cfdi_uuid": None} | columns))


def journal_line(id, move_id, account, balance):
    return move_line(
        id, move_id, on_document=False, account_name=account, balance=balance
    )


def balanced_move_lines(move_id, net=-100, tax=-16, **columns):
    """Build a document line of 100 plus the tax and receivable lines that balance it."""
    document_line = move_line(10 * move_id, move_id, balance=net, **columns)
    balancing_entries = [
        (10 * move_id + 1, TAX, tax),
        (10 * move_id + 2, RECEIVABLE, -net - tax),
    ]
    return [
        document_line,
        *(
            journal_line(id, move_id, name, amount)
            for id, name, amount in balancing_entries
            if amount
        ),
    ]


def read_balances(spark, folder):
    return {row.id: row.balance for row in Books(spark, folder)["move_lines"].collect()}


@pytest.mark.usefixtures("as_if_large")
def test_retotal_reports_outcomes_and_writes_updates_idempotently(
    spark, make_books, out_dir
):
    moves = [
        *map(draft_invoice, (1, 2, 3, 4, 5)),
        draft_invoice(6, cfdi_uuid="u"),
        invoice(7),
        credit_note(8),
    ]
    lines = [
        *balanced_move_lines(1),
        *balanced_move_lines(2, quantity=2),
        journal_line(23, 2, "501-001-001 Cost", 40),
        *balanced_move_lines(3, tax=0),
        *balanced_move_lines(5, quantity=2),
        journal_line(53, 5, RECEIVABLE, 0),
        *balanced_move_lines(6, quantity=2),
        *balanced_move_lines(7, quantity=2),
        move_line(80, 8, price="33.33", discount=50),
    ]
    data_dir = make_books(moves=moves, move_lines=lines)
    expected = [
        (1, "already_right", 116),
        (2, "retotalled", 232),
        (3, "retotalled", 116),
        (4, "no_lines", 0),
        (5, "split_lines", 232),
        (6, "stamped", 232),
        (8, "retotalled", Decimal("19.34")),
    ]
    for _ in range(2):
        report = plans.retotal_drafts(spark, data_dir, out_dir)
        assert_same_rows(report.select("move_id", "outcome", "amount_total"), expected)

    updated = {20: -200, 21: -32, 22: 232, 32: 116, 80: Decimal("16.67")}
    inserted = {81: -16, 82: Decimal("2.67"), 83: Decimal("-19.34")}
    assert (
        read_balances(spark, out_dir)
        == read_balances(spark, data_dir) | updated | inserted
    )
    books = Books(spark, out_dir)
    new_lines = (
        books["move_lines"].filter("id > 80").select("id", "move_id", "account_name")
    )
    assert_same_rows(new_lines, [(81, 3, TAX), (82, 8, TAX), (83, 8, RECEIVABLE)])
    totals = dict(books["moves"].select("id", "amount_total").collect())
    assert totals == dict.fromkeys(range(1, 9), 116) | {2: 232, 8: Decimal("19.34")}


def test_redated_invoice_uses_new_tax_rate_and_reversal_keeps_original_rate(
    spark, make_books, out_dir, tmp_path
):
    rates_path = tmp_path / "rates.csv"
    rates_path.write_text(
        "tax_id,percent,first_day,last_day\n1,16,,2023-12-31\n1,8,2024-01-01,\n"
    )
    settings = Settings(tax_rates=str(rates_path))
    data_dir = make_books(
        moves=[
            draft_invoice(1),
            invoice(2),
            credit_note(3, reversed_entry_id=2),
            credit_note(4),
        ],
        move_lines=[
            *balanced_move_lines(1),
            *balanced_move_lines(2),
            *balanced_move_lines(3, 100, 16),
            *balanced_move_lines(4, 100, 16),
        ],
        work_lists=work_list_rows("redate", "move_id", 1, 3, 4),
    )
    plans.redate_drafts(spark, data_dir, out_dir, settings)
    report = plans.retotal_drafts(spark, data_dir, out_dir, settings)
    expected = [(1, "retotalled", 8), (3, "already_right", 16), (4, "retotalled", 8)]
    assert_same_rows(report.select("move_id", "outcome", "amount_tax"), expected)
    verdicts = reports.document_totals(spark, out_dir, settings).select("verdict")
    assert_same_rows(verdicts, [("matches",)] * 4)


def test_retotalled_drafts_in_sample_dataset_are_balanced(spark, sample_dir, out_dir):
    retotalled = plans.retotal_drafts(spark, sample_dir, out_dir).filter(
        "outcome = 'retotalled'"
    )
    lines = Books(spark, out_dir)["move_lines"]
    balances = (
        lines.join(retotalled, "move_id", "left_semi")
        .groupBy("move_id")
        .agg(F.sum("balance"))
    )
    assert [total for _, total in balances.collect()] == [0] * retotalled.count() != []
    assert lines.count() == lines.select("id").distinct().count()


def test_retotal_report_is_empty_without_drafts(spark, make_books):
    assert plans.retotal_drafts(spark, make_books(moves=[invoice(1)])).isEmpty()
