"""Tests for totals, the tax return and new documents under effective-dated tax rates.

Expected values are computed by hand.
"""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cuadre import Settings, plans, reports
from cuadre.ledger.taxes import TAX_RATES_SCHEMA, TaxRates
from cuadre.sources.books import Books
from tests import rows
from tests.comparison import assert_same_rows
from tests.rows import (
    credit_note,
    invoice,
    work_list_rows,
    move_line,
    order,
    order_line,
)

JUNE, JULY = date(2023, 6, 30), date(2023, 7, 1)


@pytest.fixture
def settings(tmp_path):
    """Tax 1 is always 16%, tax 2 goes from 0% to 8% in July, and tax 3 is 0% from July on."""
    rates = ["1,16,,", "2,0,,2023-06-30", "2,8,2023-07-01,", "3,0,2023-07-01,"]
    (tmp_path / "rates.csv").write_text(
        "\n".join([",".join(TAX_RATES_SCHEMA.names), *rates])
    )
    return Settings(tax_rates=str(tmp_path / "rates.csv"))


@pytest.fixture
def taxed_books(make_books):
    def make_move_lines(move_id):
        taxes = [[1], [2], [3], [2, 1, 2, None], None]
        return [
            move_line(10 * move_id + n, move_id, tax_ids=ids)
            for n, ids in enumerate(taxes)
        ]

    return make_books(
        moves=[
            invoice(1, total=516, invoice_date=JUNE),
            invoice(2, total=516, invoice_date=JULY),
            credit_note(3, state="posted", invoice_date=JULY),
            invoice(4, invoice_date=JULY),
            invoice(5, state="draft", invoice_date=None),
        ],
        move_lines=[
            *make_move_lines(1),
            *make_move_lines(2),
            *(move_line(id, 3, price="0.07", tax_ids=[2]) for id in (30, 31)),
            move_line(50, 5, tax_ids=[2]),
        ],
    )


def make_tax_rates_df(spark, *rates):
    rate_rows = [
        (tax_id, percent and Decimal(percent), *dates)
        for tax_id, percent, *dates in rates
    ]
    return spark.createDataFrame(rate_rows, TAX_RATES_SCHEMA)


def test_tax_return_counts_line_under_each_tax_at_effective_rate(
    spark, taxed_books, out_dir, settings
):
    assert_same_rows(
        plans.tax_return_by_rate(spark, taxed_books, out_dir, settings),
        [
            (202306, 1, 16, 1, 200, 32),
            (202306, 2, 0, 1, 200, 0),
            (202306, 3, None, 1, 100, None),
            (202306, None, None, 1, 100, None),
            (202307, 1, 16, 1, 200, 32),
            (202307, 2, 8, 2, Decimal("199.86"), Decimal("15.98")),
            (202307, 3, 0, 1, 100, 0),
            (202307, None, None, 1, 100, None),
        ],
    )
    books = Books(spark, out_dir)
    note_amounts = tuple(map(Decimal, ("0.14", "0.02", "0.16")))
    assert_same_rows(
        books["document_tax_totals"].drop("move_type", "invoice_date"),
        [(1, 500, 32, 532), (2, 500, 48, 548), (3, *note_amounts), (4, 0, 0, 0)],
    )
    note_taxes_df = (
        books["document_taxes"].filter("move_id = 3").select("rate", "base", "tax")
    )
    assert_same_rows(note_taxes_df, [(8, *note_amounts[:2])])
    assert_same_rows(
        books["unrated_lines"].select("line_id", "tax_id", "net"), [(12, 3, 100)]
    )


def test_document_totals_use_first_tax_at_effective_rate(spark, taxed_books, settings):
    totals_df = reports.document_totals(spark, taxed_books, settings)
    assert_same_rows(
        totals_df.select("move_id", "amount_tax"),
        [(1, 16), (2, 32), (3, Decimal("0.02")), (4, 0), (5, 8)],
    )


def test_new_invoices_use_current_rate_and_credit_notes_use_original_rate(
    spark, make_books, out_dir, settings
):
    def make_line(id, total):
        return order_line(id, id, quantity=2, tax_ids=[2], price_total=total)

    data_dir = make_books(
        sale_orders=[order(1, 200), order(2, 216), order(3)],
        order_lines=[
            make_line(1, 200),
            make_line(2, 216),
            make_line(3, 216),
            order_line(4, 3),
        ],
        products=[rows.product(7)],
        moves=[invoice(1, "PV1", 200), invoice(2, "PV2", 216, invoice_date=JULY)],
        move_lines=[move_line(1, 1, quantity=2, tax_ids=[2])],
        market_orders=[rows.market_order("M1"), rows.market_order("M2")],
        payments=[rows.payment("M1", 200), rows.payment("M2", 108)],
        work_lists=work_list_rows("global_invoice", "so_name", "PV3"),
    )
    plans.credit_note_run(spark, data_dir, out_dir, settings)
    plans.invoice_global(spark, data_dir, out_dir, settings)
    documents_df = Books(spark, out_dir)["documents"]
    assert_same_rows(
        documents_df.select("invoice_origin", "amount_untaxed", "amount_total"),
        [("PV1", 200, 200), ("PV2", 100, 108), ("PV3", 300, 332)],
    )


def test_daily_rates_and_consistent_overlaps_resolve_to_one_rate_per_day(spark):
    days = [date(2021, 12, 1) + timedelta(n) for n in range(800)]
    daily_rates = [(1, str(n % 97), day, day) for n, day in enumerate(days)]
    periods = [(None, JULY), (None, JULY), (days[0], JUNE), (JUNE, days[-2])]
    rates = TaxRates(
        make_tax_rates_df(
            spark, *daily_rates, *((2, "5", *period) for period in periods)
        )
    )
    lookup_keys = [
        (tax, day)
        for tax in (1, 2)
        for day in (date(1900, 1, 1), *days, date(9999, 1, 1))
    ]
    keys_df = spark.createDataFrame(lookup_keys, "tax long, day date")
    expected = {(1, day): n % 97 for n, day in enumerate(days)}
    expected |= {(2, day): 5 for _, day in lookup_keys if day <= days[-2]}
    result_df = rates.with_rate(keys_df, col("tax"), col("day"))
    assert_same_rows(result_df, [(*key, expected.get(key)) for key in lookup_keys])


@pytest.mark.parametrize(
    "rates, message",
    [
        (
            [(2, "0", None, JULY), (2, "8", JULY, None)],
            "tax 2 has two rates on 2023-07-01",
        ),
        (
            [(2, "0", None, None), (2, "0", JUNE, JUNE), (2, "8", JULY, JULY)],
            "two rates",
        ),
        ([(2, None, None, None)], "needs an id, a percent"),
        ([(2, "8", JULY, JUNE)], "days in order"),
    ],
)
def test_rejects_ambiguous_or_incomplete_rate_table(spark, rates, message):
    with pytest.raises(ValueError, match=message):
        TaxRates(make_tax_rates_df(spark, *rates))
