"""Tests for the credit rules on hand-computed cases and for the credit notes the jobs write."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from cuadre import Settings, plans, reports
from cuadre.plans.crediting import plan_credit_notes
from cuadre.plans.steps import resume_step, run_step
from cuadre.refunds.rules import (
    ALL_RULES,
    FULL_GLOBAL_PAYMENTS,
    FULL_INDIVIDUAL_PAYMENTS,
)
from cuadre.sources.books import Books
from tests.comparison import assert_same_rows
from tests.metering import capture_io_metrics
from tests.rows import (
    GENERIC_PARTNER,
    credit_note,
    invoice,
    work_list_rows,
    market_order,
    move_line,
    order,
    order_line,
    payment,
    product,
    settlement,
    write_rows,
)


def test_selects_full_refund_candidates(spark, make_books):
    data_dir = make_books(
        sale_orders=[order(id, pack_id=f"P{id}") for id in range(1, 15)],
        moves=[
            *(invoice(id, f"PV{id}") for id in range(1, 14)),
            invoice(14, "PV14", state="draft"),
            credit_note(21, "PV9", 0, name="RINV/1", state="cancel"),
            credit_note(22, "PV10", 0),
            credit_note(23, "PV11", 0, state="cancel"),
        ],
        market_orders=[
            *(market_order(f"M{id}") for id in range(1, 15) if id != 7),
            market_order("M7", pack_id=None),
            *(market_order(id, pack_id="P6") for id in ("first half", "second half")),
            market_order("packed", pack_id="P8"),
        ],
        payments=[
            payment("M1", "116.99"),
            payment("M2", 117),
            payment("M3", 215, shipping=99),
            payment("M4", 215, shipping=None),
            payment("M5", 116, time="2024-02-01"),
            payment("first half", 58),
            payment("second half", 58),
            payment("M8", 500, shipping=None),
            payment("packed", 126, shipping=10),
            *(payment(f"M{id}", 116) for id in (7, 9, 10, 11, 13, 14)),
        ],
        settlements=[
            settlement("M12", 116),
            settlement("M12", -20),
            settlement("M13", 116),
        ],
    )
    assert_same_rows(
        reports.refund_candidates(spark, data_dir).select(
            "order_name", "rule", "outcome"
        ),
        [
            (
                "PV1",
                1,
                "created",
            ),  # a 0.99 difference is within tolerance; PV2's 1.00 is not
            ("PV3", 1, "created"),  # matches net of shipping; PV4's shipping is null
            (
                "PV6",
                1,
                "created",
            ),  # payments are summed per pack; PV7's pack_id is null
            ("PV8", 1, "created"),  # no order-level net amount, so the pack's is used
            (
                "PV10",
                1,
                "already_credited",
            ),  # PV9 is excluded by its cancelled reversal
            (
                "PV11",
                1,
                "created",
            ),  # a cancelled draft does not block a new credit note
            ("PV12", 3, "created"),  # negative refunds are not netted against the total
            ("PV13", 1, "created"),
            ("PV13", 3, "already_credited"),
            ("PV14", 1, "not_posted"),
        ],
    )


@pytest.fixture
def refunded_books(make_books):
    """PV1 is refunded in full, PV2 in full on a global invoice, and PV3 for one of five units."""
    return make_books(
        sale_orders=[
            order(1, 116, invoice_ids="[11]", invoice_count=1, team_id=4),
            order(2, 58, invoice_ids="[12]", invoice_count=1, team_id=5),
            order(3, 464, invoice_ids="[13]", invoice_count=1, team_id=6),
        ],
        order_lines=[
            order_line(20, 2, discount=50, qty_delivered=0, tax_ids=[1, 2]),
            order_line(
                30, 3, product_id=7, quantity=2, price=100, price_unit=120, sequence=2
            ),
            order_line(
                31, 3, product_id=7, quantity=1, price=100, price_unit=120, sequence=1
            ),
            order_line(32, 3, product_id=8, quantity=2, price=50),
        ],
        products=[product(7), product(8)],
        moves=[
            invoice(11, "PV1", 116, journal_id=2, team_id=9),
            invoice(12, "PV20, PV2", 999, partner_id=7, partner_name=GENERIC_PARTNER),
            invoice(13, "PV3", 464),
        ],
        move_lines=[
            move_line(100, 11, quantity=4, price=50, discount=50, sale_line_ids=[10]),
            move_line(101, 11, on_document=False),
        ],
        market_orders=[
            *(market_order(f"M{id}") for id in (1, 2, 3)),
            market_order("M3", sku_id="SKU9"),
        ],
        payments=[payment("M1", 116), payment("M2", 58), payment("M3", 116)],
    )


def test_writes_credit_notes_with_lines_messages_and_links(
    spark, refunded_books, out_dir
):
    plans.credit_note_run(spark, refunded_books, out_dir)
    books = Books(spark, out_dir)

    notes_df = books["moves"].filter("move_type = 'out_refund'")
    assert_same_rows(
        notes_df.select(
            "name", "state", "invoice_date", "usage", "payment_method_id"
        ).distinct(),
        [("/", "draft", date(2024, 3, 1), "G02", 3)],
    )
    header_columns = (
        "invoice_origin",
        "reversed_entry_id",
        "origin",
        "partner_id",
        "journal_id",
    )
    assert_same_rows(
        notes_df.select("id", *header_columns, "team_id", "amount_total"),
        [
            (14, "PV1", 11, "03|uuid-11", 50, 2, 9, 116),
            (15, "PV2", 12, "03|uuid-12", 7, 1, 5, 116),
            (16, "PV3", 13, "03|uuid-13", 50, 1, 6, 116),
        ],
    )
    lines_df = books["move_lines"].filter("move_id > 13")
    line_columns = (
        "move_id",
        "quantity",
        "price_unit",
        "discount",
        "tax_ids",
        "sale_line_ids",
    )
    assert_same_rows(
        lines_df.filter("on_document").select(*line_columns),
        [
            (14, 4, 50, 50, [1], [10]),
            (15, 1, 100, 0, [1], [20]),
            (16, 1, 100, 0, [1], [31]),
        ],
    )
    assert_same_rows(
        lines_df.filter("move_id = 14").select("balance"), [(100,), (16,), (-116,)]
    )
    assert_same_rows(
        books["sale_orders"].select("invoice_ids", "invoice_count"),
        [("[11, 14]", 2), ("[12, 15]", 2), ("[13, 16]", 2)],
    )
    message_bodies = dict(books["messages"].select("move_id", "body").collect())
    assert sorted(message_bodies) == [14, 15, 16]
    assert all(
        part in message_bodies[15] for part in ("PV2", "INV/2023/00012", "UUID-12")
    )


def test_reruns_do_not_duplicate_credit_notes(spark, refunded_books, out_dir):
    first_run_df = plans.credit_full_global_payments(spark, refunded_books, out_dir)
    rerun_df = plans.credit_full_global_payments(spark, refunded_books, out_dir)
    next_day = Settings(run_date=date(2024, 3, 2))
    next_day_df = plans.credit_full_global_payments(
        spark, refunded_books, out_dir, next_day
    )

    assert_same_rows(rerun_df, first_run_df)
    assert_same_rows(next_day_df, [("PV2", 12, "already_credited", None)])
    books = Books(spark, out_dir)
    assert books["documents"].count() == 1
    assert_same_rows(
        books["reports/credit_full_global_payments"].select("run_date", "outcome"),
        [(date(2024, 3, 1), "created"), (date(2024, 3, 2), "already_credited")],
    )


def test_late_arriving_refund_is_added_to_daily_report(
    spark, refunded_books, make_books, out_dir
):
    rules = ALL_RULES[:2]
    make_books(payments=[payment("M2", 58)])
    plans.credit_note_run(spark, refunded_books, out_dir, rules=rules)
    make_books(payments=[payment("M2", 58), payment("M1", 116)])
    assert_same_rows(
        plans.credit_note_run(spark, refunded_books, out_dir, rules=rules),
        [("PV1", 1, "created", 1, 11), ("PV2", 2, "created", 1, 12)],
    )
    assert Books(spark, out_dir)["documents"].count() == 2


@pytest.mark.parametrize("step", [run_step, resume_step])
def test_credits_part_file_added_to_completed_feed(spark, make_books, tmp_path, step):
    feed_dir = tmp_path / "books" / "settlements.parquet"
    write_rows(feed_dir / "part-0.parquet", "settlements", [])
    (feed_dir / "_SUCCESS").touch()
    data_dir = make_books(sale_orders=[order(1)], moves=[invoice(1, "PV1")])

    def run_credit_step():
        books = Books(spark, data_dir, str(tmp_path / "out"))
        return step(
            books, "credit", Settings(), plan_credit_notes, rules=ALL_RULES[2:3]
        )

    assert run_credit_step().isEmpty()
    write_rows(feed_dir / "part-1.parquet", "settlements", [settlement("M1", 116)])
    assert_same_rows(
        run_credit_step().select("order_name", "outcome"), [("PV1", "created")]
    )


@pytest.mark.parametrize("job", [plans.credit_note_run, plans.invoice_per_unit])
def test_job_scans_each_order_table_at_most_twice(spark, small_sample_dir, job):
    with capture_io_metrics(spark) as metrics:
        job(spark, small_sample_dir)
    for table in ("sale_orders", "order_lines"):
        assert (
            0
            < metrics.rows_by_table[table]
            <= 2 * Books(spark, small_sample_dir)[table].count()
        )


def test_resumed_run_matches_uninterrupted_run(spark, small_sample_dir, tmp_path):
    baseline_dir = str(tmp_path / "straight")
    resumed_dir = str(tmp_path / "resumed")
    expected_df = plans.credit_note_run(spark, small_sample_dir, baseline_dir)
    plans.credit_note_run(spark, small_sample_dir, resumed_dir, rules=ALL_RULES[:3])
    assert_same_rows(
        plans.credit_note_run(spark, small_sample_dir, resumed_dir), expected_df
    )
    for table in ("moves", "move_lines", "messages", "sale_orders"):
        assert_same_rows(
            Books(spark, resumed_dir)[table], Books(spark, baseline_dir)[table]
        )


def test_rule_with_carries_discount_applies_line_discount(
    spark, refunded_books, out_dir
):
    rule = replace(FULL_GLOBAL_PAYMENTS, carries_discount=True)
    plans.credit_note_run(spark, refunded_books, out_dir, rules=[rule])
    assert Books(spark, out_dir)["documents"].first().amount_total == Decimal(58)


def test_allow_list_deny_list_and_trial_limit_filter_orders(spark, make_books):
    ids = range(1, 6)
    data_dir = make_books(
        sale_orders=[order(id) for id in ids],
        moves=[invoice(id, f"PV{id}") for id in ids],
        market_orders=[market_order(f"M{id}") for id in ids],
        payments=[payment(f"M{id}", 116, time=f"2023-06-0{9 - id}") for id in ids],
        work_lists=work_list_rows("allow", "so_name", "PV1", "PV2", "PV3", "PV4")
        + work_list_rows("deny", "so_name", "PV3"),
    )
    rule = replace(FULL_INDIVIDUAL_PAYMENTS, allow_list="allow", deny_list="deny")
    df = plans.credit_note_run(
        spark, data_dir, settings=Settings(trial_orders=2), rules=[rule]
    )
    assert_same_rows(df.select("order_name"), [("PV2",), ("PV4",)])


def test_rejects_duplicate_rule_numbers(spark, make_books):
    with pytest.raises(ValueError, match="same number"):
        reports.refund_candidates(spark, make_books(), rules=ALL_RULES[:1] * 2)


def test_credits_invoice_posted_between_same_day_runs(spark, make_books, out_dir):
    data_dir = make_books(
        sale_orders=[order(1)],
        moves=[invoice(1, "PV1", state="draft")],
        move_lines=[move_line(1, 1), move_line(2, move_id=2)],
        settlements=[settlement("M1", 116)],
        work_lists=work_list_rows("post", "move_id", 1),
    )
    credit_job = plans.credit_full_individual_settlements
    assert credit_job(spark, data_dir, out_dir).first().outcome == "not_posted"
    plans.post_documents(spark, data_dir, out_dir)
    assert credit_job(spark, data_dir, out_dir).first().outcome == "created"
    # ID 2 is skipped because an orphaned move line still references it.
    assert Books(spark, out_dir)["documents"].first().id == 3
