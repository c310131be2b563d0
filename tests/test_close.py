"""Tests that a month-end close resumed after a crash leaves the books consistent."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, from_json

from cuadre import plans, reports
from cuadre.plans import close
from cuadre.plans.close import CLOSE_RULES, CLOSE_STEPS
from cuadre.sources.books import Books
from cuadre.sources.files import Folder
from cuadre.sources.id_ranges import IDS_PER_RANGE_KEY
from cuadre.sources.schemas import ERP_TABLES
from tests.comparison import assert_same_rows
from tests.metering import capture_io_metrics


@pytest.fixture(scope="module")
def closed_dir(spark, sample_dir, tmp_path_factory):
    """Run a close that crashes between writing and committing its fourth step, then resume it."""
    out_dir = str(tmp_path_factory.mktemp("closed"))
    original_publish = Folder.publish_text

    def publish_or_crash(folder, name, text):
        if name.endswith("4.json"):
            raise OSError("crash made up for the test")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Folder, "publish_text", publish_or_crash)
        plans.month_end_close(spark, sample_dir, out_dir)
    plans.month_end_close(spark, sample_dir, out_dir)
    return out_dir


@pytest.fixture
def closed(spark, closed_dir):
    return Books(spark, closed_dir)


def test_summary_accounts_for_all_new_documents(spark, sample_dir, closed_dir, closed):
    summary = plans.month_end_close(spark, sample_dir, closed_dir).collect()
    assert {row.step for row in summary} == {job for job, _, _ in CLOSE_STEPS}

    invoice_rows = [
        row for row in summary if "invoice" in row.step and row.outcome == "created"
    ]
    work_list_invoice_count = 1
    new_counts = dict(closed["documents"].groupBy("move_type").count().collect())
    assert (
        new_counts["out_invoice"]
        == sum(row.row_count for row in invoice_rows) + work_list_invoice_count
    )
    note_count = (
        closed["reports/credit_note_run"].agg(count_distinct("move_id")).first()[0]
    )
    assert new_counts["out_refund"] == note_count > 0
    initial_move_count = Books(spark, sample_dir)["moves"].count()
    assert closed["moves"].count() == initial_move_count + sum(new_counts.values())


@pytest.mark.parametrize(
    ("table", "key"),
    [
        ("moves", "id"),
        ("moves", "explode(attachments.id)"),
        ("moves", "explode(edi_records.id)"),
        ("move_lines", "id"),
        ("documents", "cfdi_uuid"),
        ("documents", "nullif(name, '/')"),
        ("messages", "move_id"),
    ],
)
def test_keys_are_unique(closed, table, key):
    values = [value for (value,) in closed[table].selectExpr(key).dropna().collect()]
    assert len(set(values)) == len(values) > 0


def test_new_documents_balance_and_match_line_totals(spark, closed_dir, closed):
    new_df = closed["documents"].selectExpr(
        "id AS move_id", "amount_untaxed", "amount_total"
    )
    recomputed_df = reports.document_totals(spark, closed_dir).join(
        new_df, "move_id", "left_semi"
    )
    assert_same_rows(recomputed_df.select(new_df.columns), new_df)
    balances_df = (
        closed["move_lines"].join(new_df, "move_id").groupBy("move_id").sum("balance")
    )
    assert {balance for _, balance in balances_df.collect()} == {0}


def test_order_links_of_new_documents_match_invoice_origin(closed):
    origins_df = closed["documents"].selectExpr(
        "id", "explode(split(invoice_origin, ', ')) AS name"
    )
    id_col = explode(from_json("invoice_ids", "array<bigint>")).alias("id")
    links_df = (
        closed["sale_orders"].select(id_col, "name").join(origins_df, "id", "left_semi")
    )
    assert_same_rows(links_df, origins_df)


def test_close_adds_no_numbering_gaps_or_duplicates(spark, sample_dir, closed_dir):
    before_df = reports.document_number_gaps(spark, sample_dir)
    assert_same_rows(reports.document_number_gaps(spark, closed_dir), before_df)


def test_close_credits_all_eligible_refunds(spark, closed_dir):
    candidates_df = reports.refund_candidates(spark, closed_dir, rules=CLOSE_RULES)
    assert candidates_df.filter("outcome = 'created'").isEmpty()


def test_close_adds_no_duplicate_uuids(spark, sample_dir, closed_dir):
    before_df, after_df = (
        reports.fiscal_ledger_reconciliation(spark, folder).filter(
            "status = 'uuid_reused'"
        )
        for folder in (sample_dir, closed_dir)
    )
    assert_same_rows(after_df, before_df)


def test_close_does_not_double_bill_units(closed):
    active_invoices_df = closed["moves"].filter(
        "move_type = 'out_invoice' AND state != 'cancel'"
    )
    is_new = col("move_id") >= closed["documents"].agg(F.min("id")).first()[0]
    rebilled_lines_df = (
        closed["move_lines"]
        .filter("on_document AND quantity > 0")
        .join(active_invoices_df.selectExpr("id AS move_id"), "move_id")
        .select("move_id", "quantity", explode("sale_line_ids").alias("id"))
        .groupBy("id")
        .agg(F.sum("quantity").alias("billed"), count_distinct(is_new).alias("ages"))
        .filter("ages = 2")
        .join(closed["order_lines"], "id")
    )
    assert rebilled_lines_df.filter(
        "billed > greatest(product_uom_qty, qty_delivered)"
    ).isEmpty()


def test_new_invoices_are_posted_and_refunds_are_deferred_until_stamped(closed):
    invoices_df = (
        closed["documents"]
        .filter("move_type = 'out_invoice'")
        .select("id", "name", "state")
    )
    assert invoices_df.filter("state != 'posted' OR name = '/'").isEmpty()
    assert invoices_df.join(closed["moves"], invoices_df.columns, "left_anti").isEmpty()
    notes_df = closed["documents"].filter("move_type = 'out_refund'")
    assert notes_df.filter("origin IS NULL OR payment_reference = '/'").isEmpty()
    deferred_df = closed["reports/credit_note_run"].filter("outcome = 'not_stamped'")
    assert not deferred_df.join(
        invoices_df, deferred_df.invoice_id == invoices_df.id
    ).isEmpty()


def test_uninterrupted_close_on_all_orders_with_small_partitions_matches_resumed_close(
    spark, sample_dir, closed, out_dir, configure, monkeypatch
):
    monkeypatch.setattr(close, "on_open_orders", lambda plan: plan)
    configure({IDS_PER_RANGE_KEY: "500"})
    plans.month_end_close(spark, sample_dir, out_dir)
    uninterrupted_books = Books(spark, out_dir)
    step_reports = [f"reports/{job}" for job, _, _ in CLOSE_STEPS]
    for table in (*ERP_TABLES, "documents", "attachments", *step_reports):
        assert_same_rows(uninterrupted_books[table], closed[table])
    assert len(uninterrupted_books.pieces("moves")[-1].inputFiles()) > 3


def test_close_scans_each_order_table_at_most_three_times(spark, small_sample_dir):
    with capture_io_metrics(spark) as metrics:
        plans.month_end_close(spark, small_sample_dir)
    for table in ("sale_orders", "order_lines"):
        assert (
            0
            < metrics.rows_by_table[table]
            <= 3 * Books(spark, small_sample_dir)[table].count()
        )
