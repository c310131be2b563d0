"""Test that bucketed tables match unbucketed results and avoid shuffling line items."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from cuadre import plans, reports
from cuadre.sources.books import Books
from cuadre.sources.schemas import ERP_TABLES
from tests.comparison import assert_same_rows
from tests.metering import capture_io_metrics
from tests.rows import invoice, move_line, order, order_line

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def arranged_dir(spark, messy_dir, tmp_path_factory):
    """Write bucketed tables, then drop their catalog entries to simulate a new session."""
    bucketed_dir = str(tmp_path_factory.mktemp("arranged") / "año's books")
    plans.arrange_books(spark, messy_dir, bucketed_dir, buckets=3)
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    return bucketed_dir


def test_bucketing_preserves_all_rows_and_is_idempotent(spark, messy_dir, arranged_dir):
    plans.arrange_books(spark, messy_dir, arranged_dir)
    assert len(list(Path(arranged_dir, "moves").iterdir())) == 1
    for table in ERP_TABLES:
        assert_same_rows(
            Books(spark, arranged_dir)[table], Books(spark, messy_dir)[table]
        )
    with pytest.raises(ValueError, match="write to another folder"):
        plans.set_payment_term(spark, messy_dir, arranged_dir)


@pytest.mark.parametrize(
    "report",
    [
        reports.document_totals,
        reports.account_month_balances,
        reports.order_line_billing_balance,
        reports.undelivered_done_orders,
        reports.payment_billing_reconciliation,
        plans.source_quality_report,
        plans.export_nested_documents,
    ],
)
def test_reports_match_on_bucketed_tables(spark, messy_dir, arranged_dir, report):
    assert_same_rows(report(spark, arranged_dir), report(spark, messy_dir))


def test_document_totals_match_after_line_updates_and_inserts(
    spark, messy_dir, arranged_dir, tmp_path
):
    results = []
    for name, data_dir in [("plain", messy_dir), ("arranged", arranged_dir)]:
        plans.cascade_invoice_date(spark, data_dir, str(tmp_path / name))
        plans.invoice_global(spark, data_dir, str(tmp_path / name))
        results.append(reports.document_totals(spark, str(tmp_path / name)))
    assert_same_rows(*results)


def test_document_with_updated_line_is_aggregated_once(
    spark, make_books, tmp_path, out_dir
):
    lines = [move_line(id, id % 200) for id in range(1000)]
    data_dir = make_books(moves=list(map(invoice, range(200))), move_lines=lines)
    plans.arrange_books(spark, data_dir, str(tmp_path / "arranged"))
    books = Books(spark, str(tmp_path / "arranged"), out_dir)
    updates_df = spark.range(407, 408).withColumn("on_document", lit(False))
    books.commit({"move_lines": books.set_fields("move_lines", updates_df)})
    counts_df = reports.document_totals(spark, out_dir).select("move_id", "line_count")
    assert_same_rows(counts_df, [(id, 4 if id == 7 else 5) for id in range(200)])


def test_bucketing_avoids_shuffle_without_skewed_keys(spark, make_books, out_dir):
    data_dir = make_books(
        sale_orders=list(map(order, range(300))),
        order_lines=[order_line(id, id % 300, qty_delivered=0) for id in range(900)],
        moves=list(map(invoice, range(300))),
        move_lines=[move_line(id, id % 300) for id in range(900)],
    )
    plans.arrange_books(spark, data_dir, out_dir, buckets=3)
    for input_dir, expect_shuffle in [(data_dir, True), (out_dir, False)]:
        with capture_io_metrics(spark) as metrics:
            assert len(reports.document_totals(spark, input_dir).collect()) == 300
            assert (
                len(reports.undelivered_done_orders(spark, input_dir).collect()) == 300
            )
        assert (metrics.shuffled_bytes > 0) is expect_shuffle


def test_skewed_invoice_is_aggregated_across_multiple_tasks(spark, make_books, out_dir):
    lines = [move_line(id, id % 300 if id % 3 else 1) for id in range(30_000)]
    data_dir = make_books(moves=list(map(invoice, range(300))), move_lines=lines)
    summary_df = plans.arrange_books(spark, data_dir, out_dir).filter(
        "table_name = 'move_lines'"
    )
    assert_same_rows(summary_df, [("move_lines", 19_900, 1, 10_100)])

    skewed_df = Books(spark, out_dir)["move_lines"].filter("move_id = 1")
    assert (
        max(n for _, n in skewed_df.groupBy(spark_partition_id()).count().collect())
        < 4000
    )
    with capture_io_metrics(spark) as metrics:
        totals = reports.document_totals(spark, out_dir).collect()
    assert [row.line_count for row in totals if row.move_id == 1] == [10_100]
    assert metrics.shuffled_bytes < 5000
