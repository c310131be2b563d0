"""Tests that irrelevant rows are not shuffled and key filter false positives are harmless."""

import pytest

from cuadre import plans
from cuadre.ledger.ids import get_last_ids
from cuadre.operators import sieves
from cuadre.operators.changes import conform_to_schema
from cuadre.operators.sieves import KeyFilter
from cuadre.settings import DEFAULT_SETTINGS
from cuadre.sources.books import Books, Update
from cuadre.sources.output import Append
from cuadre.sources.schemas import MOVES_SCHEMA
from tests.comparison import assert_same_rows
from tests.metering import capture_io_metrics
from tests.rows import (
    folder_file,
    fiscal_doc,
    invoice,
    work_list_rows,
    generate_incompressible_text,
    order,
    order_line,
    shipment,
)

SETTLED_IDS = range(100, 3100)
# Estimated shuffle size of one long text column across all settled rows.
SETTLED_BYTES = len(SETTLED_IDS) * len(generate_incompressible_text(0))


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_month_end_close_does_not_shuffle_settled_rows(
    spark, make_books, no_broadcasts
):
    data_dir = make_books(
        sale_orders=[
            order(1),
            *(
                order(id, partner_name=generate_incompressible_text(id))
                for id in SETTLED_IDS
            ),
        ],
        order_lines=[
            order_line(id, id, name=generate_incompressible_text(id))
            for id in (1, *SETTLED_IDS)
        ],
        folder_files=[
            folder_file(f"U{id}.xml", generate_incompressible_text(id).encode())
            for id in (1, *SETTLED_IDS)
        ],
        fiscal_docs=[fiscal_doc("U1", "M1")],
        order_xref=[shipment("PV1", "M1")],
        work_lists=work_list_rows("reinvoice", "folio", "M1"),
    )
    with capture_io_metrics(spark) as metrics:
        summary_df = plans.month_end_close(spark, data_dir).select(
            "step", "outcome", "row_count"
        )
    assert metrics.shuffled_bytes < SETTLED_BYTES / 2
    assert_same_rows(
        summary_df,
        [
            ("reinvoice_per_unit", "created", 1),
            ("attach_fiscal_files", "already_attached", 1),
        ],
    )


def test_orders_are_filtered_before_updates_are_applied(
    spark, make_books, no_broadcasts
):
    orders = [
        order(id, partner_name=generate_incompressible_text(id)) for id in SETTLED_IDS
    ]
    books = Books(spark, make_books(sale_orders=orders))
    books.commit(
        {"sale_orders": Update(spark.range(101).selectExpr("id", "1 AS invoice_count"))}
    )
    with capture_io_metrics(spark) as metrics:
        filtered = books.of_orders(
            spark.range(100, 102).selectExpr("'PV' || id AS order_name")
        )
    assert metrics.shuffled_bytes < SETTLED_BYTES / 2
    assert_same_rows(
        filtered["sale_orders"].select("id", "invoice_count"), [(100, 1), (101, 0)]
    )


def test_get_last_ids_reads_each_committed_row_once(spark, make_books):
    books = Books(spark, make_books(moves=[invoice(1)]))
    assert get_last_ids(books, DEFAULT_SETTINGS).move == 1
    for end in (20, 30):
        books.commit(
            {
                "moves": Append(
                    conform_to_schema(spark.range(end - 10, end), MOVES_SCHEMA)
                )
            }
        )
        with capture_io_metrics(spark) as metrics:
            assert get_last_ids(books, DEFAULT_SETTINGS).move == end - 1
        assert metrics.rows_read == 10


@pytest.mark.parametrize("few_keys", [0, 10_000])
def test_string_key_filter_keeps_matches_once_with_few_false_positives(
    spark, monkeypatch, few_keys
):
    monkeypatch.setattr(sieves, "_FEW_KEYS", few_keys)
    keys_df = spark.range(400).selectExpr("'ñ' || nullif(id DIV 2, 0) AS key")
    df = spark.range(5000).selectExpr("id", "'ñ' || id AS name")
    matched_ids = [
        row.id for row in KeyFilter(keys_df, "key").matching(df, "name").collect()
    ]
    assert (
        set(matched_ids) >= set(range(1, 200))
        and len(set(matched_ids)) == len(matched_ids) < 500
    )


def test_saturated_key_filter_falls_back_to_join(spark, monkeypatch):
    for name, value in {"_FEW_KEYS": 0, "_BITS": 64, "_CROWDING_KEYS": 16}.items():
        monkeypatch.setattr(sieves, name, value)
    key_filter = KeyFilter(spark.range(100))
    df = spark.range(1000).toDF("order_id")
    assert key_filter.matching(df, "order_id").count() == 1000
    assert_same_rows(key_filter.narrow(df, "order_id"), spark.range(100))
