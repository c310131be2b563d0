"""Tests for creating credit notes incrementally from settlement files. All files are synthetic."""

import re

import pytest

from cuadre.plans import intake, settlement_intake_run
from cuadre.refunds.feeds import read_refunded_settlements
from cuadre.settings import DEFAULT_SETTINGS
from cuadre.sources.books import Books
from cuadre.sources.growing_files import ChangedFileError
from tests.comparison import assert_same_rows
from tests.rows import invoice, move_line, order, order_line, settlement


def test_credits_each_order_once_across_interruption_append_and_replay(
    spark, make_books, tmp_path, out_dir, monkeypatch
):
    data_dir = make_books(
        sale_orders=[order(id, 232) for id in (1, 2, 3)],
        order_lines=[order_line(id, id, quantity=2) for id in (1, 2, 3)],
        moves=[
            invoice(1, "PV1", 232),
            invoice(2, "PV2", 232),
            invoice(3, "PV3", 9, state="draft"),
        ],
        move_lines=[move_line(id, id, quantity=2) for id in (1, 2)],
        settlements=[settlement("M1", 116)],
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    first_batch = [
        "M1,1/6/2023,-116,0",
        "M2,1/6/2023,-32,0",
        "M3,1/6/2023,-9,0",
        "M2,31/2/2023,-84,0",
    ]
    second_batch = ["M1,1/6/2023,-116,0", "M2,5/12/2023,-200,0"]

    def ingest(rows):
        (inbox / "feed.csv").write_text(
            "\n".join(["order_id,date_text,total,fees", *rows])
        )
        return settlement_intake_run(spark, data_dir, str(inbox), out_dir)

    def simulate_interruption(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(intake, "plan_delivery_notes", simulate_interruption)
        ingest(first_batch)

    expected = [("PV1", 1, 1, 7, 116, 232, 116), ("PV2", 2, 2, 3, 232, 232, 232)]
    assert_same_rows(ingest(first_batch + second_batch), expected)
    assert_same_rows(ingest(first_batch + second_batch), expected)

    books = Books(spark, out_dir)
    assert (books["settlements"].count(), books["documents"].count()) == (5, 2)
    assert_same_rows(
        books["settlement_quarantine"].select("date_text"), [("31/2/2023",)]
    )
    assert_same_rows(
        books["reports/settlement_intake_run"].select(
            "delivery", "order_name", "outcome"
        ),
        [
            (1, "PV1", "created"),
            (1, "PV3", "not_posted"),
            (2, "PV1", "already_credited"),
            (2, "PV2", "created"),
            (2, "PV3", "not_posted"),
        ],
    )


def test_rejects_overwritten_file_instead_of_dropping_partial_refund(
    spark, make_books, tmp_path, out_dir, capsys
):
    data_dir = make_books(
        sale_orders=[order(1)], moves=[invoice(1, "PV1")], move_lines=[move_line(1, 1)]
    )

    def ingest(file_name, *rows):
        (tmp_path / file_name).write_text(
            "\n".join(["order_id,date_text,total,fees", *rows])
        )
        return settlement_intake_run(
            spark, data_dir, str(tmp_path / file_name), out_dir
        )

    half_refund = "M1,1/6/2023,-58,0"
    assert ingest("feed.csv", half_refund, "M9,1/6/2020,-5,0").isEmpty()
    with pytest.raises(ChangedFileError, match="feed.csv"):
        ingest("feed.csv", half_refund)
    assert_same_rows(
        ingest("feed2.csv", half_refund), [("PV1", 1, 2, 3, 116, 116, 116)]
    )

    read_refunded_settlements(Books(spark, out_dir), DEFAULT_SETTINGS.period).explain(
        "formatted"
    )
    query_plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*>= 202301.*<= 202401", query_plan)
    assert "date_text" not in query_plan
