"""Tests for reapplying and undoing corrections on newer snapshots, with hand-computed results."""

from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest

from cuadre import plans
from cuadre.operators import sieves
from cuadre.operators.merging import diff_rows, merge_rows, apply_merges
from cuadre.sources.books import Books
from cuadre.sources.id_ranges import IDS_PER_RANGE_KEY
from cuadre.sources.schemas import ERP_TABLES
from tests.comparison import assert_same_rows
from tests.metering import capture_io_metrics
from tests.rows import (
    invoice,
    work_list_rows,
    generate_incompressible_text,
    move_line,
    order,
    order_line,
    write_tables,
)


def reference_three_way_merge(old, new, current):
    """Return the merge outcome and resulting row, treating the first field as a guard column."""
    if old is None or new is None:
        outcome = (
            "already_applied"
            if current == new
            else "applied" if current == old else "conflict"
        )
        return outcome, new if outcome == "applied" else current
    if current is None:
        return "record_missing", None
    fields = list(zip(old, new, current))
    merged = tuple(
        actual if before == after else after for before, after, actual in fields
    )
    checked_fields = [fields[0], *(field for field in fields if field[0] != field[1])]
    if merged == current:
        return "already_applied", current
    if any(actual not in (before, after) for before, after, actual in checked_fields):
        return "conflict", current
    return "applied", merged


def test_three_way_merge_matches_reference_for_all_combinations(spark):
    versions = [None, *product([1, 2], [None, 1, 2], [None, 1])]
    cases = list(enumerate(product(versions, repeat=3)))
    schema = "id long, guard int, a int, b int"
    old_df, new_df, current_df = (
        spark.createDataFrame(
            [(id, *case[side]) for id, case in cases if case[side]], schema
        )
        for side in range(3)
    )
    expected = {
        id: reference_three_way_merge(*case) for id, case in cases if case[0] != case[1]
    }
    merges_df = merge_rows(diff_rows(old_df, new_df), current_df, ["guard"])
    assert_same_rows(
        merges_df.select("id", "outcome"), [(id, e[0]) for id, e in expected.items()]
    )
    expected_rows = {id: case[2] for id, case in cases} | {
        id: e[1] for id, e in expected.items()
    }
    result_df = apply_merges(current_df, merges_df.filter("outcome = 'applied'"))
    assert_same_rows(
        result_df, [(id, *row) for id, row in expected_rows.items() if row]
    )


def test_carry_over_reports_each_outcome_and_is_atomic_per_document(
    spark, tmp_path, out_dir
):
    new_date = "2024-01-31"
    draft = {"state": "draft", "name": "/"}
    old_dir = write_tables(
        tmp_path / "old",
        moves=[*map(invoice, range(1, 7)), invoice(7, **draft), invoice(8, **draft)],
        move_lines=[move_line(id, id) for id in (1, 2, 3)],
        order_lines=[order_line(1, 2, qty_delivered=0), order_line(2, 2)],
    )
    corrected_dir = write_tables(
        tmp_path / "corrected",
        moves=[
            *(invoice(id, invoice_date=new_date) for id in range(1, 7)),
            invoice(7),
            invoice(8),
        ],
        move_lines=[move_line(id, id, date=new_date) for id in (1, 2, 3)],
        order_lines=[order_line(1, 2), order_line(3, 2)],
    )
    newer_dir = write_tables(
        tmp_path / "newer",
        moves=[
            invoice(1, ref="added since"),
            invoice(2, state="cancel"),
            invoice(3),
            invoice(4, invoice_date=new_date),
            invoice(5, invoice_date=None),
            invoice(7, **draft),
            invoice(8, **draft),
            invoice(9, name="INV/2023/00007"),
            invoice(10, name="INV/2023/00008", journal_id=2),
        ],
        move_lines=[
            move_line(1, 1),
            move_line(2, 2),
            move_line(3, 3, date="2023-12-31"),
        ],
        order_lines=[order_line(1, 2, qty_delivered=0), order_line(2, 2)],
    )
    expected = [
        ("moves", 1, 1, "write", ["invoice_date"], [], "applied"),
        ("move_lines", 1, 1, "write", ["date"], [], "applied"),
        ("moves", 2, 2, "write", ["invoice_date"], ["state"], "conflict"),
        ("move_lines", 2, 2, "write", ["date"], [], "held_back"),
        ("moves", 3, 3, "write", ["invoice_date"], [], "held_back"),
        ("move_lines", 3, 3, "write", ["date"], ["date"], "conflict"),
        ("moves", 4, 4, "write", ["invoice_date"], [], "already_applied"),
        ("moves", 5, 5, "write", ["invoice_date"], ["invoice_date"], "conflict"),
        ("moves", 6, 6, "write", ["invoice_date"], [], "record_missing"),
        ("moves", 7, 7, "write", ["name", "state"], [], "number_taken"),
        ("moves", 8, 8, "write", ["name", "state"], [], "applied"),
        ("order_lines", 1, 2, "write", ["qty_delivered"], [], "applied"),
        ("order_lines", 2, 2, "unlink", [], [], "applied"),
        ("order_lines", 3, 2, "create", [], [], "applied"),
    ]
    for _ in range(2):
        report_df = plans.carry_over_corrections(
            spark, old_dir, corrected_dir, newer_dir, out_dir
        )
        assert_same_rows(report_df, expected)

    books = Books(spark, out_dir)
    newer_books = Books(spark, newer_dir)
    assert books["moves"].count() == newer_books["moves"].count()
    assert_same_rows(
        books["moves"]
        .exceptAll(newer_books["moves"])
        .select("id", "name", "invoice_date", "ref"),
        [
            (1, "INV/2023/00001", date(2024, 1, 31), "added since"),
            (8, "INV/2023/00008", date(2023, 5, 2), None),
        ],
    )
    assert_same_rows(
        books["move_lines"].exceptAll(newer_books["move_lines"]).select("id"), [(1,)]
    )
    assert_same_rows(books["order_lines"], Books(spark, corrected_dir)["order_lines"])


def test_undo_restores_messy_snapshot_exactly(spark, messy_dir, tmp_path, out_dir):
    corrected_dir = str(tmp_path / "corrected")
    for job in (
        plans.cascade_invoice_date,
        plans.validate_pickings,
        plans.repair_edi_records,
    ):
        job(spark, messy_dir, corrected_dir)
    report_df = plans.undo_corrections(
        spark, messy_dir, corrected_dir, corrected_dir, out_dir
    )
    assert_same_rows(report_df.select("outcome").distinct(), [("applied",)])
    for table in ERP_TABLES:
        assert_same_rows(Books(spark, out_dir)[table], Books(spark, messy_dir)[table])


def test_undo_preserves_later_changes_and_rewrites_only_affected_partition(
    spark, make_books, tmp_path, out_dir, configure
):
    configure({IDS_PER_RANGE_KEY: "100"})
    data_dir = make_books(
        sale_orders=[order(250), order(251)],
        order_lines=[order_line(id, id, qty_delivered=0) for id in range(3000)],
        work_lists=work_list_rows("sync_delivered", "so_name", "PV250"),
    )
    snapshot_path = f"{data_dir}/order_lines.parquet"
    pq.write_table(pq.read_table(snapshot_path), snapshot_path, row_group_size=100)
    mistaken_dir = str(tmp_path / "mistaken")
    later_dir = str(tmp_path / "later")
    plans.sync_delivered_qty(spark, data_dir, mistaken_dir)
    plans.fix_undelivered_orders(spark, mistaken_dir, later_dir)
    with capture_io_metrics(spark) as metrics:
        plans.undo_corrections(spark, data_dir, mistaken_dir, later_dir, out_dir)
    assert (
        metrics.rows_written["order_lines"]
        == metrics.rows_by_table["order_lines"]
        == 100
    )
    delivered_df = Books(spark, out_dir)["order_lines"].filter("qty_delivered > 0")
    assert_same_rows(delivered_df.select("id"), [(251,)])


def test_carry_over_without_corrections_writes_only_empty_report(
    spark, make_books, out_dir
):
    data_dir = make_books(moves=[invoice(1)])
    assert plans.carry_over_corrections(
        spark, data_dir, data_dir, data_dir, out_dir
    ).isEmpty()
    assert Books(spark, data_dir, out_dir).output.tables == [
        "reports/carry_over_corrections"
    ]


def test_carry_over_rejects_corrections_that_create_documents(spark, tmp_path):
    old_dir = write_tables(tmp_path / "old")
    billed_dir = write_tables(tmp_path / "billed", moves=[invoice(1)])
    with pytest.raises(ValueError, match="move 1 was created or deleted"):
        plans.carry_over_corrections(spark, old_dir, billed_dir, old_dir)


def test_row_hashes_distinguish_nulls_and_arrays(spark, monkeypatch):
    monkeypatch.setattr(sieves, "_FEW_KEYS", 0)
    arrays = [None, [], [None], ["null"], ["a", None], [None, "a"], ["a, null"]]
    cases = list(enumerate(product(product([None, 1], [None, 1], arrays), repeat=2)))
    schema = "id long, a int, b int, names array<string>"
    cases.append((None, cases[0][1]))
    old_df, new_df = (
        spark.createDataFrame([(id, *case[side]) for id, case in cases], schema)
        for side in range(2)
    )
    expected = [(id,) for id, (before, after) in cases if before != after]
    assert_same_rows(
        diff_rows(old_df, new_df).select("id"), [*expected, (None,), (None,)]
    )


@pytest.mark.parametrize("undo", [False, True])
def test_merge_does_not_shuffle_payload_of_unchanged_rows(
    spark, tmp_path, out_dir, as_if_large, monkeypatch, undo
):
    def write_snapshot(name, corrected_ids):
        lines = [
            order_line(
                n,
                n,
                name=generate_incompressible_text(n),
                sequence=int(n in corrected_ids),
            )
            for n in ids
        ]
        return write_tables(tmp_path / name, order_lines=lines)

    monkeypatch.setattr(sieves, "_FEW_KEYS", 0)
    ids = range(3000)
    old_dir = write_snapshot("old", ())
    corrected_dir = write_snapshot("corrected", ids[::30])
    current_dir, expected_dir = (
        (corrected_dir, old_dir) if undo else (old_dir, corrected_dir)
    )
    job = plans.undo_corrections if undo else plans.carry_over_corrections
    with capture_io_metrics(spark) as metrics:
        job(spark, old_dir, corrected_dir, current_dir, out_dir)
    assert metrics.shuffled_bytes < len(ids) * len(generate_incompressible_text(0))
    assert_same_rows(
        Books(spark, out_dir)["order_lines"], Books(spark, expected_dir)["order_lines"]
    )
