"""Tests that changes to ERP tables rewrite only affected partitions and preserve all other rows."""

import random
from operator import methodcaller
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cuadre import plans
from cuadre.operators.changes import conform_to_schema
from cuadre.sources.books import Books, Update
from cuadre.sources.files import Folder
from cuadre.sources.id_ranges import IDS_PER_RANGE_KEY, IdRanges, range_index
from cuadre.sources.output import Append
from cuadre.sources.schemas import SALE_ORDERS_SCHEMA
from tests.comparison import assert_same_rows
from tests.metering import capture_io_metrics
from tests.rows import (
    change,
    export,
    invoice,
    work_list_rows,
    move_line,
    order,
    order_line,
)


@pytest.fixture(autouse=True)
def small_ranges(configure):
    configure({IDS_PER_RANGE_KEY: "100"})


def list_partitions(out_dir, table):
    return sorted(
        int(path.name[9:]) for path in Path(out_dir, table).glob("*/id_range=*")
    )


@pytest.mark.parametrize(
    "numbers", [[], [0], [1, 2, 3, 7], [0, 65_535], range(0, 400, 2), range(1, 400, 2)]
)
def test_range_predicate_matches_range_index_for_every_id(spark, numbers):
    ids = [
        None,
        -(2**63),
        -1,
        2**63 - 1,
        *range(0, 45_000, 50),
        *range(99, 45_000, 100),
    ]
    predicate = IdRanges(100, frozenset(numbers)).hold_id()
    ids_df = spark.createDataFrame([(id,) for id in ids], "id long")
    for index, in_range in ids_df.select(range_index(100), predicate).collect():
        assert 0 <= index <= 65_535 and in_range is (index in numbers)


def test_small_update_reads_and_writes_only_affected_partitions(
    spark, make_books, out_dir
):
    updated_ids = [*range(1205, 1213), 3799, 3700]
    data_dir = make_books(
        moves=[invoice(id) for id in range(5000)],
        work_lists=work_list_rows("payment_term", "move_id", *updated_ids),
    )
    snapshot_path = f"{data_dir}/moves.parquet"
    pq.write_table(pq.read_table(snapshot_path), snapshot_path, row_group_size=100)
    with capture_io_metrics(spark) as metrics:
        moves_df = plans.set_payment_term(spark, data_dir, out_dir)

    assert (metrics.rows_written["moves"], list_partitions(out_dir, "moves")) == (
        200,
        [12, 37],
    )
    # A column-pruned scan finds the moves; full rows are read only from the two partitions.
    assert metrics.rows_by_table["moves"] == 5000 + 200
    expected = [(id, 1 if id in updated_ids else None) for id in range(5000)]
    assert_same_rows(moves_df.select("move_id", "payment_term_id"), expected)

    plans.set_payment_term(spark, data_dir, out_dir)
    assert list_partitions(out_dir, "moves") == [12, 37]


def test_line_updates_rewrite_only_affected_partitions(spark, make_books, out_dir):
    data_dir = make_books(
        sale_orders=[order(id) for id in range(500)],
        order_lines=[order_line(id, id // 4, qty_delivered=0) for id in range(2000)],
        moves=[invoice(id) for id in range(500)],
        move_lines=[move_line(id, id % 500) for id in range(1000)],
        work_lists=[
            *work_list_rows("sync_delivered", "so_name", "PV260"),
            {"list_name": "real_date", "move_id": 123, "new_date": "2023-04-30"},
        ],
    )
    with capture_io_metrics(spark) as metrics:
        plans.sync_delivered_qty(spark, data_dir, out_dir)
        plans.cascade_invoice_date(spark, data_dir, out_dir)
    rows_written = [
        metrics.rows_written[table] for table in ("order_lines", "moves", "move_lines")
    ]
    assert rows_written == [100, 100, 200]

    books = Books(spark, out_dir)
    assert (books["order_lines"].count(), books["move_lines"].count()) == (2000, 1000)
    delivered_df = books["order_lines"].filter("qty_delivered > 0").select("id")
    assert_same_rows(delivered_df, [(id,) for id in range(1040, 1044)])
    redated_df = books["move_lines"].filter("date = '2023-04-30'").select("id")
    assert_same_rows(redated_df, [(123,), (623,)])


def test_ignores_uncommitted_partitions_after_crash(
    spark, make_books, out_dir, monkeypatch
):
    data_dir = make_books(
        moves=[invoice(id) for id in (1, 2, 101)],
        work_lists=work_list_rows("payment_term", "move_id", 2),
    )

    def simulate_crash(*args):
        raise OSError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Folder, "publish_text", simulate_crash)
        plans.set_payment_term(spark, data_dir, out_dir)
    assert_same_rows(
        Books(spark, data_dir, out_dir)["moves"], Books(spark, data_dir)["moves"]
    )
    moves_df = plans.set_payment_term(spark, data_dir, out_dir).select(
        "move_id", "changed"
    )
    assert_same_rows(moves_df, [(1, False), (2, True), (101, False)])


def test_random_writes_across_output_folders_match_dict_model(
    spark, make_books, tmp_path, configure
):
    rng, counts = random.Random(2), dict.fromkeys(range(0, 900, 30), 0)
    data_dir = make_books(sale_orders=list(map(order, counts)))
    for folder_index, width in enumerate(["100", "100", "70"]):
        configure({IDS_PER_RANGE_KEY: width})
        before, books = dict(counts), Books(
            spark, data_dir, str(tmp_path / str(folder_index))
        )
        for action in rng.sample(["set", "delete", "append", "update", "set"], 5):
            candidate_ids = (
                set(range(999)) - set(counts) if action == "append" else counts
            )
            changes = {
                id: rng.randrange(1, 99) for id in rng.sample(sorted(candidate_ids), 2)
            }
            df = spark.createDataFrame(
                list(changes.items()), "id long, invoice_count int"
            )
            counts |= changes
            if action == "delete":
                counts = {
                    id: count for id, count in counts.items() if id not in changes
                }
                delete_rows = methodcaller("join", df, "id", "left_anti")
                write = books.rewrite("sale_orders", df, delete_rows)
            elif action == "set":
                write = books.set_fields("sale_orders", df)
            else:
                write = (
                    Update(df)
                    if action == "update"
                    else Append(conform_to_schema(df, SALE_ORDERS_SCHEMA))
                )
            books.commit({"sale_orders": write})
            assert_same_rows(
                books["sale_orders"].select(df.columns), list(counts.items())
            )

        ranges = books.ranges_changed_since(Books(spark, data_dir), "sale_orders")
        assert {
            id // ranges.width for id, _ in before.items() ^ counts.items()
        } <= ranges.numbers
        data_dir = books.output.path


def test_default_range_width_scales_with_data_size(spark, sample_dir, out_dir):
    spark.conf.unset(IDS_PER_RANGE_KEY)
    books = Books(spark, sample_dir, out_dir)
    updates_df = (
        books["move_lines"]
        .orderBy("id")
        .limit(10)
        .selectExpr("id", "'renamed' AS name")
    )
    with capture_io_metrics(spark) as metrics:
        books.commit({"move_lines": books.set_fields("move_lines", updates_df)})
    assert 10 <= metrics.rows_written["move_lines"] < books["move_lines"].count() / 3
    assert books["move_lines"].filter("name = 'renamed'").count() == 10
