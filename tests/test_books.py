"""Tests for commit atomicity, visibility and concurrency in OutputFolder and Books."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from cuadre import plans
from cuadre.sources.books import Books, Update
from cuadre.sources.files import Folder
from cuadre.sources.output import Append, ConcurrentRunError, OutputFolder, Replace
from tests.comparison import assert_same_rows
from tests.rows import invoice, work_list_rows, order, order_line


def test_append_adds_rows_while_reused_slot_and_replace_overwrite(spark, out_dir):
    output = OutputFolder(spark, out_dir)
    output.commit({"t": Append(spark.range(1))})
    output.commit({"t": Append(spark.range(1, 2), slot="monday")})
    output.commit({"t": Append(spark.range(2, 3), slot="monday")}, {"done": 3})
    before_replace_df = output.read("t")
    output.commit({"t": Replace(spark.range(9, 10))})

    reopened = OutputFolder(spark, out_dir)
    assert_same_rows(before_replace_df, [(0,), (2,)])
    assert_same_rows(reopened.read("t"), [(9,)])
    assert_same_rows(spark.read.parquet(*reopened.parts("t")), [(9,)])
    assert reopened.mark("done") == 3


def test_failed_commit_leaves_tables_unchanged(spark, out_dir):
    output = OutputFolder(spark, out_dir)
    output.commit({"headers": Replace(spark.range(1))})
    failing_df = spark.range(3).filter(assert_true(col("id") < 2).isNull())
    with pytest.raises(PySparkException):
        output.commit(
            {"headers": Replace(spark.range(5)), "lines": Append(failing_df)},
            {"done": 1},
        )

    reopened = OutputFolder(spark, out_dir)
    assert (reopened.tables, reopened.mark("done")) == (["headers"], None)
    assert_same_rows(reopened.read("headers"), [(0,)])


def test_commit_from_stale_writer_fails(spark, out_dir):
    first_writer = OutputFolder(spark, out_dir)
    stale_writer = OutputFolder(spark, out_dir)
    first_writer.commit({"t": Append(spark.range(1))})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"t": Append(spark.range(1))})
    assert OutputFolder(spark, out_dir).read("t").count() == 1


def test_exactly_one_concurrent_publish_succeeds_per_file(spark, tmp_path):
    writers = [Folder(spark, tmp_path) for _ in range(6)]
    barrier = Barrier(6)

    def publish(writer_index, name):
        barrier.wait()
        writers[writer_index].publish_text(name, str(writer_index))

    file_names = [f"{i:02d}.json" for i in range(25)]
    with ThreadPoolExecutor(len(writers)) as pool:
        for name in file_names:
            futures = [pool.submit(publish, i, name) for i in range(len(writers))]
            succeeded = [
                str(i) for i, future in enumerate(futures) if not future.exception()
            ]
            assert succeeded == [writers[0].read_text(name)]
    assert sorted(path.name for path in tmp_path.iterdir()) == file_names


def test_concurrent_runs_do_not_create_duplicate_invoices(
    spark, make_books, out_dir, monkeypatch
):
    data_dir = make_books(
        sale_orders=[order(1)],
        order_lines=[order_line(1, 1)],
        work_lists=work_list_rows("global_invoice", "so_name", "PV1"),
    )
    original_publish = Folder.publish_text
    barrier = Barrier(2, timeout=120)

    def publish_after_barrier(folder, name, text):
        barrier.wait()
        original_publish(folder, name, text)

    with monkeypatch.context() as patch, ThreadPoolExecutor(2) as pool:
        patch.setattr(Folder, "publish_text", publish_after_barrier)
        runs = [
            pool.submit(plans.invoice_global, spark, data_dir, out_dir)
            for _ in range(2)
        ]
        assert {type(run.exception()) for run in runs} == {
            type(None),
            ConcurrentRunError,
        }
    plans.invoice_global(spark, data_dir, out_dir)
    assert_same_rows(
        Books(spark, out_dir)["moves"].select("id", "invoice_origin"), [(1, "PV1")]
    )


def test_output_folder_can_be_input_to_downstream_job(spark, make_books, tmp_path):
    first = Books(spark, make_books(moves=[invoice(1)]), str(tmp_path / "año 1"))
    first.commit({"moves": Append(first["moves"].withColumn("id", col("id") + 1))})
    second = Books(spark, first.output.path, str(tmp_path / "año 2"))
    second.commit({"moves": Append(second["moves"].withColumn("id", col("id") + 2))})
    moves_df = Books(spark, second.output.path)["moves"]
    assert_same_rows(moves_df.select("id"), [(1,), (2,), (3,), (4,)])


def test_updates_accumulate_until_table_is_replaced(spark, make_books, out_dir, capsys):
    books = Books(
        spark, make_books(sale_orders=[order(1), order(2), order(3)]), out_dir
    )
    for ids_df, count in [(spark.range(1, 3), 5), (spark.range(2, 3), 6)]:
        books.commit(
            {"sale_orders": Update(ids_df.withColumn("invoice_count", lit(count)))}
        )
    assert_same_rows(
        books["sale_orders"].select("id", "invoice_count"), [(1, 5), (2, 6), (3, 0)]
    )

    books["sale_orders"].select("name").explain()
    assert "Join" not in capsys.readouterr().out

    updated_df = books["sale_orders"].withColumn("invoice_count", lit(7))
    books.commit({"sale_orders": Replace(updated_df)})
    assert_same_rows(books["sale_orders"].select("invoice_count"), [(7,)] * 3)


def test_output_folder_requires_its_original_input_snapshot(spark, make_books, out_dir):
    data_dir = make_books(moves=[invoice(1)])
    Books(spark, data_dir, out_dir).commit({})
    with pytest.raises(ValueError, match="is an input"):
        Books(spark, out_dir, out_dir)

    make_books(moves=[invoice(1), invoice(2)])
    with pytest.raises(ValueError, match="another snapshot"):
        Books(spark, data_dir, out_dir)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    Books(spark, sample_dir).work_list("post").select("move_id").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(list_name,post)" in plan
    assert "ReadSchema: struct<list_name:string,move_id:bigint>" in plan
