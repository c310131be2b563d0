"""Tests for streaming jobs that restart between file deliveries and recover from mid-run crashes."""

from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from cuadre import streaming
from cuadre.sources.output import OutputFolder
from cuadre.streaming import runner
from cuadre.streaming.runner import LandingZone, quarantine_path
from tests import rows
from tests.comparison import assert_same_rows
from tests.metering import capture_io_metrics
from tests.rows import (
    change,
    export,
    folder_file,
    fiscal_doc,
    order,
    order_line,
    payment,
    settlement,
)


@pytest.fixture
def replay(tmp_path, monkeypatch):
    """Return a helper that runs a job on two deliveries, injecting two failures into the second.

    The job fails just after a batch is stored, then just before the batches are merged, and is
    restarted each time.
    """
    landing = LandingZone(str(tmp_path / "landing"), files_per_batch=1)
    file_ids = count()

    def write_to_landing(tables):
        for table, table_rows in tables.items():
            path = tmp_path / "landing" / table / f"{next(file_ids)}.parquet"
            rows.write_rows(path, table, table_rows)

    def fail_after(func):
        def wrapper(*args):
            func(*args)
            raise OSError("crash made up for the test")

        return wrapper

    def run_with_failures(job, first_delivery, second_delivery):
        write_to_landing(first_delivery)
        job(landing)
        write_to_landing(second_delivery)
        for func_name, error_type in [
            ("set_aside", StreamingQueryException),
            ("_run", OSError),
        ]:
            with monkeypatch.context() as patch, pytest.raises(
                error_type, match="crash"
            ):
                patch.setattr(runner, func_name, fail_after(getattr(runner, func_name)))
                job(landing)
        return job(landing)

    return run_with_failures


def read_quarantined_rows(spark, out_dir, job_name):
    return spark.read.parquet(quarantine_path(OutputFolder(spark, out_dir), job_name))


def test_refund_totals_accumulate_across_batches(spark, make_books, out_dir, replay):
    orders = [
        rows.market_order(id, pack)
        for id, pack in [("a", "P"), ("b", "P"), ("c", "None")]
    ]
    data_dir = make_books(market_orders=orders + orders[-1:])
    totals_df = replay(
        lambda landing: streaming.follow_payment_refund_totals(
            spark, data_dir, landing, out_dir
        ),
        {"payments": [payment("a", 10, None), payment("c", 1, None, time=None)]},
        {"payments": [payment("b", 5, 2, time="2020-01-01"), payment("b", 0)]},
    )
    assert_same_rows(
        totals_df,
        [
            ("pack", "P", 2, 15, 15, 2, datetime(2023, 6, 1)),
            ("order", "c", 2, 2, 2, None, None),
        ],
    )


def test_windows_include_late_rows_and_drop_duplicates(spark, out_dir, replay):
    june_row = payment("a", 10, time="2023-06-07 23:59:59")
    null_time_row = payment("b", 1, time=None)
    windows_df = replay(
        lambda landing: streaming.follow_weekly_refund_windows(spark, landing, out_dir),
        {"payments": [june_row, payment("c", 1, time="2024-01-01"), null_time_row]},
        {"payments": [june_row, payment("d", None, time="2023-06-01"), null_time_row]},
    )
    assert windows_df.count() == 13 + 7
    assert_same_rows(
        windows_df.filter("payment_count > 1"), [(date(2023, 6, 1), 2, 1, 10, 10)]
    )
    assert read_quarantined_rows(spark, out_dir, "weekly_refund_windows").count() == 2


def test_keeps_latest_refund_status_per_order(spark, make_books, out_dir, replay):
    data_dir = make_books(
        sale_orders=[order(1), order(2, 115, channel_order_id="M1"), order(3)]
    )
    statuses_df = replay(
        lambda landing: streaming.follow_settlement_refund_status(
            spark, data_dir, landing, out_dir
        ),
        {
            "settlements": [
                settlement("M1", 58),
                settlement("M3", 5),
                settlement("M1", 9, "soon"),
            ]
        },
        {"settlements": [settlement("M1", 58), settlement("M3", 9, fees=None)]},
    )
    assert_same_rows(
        statuses_df.select("order_name", "refund", "status"),
        [("PV1", 116, "full"), ("PV2", 116, "borderline"), ("PV3", 5, "partial")],
    )
    assert (
        read_quarantined_rows(spark, out_dir, "settlement_refund_status").count() == 2
    )


def test_stream_picks_up_refreshed_orders_on_restart(
    spark, make_books, out_dir, tmp_path
):
    landing = LandingZone(str(tmp_path / "landing"))
    for id in (1, 2):
        data_dir = make_books(
            sale_orders=[order(order_id) for order_id in range(1, id + 1)]
        )
        path = tmp_path / "landing" / "settlements" / f"{id}.parquet"
        rows.write_rows(path, "settlements", [settlement(f"M{id}", 116)])
        statuses_df = streaming.follow_settlement_refund_status(
            spark, data_dir, landing, out_dir
        )
    assert_same_rows(
        statuses_df.select("order_name", "status"), [("PV1", "full"), ("PV2", "full")]
    )


def test_duplicate_document_updates_timestamp_but_not_count(
    spark, make_books, out_dir, replay
):
    data_dir = make_books(
        sale_orders=[order(1)], order_lines=[order_line(1, 1, quantity=2)]
    )
    coverage_df = replay(
        lambda landing: streaming.follow_fiscal_unit_coverage(
            spark, data_dir, landing, out_dir
        ),
        {"fiscal_docs": [fiscal_doc("aa", "R1")]},
        {"fiscal_docs": [fiscal_doc("AA", "R1", "2024-01-01"), fiscal_doc("bb", "R1")]},
    )
    assert_same_rows(coverage_df, [("PV1", 2, 2, datetime(2024, 1, 1), "ready")])


def test_files_match_documents_regardless_of_arrival_order(spark, out_dir, replay):
    files = [
        folder_file(f"{uuid}.xml", b"123", "2023-05-08")
        for uuid in ("aa", "bb", "cc", "dd")
    ]
    late_docs = [
        fiscal_doc("AA", issued_at="2023-05-01"),
        fiscal_doc("aa", issued_at="2023-04-30 23:59:59"),
        fiscal_doc("bb", issued_at="2023-05-08"),
        fiscal_doc("cc", issued_at="2023-05-08 00:00:01"),
    ]
    arrivals_df = replay(
        lambda landing: streaming.follow_fiscal_file_arrivals(spark, landing, out_dir),
        {
            "folder_files": files[:3],
            "fiscal_docs": [fiscal_doc("aa"), fiscal_doc("dd")],
        },
        {"folder_files": files[3:], "fiscal_docs": late_docs},
    )
    assert_same_rows(
        arrivals_df.select("uuid", "delay_seconds", "size"),
        [("AA", 7 * 86_400, 3), ("BB", 0, 3), ("DD", 5 * 86_400, 3)],
    )


def test_late_records_do_not_override_newer_state_or_delete(spark, out_dir, replay):
    initial = [
        change(1, state="done"),
        change(2, deleted=True),
        change(3, state="sale"),
        "{",
    ]
    updates = [
        change(1, "09:00:00", state="sale"),
        change(2, "11:00:00"),
        change(3, deleted=True),
    ]
    states_df = replay(
        lambda landing: streaming.follow_order_states(spark, landing, out_dir),
        {"folder_files": [export("a", *initial)]},
        {"folder_files": [export("b", *updates, "[")]},
    )
    assert_same_rows(states_df, [(1, "done", datetime(2024, 3, 2, 10), 2)])
    assert_same_rows(
        read_quarantined_rows(spark, out_dir, "order_states").select("raw"),
        [("{",), ("[",)],
    )


def test_reissue_preserves_file_match_from_earlier_month(spark, out_dir, replay):
    arrivals_df = replay(
        lambda landing: streaming.follow_fiscal_file_arrivals(spark, landing, out_dir),
        {
            "folder_files": [folder_file("aa.xml", modified_at="2023-06-02")],
            "fiscal_docs": [
                fiscal_doc("aa", None, day) for day in ("2023-05-31", "2023-06-01")
            ],
        },
        {"fiscal_docs": [fiscal_doc("aa", issued_at="2023-06-15")]},
    )
    assert_same_rows(arrivals_df.select("issued_at"), [(datetime(2023, 5, 31),)])


def test_stream_without_input_files_returns_empty_table(spark, out_dir, tmp_path):
    (tmp_path / "payments").mkdir()
    assert streaming.follow_weekly_refund_windows(
        spark, LandingZone(str(tmp_path)), out_dir
    ).isEmpty()


def test_additional_batches_do_not_rescan_history(spark, make_books, out_dir, tmp_path):
    order_ids = [f"M{number}" for number in range(20_000)]
    data_dir = make_books(market_orders=list(map(rows.market_order, order_ids)))
    landing = LandingZone(str(tmp_path / "landing"), files_per_batch=1)
    file_ids = count()

    def measure_rows_read(*batches):
        for batch in batches:
            path = tmp_path / "landing" / "payments" / f"{next(file_ids)}.parquet"
            rows.write_rows(path, "payments", [payment(id, 1) for id in batch])
        with capture_io_metrics(spark) as metrics:
            streaming.follow_payment_refund_totals(spark, data_dir, landing, out_dir)
        return metrics.rows_read

    measure_rows_read(order_ids)
    single_batch_rows_read = measure_rows_read(["M7"])
    assert measure_rows_read(*[["M7"]] * 5) - single_batch_rows_read < 20
    assert measure_rows_read() == 0

    # The table is plain Parquet, so any reader sees one row per key.
    totals_df = spark.read.parquet(
        *OutputFolder(spark, out_dir).parts("payment_refund_totals")
    )
    assert totals_df.count() == len(order_ids)
    assert_same_rows(
        totals_df.filter("row_count > 1").select("refund_key", "row_count"), [("M7", 7)]
    )
